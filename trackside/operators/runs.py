"""Analyses of train runs over standard rows.

A run is one ``(trainNumber, departureDate)`` pair with both parts known. Its
rows follow the timetable: scheduled time (unknown times last), arrivals before
departures at equal times, then ``trainTravelId``. A run holds at most a few
hundred rows, so run windows are bounded whatever the data volume; hot train
numbers spread over many runs (one per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.formats import fractional_seconds_between, seconds_between
from trackside.operators.standardize import KEY

RUN = ["trainNumber", "departureDate"]
_LAST = 9223372036854775807


def type_rank(col: str = "type") -> Column:
    """Arrivals sort before departures at equal times; anything else after both."""
    return F.when(F.col(col) == "ARRIVAL", 0).when(F.col(col) == "DEPARTURE", 1).otherwise(2)


def run_order_columns() -> list[Column]:
    return [F.col("scheduledTime").asc_nulls_last(), type_rank().asc(), F.col(KEY).asc()]


def run_order_key() -> Column:
    """A struct that compares like the run order (for ``max_by`` / ``min_by``)."""
    return F.struct(F.coalesce(F.unix_micros("scheduledTime"), F.lit(_LAST)).alias("t"),
                    type_rank().alias("k"), F.col(KEY).alias("id"))


def runs(rows: DataFrame) -> DataFrame:
    """Rows that belong to a run."""
    return rows.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())


def passed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull())


def run_window() -> Window:
    return Window.partitionBy(*RUN).orderBy(*run_order_columns())


def delay_propagation(rows: DataFrame) -> DataFrame:
    """Delay change from each passed row to the previous passed row of its run."""
    p = passed(runs(rows))
    prev = F.lag("differenceInMinutes").over(run_window())
    return p.select(KEY, "trainNumber", "departureDate", "stationShortCode", "type", "scheduledTime",
                    "differenceInMinutes", (F.col("differenceInMinutes") - prev).alias("delay_change"))


def stays(rows: DataFrame) -> DataFrame:
    """Arrivals with ``_dep``, the times ``s`` (scheduled) and ``a`` (actual) of the same run's next departure there.

    An arrival that no departure follows at its station is left out.
    """
    r = runs(rows).where(F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull())
    r = r.where(F.col("type").isin("ARRIVAL", "DEPARTURE"))
    w = (Window.partitionBy(*RUN, "stationShortCode").orderBy(*run_order_columns())
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    dep = F.when(F.col("type") == "DEPARTURE", F.struct(F.col("scheduledTime").alias("s"),
                                                        F.col("actualTime").alias("a")))
    return r.withColumn("_dep", F.first(dep, ignorenulls=True).over(w)).where(
        (F.col("type") == "ARRIVAL") & F.col("_dep").isNotNull())


def dwell_times(rows: DataFrame) -> DataFrame:
    """Scheduled and actual seconds of every stay."""
    actual = F.when(F.col("actualTime").isNotNull() & F.col("_dep.a").isNotNull(),
                    seconds_between(F.col("_dep.a"), F.col("actualTime")))
    return stays(rows).select("trainNumber", "departureDate", "stationShortCode",
                         F.col("scheduledTime").alias("scheduled_arrival"),
                         seconds_between(F.col("_dep.s"), F.col("scheduledTime")).alias("scheduled_dwell_seconds"),
                         actual.alias("actual_dwell_seconds"))


def segment_running_times(rows: DataFrame) -> DataFrame:
    """Average scheduled and actual minutes between a departure and the arrival right after it."""
    w = run_window()
    r = runs(rows).select(*RUN, KEY, "type", "stationShortCode", "scheduledTime", "actualTime")
    nxt = r.withColumn("_next", F.lead(F.struct("type", "stationShortCode", "scheduledTime", "actualTime")).over(w))
    seg = nxt.where((F.col("type") == "DEPARTURE") & (F.col("_next.type") == "ARRIVAL")
                    & F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull()
                    & F.col("_next.stationShortCode").isNotNull() & F.col("_next.scheduledTime").isNotNull())
    sched = fractional_seconds_between(F.col("_next.scheduledTime"), F.col("scheduledTime")) / 60.0
    actual = F.when(F.col("actualTime").isNotNull() & F.col("_next.actualTime").isNotNull(),
                    fractional_seconds_between(F.col("_next.actualTime"), F.col("actualTime")) / 60.0)
    return (seg.groupBy(F.col("stationShortCode").alias("from_station"),
                        F.col("_next.stationShortCode").alias("to_station"))
            .agg(F.count(F.lit(1)).alias("segments"), F.avg(sched).alias("avg_scheduled_minutes"),
                 F.avg(actual).alias("avg_actual_minutes")))


def run_summary(rows: DataFrame) -> DataFrame:
    """Per run: rows, schedule span, passed rows, worst and final delay (plain aggregation)."""
    is_passed = F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull()
    last_passed = F.max_by(F.col("differenceInMinutes"), F.when(is_passed, run_order_key()))
    return runs(rows).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("rows"), F.min("scheduledTime").alias("first_scheduled"),
        F.max("scheduledTime").alias("last_scheduled"), F.count_if(is_passed).alias("passed"),
        F.max(F.when(is_passed, F.col("differenceInMinutes"))).alias("max_delay"),
        last_passed.alias("final_delay"))


def latest_positions(rows: DataFrame) -> DataFrame:
    """Last passed row of every run with one, and whether it is the run's last row."""
    is_passed = F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull()
    order = run_order_key()
    state = F.struct(order.alias("o"), "stationShortCode", "type", "actualTime", "differenceInMinutes")
    agg = runs(rows).groupBy(*RUN).agg(F.max(F.when(is_passed, state)).alias("_last"),
                                       F.max(order).alias("_end"))
    return agg.where(F.col("_last").isNotNull()).select(
        *RUN, F.col("_last.stationShortCode").alias("stationShortCode"), F.col("_last.type").alias("type"),
        F.col("_last.actualTime").alias("actualTime"),
        F.col("_last.differenceInMinutes").alias("differenceInMinutes"),
        (F.col("_last.o") == F.col("_end")).alias("finished"))


def top_delayed_runs(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` runs with the largest delay of each departure date (ties: smaller train number)."""
    worst = passed(runs(rows)).groupBy(*RUN).agg(F.max("differenceInMinutes").alias("max_delay"))
    w = Window.partitionBy("departureDate").orderBy(F.col("max_delay").desc(), F.col("trainNumber").asc())
    ranked = worst.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("departureDate", F.col("rank").cast("int"), "trainNumber", "max_delay")


def delay_consistency(rows: DataFrame) -> DataFrame:
    """Rows whose delay disagrees with their times, and passed rows whose actual time goes back."""
    p = passed(rows)
    minutes = fractional_seconds_between(F.col("actualTime"), F.col("scheduledTime")) / 60.0
    mismatch = p.where(F.col("scheduledTime").isNotNull()
                       & (F.abs(F.col("differenceInMinutes") - minutes) > 1)).select(
        KEY, F.lit("difference_mismatch").alias("reason"))
    prev = F.lag("actualTime").over(run_window())
    back = passed(runs(rows)).withColumn("_prev", prev).where(F.col("actualTime") < F.col("_prev")).select(
        KEY, F.lit("time_goes_back").alias("reason"))
    return mismatch.unionByName(back).distinct()


def run_sizes(keyed_events: DataFrame) -> DataFrame:
    """Per run (trainNumber, raw departureDate): stop events, distinct stops and revisions (messages).

    Runs whose revision count keeps growing point at a producer re-sending a train
    far more often than it changes.
    """
    ev = keyed_events.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())
    per_msg = ev.groupBy("trainNumber", "departureDate", "_partition", "_offset").agg(
        F.count(F.lit(1)).alias("_n"))
    msgs = per_msg.groupBy("trainNumber", "departureDate").agg(
        F.count(F.lit(1)).alias("revisions"), F.sum("_n").cast("bigint").alias("stop_events"))
    stops = ev.where(F.col("stationShortCode").isNotNull()).groupBy("trainNumber", "departureDate").agg(
        F.count_distinct(KEY).alias("distinct_stops"))
    return msgs.join(stops, ["trainNumber", "departureDate"], "left").select(
        "trainNumber", "departureDate", "stop_events",
        F.coalesce(F.col("distinct_stops"), F.lit(0)).cast("bigint").alias("distinct_stops"), "revisions")
