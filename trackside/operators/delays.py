"""Delay, punctuality, cancellation and register checks over standard rows.

All of these are plain grouped aggregations (partial aggregation before the
shuffle) or joins against a fixed-size register, broadcast only after its row
count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.formats import floor_seconds
from trackside.operators.joins import bounded_broadcast
from trackside.operators.runs import passed, runs
from trackside.operators.standardize import KEY

CAUSE_KEY = ["categoryCode", "detailedCategoryCode", "detailedCategoryCodeId"]


def delay_by_station(rows: DataFrame) -> DataFrame:
    p = passed(rows).where(F.col("stationShortCode").isNotNull() & F.col("type").isNotNull())
    return p.groupBy("stationShortCode", "type").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("differenceInMinutes").alias("avg_delay_minutes"),
        F.max("differenceInMinutes").alias("max_delay_minutes"))


def punctuality(rows: DataFrame, on_time_minutes: int = 3) -> DataFrame:
    """Share of passed arrivals at most ``on_time_minutes`` late, per operator and departure date."""
    p = passed(rows).where((F.col("type") == "ARRIVAL") & F.col("operatorShortCode").isNotNull()
                           & F.col("departureDate").isNotNull())
    agg = p.groupBy("operatorShortCode", "departureDate").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("differenceInMinutes") <= on_time_minutes).alias("on_time"))
    return agg.withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))


def cancellation_summary(rows: DataFrame) -> DataFrame:
    """Runs, cancelled runs, rows and cancelled rows per departure date and train category."""
    per_run = runs(rows).groupBy("departureDate", "trainCategory", "trainNumber").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("cancelled")).alias("cancelled_rows"),
        F.max(F.coalesce(F.col("trainCancelled"), F.lit(False))).alias("run_cancelled"))
    return per_run.groupBy("departureDate", "trainCategory").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("run_cancelled")).alias("cancelled_runs"),
        F.sum("rows").cast("bigint").alias("rows"), F.sum("cancelled_rows").cast("bigint").alias("cancelled_rows"))


def _causes(rows: DataFrame, extra: list[str]) -> DataFrame:
    exploded = rows.select(*extra, F.explode("causes").alias("_c"))
    return exploded.select(*extra, *[F.col("_c." + c).alias(c) for c in CAUSE_KEY])


def delay_causes(rows: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """How often each cause occurs and the delay minutes of its rows, with the register's name."""
    counted = _causes(rows, ["differenceInMinutes"]).groupBy(*CAUSE_KEY).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.coalesce(F.sum("differenceInMinutes"), F.lit(0)).cast("bigint").alias("delay_minutes"))
    names = bounded_broadcast(cause_codes.select(
        F.col("detailed_category_code_id").alias("_id"), "detailed_category_name"))
    joined = counted.join(names, counted["detailedCategoryCodeId"] == names["_id"], "left")
    return joined.select(*CAUSE_KEY, "detailed_category_name", "occurrences", "delay_minutes")


def cause_trend(rows: DataFrame) -> DataFrame:
    """Occurrences of each cause category per departure date, next to those of the day before.

    Null categories and null dates are groups of their own; a null date has no day before.
    """
    daily = _causes(rows, ["departureDate"]).groupBy("categoryCode", "departureDate").agg(F.count(F.lit(1)).alias("occurrences"))
    days = Window.partitionBy("categoryCode").orderBy("departureDate")
    follows = F.date_add(F.lag("departureDate").over(days), 1) == F.col("departureDate")
    before = F.when(follows, F.lag("occurrences").over(days)).otherwise(F.lit(0))
    return daily.withColumn("previous_day_occurrences", F.when(F.col("departureDate").isNotNull(), before))


def invalid_causes(rows: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """Cause elements the register does not support, with the first failing reason."""
    causes = _causes(rows, ["departureDate"])
    reg = bounded_broadcast(cause_codes.select(
        F.col("detailed_category_code_id").alias("_id"), F.col("category_code").alias("_cat"),
        F.col("detailed_category_code").alias("_det"), "valid_from", "valid_to"))
    j = causes.join(reg, causes["detailedCategoryCodeId"] == reg["_id"], "left")
    reason = (F.when(F.col("detailedCategoryCodeId").isNull(), "no_detail")
              .when(F.col("_id").isNull(), "unknown")
              .when(~(F.col("categoryCode").eqNullSafe(F.col("_cat")))
                    | ~(F.col("detailedCategoryCode").eqNullSafe(F.col("_det"))), "code_mismatch")
              .when(F.col("departureDate").isNotNull()
                    & ((F.col("departureDate") < F.col("valid_from"))
                       | (F.col("valid_to").isNotNull() & (F.col("departureDate") > F.col("valid_to")))),
                    "not_valid_on_date"))
    flagged = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.groupBy("reason", *CAUSE_KEY).agg(F.count(F.lit(1)).alias("occurrences"))


def unknown_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes of stop events that the register does not know (exact text)."""
    codes = bounded_broadcast(stations.select(F.col("station_short_code").alias("stationShortCode")))
    unknown = events.where(F.col("stationShortCode").isNotNull()).join(codes, "stationShortCode", "left_anti")
    return unknown.groupBy("stationShortCode").agg(F.count(F.lit(1)).alias("stop_events"),
                                                   F.count_distinct("trainNumber").alias("trains"))


def enrich_with_stations(rows: DataFrame, stations: DataFrame) -> DataFrame:
    reg = bounded_broadcast(stations.select("station_uic_code", "station_short_code", "station_name",
                                            "latitude", "longitude"))
    j = rows.join(reg, rows["stationUICCode"] == reg["station_uic_code"], "left")
    matches = F.when(F.col("station_uic_code").isNotNull() & F.col("stationShortCode").isNotNull(),
                     F.col("stationShortCode") == F.col("station_short_code"))
    return j.select(KEY, "stationShortCode", "stationUICCode", "station_name", "latitude", "longitude",
                    matches.alias("code_matches"))


def anomalous_delays(rows: DataFrame, min_rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """Passed rows whose delay lies more than ``threshold`` deviations above their station's mean."""
    p = passed(rows).where(F.col("stationShortCode").isNotNull())
    stats = p.groupBy("stationShortCode").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("differenceInMinutes").alias("station_mean"),
        F.stddev_pop("differenceInMinutes").alias("station_std"))
    stats = stats.where((F.col("_n") >= min_rows) & (F.col("station_std") > 0)).drop("_n")
    j = p.join(stats, "stationShortCode")
    z = (F.col("differenceInMinutes") - F.col("station_mean")) / F.col("station_std")
    return j.withColumn("z", z).where(F.col("z") > threshold).select(
        KEY, "stationShortCode", "differenceInMinutes", "station_mean", "station_std", "z")


def delay_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delay per station (rank error at most n/accuracy)."""
    p = passed(rows).where(F.col("stationShortCode").isNotNull())
    q = F.percentile_approx("differenceInMinutes", [0.5, 0.9, 0.99], accuracy)
    agg = p.groupBy("stationShortCode").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("stationShortCode", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distinct_per_date(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct trains and stops per departure date, in one pass."""
    d = rows.where(F.col("departureDate").isNotNull())
    return d.groupBy("departureDate").agg(
        F.approx_count_distinct("trainNumber", rsd).cast("double").alias("distinct_trains"),
        F.approx_count_distinct(KEY, rsd).cast("double").alias("distinct_stops"))



def station_hourly_traffic(rows: DataFrame) -> DataFrame:
    """Scheduled arrivals, departures and cancelled stops per station and UTC hour."""
    r = rows.where(F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull())
    return r.groupBy("stationShortCode", floor_seconds("scheduledTime", 3600).alias("hour")).agg(
        F.count_if(F.col("type") == "ARRIVAL").alias("arrivals"),
        F.count_if(F.col("type") == "DEPARTURE").alias("departures"),
        F.count_if(F.col("cancelled")).alias("cancelled"))


def operator_delay_minutes(rows: DataFrame) -> DataFrame:
    """Realised delay minutes per operator and departure date: total, late arrivals and their share."""
    p = passed(rows).where(F.col("operatorShortCode").isNotNull() & F.col("departureDate").isNotNull())
    return p.groupBy("operatorShortCode", "departureDate").agg(
        F.count(F.lit(1)).alias("passed_stops"),
        F.sum(F.greatest(F.col("differenceInMinutes"), F.lit(0))).cast("bigint").alias("delay_minutes"),
        F.count_if(F.col("differenceInMinutes") > 0).alias("late_stops"))
