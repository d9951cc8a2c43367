"""Earliest arrivals over the timetable, changing trains where that helps.

Each round boards, at the stations reached earlier than before, the trains that leave after the change time, and
rides them to their later stops. A train is looked at again only if it can be boarded earlier, so the work
shrinks from round to round; the rounds end when no station is reached earlier.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.standardize import KEY

RUN = ["trainNumber", "departureDate"]
STATION = "stationShortCode"


def served_stops(rows: DataFrame, rescheduled: DataFrame) -> DataFrame:
    """Standard rows where passengers can board or leave: the train stops, is not cancelled and still calls there."""
    known = [F.col(c).isNotNull() for c in (*RUN, STATION, "scheduledTime")]
    usable = rows.where(F.col("trainStopping") & ~F.coalesce("cancelled", F.lit(False)))
    for condition in known:
        usable = usable.where(condition)
    return usable.join(rescheduled.select(KEY), KEY, "left_anti").select(*RUN, STATION, "type", "scheduledTime")


def _earlier(found: DataFrame, best: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Rows of ``found`` whose time is earlier than in ``best``, or that it lacks."""
    before = best.withColumnRenamed(time, "_before")
    return found.join(before, keys, "left").where(
        F.col("_before").isNull() | (F.col(time) < F.col("_before"))).drop("_before").checkpoint()


def earliest_arrivals(stops: DataFrame, origin: str, start: _dt.datetime, change_minutes: int = 5) -> DataFrame:
    """``stationShortCode, earliest_arrival`` for every station that can be reached from ``origin``.

    ``stops`` are served stops. The first train leaves at or after ``start``, each further one at least
    ``change_minutes`` after the arrival there. The origin itself has ``start``.
    """
    spark = stops.sparkSession
    timetable = stops.where("type IN ('DEPARTURE', 'ARRIVAL')").distinct().checkpoint()
    departures = timetable.where("type = 'DEPARTURE'").select(*RUN, STATION, F.col("scheduledTime").alias("boarded"))
    arrivals = timetable.where("type = 'ARRIVAL'").select(*RUN, STATION, F.col("scheduledTime").alias("earliest_arrival"))
    reached = spark.createDataFrame([(origin, start)], f"{STATION} string, earliest_arrival timestamp")
    ready = reached.withColumnRenamed("earliest_arrival", "_ready")
    rides = departures.limit(0).drop(STATION)
    while True:
        boarded = (departures.join(ready, STATION).where(F.col("boarded") >= F.col("_ready"))
                   .groupBy(*RUN).agg(F.min("boarded").alias("boarded")))
        boarded = _earlier(boarded, rides, RUN, "boarded")
        ends = (arrivals.join(boarded, RUN).where(F.col("earliest_arrival") > F.col("boarded"))
                .groupBy(STATION).agg(F.min("earliest_arrival").alias("earliest_arrival")))
        ends = _earlier(ends, reached, [STATION], "earliest_arrival")
        if ends.isEmpty():
            return reached
        rides = rides.unionByName(boarded).groupBy(*RUN).agg(F.min("boarded").alias("boarded")).checkpoint()
        reached = reached.unionByName(ends).groupBy(STATION).agg(F.min("earliest_arrival").alias("earliest_arrival")).checkpoint()
        ready = ends.select(STATION, (F.col("earliest_arrival") + F.make_dt_interval(mins=F.lit(change_minutes))).alias("_ready"))
