"""Trains that meet at a station: on one track at the same time, or late one after the other.

Rows that are close in time are found through time buckets, so that a join compares only trains of the
same station and bucket, however busy the station is over the whole period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.formats import seconds_between
from trackside.operators.runs import RUN, runs, stays
from trackside.operators.standardize import KEY

STATION = "stationShortCode"
TRACK = "commercialTrack"


def _bucket(time: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def track_conflicts(rows: DataFrame, rescheduled: DataFrame, bucket_seconds: int = 1800) -> DataFrame:
    """Pairs of stays of different runs whose scheduled times on one station track overlap, ends included.

    ``rows`` are standard rows, ``rescheduled`` lists keys that no longer stand in the timetable. A stay lies in
    every bucket it touches, and a pair is taken from the one in which the overlap starts.
    """
    valid = rows.where(~F.coalesce("cancelled", F.lit(False))).join(rescheduled.select(KEY), KEY, "left_anti")
    on_track = stays(valid).where(F.col(TRACK) != "").select(
        STATION, TRACK, F.struct(*RUN).alias("run"), F.col("scheduledTime").alias("arrival"), F.col("_dep.s").alias("departure"))
    placed = on_track.withColumn("bucket", F.explode(F.sequence(_bucket("arrival", bucket_seconds), _bucket("departure", bucket_seconds))))
    a, b = placed.alias("a"), placed.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (STATION, TRACK, "bucket")]
    start, end = F.greatest("a.arrival", "b.arrival"), F.least("a.departure", "b.departure")
    pairs = a.join(b, [*same, F.col("a.run") < F.col("b.run"), start <= end, _bucket(start, bucket_seconds) == F.col("a.bucket")])
    sides = [F.col(f"{side}.{column}").alias(f"{name}_{side}") for side in "ab"
             for column, name in (("run.trainNumber", "train"), ("run.departureDate", "date"), ("arrival", "arrival"))]
    return pairs.select(f"a.{STATION}", f"a.{TRACK}", *sides, start.alias("conflict_start"), end.alias("conflict_end"))


def knock_on_delays(rows: DataFrame, late_minutes: int = 3, window_seconds: int = 600) -> DataFrame:
    """Late departures at most ``window_seconds`` after a late arrival of another run at the same station.

    An arrival is looked up in its own time bucket and the next, which together hold every departure in reach.
    """
    late = runs(rows).where(F.col(STATION).isNotNull() & F.col("actualTime").isNotNull() & (F.col("differenceInMinutes") > late_minutes))
    event = [STATION, F.struct(*RUN).alias("run"), KEY, F.col("actualTime").alias("at"), F.col("differenceInMinutes").alias("delay"),
             _bucket("actualTime", window_seconds).alias("bucket")]
    arrivals = late.where("type = 'ARRIVAL'").select(*event).withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + 1)))
    departures = late.where("type = 'DEPARTURE'").select(*event)
    a, d = arrivals.alias("a"), departures.alias("d")
    gap = F.unix_micros("d.at") - F.unix_micros("a.at")
    pairs = a.join(d, [F.col(f"a.{STATION}") == F.col(f"d.{STATION}"), F.col("a.bucket") == F.col("d.bucket"),
                       F.col("a.run") != F.col("d.run"), gap.between(0, window_seconds * 1_000_000)])
    return pairs.select(F.col(f"a.{KEY}").alias("arrival_id"), F.col(f"d.{KEY}").alias("departure_id"), f"a.{STATION}",
                        F.col("a.delay").alias("arrival_delay"), F.col("d.delay").alias("departure_delay"),
                        seconds_between(F.col("d.at"), F.col("a.at")).alias("gap_seconds"))
