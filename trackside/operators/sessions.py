"""Activity sessions of each train: messages separated by more than a gap start a new session.

Sessions are built as merged intervals, so the same code serves a one-off batch
and a stream that keeps a session table: new messages are intervals of length
zero, stored sessions are intervals with a message count, and merging both
gives exactly the sessions of all messages seen so far.

A hot train (one number running every day) must not put all of its messages in
one task, so messages are first merged inside (train, hour) blocks; only the
much smaller set of block-level intervals meets in the per-train window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def merge_intervals(intervals: DataFrame, by: list[str], gap_seconds: int, **merged: Column) -> DataFrame:
    """Merge ``(start, end, ...)`` intervals per ``by`` when they are at most ``gap_seconds`` apart.

    ``merged`` says how their other columns are combined.
    """
    order = [F.col("start"), F.col("end")]
    before = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_end = F.max("end").over(before)
    new = F.when(prior_end.isNull() | (F.unix_micros("start") - F.unix_micros(prior_end) > gap_seconds * 1_000_000),
                 1).otherwise(0)
    flagged = intervals.withColumn("_new", new).withColumn("_sid", F.sum("_new").over(upto))
    return flagged.groupBy(*by, "_sid").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                            *[value.alias(name) for name, value in merged.items()]).drop("_sid")


def _merge(intervals: DataFrame, by: list[str], gap_seconds: int) -> DataFrame:
    return merge_intervals(intervals, by, gap_seconds, messages=F.sum("messages").cast("bigint"))


def as_intervals(messages: DataFrame, key: str = "trainNumber", time_col: str = "kafkaMessageTimestamp",
                 gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Messages merged inside (key, hour) blocks into intervals."""
    points = messages.select(key, F.col(time_col).alias("start"), F.col(time_col).alias("end"),
                             F.lit(1).cast("bigint").alias("messages"),
                             F.floor(F.unix_seconds(time_col) / 3600).alias("_h"))
    return _merge(points, [key, "_h"], gap_seconds).drop("_h")


def merge_sessions(intervals: DataFrame, key: str = "trainNumber", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    return _merge(intervals, [key], gap_seconds)


def sessions(messages: DataFrame, key: str = "trainNumber", time_col: str = "kafkaMessageTimestamp",
             gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of all ``messages`` (one row per message; copies removed by the caller)."""
    merged = merge_sessions(as_intervals(messages, key, time_col, gap_seconds), key, gap_seconds)
    return merged.select(key, F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                         "messages")
