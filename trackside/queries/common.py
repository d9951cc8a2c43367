"""Inputs shared by the jobs: decoded messages, stop events and standard rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.feeds import TRAINS
from trackside.operators.flatten import public, stop_events
from trackside.operators.standardize import standardize
from trackside.sources import tables

UTC = _dt.timezone.utc
# Messages before this instant form the first batch of the two-batch jobs.
BATCH_SPLIT = _dt.datetime(2026, 3, 9, tzinfo=UTC)
# Run times of the jobs that stamp their reports.
FIRST_RUN_TIME = _dt.datetime(2026, 3, 9, tzinfo=UTC)
REPORT_TIME = _dt.datetime(2026, 3, 17, tzinfo=UTC)


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_dump(spark, data_dir)


def messages(spark: SparkSession, data_dir: str, positions: bool = True) -> DataFrame:
    return tables.messages(spark, data_dir, positions)


def events(spark: SparkSession, data_dir: str, positions: bool = False, columns=None) -> DataFrame:
    """Stop events of every message row; ``columns`` narrows what is parsed."""
    evs = stop_events(messages(spark, data_dir, positions), TRAINS, positions=positions, columns=columns)
    return evs if positions else public(evs)


def standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard rows: standardize over all messages."""
    return standardize(messages(spark, data_dir))


def passed(rows: DataFrame) -> DataFrame:
    """Rows of stops a train has passed: actual time and realised delay both known."""
    return rows.where(F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull())


def batch(messages_df: DataFrame, first: bool) -> DataFrame:
    cond = F.col("kafkaMessageTimestamp") < F.lit(BATCH_SPLIT)
    return messages_df.where(cond if first else ~cond)