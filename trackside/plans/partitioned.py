"""A standard table partitioned by the UTC date of ``scheduledTime``.

The scheduled time is part of the key, so an upsert knows from its batch alone which
partitions can hold the batch's keys: the dates that stand in the key texts, and the partition
of rows without a date (two different stops can share a key, and one of them may lack
its time). Only these partitions are read and rewritten, and readers switch to all of
them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.formats import utc_date
from trackside.operators.flatten import KEY_DATES
from trackside.operators.standardize import KEY
from trackside.operators.upsert import upsert, upsert_newer_wins
from trackside.plans.store import Table
from trackside.session import new_work_dir

PARTITION_COLUMN = "scheduled_date"


def with_scheduled_date(rows: DataFrame) -> DataFrame:
    return rows.drop(KEY_DATES).withColumn(PARTITION_COLUMN, utc_date("scheduledTime"))


def _by_date(rows: DataFrame) -> DataFrame:
    """Few files a date: rows of a date come together, and adaptive execution splits a large date."""
    return rows.hint("rebalance", F.col(PARTITION_COLUMN))


def create_or_merge_partitioned(table: Table, batch: DataFrame, key: str = KEY, newer_wins: bool = False) -> None:
    """Create the partitioned table, or merge ``batch`` reading and rewriting only the partitions of its keys.

    ``batch`` is standardized with its helper columns. With ``newer_wins`` a stored row is
    replaced only by a newer incoming row; rows that keep their stored version are rewritten
    unchanged with their partition. The batch is written out first, so that it is computed once.
    """
    if not table.exists():
        table.replace(_by_date(with_scheduled_date(batch)))
        return
    folder = new_work_dir(table.spark, "batch")
    batch.write.parquet(folder)
    batch = table.spark.read.schema(batch.schema).parquet(folder)
    dates = [r[0] for r in batch.select(F.explode_outer(KEY_DATES)).distinct().collect()]
    if not dates:
        return
    known = [d for d in dates if d is not None]
    current = table.read()
    affected = current.where(F.col(PARTITION_COLUMN).isin(known) | F.col(PARTITION_COLUMN).isNull())
    incoming = with_scheduled_date(batch).select(*current.columns)
    merged = upsert_newer_wins(affected, incoming, key) if newer_wins else upsert(affected, incoming, key)
    table.replace_partitions(_by_date(merged), [*known, None])
