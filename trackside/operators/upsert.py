"""Keyed upserts of a deduplicated batch into a current-state table.

The plain form drops the target's rows whose keys occur in the batch; adaptive execution
broadcasts the batch's keys when their measured size allows. The newer-wins form ranks
both tables' rows by key in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.standardize import KEY, latest_per_key, recency_order


def upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Replace matched rows whole (source nulls included), insert new keys, delete nothing.

    There is no recency test: an older batch merged after a newer one wins.
    ``source`` must hold one row per key.
    """
    kept = target.join(source.select(key), on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def upsert_newer_wins(target: DataFrame, source: DataFrame, key: str = KEY,
                      time_col: str = "kafkaMessageTimestamp") -> DataFrame:
    """Replace a matched row only when the incoming row is newer.

    Newer means a later message time; when both tables carry the helper columns
    ``_partition``, ``_offset`` and ``_position``, equal times are broken by
    them (higher wins). Fully equal rows keep the target. New keys are inserted.
    """
    both = target.withColumn("_stored", F.lit(True)).unionByName(
        source.select(*target.columns).withColumn("_stored", F.lit(False)))
    newest = latest_per_key(both, key, [*recency_order(both, time_col), F.col("_stored").desc()])
    return newest.select(*target.columns)
