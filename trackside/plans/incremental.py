"""Incremental processing of a topic in consecutive offset batches.

Each batch starts where the last committed one ended, partition by partition, so
messages and partitions that appear between runs are picked up by the next run. A batch:

1. lands its messages under ``run_id=batch-<n>``,
2. appends its quality report under the same run id,
3. merges its standardized rows newer-wins into the standard table,
4. commits ``n`` and the end offset of every partition to the offsets log.

A job stopped anywhere resumes after the last committed batch. A batch that was
merged but not yet committed is simply redone, perhaps with newer messages added:
steps 1 and 2 overwrite their own folders and a newer-wins merge of the same rows
changes nothing. The end state equals one full standardize over the topic, whatever the
batch width.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.feeds import FeedSpec, TRAINS
from trackside.operators.flatten import stop_events
from trackside.operators.quality import quality_report
from trackside.plans.store import Table
from trackside.plans.zones import Zones, append_landing, append_quality, create_or_merge, standardize_messages
from trackside.sources.topic import decode_envelope, offset_range_filter


class OffsetLog:
    """The end offsets (exclusive) that each committed batch of one job reached."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = Table(spark, f"{root.rstrip('/')}/_offsets")

    def committed(self) -> tuple[int, dict[int, int]]:
        """Number of the next batch, and every partition's end so far (one small row per partition)."""
        if not self.log.exists():
            return 0, {}
        rows = self.log.read().groupBy("partition").agg(F.max("end_offset").alias("end"), F.max("batch").alias("batch")).collect()
        return max(r["batch"] for r in rows) + 1, {r["partition"]: r["end"] for r in rows}

    def commit(self, batch: int, ranges: dict[int, tuple[int, int]]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = self.spark.createDataFrame([(batch, p, end, now) for p, (_, end) in ranges.items()],
                                          "batch int, partition int, end_offset bigint, committed_at timestamp")
        self.log.append(rows.coalesce(1), f"batch-{batch:06d}")


def next_ranges(topic: DataFrame, ends: dict[int, int], width: int | None) -> dict[int, tuple[int, int]]:
    """The next offsets of every partition that has messages beyond ``ends``; at most ``width`` of them.

    A range starts at an offset that exists, so gaps of any length cost no empty batches.
    """
    beyond = topic.where(offset_range_filter({p: (end, None) for p, end in ends.items()}))
    rows = beyond.where(F.col("partition").isNotNull() & F.col("offset").isNotNull()).groupBy("partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    return {r["partition"]: (r["first"], r["last"] + 1 if width is None else min(r["first"] + width, r["last"] + 1))
            for r in rows}


def incremental_run(zones: Zones, topic: DataFrame, width: int | None = None, spec: FeedSpec = TRAINS,
                    stop_after: int | None = None) -> DataFrame:
    """Process what is new in the topic, in batches of ``width`` offsets per partition (default: all at once).

    ``stop_after`` ends the job after that many batches of this call (a planned
    stop); calling again resumes. Returns the standard table as read back.
    """
    log = OffsetLog(zones.spark, zones.root)
    batch, ends = log.committed()
    done = 0
    while stop_after is None or done < stop_after:
        ranges = next_ranges(topic, ends, width)
        if not ranges:
            break
        run_id = f"batch-{batch:06d}"
        part = topic.where(offset_range_filter(ranges, only_listed=True))
        append_landing(zones, decode_envelope(part, keep_position=True), run_id)
        landed = zones.read_landed_run(run_id)
        append_quality(zones, quality_report(stop_events(landed, spec), _dt.datetime.now(_dt.timezone.utc), spec), run_id)
        create_or_merge(zones, standardize_messages(landed, spec), newer_wins=True)
        log.commit(batch, ranges)
        ends |= {p: end for p, (_, end) in ranges.items()}
        batch, done = batch + 1, done + 1
    if not zones.standard.exists():
        create_or_merge(zones, standardize_messages(decode_envelope(topic.where("false"), keep_position=True), spec))
    return zones.read_standard()
