"""Jobs that write the landing, quality and standard tables and read them back.

Each job starts from an empty store in a fresh folder under the session's
shared folder, so it can be rerun at will.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.flatten import public, stop_events
from trackside.operators.quality import quality_report
from trackside.operators.repair import repaired_standard
from trackside.operators.standardize import standardize
from trackside.operators.upsert import upsert, upsert_newer_wins
from trackside.plans.backfill import backfill_standard
from trackside.plans.incremental import incremental_run
from trackside.plans.partitioned import PARTITION_COLUMN, create_or_merge_partitioned
from trackside.plans.store import Table
from trackside.plans.zones import Zones, append_landing, append_quality, compact_landing, create_or_merge, \
    rebuild_standard, replay_sizes, standardize_messages, three_zone_run
from trackside.queries import common
from trackside.session import new_work_dir
from trackside.sources import tables
from trackside.sources.topic import decode_envelope

# Batches that the incremental job splits a topic into; a batch grows with the topic.
INCREMENTAL_BATCHES = 5


def _zones(spark: SparkSession, label: str, **kw) -> Zones:
    return Zones(spark, new_work_dir(spark, label), **kw)


def _batches(spark: SparkSession, data_dir: str):
    msgs = common.messages(spark, data_dir)
    return common.batch(msgs, True), common.batch(msgs, False)


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs append the two time batches to a new landing table; read it back."""
    zones = _zones(spark, "landing")
    first, second = _batches(spark, data_dir)
    append_landing(zones, first, "run-1")
    append_landing(zones, second, "run-2")
    return zones.read_landing()


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs append one report each (stored with map counters); read the history back."""
    zones = _zones(spark, "quality")
    first, second = _batches(spark, data_dir)
    append_quality(zones, quality_report(stop_events(first), common.FIRST_RUN_TIME), "run-1")
    append_quality(zones, quality_report(stop_events(second), common.REPORT_TIME), "run-2")
    return zones.read_quality()


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """No table exists: create the standard table from the first batch and read it back."""
    zones = _zones(spark, "initial")
    first, _ = _batches(spark, data_dir)
    create_or_merge(zones, standardize_messages(first))
    return zones.read_standard()


def create_then_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create from batch 1, then merge batch 2 by trainTravelId; read the table back."""
    zones = _zones(spark, "create-merge")
    first, second = _batches(spark, data_dir)
    create_or_merge(zones, standardize_messages(first))
    create_or_merge(zones, standardize_messages(second))
    return zones.read_standard()


def merged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert standardize(batch 2) into standardize(batch 1), written then switched to."""
    table = Table(spark, new_work_dir(spark, "upsert"))
    first, second = _batches(spark, data_dir)
    table.replace(standardize(first))
    table.replace(upsert(table.read(), standardize(second)))
    return table.read()


def stale_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default upsert of the older batch after the newer one: older rows overwrite newer ones."""
    first, second = _batches(spark, data_dir)
    return upsert(standardize(second), standardize(first))


def newer_wins_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with a recency test: merging the older batch after the newer one changes nothing newer."""
    first, second = _batches(spark, data_dir)
    return upsert_newer_wins(standardize(second), standardize(first))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One three-zone run over the whole topic from an empty store; returns the standard table."""
    zones = _zones(spark, "run")
    return three_zone_run(zones, common.topic(spark, data_dir), common.REPORT_TIME)


def replayed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-zone run twice over the same topic; row counts of the three tables."""
    zones = _zones(spark, "replay")
    three_zone_run(zones, common.topic(spark, data_dir), common.FIRST_RUN_TIME)
    three_zone_run(zones, common.topic(spark, data_dir), common.REPORT_TIME)
    return replay_sizes(zones)


def landing_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every message, then recover the standard table from landing alone."""
    zones = _zones(spark, "rebuild")
    append_landing(zones, decode_envelope(common.topic(spark, data_dir)), "run-1")
    return rebuild_standard(zones)


def compacted_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing after a replay holds every message twice; compaction keeps each once."""
    zones = _zones(spark, "compact")
    msgs = decode_envelope(common.topic(spark, data_dir))
    append_landing(zones, msgs, "run-1")
    append_landing(zones, msgs, "run-2")
    return compact_landing(zones)


def partitioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard table partitioned by scheduled_date; batch 2 rewrites only touched partitions."""
    table = Table(spark, new_work_dir(spark, "partitioned"), partition_by=[PARTITION_COLUMN])
    first, second = _batches(spark, data_dir)
    create_or_merge_partitioned(table, standardize_messages(first))
    create_or_merge_partitioned(table, standardize_messages(second))
    out = public(table.read())
    cols = [c for c in out.columns if c != PARTITION_COLUMN] + [PARTITION_COLUMN]
    return out.select(*cols)


def offset_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic in consecutive offset batches with newer-wins merges, including a stop and restart."""
    zones = _zones(spark, "incremental", partition_standard_by=[PARTITION_COLUMN])
    topic = common.topic(spark, data_dir)
    spans = topic.groupBy("partition").agg((F.max("offset") - F.min("offset") + 1).alias("span"))
    width = -(-(spans.agg(F.max("span")).first()[0] or 1) // INCREMENTAL_BATCHES)
    incremental_run(zones, topic, width, stop_after=2)
    return incremental_run(zones, topic, width)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard table of the topic, completed from the saved API responses."""
    zones = _zones(spark, "backfill")
    create_or_merge(zones, standardize_messages(common.messages(spark, data_dir)))
    backfill_standard(zones, tables.load(spark, data_dir, "api_snapshots"))
    return zones.read_standard()


def repaired_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard table with obvious entry errors repaired before keying."""
    zones = _zones(spark, "repaired")
    create_or_merge(zones, repaired_standard(common.messages(spark, data_dir), tables.load(spark, data_dir, "stations")))
    return zones.read_standard()
