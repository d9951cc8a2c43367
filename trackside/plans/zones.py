"""The three zones of the feed and the jobs that fill them.

* landing: every message, unparsed (``jsonValue``, ``kafkaMessageTimestamp``), appended per run;
* quality: one report row per run, counters stored as maps;
* standard: the typed current state, one row per ``trainTravelId``, created or merged.

A run reads its input once: the topic scan (pinned to the files present when it
was read) is written to landing first, and the quality report and the standard
table are then computed from that landed copy, which is columnar and holds
exactly what the run saw. Nothing is cached, so a lost executor only recomputes
from files. Writes go landing first, then quality, then standard, and any failed
write raises (nothing is logged and swallowed). Landing also stores each
message's topic partition and offset, for exact tie-breaks and audit; the public
landing layout is its first two columns.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.feeds import FeedSpec, TRAINS
from trackside.operators.flatten import KEY_DATES, public, spread, stop_events
from trackside.operators.quality import quality_report, record_as_report, report_as_record
from trackside.operators.standardize import standardize_events
from trackside.operators.upsert import upsert, upsert_newer_wins
from trackside.plans.catalog import CatalogTable
from trackside.plans.partitioned import PARTITION_COLUMN, create_or_merge_partitioned, with_scheduled_date
from trackside.plans.store import Table
from trackside.sources.topic import decode_envelope


class Zones:
    """The landing, quality and standard tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, partition_standard_by: list[str] | None = (PARTITION_COLUMN,),
                 standard_table: str | None = None):
        """The standard table is partitioned by scheduled date unless ``partition_standard_by`` is empty.

        Partitioned, a merge rewrites only the dates its batch touches; unpartitioned,
        every merge rewrites the whole table as a new version. With ``standard_table``, the name of a
        catalog table in a format with MERGE, standard rows go there instead.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = Table(spark, f"{self.root}/landing")
        self.quality = Table(spark, f"{self.root}/quality")
        self.standard = CatalogTable(spark, standard_table) if standard_table else Table(
            spark, f"{self.root}/standard", partition_by=list(partition_standard_by or []))

    def read_landing(self) -> DataFrame:
        return self.landing.read().select("jsonValue", "kafkaMessageTimestamp")

    def read_landed_run(self, run_id: str) -> DataFrame:
        """One run's landed messages with their topic positions."""
        return self.landing.read_run(run_id).select("jsonValue", "kafkaMessageTimestamp", "partition", "offset")

    def read_quality(self) -> DataFrame:
        return record_as_report(self.quality.read())

    def read_standard(self) -> DataFrame:
        rows = public(self.standard.read())
        return rows.drop(*[c for c in self.standard.partition_by if c in rows.columns])


def append_landing(zones: Zones, messages: DataFrame, run_id: str) -> None:
    """Land decoded messages under ``run_id`` (positions kept when the messages carry them)."""
    cols = [F.col("jsonValue"), F.col("kafkaMessageTimestamp")]
    cols += [F.col(c) if c in messages.columns else F.lit(None).cast(t).alias(c)
             for c, t in (("partition", "int"), ("offset", "bigint"))]
    zones.landing.append(messages.select(*cols), run_id)


def append_quality(zones: Zones, report: DataFrame, run_id: str) -> None:
    zones.quality.append(report_as_record(report).coalesce(1), run_id)


def create_or_merge(zones: Zones, batch: DataFrame, newer_wins: bool = False) -> None:
    """Create the standard table from ``batch`` if it does not exist, else merge into it.

    ``batch`` is standardized (one row per key, helper columns kept). The merged
    table is written as a new version and switched to only after the write; a
    standard table partitioned by scheduled date instead rewrites only the
    partitions the batch touches.
    """
    table = zones.standard
    if isinstance(table, CatalogTable):
        table.create_or_merge(batch, newer_wins)
        return
    if table.partition_by:
        create_or_merge_partitioned(table, batch, newer_wins=newer_wins)
        return
    batch = batch.drop(KEY_DATES)
    if not table.exists():
        table.replace(batch)
        return
    current = table.read()
    merged = upsert_newer_wins(current, batch) if newer_wins else upsert(current, batch.select(*current.columns))
    table.replace(merged)


def new_run_id(run_time=None) -> str:
    stamp = (run_time or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def three_zone_run(zones: Zones, topic: DataFrame, run_time: _dt.datetime, spec: FeedSpec = TRAINS,
                   newer_wins: bool = False, run_id: str | None = None) -> DataFrame:
    """One full run over a topic scan: landing, quality report, then standard.

    Returns the standard table as read back after the run.
    """
    run_id = run_id or new_run_id(run_time)
    append_landing(zones, decode_envelope(topic, keep_position=True), run_id)
    landed = zones.read_landed_run(run_id)
    append_quality(zones, quality_report(stop_events(landed, spec), run_time, spec), run_id)
    create_or_merge(zones, standardize_messages(landed, spec), newer_wins)
    return zones.read_standard()


def replay_sizes(zones: Zones) -> DataFrame:
    """Row counts of the three zones (lower-case zone names)."""
    spark = zones.spark
    counts = [("landing", zones.landing.read().count()), ("quality", zones.quality.read().count()),
              ("standard", zones.standard.read().count())]
    return spark.createDataFrame(counts, "zone string, rows bigint")


def compact_landing(zones: Zones) -> DataFrame:
    """Replace landing by its distinct rows (one per (jsonValue, time) pair), as a new version."""
    distinct = zones.landing.read().dropDuplicates(["jsonValue", "kafkaMessageTimestamp"])
    zones.landing.replace(distinct.withColumn("run_id", F.lit("compacted")), partition_by=["run_id"])
    return zones.read_landing()


def rebuild_standard(zones: Zones, spec: FeedSpec = TRAINS) -> DataFrame:
    """Recompute the standard table from the landing archive alone and overwrite it.

    Landed topic positions break ties of the message time and stay in the table for later
    newer-wins merges; messages landed without them tie.
    """
    rebuilt = standardize_messages(zones.landing.read(), spec)
    zones.standard.replace(with_scheduled_date(rebuilt) if zones.standard.partition_by else rebuilt.drop(KEY_DATES))
    return zones.read_standard()


def standardize_messages(messages: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    """Standardized rows of decoded messages with helper columns kept (for merges)."""
    return standardize_events(stop_events(spread(messages, spec), spec, positions=True), spec, keep_helpers=True)


__all__ = ["Zones", "three_zone_run", "create_or_merge", "append_landing", "append_quality", "compact_landing",
           "rebuild_standard", "replay_sizes", "standardize_messages"]
