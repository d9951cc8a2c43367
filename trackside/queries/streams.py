"""Streaming jobs run to completion over the topic dump files of a data folder.

The dump files (``train_messages*.parquet``) are read as a file stream; the
job processes everything available, with its checkpoint under a fresh folder,
and returns the table it maintains.

Every micro-batch merges into tables that hold all earlier ones, and any file can touch any date. With batches of
a fixed size the work would grow with the square of the backlog, so a backlog is divided into a fixed number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.operators.quality import record_as_report
from trackside.plans.partitioned import PARTITION_COLUMN
from trackside.plans.store import Table
from trackside.plans.zones import Zones
from trackside.session import new_work_dir
from trackside.streaming import alerts, jobs, silence, snapshots

# Micro-batches that a backlog of files is divided into; a batch grows with the backlog.
BACKLOG_BATCHES = 4


def dump_files(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/train_messages*.parquet"


def files_per_batch(spark: SparkSession, path: str) -> int:
    """How many of the files at ``path`` make one micro-batch."""
    return max(1, -(-len(spark.read.parquet(path).inputFiles()) // BACKLOG_BATCHES))


def _setup(spark: SparkSession, data_dir: str, label: str):
    root = new_work_dir(spark, label)
    path = dump_files(data_dir)
    stream = jobs.topic_stream(spark, path, max_files=files_per_batch(spark, path))
    return Zones(spark, root, partition_standard_by=[PARTITION_COLUMN]), stream, f"{root}/_checkpoint"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, stream, ck = _setup(spark, data_dir, "stream-landing")
    jobs.stream_landing(zones, stream, ck)
    return zones.read_landing()


def standard(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, stream, ck = _setup(spark, data_dir, "stream-standard")
    jobs.stream_standardize(zones, stream, ck)
    return zones.read_standard()


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality history with one report per micro-batch (``batch`` names the micro-batch)."""
    zones, stream, ck = _setup(spark, data_dir, "stream-quality")
    jobs.stream_quality_history(zones, stream, ck)
    history = zones.quality.read_runs().withColumnRenamed("run_id", "batch")
    return record_as_report(history, keep=["batch"])


def delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, stream, ck = _setup(spark, data_dir, "stream-windows")
    windows = jobs.window_table(spark, f"{zones.root}/windows")
    jobs.stream_delay_windows(zones, windows, stream, ck)
    return windows.read().drop(jobs.WINDOW_DATE)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, stream, ck = _setup(spark, data_dir, "stream-sessions")
    table = jobs.session_table(spark, f"{zones.root}/sessions")
    jobs.stream_sessions(table, stream, ck)
    return table.read().drop(jobs.SESSION_DATE)


def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per train run that became 15 minutes late, from its first such message."""
    zones, stream, ck = _setup(spark, data_dir, "stream-alerts")
    log = Table(spark, f"{zones.root}/alerts")
    alerts.stream_delay_alerts(log, stream, ck, limit_minutes=15)
    return alerts.current_alerts(log)


def silent_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trains that reported nothing for more than 30 minutes, and when they reported again."""
    zones, stream, ck = _setup(spark, data_dir, "stream-silences")
    watch = silence.SilenceWatch(spark, zones.root, limit_minutes=30)
    silence.stream_silent_trains(watch, stream, ck)
    return watch.alerts()


def snapshots_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard table kept by a stream of saved API responses, which also fills the topic, landing and quality tables."""
    root = new_work_dir(spark, "stream-snapshots")
    target = snapshots.Ingestion(spark, root)
    path = f"{data_dir.rstrip('/')}/api_snapshots*.parquet"
    stream = snapshots.snapshot_stream(spark, path, files_per_batch(spark, path))
    snapshots.stream_snapshots(target, stream, f"{root}/_checkpoint")
    return target.zones.read_standard()
