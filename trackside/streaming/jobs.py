"""Streaming jobs: landing, standard state, quality history, delay windows and sessions."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.feeds import ENVELOPE, TRAINS
from trackside.functions.formats import floor_seconds, utc_date
from trackside.operators.flatten import public, stop_events
from trackside.operators.messages import offset_ranges, parse_fields, unseen_messages
from trackside.operators.quality import quality_report
from trackside.operators.sessions import GAP_SECONDS, as_intervals, merge_sessions
from trackside.operators.standardize import KEY
from trackside.plans.store import Table
from trackside.plans.zones import Zones, append_landing, append_quality, create_or_merge, standardize_messages
from trackside.session import stored
from trackside.sources.topic import decode_envelope

WINDOW_SECONDS = 15 * 60
WINDOW_DATE, SESSION_DATE = "window_date", "end_date"


def topic_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """The topic as a stream of envelope rows.

    For Parquet, ``path`` is a folder or a glob of files (new files are new
    messages); ``max_files`` bounds a micro-batch. ``fmt="kafka"`` reads a
    broker (needs the Kafka connector), with ``options`` such as
    ``kafka.bootstrap.servers``, ``subscribe`` and ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(ENVELOPE)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", int(max_files))
        return reader.load(path)
    return reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def run_stream(stream: DataFrame, handler, checkpoint: str, once: bool = True, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch to ``handler``: all that is available now, or from now on every 30 seconds."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch: the same when it is replayed, another one for another stream's checkpoint."""
    return f"batch-{batch_id:09d}-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def stream_landing(zones: Zones, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Archive every message unparsed; each micro-batch lands exactly once under its batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_landing(zones, decode_envelope(batch, keep_position=True), batch_name(checkpoint, batch_id))
    return run_stream(stream, handle, checkpoint, once)


def merge_batch(zones: Zones, batch: DataFrame) -> None:
    """Standardize one micro-batch and merge it newer-wins into the standard table."""
    messages = decode_envelope(batch, keep_position=True)
    create_or_merge(zones, standardize_messages(messages), newer_wins=True)


def stream_standardize(zones: Zones, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the standard table current from the stream; no message is dropped as late."""
    return run_stream(stream, lambda batch, _id: merge_batch(zones, batch), checkpoint, once)


def stream_quality_history(zones: Zones, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append one quality report per micro-batch, keyed by the batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = stop_events(decode_envelope(batch), TRAINS)
        report = quality_report(events, _dt.datetime.now(_dt.timezone.utc))
        append_quality(zones, report, batch_name(checkpoint, batch_id))
    return run_stream(stream, handle, checkpoint, once)


def passed_windows(rows: DataFrame) -> DataFrame:
    """Passed rows counted in 15-minute UTC windows of their actual time, per station."""
    p = rows.where(F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull()
                   & F.col("stationShortCode").isNotNull())
    return p.groupBy("stationShortCode", floor_seconds("actualTime", WINDOW_SECONDS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("passed"), F.avg("differenceInMinutes").alias("avg_delay_minutes"))


def _window_keys(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("actualTime").isNotNull() & F.col("stationShortCode").isNotNull()).select(
        "stationShortCode", floor_seconds("actualTime", WINDOW_SECONDS).alias("window_start"))


def window_table(spark: SparkSession, root: str) -> Table:
    """A table for the delay windows, stored by the UTC date on which they start."""
    return Table(spark, root, partition_by=[WINDOW_DATE])


def _dates(rows: DataFrame, time: str) -> list[_dt.date | None]:
    return [r[0] for r in rows.select(utc_date(time)).distinct().collect()]


def _on_dates(column: str, dates: list[_dt.date | None]) -> Column:
    return F.col(column).isin([d for d in dates if d]) | (F.col(column).isNull() & F.lit(None in dates))


def update_windows(zones: Zones, windows: Table, batch: DataFrame, name: str) -> None:
    """Merge a micro-batch into the state, then recompute only the windows it touched.

    Touched windows are those of the batch's rows and of the rows they replace.
    They are stored under the batch's ``name`` before the merge, since the replaced rows are gone
    afterwards: a batch replayed after a stop in between still finds them. Their counts
    are recomputed from the state's rows of that time; only the dates of touched windows are rewritten.
    A batch that the windows already hold is skipped. ``windows`` comes from ``window_table``.
    """
    if windows.applied(name):
        return
    pending = Table(zones.spark, f"{windows.root}/_touched")
    messages = decode_envelope(batch, keep_position=True)
    rows = standardize_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not pending.applied(name):
            touched = _window_keys(rows)
            if zones.standard.exists():
                old = zones.standard.read().join(rows.select(KEY), KEY, "left_semi")
                touched = touched.unionByName(_window_keys(old))
            pending.replace(touched.distinct(), applied=name)
        touched = pending.read()
        create_or_merge(zones, rows, newer_wins=True)
        first, last = touched.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))).first()
        end = None if last is None else last + WINDOW_SECONDS * 1_000_000
        state = public(zones.standard.read()).where(
            (F.col("actualTime") >= F.timestamp_micros(F.lit(first).cast("long")))
            & (F.col("actualTime") < F.timestamp_micros(F.lit(end).cast("long"))))
        fresh = passed_windows(state).join(touched, ["stationShortCode", "window_start"], "left_semi").withColumn(
            WINDOW_DATE, utc_date("window_start"))
        if not windows.exists():
            windows.replace(fresh.hint("rebalance", F.col(WINDOW_DATE)), applied=name)
            return
        dates = _dates(touched, "window_start")
        kept = windows.read().where(_on_dates(WINDOW_DATE, dates)).join(touched, ["stationShortCode", "window_start"], "left_anti")
        windows.replace_partitions(kept.unionByName(fresh).hint("rebalance", F.col(WINDOW_DATE)), dates, applied=name)
    finally:
        rows.unpersist()


def stream_delay_windows(zones: Zones, windows: Table, stream: DataFrame, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    return run_stream(stream, lambda batch, n: update_windows(zones, windows, batch, batch_name(checkpoint, n)), checkpoint, once)


def session_table(spark: SparkSession, root: str) -> Table:
    """A table for sessions, stored by the UTC date on which they end."""
    return Table(spark, root, partition_by=[SESSION_DATE])


def update_sessions(table: Table, batch: DataFrame, name: str, gap_seconds: int = GAP_SECONDS) -> None:
    """Merge a micro-batch of messages into the stored sessions they prolong or join.

    A message counts once, however often its topic position arrives: the offsets counted so far are kept as ranges
    beside the sessions. They are written after the sessions, and a replayed batch, known by its ``name``,
    repeats only what is missing. ``table`` comes from ``session_table``.
    """
    offsets = Table(table.spark, f"{table.root}/_offsets")
    seen = offsets.read() if offsets.exists() else None
    if not table.applied(name):
        docs = parse_fields(decode_envelope(batch, keep_position=True), ["trainNumber"]).drop(TRAINS.text_column)
        docs = unseen_messages(docs.where(F.col("trainNumber").isNotNull()), seen)
        _add_sessions(table, as_intervals(docs, "trainNumber", "kafkaMessageTimestamp", gap_seconds), name, gap_seconds)
    if not offsets.applied(name):
        offsets.replace(offset_ranges(batch, seen), applied=name)


def _add_sessions(table: Table, fresh: DataFrame, name: str, gap_seconds: int) -> None:
    """Only dates on which a session that meets ``fresh`` ends, before or after, are read whole and rewritten."""
    def with_date(intervals: DataFrame) -> DataFrame:
        merged = merge_sessions(intervals, "trainNumber", gap_seconds)
        return merged.select("trainNumber", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "messages",
                             utc_date("end").alias(SESSION_DATE)).hint("rebalance", F.col(SESSION_DATE))

    if not table.exists():
        table.replace(with_date(fresh), applied=name)
        return
    fresh, held, gap = stored(fresh, "intervals"), table.read(), F.expr(f"interval {int(gap_seconds)} seconds")
    since = fresh.agg(F.min(utc_date(F.col("start") - gap))).first()[0]
    new = fresh.select(F.col("trainNumber").alias("_train"), "start", "end")
    met = held.where(F.col(SESSION_DATE) >= F.lit(since).cast("date")).join(
        new, (F.col("trainNumber") == F.col("_train")) & (F.col("session_start") <= F.col("end") + gap)
        & (F.col("session_end") >= F.col("start") - gap), "left_semi")
    dates = list({*_dates(fresh, "end"), *_dates(met, "session_end")})
    there = held.where(_on_dates(SESSION_DATE, dates)).select(
        "trainNumber", F.col("session_start").alias("start"), F.col("session_end").alias("end"), "messages")
    table.replace_partitions(with_date(there.unionByName(fresh)), dates, applied=name)


def stream_sessions(table: Table, stream: DataFrame, checkpoint: str, once: bool = True,
                    gap_seconds: int = GAP_SECONDS) -> StreamingQuery:
    """Sessions per train from the stream; every topic position counts once."""
    return run_stream(stream, lambda batch, n: update_sessions(table, batch, batch_name(checkpoint, n), gap_seconds), checkpoint, once)
