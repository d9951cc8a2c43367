"""From saved API responses to up-to-date tables, as one stream.

Everything a micro-batch writes goes under its name or is a newer-wins merge, so a batch repeated after a
stop replaces its own output and nothing is lost or doubled. A failed write raises and ends the
stream; the next start takes up the same batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.feeds import TRAINS
from trackside.functions.json import is_json_array
from trackside.operators.quality import quality_report
from trackside.plans.backfill import document_events, merge_documents
from trackside.plans.store import RUN, Table
from trackside.plans.zones import Zones, append_landing, append_quality
from trackside.session import stored
from trackside.sources.snapshots import clean_body, split_snapshots, unique_snapshots
from trackside.sources.topic import write_topic
from trackside.streaming.jobs import batch_name, run_stream

SNAPSHOTS = "snapshot_id long, requested_at timestamp, request_path string, http_status int, body string"


def snapshot_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Saved responses as a stream: new Parquet files in a folder (or matching a glob) are new responses."""
    reader = spark.readStream.schema(SNAPSHOTS)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


class Ingestion:
    """The topic, the zones and the register of responses under one root folder."""

    def __init__(self, spark: SparkSession, root: str, topic: str = "live-trains"):
        self.zones, self.topic, self.topic_path = Zones(spark, root), topic, f"{root}/topic"
        # Every response once, with what was wrong with it: the log of failures, and how repeated ones are known.
        self.responses = Table(spark, f"{root}/responses")

    def take(self, batch: DataFrame, name: str) -> None:
        """Bring one batch of responses into all tables."""
        new = unique_snapshots(batch)
        if self.responses.exists():
            earlier = self.responses.read_runs().where(F.col(RUN) != name)
            new = new.join(earlier.select("snapshot_id"), "snapshot_id", "left_anti")
        new = stored(new, "responses")
        documents = stored(split_snapshots(new), "documents")
        messages = documents.select(F.lit(None).cast("binary").alias("key"), F.col("document").cast("binary").alias("value"),
                                    F.col("requested_at").alias("timestamp"))
        write_topic(messages, self.topic_path, self.topic, batch=name)
        append_landing(self.zones, documents.select(F.col("document").alias(TRAINS.text_column), F.col("requested_at").alias(TRAINS.time_column)), name)
        events = document_events(documents)
        append_quality(self.zones, quality_report(events, _dt.datetime.now(_dt.timezone.utc)), name)
        merge_documents(self.zones, events)
        problem = F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "failed").when(~is_json_array(clean_body(F.col("body"))), "malformed")
        self.responses.append(new.select("snapshot_id", "requested_at", "request_path", "http_status", problem.alias("problem")), name)


def stream_snapshots(target: Ingestion, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    return run_stream(stream, lambda batch, n: target.take(batch, batch_name(checkpoint, n)), checkpoint, once)
