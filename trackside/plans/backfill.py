"""Bringing back states that the topic lost, from saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.feeds import TRAINS
from trackside.operators.flatten import OFFSET, spread, stop_events
from trackside.operators.standardize import standardize_events
from trackside.plans.zones import Zones, create_or_merge
from trackside.sources.snapshots import split_snapshots


def document_events(documents: DataFrame) -> DataFrame:
    """Stop events of split responses; their order is that of ``snapshot_id`` and position in the response."""
    messages = documents.select(
        F.col("document").alias(TRAINS.text_column), F.col("requested_at").alias(TRAINS.time_column),
        F.lit(None).cast("int").alias("partition"), F.struct("snapshot_id", "position").alias("offset"))
    return stop_events(spread(messages), TRAINS, positions=True)


def merge_documents(zones: Zones, events: DataFrame) -> None:
    """Merge stop events of split responses into the standard table; a stored row gives way only to a newer one."""
    rows = standardize_events(events, TRAINS, keep_helpers=True)
    create_or_merge(zones, rows.withColumn(OFFSET, F.col(OFFSET)["snapshot_id"].cast("bigint")), newer_wins=True)


def backfill_standard(zones: Zones, snapshots: DataFrame) -> None:
    """Merge the stops of every complete response into the standard table; a stored row gives way only to a newer one.

    A response's documents count as messages of its request time. At equal times a topic message wins, since
    documents have no topic partition; among documents the higher ``snapshot_id``, then the later
    position wins. Running it again changes nothing.
    """
    merge_documents(zones, document_events(split_snapshots(snapshots)))
