"""Keyed latest state: surrogate key, latest event per key and type conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.feeds import FeedSpec, TRAINS
from trackside.functions.formats import strict_date, strict_utc_timestamp
from trackside.functions.keys import key_dates, surrogate_key
from trackside.operators.flatten import KEY_DATES, OFFSET, PARTITION, POSITION, spread, stop_events

KEY = "trainTravelId"


def with_travel_id(events: DataFrame, spec: FeedSpec = TRAINS, name: str = KEY) -> DataFrame:
    """Add the surrogate key column computed from the feed's key columns."""
    return events.withColumn(name, surrogate_key(*spec.key))


def recency_order(df: DataFrame, time_col: str = "kafkaMessageTimestamp") -> list[Column]:
    """Newest first: message time, then partition, offset and array position when present."""
    names = [time_col] + [c for c in (PARTITION, OFFSET, POSITION) if c in df.columns]
    return [F.col(n).desc_nulls_last() for n in names]


def latest_per_key(events: DataFrame, key: str | list[str] = KEY, order: list[Column] | None = None) -> DataFrame:
    """Keep the newest row of every key.

    ``row_number() == 1`` over a key window lets Catalyst insert a
    ``WindowGroupLimit`` on both sides of the shuffle, so each map task ships at
    most one row per key: a hot key (all unparsable messages share one) is
    reduced before it moves. ``key`` may be several columns; nulls in a key
    column form their own group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*(order or recency_order(events)))
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def convert_types(rows: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    """Dates and UTC instants from their exact text forms; anything else becomes null.

    Replaced columns keep their positions.
    """
    changes = {c: strict_date(c) for c in spec.date_columns if c in rows.columns}
    changes.update({c: strict_utc_timestamp(c) for c in spec.time_columns if c in rows.columns})
    return rows.withColumns(changes)


def standardize_events(events: DataFrame, spec: FeedSpec = TRAINS, keep_helpers: bool = False) -> DataFrame:
    """Latest event per surrogate key with typed dates and times.

    ``events`` are stop events with helper columns (``stop_events(...,
    positions=True)``). Output: the event columns then ``trainTravelId``; with ``keep_helpers``
    also what merges need, the topic positions and the dates in the key.
    """
    keyed = with_travel_id(events, spec)
    latest = latest_per_key(keyed)
    typed = convert_types(latest.withColumn(KEY_DATES, key_dates(*spec.key)) if keep_helpers else latest, spec)
    cols = spec.event_columns + [KEY]
    if keep_helpers:
        cols += [c for c in (PARTITION, OFFSET, POSITION, KEY_DATES) if c in typed.columns]
    return typed.select(*cols)


def standardize(messages: DataFrame, spec: FeedSpec = TRAINS, keep_helpers: bool = False) -> DataFrame:
    """The typed, deduplicated current state of every stop from decoded messages.

    ``messages`` has ``jsonValue``, ``kafkaMessageTimestamp`` and, for exact
    tie-breaks, ``partition`` and ``offset``.
    """
    positions = "partition" in messages.columns and "offset" in messages.columns
    if not positions:
        messages = messages.withColumn("partition", F.lit(None).cast("int")).withColumn(
            "offset", F.lit(None).cast("bigint"))
    events = stop_events(spread(messages, spec), spec, positions=True)
    return standardize_events(events, spec, keep_helpers)