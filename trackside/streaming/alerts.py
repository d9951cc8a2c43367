"""Delay alerts: one per train run, raised by the first message that reports it late enough.

The position of the message behind each run's alert is kept in the stream's checkpointed state. Only an
earlier message (the first one, or an older one that arrives later) brings out a row, so restarts
and copies repeat nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trackside.feeds import TRAINS
from trackside.functions.json import field
from trackside.operators.flatten import parse_documents
from trackside.plans.store import Table
from trackside.sources.topic import decode_envelope
from trackside.streaming.jobs import batch_name, run_stream

RUN = ["trainNumber", "departureDate"]
ALERT = "trainNumber long, departureDate string, at long, partition int, offset long, stationShortCode string, delay_minutes long"


def late_reports(messages: DataFrame, limit_minutes: int) -> DataFrame:
    """Messages whose last passed stop is at least ``limit_minutes`` late; ``at`` is the message time in microseconds."""
    spec = TRAINS.narrowed([*RUN, "stationShortCode", "actualTime", "differenceInMinutes"])
    parsed = parse_documents(messages, spec)
    passed = F.filter(field("_doc", spec.array_field), lambda s: s["actualTime"].isNotNull() & s["differenceInMinutes"].isNotNull())
    last = parsed.select(*[field("_doc", c).alias(c) for c in RUN], F.unix_micros(spec.time_column).alias("at"), "partition", "offset",
                         passed.alias("_passed")).withColumn("_last", F.get("_passed", F.size("_passed") - 1))
    return last.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull()
                      & (F.col("_last.differenceInMinutes") >= limit_minutes)).select(
        *RUN, "at", "partition", "offset", "_last.stationShortCode", F.col("_last.differenceInMinutes").alias("delay_minutes"))


def stream_delay_alerts(log: Table, stream: DataFrame, checkpoint: str, limit_minutes: int = 15, once: bool = True) -> StreamingQuery:
    """Append new and corrected alerts to ``log`` as messages arrive; :func:`current_alerts` reads them."""
    def first_report(run: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order, known, first = ["at", "partition", "offset"], state.getOption, None
        for batch in batches:
            row = batch.sort_values(order).head(1)
            position = tuple(int(row[c].iloc[0]) for c in order)
            if known is None or position < known:
                known, first = position, row
        if first is not None:
            state.update(known)
            yield first

    late = late_reports(decode_envelope(stream, keep_position=True), limit_minutes)
    alerts = late.groupBy(*RUN).applyInPandasWithState(
        first_report, ALERT, "at long, partition int, offset long", "update", GroupStateTimeout.NoTimeout)
    return run_stream(alerts, lambda batch, n: log.append(batch, batch_name(checkpoint, n)), checkpoint, once, mode="update")


def current_alerts(log: Table) -> DataFrame:
    """One alert per run: its latest correction, which is the one with the earliest message."""
    first = log.read().groupBy(*RUN).agg(F.min(F.struct("at", "partition", "offset", "stationShortCode", "delay_minutes")).alias("a"))
    return first.select(*RUN, F.timestamp_micros("a.at").alias("raised_at"), "a.stationShortCode", "a.delay_minutes")
