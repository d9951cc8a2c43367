"""Alerts for running trains that stop reporting.

What is kept of a run is its activity: spans of messages with no pause above the limit, each with its last
message. A pause is a silence if the train was running when it began, so late messages only lengthen or
join spans. Taking a message twice changes nothing. Spans are stored by departure date, and a micro-batch
rewrites only the dates of its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.feeds import TRAINS
from trackside.functions.formats import strict_date
from trackside.functions.json import field
from trackside.operators.flatten import parse_documents
from trackside.operators.sessions import merge_intervals
from trackside.plans.store import RUN as BATCH, Table
from trackside.session import stored
from trackside.sources.topic import decode_envelope
from trackside.streaming.jobs import batch_name, run_stream

RUN = ["trainNumber", "departureDate"]
SILENCE = [*RUN, "silent_since", "last_station", "resumed_at"]


def activity(messages: DataFrame, limit_minutes: int) -> DataFrame:
    """Spans ``start, end, last`` of every run's messages; pauses inside are at most the limit.

    ``last`` is the latest message: its position, whether the train was running and the last station it had passed.
    """
    parsed = parse_documents(messages, TRAINS.narrowed([*RUN, "runningCurrently", "stationShortCode", "actualTime"]))
    passed = F.filter(field("_doc", TRAINS.array_field), lambda s: s["actualTime"].isNotNull())
    time = F.col(TRAINS.time_column)
    points = parsed.select(*[field("_doc", c).alias(c) for c in RUN], time.alias("start"), time.alias("end"), F.struct(
        time.alias("at"), "partition", "offset", F.coalesce(field("_doc", "runningCurrently"), F.lit(False)).alias("running"),
        F.get(passed, F.size(passed) - 1)["stationShortCode"].alias("station")).alias("last"), F.floor(F.unix_seconds(time) / 3600).alias("_hour"))
    points = points.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())
    return _merged(merge_intervals(points, [*RUN, "_hour"], limit_minutes * 60, last=F.max("last")), limit_minutes)


def _merged(spans: DataFrame, limit_minutes: int) -> DataFrame:
    return merge_intervals(spans, RUN, limit_minutes * 60, last=F.max("last"))


def silences(spans: DataFrame, newest: int | None, limit_minutes: int) -> DataFrame:
    """One row per pause of a running train; the last pause counts once ``newest`` is beyond the limit.

    ``newest`` is the latest message time of all trains, in microseconds.
    """
    resumed = F.lead("start").over(Window.partitionBy(*RUN).orderBy("start"))
    over = F.lit(newest).cast("long") - F.unix_micros("end") > limit_minutes * 60_000_000
    return spans.withColumn("resumed_at", resumed).where(F.col("last.running") & (F.col("resumed_at").isNotNull() | over)).select(
        *RUN, F.col("end").alias("silent_since"), F.col("last.station").alias("last_station"), "resumed_at")


class SilenceWatch:
    """The runs' activity, the latest message time and the log of alerts under one root folder."""

    def __init__(self, spark: SparkSession, root: str, limit_minutes: int = 30):
        self.limit_minutes = limit_minutes
        self.spans = Table(spark, f"{root}/activity", partition_by=["run_date"])
        self.clock = Table(spark, f"{root}/clock")
        self.log = Table(spark, f"{root}/alerts")

    def take(self, batch: DataFrame, number: int, name: str) -> None:
        """Bring one micro-batch into the runs' activity, then log every alert that is new, changed or no longer true."""
        self.clock.append(batch.agg(F.max("timestamp").alias("newest")).coalesce(1), name)
        fresh = activity(decode_envelope(batch, keep_position=True), self.limit_minutes).withColumn("run_date", strict_date("departureDate"))
        if not self.spans.exists():
            self.spans.replace(fresh)
        else:
            fresh = stored(fresh, "activity")
            dates = [r[0] for r in fresh.select("run_date").distinct().collect()]
            held = self.spans.read()
            touched = held.where(F.col("run_date").isin([d for d in dates if d]) | (F.col("run_date").isNull() & F.lit(None in dates)))
            both = _merged(touched.unionByName(fresh), self.limit_minutes).withColumn("run_date", strict_date("departureDate"))
            self.spans.replace_partitions(both.select(*held.columns), dates)
        self.log.append(self._changes(name).withColumn("batch", F.lit(number).cast("long")), name)

    def _changes(self, name: str) -> DataFrame:
        newest = self.clock.read().agg(F.unix_micros(F.max("newest"))).first()[0]
        now = silences(self.spans.read(), newest, self.limit_minutes).withColumn("withdrawn", F.lit(False))
        if not self.log.exists():
            return now
        # What this very batch logged before a stop does not count as known: it is about to be replaced.
        known = _latest(self.log.read_runs().where(F.col(BATCH) != name)).where("NOT withdrawn").drop("batch")
        gone = known.join(now, [*RUN, "silent_since"], "left_anti").withColumn("withdrawn", F.lit(True))
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in SILENCE]
        return now.alias("n").join(known.alias("k"), same, "left_anti").unionByName(gone.select(*now.columns))

    def alerts(self) -> DataFrame:
        """Every silence as last logged, open or closed."""
        return _latest(self.log.read()).where("NOT withdrawn").select(*SILENCE)


def _latest(log: DataFrame) -> DataFrame:
    """The last entry about each silence."""
    entry = F.max_by(F.struct("last_station", "resumed_at", "withdrawn", "batch"), "batch").alias("e")
    return log.groupBy(*RUN, "silent_since").agg(entry).select(*RUN, "silent_since", "e.*")


def stream_silent_trains(watch: SilenceWatch, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    return run_stream(stream, lambda batch, n: watch.take(batch, n, batch_name(checkpoint, n)), checkpoint, once)
