"""How stops change across messages: key collisions, orphaned stops, change
history, estimate accuracy and reporting latency.

These work on stop events with their surrogate key and topic position. Some
keys are hot (every unparsable message shares one key, and a train without
stops is keyed by its number alone), so per-key sequences are first compressed
inside (key, minute) blocks and only the surviving rows meet in a key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.formats import fractional_seconds_between, strict_utc_timestamp
from trackside.operators.flatten import OFFSET, PARTITION, POSITION
from trackside.operators.standardize import KEY

TUPLE = ["trainNumber", "departureDate", "stationShortCode", "scheduledTime", "type"]
TRACKED = ["trainCancelled", "cancelled", "commercialTrack", "liveEstimateTime", "estimateSource", "actualTime",
           "differenceInMinutes"]


def key_collisions(keyed_events: DataFrame) -> DataFrame:
    """Keys shared by more than one distinct stop tuple (nulls equal to nulls)."""
    per_tuple = keyed_events.groupBy(KEY, *TUPLE).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_tuple.groupBy(KEY).agg(F.count(F.lit(1)).alias("tuples"),
                                         F.sum("_n").cast("bigint").alias("stop_events"))
    return per_key.where(F.col("tuples") > 1)


def _message_order() -> Column:
    return F.struct(F.col("kafkaMessageTimestamp").alias("t"), F.col(PARTITION).alias("p"),
                    F.col(OFFSET).alias("o"))


def rescheduled_stops(keyed_events: DataFrame) -> DataFrame:
    """Stop keys of a run that the run's latest message no longer carries.

    A run is (trainNumber, raw departureDate). Events are first reduced to one row per stop key with the
    latest message that carries it; a run's keys, a few hundred at most, are then compared with its latest message.
    """
    run = ["trainNumber", "departureDate"]
    ev = keyed_events.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())
    is_stop = F.col("stationShortCode").isNotNull() & F.col("scheduledTime").isNotNull() & F.col("type").isNotNull()
    keys = ev.withColumn("_m", _message_order()).groupBy(*run, KEY).agg(
        F.max("_m").alias("_last"), *[F.min(F.when(is_stop, F.col(c))).alias(c) for c in ("stationShortCode", "type", "scheduledTime")])
    latest = F.max("_last").over(Window.partitionBy(*run))
    return keys.withColumn("_latest", latest).where(F.col("stationShortCode").isNotNull() & (F.col("_last") < F.col("_latest"))).select(
        "trainNumber", "departureDate", KEY, "stationShortCode", "type", "scheduledTime")


def change_history(keyed_events: DataFrame, tracked: list[str] = TRACKED, bucket_seconds: int = 60) -> DataFrame:
    """Type 2 history: one row per version of each key's tracked state.

    A version starts at an event whose state differs from the previous event's
    (events ordered by message time, partition, offset, array position). Exact
    copies carry the same state and never start one.
    """
    order = [F.col("kafkaMessageTimestamp"), F.col(PARTITION), F.col(OFFSET), F.col(POSITION)]
    state = F.to_json(F.struct(*[F.col(c) for c in tracked]), {"ignoreNullFields": "false"})
    ev = keyed_events.select(KEY, "kafkaMessageTimestamp", PARTITION, OFFSET, POSITION, *tracked,
                             state.alias("_s"),
                             F.floor(F.unix_seconds("kafkaMessageTimestamp") / bucket_seconds).alias("_b"))
    local = Window.partitionBy(KEY, "_b").orderBy(*order)
    prev_local = F.lag("_s").over(local)
    candidates = ev.withColumn("_p", prev_local).where(F.col("_p").isNull() | (F.col("_p") != F.col("_s")))
    per_key = Window.partitionBy(KEY).orderBy(*order)
    starts = candidates.withColumn("_p2", F.lag("_s").over(per_key)).where(
        F.col("_p2").isNull() | (F.col("_p2") != F.col("_s")))
    versions = starts.withColumn("valid_to", F.lead("kafkaMessageTimestamp").over(per_key))
    return versions.select(KEY, F.col("kafkaMessageTimestamp").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *tracked)


def _lead_bucket(lead_seconds: Column) -> Column:
    minutes = lead_seconds / 60.0
    return (F.when(minutes < 15, "0-15").when(minutes < 30, "15-30").when(minutes < 60, "30-60")
            .otherwise("60+"))


def estimate_accuracy(keyed_events: DataFrame, standard: DataFrame) -> DataFrame:
    """Error of live estimates against the final actual time, by estimate source and lead time."""
    est = (keyed_events.dropDuplicates([PARTITION, OFFSET, POSITION])
           .withColumn("_est", strict_utc_timestamp("liveEstimateTime"))
           .where(F.col("_est").isNotNull())
           .select(KEY, "estimateSource", "kafkaMessageTimestamp", "_est"))
    final = standard.where(F.col("actualTime").isNotNull()).select(KEY, F.col("actualTime").alias("_final"))
    j = est.join(final, KEY)
    err = fractional_seconds_between(F.col("_est"), F.col("_final"))
    lead = fractional_seconds_between(F.col("_final"), F.col("kafkaMessageTimestamp"))
    return j.groupBy("estimateSource", _lead_bucket(lead).alias("lead_bucket")).agg(
        F.count(F.lit(1)).alias("estimates"), F.avg(F.abs(err)).alias("mean_abs_error_seconds"),
        F.avg(err).alias("mean_error_seconds"))


def reporting_latency(keyed_events: DataFrame, latest: DataFrame) -> DataFrame:
    """Delay between a train passing a stop and the feed first reporting it, per operator.

    ``latest`` is the unconverted latest row per key. First sightings are
    pre-aggregated per (key, actual time text) before the join.
    """
    seen = keyed_events.where(F.col("actualTime").isNotNull()).groupBy(KEY, "actualTime").agg(
        F.min("kafkaMessageTimestamp").alias("_first"))
    rows = latest.where(F.col("actualTime").isNotNull()).select(KEY, "actualTime", "operatorShortCode")
    j = rows.join(seen, [KEY, "actualTime"], "left")
    latency = fractional_seconds_between(F.col("_first"), strict_utc_timestamp("actualTime"))
    return j.groupBy("operatorShortCode").agg(
        F.count(F.lit(1)).alias("reports"), F.avg(latency).alias("avg_latency_seconds"),
        F.floor(F.max(latency)).cast("bigint").alias("max_latency_seconds"))


def estimates_before_arrival(keyed_events: DataFrame, standard: DataFrame, lead_minutes: list[int]) -> DataFrame:
    """What the feed said each given time before a train came, and how wrong it was.

    For every arrival and lead, the last event at or before the actual time minus the lead counts, even if it
    has no estimate. It is found by a maximum instead of a window, so map tasks send one
    candidate a lead and a stop reported very often is no burden for one task.
    """
    arrivals = standard.where((F.col("type") == "ARRIVAL") & F.col("actualTime").isNotNull()).select(KEY, F.col("actualTime").alias("_actual"))
    told = F.struct(F.col("kafkaMessageTimestamp").alias("at"), PARTITION, OFFSET, POSITION, "liveEstimateTime")
    known = keyed_events.select(KEY, told.alias("_told")).join(arrivals, KEY)
    ahead = F.unix_micros("_actual") - F.unix_micros("_told.at")
    last = known.groupBy(KEY).agg(F.first("_actual").alias("_actual"), *[
        F.max(F.when(ahead >= lead * 60_000_000, F.col("_told"))).alias(f"_{lead}") for lead in lead_minutes])
    each = last.select(KEY, "_actual", F.explode(F.array(*[
        F.struct(F.lit(lead).alias("lead_minutes"), F.col(f"_{lead}").alias("told")) for lead in lead_minutes])).alias("_e"))
    estimate = strict_utc_timestamp(F.col("_e.told.liveEstimateTime"))
    return each.where(F.col("_e.told").isNotNull()).select(
        KEY, "_e.lead_minutes", F.col("_e.told.at").alias("told_at"), estimate.alias("estimate"),
        fractional_seconds_between(estimate, F.col("_actual")).alias("error_seconds"))
