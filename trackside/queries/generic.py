"""The latest-state operators on a second, unrelated feed: user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.formats import ntz_as_utc
from trackside.functions.json import is_json_object
from trackside.operators.standardize import latest_per_key
from trackside.sources import tables


def event_messages(events: DataFrame) -> DataFrame:
    """Events in the message model: offset ``event_id``, time ``ts`` read as UTC, value ``props``."""
    return events.select("user_id", "event_type", "event_id", ntz_as_utc("ts").alias("ts"),
                         F.col("props").alias("jsonValue"))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest event per (user_id, event_type), ties to the higher event id, with ``props.k``."""
    msgs = event_messages(tables.load(spark, data_dir, "events"))
    latest = latest_per_key(msgs, ["user_id", "event_type"],
                            order=[F.col("ts").desc_nulls_last(), F.col("event_id").desc_nulls_last()])
    k = F.when(is_json_object(F.col("jsonValue")), F.from_json("jsonValue", "k bigint")["k"])
    return latest.select("user_id", "event_type", "event_id", "ts", k.alias("k"))
