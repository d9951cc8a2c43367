"""Comparing what was fetched from the API with what reached the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.feeds import TRAINS
from trackside.operators.messages import parse_fields

RUN = ["trainNumber", "departureDate"]


def reconcile_runs(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per train run found in fetched ``documents`` (column ``document``) or in the topic's ``messages``.

    ``status`` tells runs that were never published from those published only in an older version. A topic
    position read twice counts once; documents and messages without a run do not count.
    """
    fields = [*RUN, "version"]
    fetched = parse_fields(documents.select(F.col("document").alias(TRAINS.text_column)), fields)
    published = parse_fields(messages, fields).select("partition", "offset", *fields).dropDuplicates(["partition", "offset"])
    both = fetched.select(F.lit(False).alias("_published"), *fields).unionByName(
        published.select(F.lit(True).alias("_published"), *fields))
    known = both.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())
    counted = known.groupBy(*RUN).agg(
        F.count_if(~F.col("_published")).alias("documents"), F.count_if("_published").alias("messages"),
        F.max(F.when(~F.col("_published"), F.col("version"))).alias("snapshot_version"),
        F.max(F.when(F.col("_published"), F.col("version"))).alias("topic_version"))
    behind = F.col("snapshot_version").isNotNull() & (
        F.col("topic_version").isNull() | (F.col("snapshot_version") > F.col("topic_version")))
    return counted.withColumn("status", F.when(F.col("messages") == 0, "not_in_topic")
                              .when(F.col("documents") == 0, "not_in_snapshots")
                              .when(behind, "topic_behind").otherwise("topic_current"))
