"""Saved live-trains API responses: splitting, health summary and publishing.

A response body counts only if, without a leading byte-order mark and outer
white space, it is one complete JSON array. Bodies are parsed to VARIANT, so
every element keeps all its fields (declared or not, nulls included) when it is
written back out as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.feeds import TRAINS, FeedSpec
from trackside.functions.formats import utc_date
from trackside.functions.json import document, is_json_array, is_json_object, with_document
from trackside.sources.topic import decode_text

ALL_TRAINS_PATH = "/api/v2/live-trains"
STATION_PREFIX = "/api/v2/live-trains/station/"


def clean_body(body: Column) -> Column:
    """The body without a leading byte-order mark and outer white space."""
    no_bom = F.regexp_replace(body, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def _array(body: Column) -> Column:
    """The body's elements as ``array<variant>`` if it is one complete JSON array, else null."""
    text = clean_body(body)
    return F.when(is_json_array(text), F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"))


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot id (repeated rows are copies)."""
    return snapshots.dropDuplicates(["snapshot_id"])


def split_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per element of every complete response array: id, request time, position, JSON text."""
    arr = unique_snapshots(snapshots).select("snapshot_id", "requested_at", _array(F.col("body")).alias("_a"))
    exploded = arr.select("snapshot_id", "requested_at", F.posexplode("_a").alias("position", "_e"))
    return exploded.select("snapshot_id", "requested_at", F.col("position").cast("int"),
                           F.to_json("_e").alias("document"))


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Topic messages of the responses: one UTF-8 JSON value per train document, no key."""
    docs = split_snapshots(snapshots)
    return docs.select("snapshot_id", "position", F.col("document").cast("binary").alias("value"),
                       F.col("requested_at").alias("timestamp"))


def fetch_health(snapshots: DataFrame) -> DataFrame:
    """Requests, failures, empty and broken bodies and documents per endpoint kind and UTC day."""
    endpoint = (F.when(F.col("request_path") == ALL_TRAINS_PATH, "all")
                .when(F.col("request_path").startswith(STATION_PREFIX), "station")
                .otherwise("other"))
    text = clean_body(F.col("body"))
    ok = F.col("http_status") == 200
    rows = unique_snapshots(snapshots.select(
        "snapshot_id", endpoint.alias("endpoint"), utc_date("requested_at").alias("day"), ok.alias("_ok"),
        F.coalesce(F.when(is_json_array(text), F.json_array_length(text)), F.lit(-1)).alias("_n")))
    complete = F.col("_n") >= 0
    return rows.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.count_if(F.col("_ok") & (F.col("_n") == 0)).alias("empty"),
        F.count_if(F.col("_ok") & ~F.coalesce(complete, F.lit(False))).alias("broken"),
        F.coalesce(F.sum(F.when(complete, F.col("_n"))), F.lit(0)).cast("bigint").alias("documents"))


def encode_documents(messages: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    """Re-encode parsable documents as UTF-8 JSON with every declared field written, nulls included.

    Undeclared fields are dropped; parsing the output against the schema gives
    back the same typed document.
    """
    text = decode_text("value")
    objs = messages.select("partition", "offset", text.alias("_t")).where(is_json_object(F.col("_t")))
    parsed = with_document(objs, F.col("_t"), spec.document, "_doc")
    return parsed.select("partition", "offset", F.to_json(document("_doc", spec.document),
                                                          {"ignoreNullFields": "false"}).cast("binary").alias("value"))
