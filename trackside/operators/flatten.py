"""Parse nested JSON messages and flatten them into one row per array element.

Parsing is ``from_json`` against the feed's declared schema: names match
exactly and case-sensitively, undeclared fields are ignored, a wrongly typed
field becomes null, and a value that is null, empty, not JSON or not an object
gives a document whose fields are all null. The explode is an outer one, so a
message with no elements still yields exactly one row. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.feeds import FeedSpec, TRAINS
from trackside.functions.json import field, with_document

# Helper columns carried for deterministic tie-breaks and for merges, dropped from public output.
PARTITION = "_partition"
OFFSET = "_offset"
POSITION = "_position"
KEY_DATES = "_key_dates"
HELPERS = (PARTITION, OFFSET, POSITION, KEY_DATES)
# Up to this many shuffle partitions are written straight to files; for more, a task collects its rows in memory first.
MAX_PIECES = 200


def parse_documents(messages: DataFrame, spec: FeedSpec = TRAINS, text_col: str | None = None) -> DataFrame:
    """Add the parsed document ``_doc`` and its validity flag ``_doc_ok``."""
    text = text_col or spec.text_column
    return with_document(messages, F.col(text), spec.document, "_doc")


def spread(messages: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    """The messages dealt out into pieces of moderate size, for steps that sort their events.

    Message files compress well, so the events of one file split can be thirty times its size, and a sort holds
    them all in memory. The pieces are made from the unparsed texts, and adaptive execution keeps them at its advisory size.
    Messages that name the same owner (the key's fields at document level) mostly meet in one piece, where
    their outdated events are dropped before they move again; no result depends on it.
    """
    pieces = min(MAX_PIECES, int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    owner = [F.regexp_extract(spec.text_column, rf'"{f.name}"\s*:\s*("[^"]*"|[^,}}]*)', 1) for f in spec.document.fields if f.name in spec.key]
    return messages.withColumn("_owner", F.xxhash64(*owner)).hint("rebalance", pieces, F.col("_owner")).drop("_owner")


def stop_events(messages: DataFrame, spec: FeedSpec = TRAINS, positions: bool = False,
                columns=None, parsed_flag: str | None = None, extra: list[str] | None = None) -> DataFrame:
    """Flatten decoded messages into events.

    ``messages`` holds the text column and the message time, and, when
    ``positions`` is set, ``partition`` and ``offset``; the result then carries
    ``_partition``, ``_offset`` and ``_position`` (0-based array index, null for
    a message without elements). ``columns`` narrows the parsed schema to what a
    query reads. ``parsed_flag`` names an optional boolean column that is true
    when the message value was one complete JSON object (false for null, empty,
    broken or non-object values, whose fields are all null). ``extra`` columns of ``messages``
    are repeated for every event.
    """
    use = spec.narrowed(columns) if columns is not None else spec
    parsed = parse_documents(messages, use)
    back = {v: k for k, v in use.renames.items()}
    parents = [field("_doc", back.get(name, name)).alias(name) for name in use.parent_fields]
    extra = extra or []
    carry = [F.col(use.time_column), *map(F.col, extra)]
    if parsed_flag:
        carry.append(F.coalesce(F.col("_doc_ok"), F.lit(False)).alias(parsed_flag))
    if positions:
        carry += [F.col("partition").alias(PARTITION), F.col("offset").alias(OFFSET)]
    exploded = parsed.select(*parents, *carry,
                             F.posexplode_outer(field("_doc", use.array_field)).alias(POSITION, "_elem"))
    elems = [F.col("_elem." + name).alias(name) for name in use.element_fields]
    keep = list(use.parent_fields) + [use.time_column] + ([parsed_flag] if parsed_flag else []) + extra
    helpers = [PARTITION, OFFSET, POSITION] if positions else []
    out = exploded.select(*keep, *elems, *helpers)
    if columns is not None:
        wanted = [c for c in out.columns
                  if c in set(columns) or c in helpers or c in (use.time_column, parsed_flag, *extra)]
        out = out.select(*wanted)
    return out


def public(df: DataFrame) -> DataFrame:
    """Drop the helper columns."""
    return df.drop(*[c for c in HELPERS if c in df.columns])
