"""Surrogate keys for stop events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*cols) -> Column:
    """The parts joined with ``_``, null parts skipped (an all-null key is the empty text)."""
    return F.concat_ws("_", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def surrogate_key(*cols) -> Column:
    """Lower-case hex SHA-1 of :func:`key_text`.

    Null parts are skipped, so ``(1, null, x)`` and ``(1, x, null)`` collide;
    this keeps keys identical to tables built by earlier runs.
    """
    return F.sha1(key_text(*cols).cast("binary"))


def key_dates(*cols) -> Column:
    """The UTC timestamps that stand in :func:`key_text`, as dates.

    Another row with the same key has one of these as its scheduled date, or none, since its
    scheduled time is part of the same text.
    """
    times = F.regexp_extract_all(key_text(*cols), F.lit(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z"), F.lit(0))
    return F.array_distinct(F.transform(times, lambda t: F.try_to_date(F.left(t, F.lit(10)), "yyyy-MM-dd")))


def null_safe_key(*cols) -> Column:
    """A key that keeps null parts apart and compares text exactly.

    The parts are rendered as one JSON object with nulls written out, so a null
    part is ``null`` and a text part is a quoted, escaped string; distinct tuples
    give distinct texts, and the SHA-1 of that text is the key.
    """
    parts = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.sha1(F.to_json(parts, {"ignoreNullFields": "false"}).cast("binary"))
