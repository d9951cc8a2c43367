"""Strict date and time parsing and UTC calendar helpers.

All expressions are independent of ``spark.sql.session.timeZone``: instants are
parsed with an offset-aware pattern and calendar buckets are computed from epoch
seconds, so a job gives the same answer whatever zone its session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.feeds import DATE_FORMAT, DATE_REGEX, OFFSET_TIME_FORMAT, OFFSET_TIME_REGEX, UTC_TIME_REGEX


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col) -> Column:
    """Date of an exact ``yyyy-MM-dd`` text (two-digit month and day), else null."""
    c = _c(col)
    return F.when(c.rlike(DATE_REGEX), F.try_to_date(c, DATE_FORMAT))


def strict_utc_timestamp(col) -> Column:
    """Instant of an exact ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text, else null."""
    c = _c(col)
    return F.when(c.rlike(UTC_TIME_REGEX), F.try_to_timestamp(c, F.lit(OFFSET_TIME_FORMAT)))


def offset_timestamp(col) -> Column:
    """Instant of a millisecond timestamp ending in Z or an hour offset, else null."""
    c = _c(col)
    return F.when(c.rlike(OFFSET_TIME_REGEX), F.try_to_timestamp(c, F.lit(OFFSET_TIME_FORMAT)))


def date_violation(col) -> Column:
    """True when a non-null text is not a valid ``yyyy-MM-dd`` date."""
    c = _c(col)
    return c.isNotNull() & strict_date(c).isNull()


def timestamp_violation(col) -> Column:
    """True when a non-null text is not a millisecond timestamp with Z or an hour offset."""
    c = _c(col)
    return c.isNotNull() & offset_timestamp(c).isNull()


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def floor_seconds(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding an instant (UTC aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(ts)) / (seconds * 1_000_000)) * seconds)


def ntz_as_utc(col) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as a UTC instant."""
    return F.from_utc_timestamp(_c(col).cast("timestamp"), F.current_timezone())


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (may be negative), as bigint."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1_000_000).cast("bigint")


def fractional_seconds_between(later, earlier) -> Column:
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1_000_000.0
