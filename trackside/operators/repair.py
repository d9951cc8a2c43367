"""Repairing obvious entry errors in stop events, so that different spellings of one stop share a key.

Repairs happen before keying: numbers written as text, a capitalised ``TrainNumber``, stray spaces and lower
case in codes, station codes missing or unknown where the station's number is registered, and
dates and times in other common forms. An event without errors keeps its key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.feeds import DATE_FORMAT, TRAINS
from trackside.functions.formats import utc_date
from trackside.functions.keys import key_dates, surrogate_key
from trackside.operators.flatten import KEY_DATES, OFFSET, PARTITION, POSITION, spread, stop_events
from trackside.operators.joins import bounded_broadcast
from trackside.operators.standardize import KEY, latest_per_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
ISO_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{3})?(Z|[+-]\d{2}(?::?\d{2})?)\z"
DOTTED_TIME = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2})\z"
LOOSE_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
DOTTED_DATE = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z"


def _numbers_as_text(kind: T.DataType) -> T.DataType:
    """The schema with text in place of whole numbers, so that the parser keeps both spellings."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _numbers_as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_numbers_as_text(kind.elementType))
    return T.StringType() if isinstance(kind, T.LongType) else kind


def _with_numbers(value: Column, kind: T.DataType) -> Column:
    """``value``, read with numbers as text, in its declared type again; other text becomes null."""
    if isinstance(kind, T.LongType):
        return F.when(value.rlike(r"^-?\d+\z"), value.try_cast("bigint"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _with_numbers(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_with_numbers(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return value


def loose_date(text: Column) -> Column:
    """Date of ``yyyy-M-d`` or ``d.M.yyyy``, else null."""
    def part(pattern: str, group: int) -> Column:
        return F.lpad(F.regexp_extract(text, pattern, group), 2, "0")
    plain = F.concat_ws("-", F.regexp_extract(text, LOOSE_DATE, 1), part(LOOSE_DATE, 2), part(LOOSE_DATE, 3))
    dotted = F.concat_ws("-", F.regexp_extract(text, DOTTED_DATE, 3), part(DOTTED_DATE, 2), part(DOTTED_DATE, 1))
    return F.try_to_date(F.when(text.rlike(LOOSE_DATE), plain).when(text.rlike(DOTTED_DATE), dotted), DATE_FORMAT)


def loose_timestamp(text: Column) -> Column:
    """Instant of an ISO time with or without milliseconds, with Z or an offset, or of ``dd.MM.yyyy HH:mm`` (UTC), else null."""
    zone = F.regexp_extract(text, ISO_TIME, 3)
    zone = F.when(F.length(zone) == 3, F.concat(zone, F.lit(":00"))).when(
        F.length(zone) == 5, F.concat(F.left(zone, F.lit(3)), F.lit(":"), F.right(zone, F.lit(2)))).otherwise(zone)
    iso = F.concat(F.regexp_extract(text, ISO_TIME, 1), F.rpad(F.regexp_extract(text, ISO_TIME, 2), 4, ".000"), zone)
    dotted = F.regexp_replace(text, DOTTED_TIME, "$3-$2-$1T$4:00.000Z")
    return F.try_to_timestamp(F.when(text.rlike(ISO_TIME), iso).when(text.rlike(DOTTED_TIME), dotted),
                              F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def utc_text(time: Column) -> Column:
    """An instant written as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(time), F.lit(86400))
    return F.when(time.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%03dZ", utc_date(time).cast("string"), F.floor(second / 3600), F.floor(second / 60) % 60,
        second % 60, F.pmod(F.unix_millis(time), F.lit(1000))))


def repaired_events(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Stop events of decoded ``messages`` with repaired, typed values, their helper columns and ``trainTravelId``."""
    text = F.col(TRAINS.text_column)
    other_name = F.when(text.contains('"TrainNumber"'), F.get_json_object(text, "$.TrainNumber"))
    spec = replace(TRAINS, document=_numbers_as_text(TRAINS.document))
    events = stop_events(spread(messages, spec).withColumn("_other_name", other_name), spec, positions=True, parsed_flag="_parsed", extra=["_other_name"])
    events = events.withColumn("trainNumber", F.coalesce("trainNumber", F.when(F.col("_parsed"), F.col("_other_name"))))

    declared = {**{TRAINS.renames.get(f.name, f.name): f.dataType for f in TRAINS.document.fields if f.name != TRAINS.array_field},
                **{f.name: f.dataType for f in TRAINS.element.fields}}
    numeric = {name: _with_numbers(F.col(name), kind) for name, kind in declared.items() if _numbers_as_text(kind) != kind}
    tidy = {c: F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE))) for c in ("type", "stationShortCode")}
    events = events.withColumns({**numeric, **tidy})

    codes = bounded_broadcast(stations.select(F.col("station_short_code").alias("_code")).where("_code IS NOT NULL").distinct())
    numbers = bounded_broadcast(stations.where("station_uic_code IS NOT NULL").groupBy(F.col("station_uic_code").alias("_uic")).agg(
        F.min("station_short_code").alias("_registered")))
    events = events.join(codes, F.col("stationShortCode") == F.col("_code"), "left").join(
        numbers, F.col("stationUICCode") == F.col("_uic"), "left")
    events = events.withColumn("stationShortCode", F.coalesce("_code", "_registered", "stationShortCode"))

    scheduled = F.coalesce(utc_text(loose_timestamp(F.col("scheduledTime"))), F.col("scheduledTime"))
    parts = [scheduled if c == "scheduledTime" else F.col(c) for c in TRAINS.key]
    keyed = events.withColumns({KEY: surrogate_key(*parts), KEY_DATES: key_dates(*parts)})
    return keyed.select(*TRAINS.event_columns, KEY, PARTITION, OFFSET, POSITION, KEY_DATES)


def repaired_standard(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """The latest repaired event per ``trainTravelId`` with typed dates and times; helper columns kept for merges."""
    latest = latest_per_key(repaired_events(messages, stations))
    return latest.withColumns({**{c: loose_date(F.col(c)) for c in TRAINS.date_columns},
                               **{c: loose_timestamp(F.col(c)) for c in TRAINS.time_columns}})
