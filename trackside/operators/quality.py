"""Data-quality measures over stop events.

Every measure only reports; no row is rejected. The report is computed in one
scan: events are grouped on the natural key (partial aggregation shrinks a hot
key before the shuffle), each group carries its partial counters, and a final
global aggregate adds them up and counts keys seen more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.feeds import FeedSpec, TRAINS
from trackside.functions.formats import date_violation, floor_seconds, strict_date, strict_utc_timestamp, \
    timestamp_violation
from trackside.operators.ranking import rank_in_groups

# Labels of the report's two anomaly counters: the first counts departureDate
# values that are not dates, the second scheduledTime values that are not
# timestamps (on arrivals and departures alike).
DATE_ANOMALY = "departureTime_format_errors"
TIME_ANOMALY = "arrivalTime_format_errors"

REPORT_COLUMNS = ["total_train_travel_records", "missing_trainNumber", "missing_departureDate",
                  "missing_scheduledTime", "missing_stationShortCode", "missing_type", "duplicate_records",
                  DATE_ANOMALY, TIME_ANOMALY]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def row_count(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("total_train_travel_records"))


def missing_values(events: DataFrame, columns=TRAINS.required) -> DataFrame:
    """One row per column: how many events hold null there (empty text is present)."""
    counts = events.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, list(columns), "column_name", "missing")


def duplicate_keys(events: DataFrame, key=TRAINS.key) -> DataFrame:
    """Number of natural keys held by more than one event (null parts group together)."""
    groups = events.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(_count_if(F.col("n") > 1), F.lit(0)).cast("bigint").alias("duplicate_records"))


def timestamp_format_errors(events: DataFrame, column: str = "scheduledTime") -> DataFrame:
    return events.agg(_count_if(timestamp_violation(column)).alias("errors"))


def date_format_errors(events: DataFrame, column: str = "departureDate") -> DataFrame:
    return events.agg(_count_if(date_violation(column)).alias("errors"))


def _partial_counters(spec: FeedSpec) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("total_train_travel_records")]
    cols += [_count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in spec.required]
    cols += [_count_if(date_violation("departureDate")).alias(DATE_ANOMALY),
             _count_if(timestamp_violation("scheduledTime")).alias(TIME_ANOMALY)]
    return cols


def _totals(spec: FeedSpec) -> list[Column]:
    sums = ["total_train_travel_records"] + [f"missing_{c}" for c in spec.required] + [DATE_ANOMALY, TIME_ANOMALY]
    out = {name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in sums}
    out["duplicate_records"] = F.coalesce(
        _count_if(F.col("total_train_travel_records") > 1), F.lit(0)).cast("bigint").alias("duplicate_records")
    return [out[name] for name in REPORT_COLUMNS]


def quality_counts(events: DataFrame, spec: FeedSpec = TRAINS, by: list[str] | None = None) -> DataFrame:
    """All report counters in one scan, optionally per extra grouping columns ``by``."""
    by = by or []
    grouped = events.groupBy(*by, *spec.key).agg(*_partial_counters(spec))
    if by:
        return grouped.groupBy(*by).agg(*_totals(spec))
    return grouped.agg(*_totals(spec))


def quality_report(events: DataFrame, run_time, spec: FeedSpec = TRAINS) -> DataFrame:
    """One flat row: the counters and ``data_quality_generation_time``.

    ``run_time`` is a Column or anything ``F.lit`` accepts (a ``datetime``).
    Empty input gives zeros.
    """
    rt = run_time if isinstance(run_time, Column) else F.lit(run_time)
    return quality_counts(events, spec).withColumn("data_quality_generation_time", rt.cast("timestamp"))


def report_as_record(report: DataFrame) -> DataFrame:
    """The stored layout of a report: the missing and anomaly counters as maps."""
    missing = [c for c in report.columns if c.startswith("missing_")]
    missing_map = F.create_map(*[x for c in missing for x in (F.lit(c[len("missing_"):]), F.col(c))])
    anomalies = F.create_map(F.lit(DATE_ANOMALY), F.col(DATE_ANOMALY), F.lit(TIME_ANOMALY), F.col(TIME_ANOMALY))
    return report.select(anomalies.alias("anomalies"), F.col("data_quality_generation_time"),
                         F.col("duplicate_records"), missing_map.alias("missing_values"),
                         F.col("total_train_travel_records"))


def record_as_report(stored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten stored report rows back to the flat report columns (plus ``keep``)."""
    cols = [F.col("total_train_travel_records")]
    cols += [F.col("missing_values")[c].alias(f"missing_{c}") for c in TRAINS.required]
    cols += [F.col("duplicate_records"), F.col("anomalies")[DATE_ANOMALY].alias(DATE_ANOMALY),
             F.col("anomalies")[TIME_ANOMALY].alias(TIME_ANOMALY), F.col("data_quality_generation_time")]
    return stored.select(*cols, *(keep or []))


def hourly_quality_report(events: DataFrame, spec: FeedSpec = TRAINS) -> DataFrame:
    """The report per UTC hour of message time; duplicates counted within the hour."""
    hourly = events.withColumn("window_start", floor_seconds(spec.time_column, 3600))
    return quality_counts(hourly, spec, by=["window_start"])


# Columns that carry a format check in the column profile, and the check used.
FORMAT_CHECKS = {
    "departureDate": date_violation,
    "scheduledTime": timestamp_violation,
    "actualTime": timestamp_violation,
    "liveEstimateTime": timestamp_violation,
}


def _value_text(events: DataFrame, column: str) -> Column:
    """A column's value as text, such that different values have different texts."""
    if isinstance(events.schema[column].dataType, (T.ArrayType, T.StructType)):
        return F.when(F.col(column).isNotNull(), F.to_json(F.struct(column), {"ignoreNullFields": "false"}))
    return F.col(column).cast("string")


def column_profile(events: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values and format errors; a table without rows gives zeros.

    Rows are turned into (column, value) pairs, which are counted before they are shuffled: what moves grows with
    the distinct values, and each distinct value is checked for its format once.
    """
    cells = events.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_c"), _value_text(events, c).alias("_v"))
                                             for i, c in enumerate(columns)])))
    counted = cells.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))

    def total(i: int, condition: Column | None = None, value: Column | None = None) -> Column:
        mine = F.col("_c") == i if condition is None else (F.col("_c") == i) & condition
        return F.coalesce(F.sum(F.when(mine, F.col("_n") if value is None else value)), F.lit(0))

    missing = F.col("_v").isNull()
    rows = [F.struct(F.lit(c).alias("column_name"), total(i).alias("rows"), total(i, missing).alias("nulls"),
                     total(i, ~missing, F.lit(1)).alias("distinct_values"),
                     (total(i, FORMAT_CHECKS[c]("_v")) if c in FORMAT_CHECKS else F.lit(None).cast("bigint")).alias("format_errors"))
            for i, c in enumerate(columns)]
    return counted.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def format_error_samples(events: DataFrame) -> DataFrame:
    """Each distinct failing text per checked column with its count, ranked most frequent first."""
    pieces = None
    for c, check in FORMAT_CHECKS.items():
        part = events.where(check(c)).select(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
        pieces = part if pieces is None else pieces.unionByName(part)
    counted = pieces.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = rank_in_groups(counted, ["column_name"], [F.col("occurrences").desc(), F.col("raw").asc()])
    return ranked.select("column_name", "raw", "occurrences", "rank")


def parse_dates(events: DataFrame, column: str = "departureDate") -> DataFrame:
    """Every distinct date text (null included) with its parsed date and event count."""
    counted = events.groupBy(column).agg(F.count(F.lit(1)).alias("stop_events"))
    return counted.select(F.col(column), strict_date(column).alias("parsed"), "stop_events")


def parse_timestamps(events: DataFrame, columns=TRAINS.time_columns) -> DataFrame:
    """Every distinct non-null time text of each column with its UTC instant and event count."""
    pieces = None
    for c in columns:
        part = events.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
        pieces = part if pieces is None else pieces.unionByName(part)
    counted = pieces.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("stop_events"))
    return counted.select("column_name", "raw", strict_utc_timestamp("raw").alias("parsed"), "stop_events")


def _unpivot(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    rows = [F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col)) for n in names]
    return wide.select(F.inline(F.array(*rows)))
