"""Timetables as one message states them: the departures still to come, and edits from version to version.

Both keep the latest message of a run (or of one of its versions) before stops are spread over rows, so
old revisions never leave the map tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.feeds import TRAINS
from trackside.functions.formats import strict_utc_timestamp
from trackside.functions.json import field
from trackside.operators.flatten import parse_documents
from trackside.operators.joins import bounded_broadcast
from trackside.operators.standardize import latest_per_key

RUN = ["trainNumber", "departureDate"]
NEWEST = [TRAINS.time_column, "partition", "offset"]


def _run_documents(messages: DataFrame, fields: list[str], stop_fields: list[str]) -> DataFrame:
    """One row per message of a run: its position, the document ``fields`` and ``stops`` cut down to ``stop_fields``."""
    names = {TRAINS.renames.get(f, f) for f in (*RUN, *fields)}
    parsed = parse_documents(messages, TRAINS.narrowed([*names, *stop_fields]))
    stops = F.transform(F.coalesce(field("_doc", TRAINS.array_field), F.array()), lambda s: F.struct(*[s[f].alias(f) for f in stop_fields]))
    rows = parsed.select(*NEWEST, *[field("_doc", f).alias(f) for f in (*RUN, *fields)], stops.alias("stops"))
    return rows.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())


def _newest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in NEWEST]


def departure_board(messages: DataFrame, stations: DataFrame, at: _dt.datetime) -> DataFrame:
    """Departures expected at ``at`` or later, from each run's last message up to then.

    ``expected_time`` is the live estimate where there is one. Trains that have left are not shown, cancelled ones are.
    """
    known = messages.where(F.col(TRAINS.time_column) <= F.lit(at))
    docs = _run_documents(known, ["cancelled"], ["stationShortCode", "stationUICCode", "type", "trainStopping", "commercialTrack", "cancelled",
                                                 "scheduledTime", "liveEstimateTime", "actualTime"])
    last = latest_per_key(docs, RUN, _newest_first())
    stops = last.select(*RUN, F.col("cancelled").alias("_train_cancelled"), F.element_at("stops", -1)["stationShortCode"].alias("destination"),
                        F.posexplode("stops").alias("position", "s")).where(
        (F.col("s.type") == "DEPARTURE") & F.col("s.trainStopping") & F.col("s.actualTime").isNull() & F.col("s.stationShortCode").isNotNull())
    timed = stops.withColumn("scheduledTime", strict_utc_timestamp(F.col("s.scheduledTime"))).withColumn(
        "expected_time", F.coalesce(strict_utc_timestamp(F.col("s.liveEstimateTime")), "scheduledTime"))
    names = bounded_broadcast(stations.select("station_uic_code", "station_name"))
    return timed.where(F.col("expected_time") >= F.lit(at)).join(names, F.col("s.stationUICCode") == F.col("station_uic_code"), "left").select(
        *RUN, "position", "s.stationShortCode", "station_name", "scheduledTime", "expected_time", "s.commercialTrack", "destination",
        (F.coalesce("s.cancelled", F.lit(False)) | F.coalesce("_train_cancelled", F.lit(False))).alias("cancelled"))


def _numbered(stops: Column) -> Column:
    """Stops with ``occurrence``, their place (from 1) among the document's stops with the same code and type."""
    def same(a: Column, b: Column) -> Column:
        return a["stationShortCode"].eqNullSafe(b["stationShortCode"]) & a["type"].eqNullSafe(b["type"])
    return F.transform(stops, lambda s, i: F.struct(
        s["stationShortCode"].alias("stationShortCode"), s["type"].alias("type"),
        (F.size(F.filter(F.slice(stops, 1, i), lambda t: same(s, t))) + 1).alias("occurrence"), s["scheduledTime"].alias("scheduledTime")))


def timetable_edits(messages: DataFrame) -> DataFrame:
    """Stops added, dropped or moved in time between a run's document versions, each compared with the next lower one.

    Versions with the same stops are left out before any stop is looked at on its own.
    """
    docs = _run_documents(messages, ["version"], ["stationShortCode", "type", "scheduledTime"]).where("version IS NOT NULL")
    versions = latest_per_key(docs, [*RUN, "version"], _newest_first())
    pairs = versions.withColumn("before", F.lag("stops").over(Window.partitionBy(*RUN).orderBy("version"))).where(
        F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("stops")))
    both = pairs.select(*RUN, "version", _numbered(F.col("before")).alias("old"), _numbered(F.col("stops")).alias("new"))
    def only_in(one: str, other: str, is_new: bool) -> Column:
        return F.transform(F.array_except(one, other), lambda s: F.struct(F.lit(is_new).alias("is_new"), s.alias("s")))
    stops = both.select(*RUN, "version", F.explode(F.concat(only_in("old", "new", False), only_in("new", "old", True))).alias("d"))
    time = F.struct(F.col("d.s.scheduledTime").alias("raw"))
    edits = stops.groupBy(*RUN, "version", F.col("d.s.stationShortCode").alias("stationShortCode"), F.col("d.s.type").alias("type"),
                          F.col("d.s.occurrence").alias("occurrence")).agg(
        F.max(F.when(~F.col("d.is_new"), time)).alias("_old"), F.max(F.when(F.col("d.is_new"), time)).alias("_new"))
    edit = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").otherwise("moved")
    return edits.select(*RUN, "version", "stationShortCode", "type", "occurrence", edit.alias("edit"),
                        F.col("_old.raw").alias("old_time"), F.col("_new.raw").alias("new_time"))
