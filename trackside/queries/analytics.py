"""Operational analyses of the current state: delays, runs, stations and causes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import delays, encounters, history, journeys, levels, network, runs, timetables
from trackside.operators.standardize import latest_per_key, standardize_events, with_travel_id
from trackside.plans.store import Table
from trackside.queries import common
from trackside.session import new_work_dir, shared_dir
from trackside.sources import tables


def _standard(spark, data_dir):
    return common.standard(spark, data_dir)


def delay_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_by_station(_standard(spark, data_dir))


def punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.punctuality(_standard(spark, data_dir), on_time_minutes=3)


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.cancellation_summary(_standard(spark, data_dir))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_causes(_standard(spark, data_dir), tables.load(spark, data_dir, "cause_codes"))


def invalid_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.invalid_causes(_standard(spark, data_dir), tables.load(spark, data_dir, "cause_codes"))


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = common.events(spark, data_dir, columns=["stationShortCode", "trainNumber"])
    return delays.unknown_stations(ev, tables.load(spark, data_dir, "stations"))


def station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.enrich_with_stations(_standard(spark, data_dir), tables.load(spark, data_dir, "stations"))


def anomalous_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.anomalous_delays(_standard(spark, data_dir))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_quantiles(_standard(spark, data_dir))


def distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.distinct_per_date(_standard(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.delay_propagation(_standard(spark, data_dir))


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.dwell_times(_standard(spark, data_dir))


def segment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.segment_running_times(_standard(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summary(_standard(spark, data_dir))


def train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_positions(_standard(spark, data_dir))


def top_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.top_delayed_runs(_standard(spark, data_dir), k=10)


def delay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.delay_consistency(_standard(spark, data_dir))


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.station_hourly_traffic(_standard(spark, data_dir))


def _keyed_events(spark, data_dir):
    return with_travel_id(common.events(spark, data_dir, positions=True))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.key_collisions(_keyed_events(spark, data_dir))


def rescheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rescheduled_stops(_keyed_events(spark, data_dir))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.change_history(_keyed_events(spark, data_dir))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _keyed_events(spark, data_dir)
    return history.estimate_accuracy(ev, standardize_events(ev))


def reporting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _keyed_events(spark, data_dir)
    return history.reporting_latency(ev, latest_per_key(ev))


def run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop events, distinct stops and revisions of every run."""
    return runs.run_sizes(_keyed_events(spark, data_dir))


def operator_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per operator and departure date."""
    return delays.operator_delay_minutes(_standard(spark, data_dir))


def cause_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause occurrences per category and departure date, next to the day before."""
    return delays.cause_trend(_standard(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str, origin: str | None = None,
                      start: _dt.datetime = _dt.datetime(2026, 3, 9, 6, tzinfo=common.UTC)) -> DataFrame:
    """When a traveller leaving ``origin`` (default: the busiest station) at ``start`` can be at every other station."""
    shared_dir(spark)
    if origin is None:
        origin = network.busiest_station(common.events(spark, data_dir, columns=["stationShortCode"]))
    if origin is None:
        return spark.createDataFrame([], "stationShortCode string, earliest_arrival timestamp")
    stops = journeys.served_stops(_standard(spark, data_dir), rescheduled(spark, data_dir))
    return journeys.earliest_arrivals(stops, origin, start)


def track_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains that the timetable puts on the same station track at the same time."""
    return encounters.track_conflicts(_standard(spark, data_dir), rescheduled(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departures within ten minutes of another train's late arrival at the station."""
    return encounters.knock_on_delays(_standard(spark, data_dir), late_minutes=3, window_seconds=600)


def estimates_before_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimate travellers saw 15, 30 and 60 minutes before each arrival, and its error."""
    ev = _keyed_events(spark, data_dir)
    return history.estimates_before_arrival(ev, standardize_events(ev), lead_minutes=[15, 30, 60])


def departure_board(spark: SparkSession, data_dir: str, at: _dt.datetime = _dt.datetime(2026, 3, 9, 6, tzinfo=common.UTC)) -> DataFrame:
    """Departures still to come at every station, as the feed knew them at one moment."""
    return timetables.departure_board(common.messages(spark, data_dir), tables.load(spark, data_dir, "stations"), at)


def timetable_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops added, dropped or moved from one version of a train's timetable to the next."""
    return timetables.timetable_edits(common.messages(spark, data_dir))


def delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the usual delay at each station shifted, and from what level to what level."""
    return levels.delay_change_points(_standard(spark, data_dir))


def weekly_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay percentiles of the seven days up to each date, from one stored summary per station and day."""
    summaries = Table(spark, new_work_dir(spark, "delay-summaries"))
    summaries.replace(levels.daily_sketches(_standard(spark, data_dir)))
    return levels.trailing_percentiles(summaries.read(), days=7)
