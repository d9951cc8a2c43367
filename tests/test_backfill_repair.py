"""Backfill, reconciliation, entry repairs and stop checks on rows made up for the tests."""

import datetime as dt
import json

from helpers import BASE, rows_of, topic_df

from trackside.operators.delays import cause_trend
from trackside.operators.history import key_collisions, rescheduled_stops
from trackside.operators.flatten import stop_events
from trackside.operators.reconcile import reconcile_runs
from trackside.operators.repair import loose_date, loose_timestamp, repaired_standard, utc_text
from trackside.operators.standardize import with_travel_id
from trackside.plans.backfill import backfill_standard
from trackside.plans.zones import Zones, create_or_merge, standardize_messages
from trackside.sources.snapshots import split_snapshots
from trackside.sources.topic import decode_envelope

STATIONS = "station_uic_code long, station_short_code string"
SNAPSHOTS = "snapshot_id long, requested_at timestamp, body string"


def _train(number=1, date="2024-01-15", version=1, stops=(("AAA", "DEPARTURE", "2024-01-15T10:00:00.000Z"),), **fields):
    rows = [dict(stationShortCode=s, type=t, scheduledTime=at, commercialTrack=str(version)) for s, t, at in stops]
    return {"trainNumber": number, "departureDate": date, "version": version, "timeTableRows": rows, **fields}


def _messages(spark, *docs, **kw):
    return decode_envelope(topic_df(spark, [json.dumps(d) for d in docs], **kw), keep_position=True)


def test_backfill_adds_lost_states_once(spark, workdir):
    messages = _messages(spark, _train(1, version=1), _train(2, version=1))  # sent at BASE and a minute later
    later, bodies = BASE + dt.timedelta(minutes=5), [_train(1, version=7), _train(3, version=7)]
    rows = [(1, later, json.dumps(bodies)), (1, later, json.dumps(bodies)), (2, BASE + dt.timedelta(minutes=1), json.dumps([_train(2, version=8)])),
            (3, later, json.dumps([_train(3, version=8)])), (4, later, "[{"), (5, later, None)]
    snapshots = spark.createDataFrame(rows, SNAPSHOTS)
    zones = Zones(spark, workdir)
    create_or_merge(zones, standardize_messages(messages))
    backfill_standard(zones, snapshots)
    first = rows_of(zones.read_standard())
    tracks = {r.trainNumber: r.commercialTrack for r in zones.read_standard().collect()}
    assert tracks == {1: "7", 2: "1", 3: "8"}  # newer document, topic wins the tie, higher snapshot wins
    backfill_standard(zones, snapshots)
    assert rows_of(zones.read_standard()) == first


def test_reconciliation_status(spark):
    snapshots = spark.createDataFrame([(1, BASE, json.dumps([_train(1, version=3), _train(2), _train(4, version=2), _train(None)]))], SNAPSHOTS)
    topic = topic_df(spark, [json.dumps(d) for d in (_train(1, version=2), _train(3), _train(4, version=2), _train(4, version=None))])
    got = {r.trainNumber: (r.documents, r.messages, r.status) for r in
           reconcile_runs(split_snapshots(snapshots), decode_envelope(topic.union(topic), keep_position=True)).collect()}
    assert got == {1: (1, 1, "topic_behind"), 2: (1, 0, "not_in_topic"), 3: (0, 1, "not_in_snapshots"), 4: (1, 2, "topic_current")}


def test_spellings_of_one_stop_share_a_key(spark):
    good = _train(5)
    spelled = [_train("5", "15.1.2024", 2, [(" aaa", "departure ", "2024-01-15T12:00:00+02")]),
               {**_train(None, "2024-1-15", 3, [("AAA", "DEPARTURE", "15.01.2024 10:00")]), "TrainNumber": "5"},
               _train(5, version="4", stops=[("?", "Departure", "2024-01-15T12:30:00.000+0230")])]
    for doc in spelled:
        doc["timeTableRows"][0].update(stationUICCode="17", causes=[{"categoryCode": "X", "categoryCodeId": "7"}])
    stations = spark.createDataFrame([(17, "AAA"), (18, "BBB")], STATIONS)
    plain = standardize_messages(_messages(spark, good)).first()
    for docs in ([good], spelled[:1], spelled[:2], [good, *spelled]):
        rows = repaired_standard(_messages(spark, *docs), stations).collect()
        assert [(r.trainTravelId, r.departureDate, r.scheduledTime) for r in rows] == [(plain.trainTravelId, plain.departureDate, plain.scheduledTime)]
    assert (rows[0].version, rows[0].stationUICCode, rows[0].causes[0].categoryCodeId, rows[0].commercialTrack) == (4, 17, 7, "4")


def test_loose_dates_and_times(spark):
    times = {"2024-01-15T10:00:00.123Z": "2024-01-15T10:00:00.123Z", "2024-01-15T10:00:00+02:30": "2024-01-15T07:30:00.000Z",
             "2024-01-15T00:10:00.001-02": "2024-01-15T02:10:00.001Z", "15.01.2024 23:59": "2024-01-15T23:59:00.000Z",
             "2024-01-15 10:00": None, "2024-02-30T10:00:00Z": None, "": None, "15.01.2024 10:00\n": None, None: None}
    got = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r.t: r.u for r in got.select("t", utc_text(loose_timestamp(got.t)).alias("u")).collect()} == times
    dates = {"2024-1-5": "2024-01-05", "5.1.2024": "2024-01-05", "2024-01-05": "2024-01-05", "2024-13-1": None, "5/1/2024": None, None: None}
    got = spark.createDataFrame([(t,) for t in dates], "t string")
    assert {r.t: r.d for r in got.select("t", loose_date(got.t).cast("string").alias("d")).collect()} == dates


def test_cause_trend_compares_neighbouring_days(spark):
    day = lambda n: None if n is None else dt.date(2024, 1, n)
    cause = lambda code: (code, None, None)
    rows = [(day(1), [cause("A"), cause("A"), cause(None)]), (day(2), [cause("A")]), (day(4), [cause("A")]), (day(2), [cause(None)]),
            (None, [cause("A")]), (day(3), []), (day(3), None)]
    df = spark.createDataFrame(rows, "departureDate date, causes array<struct<categoryCode:string,detailedCategoryCode:string,detailedCategoryCodeId:long>>")
    assert {tuple(r) for r in cause_trend(df).collect()} == {
        ("A", day(1), 2, 0), ("A", day(2), 1, 2), ("A", day(4), 1, 0), ("A", None, 1, None), (None, day(1), 1, 0), (None, day(2), 1, 1)}


def test_collisions_and_dropped_stops(spark):
    stop = ("AAA", "DEPARTURE", "2024-01-15T10:00:00.000Z")
    moved = ("AAA", "DEPARTURE", "2024-01-15T10:30:00.000Z")
    messages = _messages(spark, _train(1, stops=[stop]), _train(1, stops=[moved]), _train(2, stops=[stop]), _train(2, "2024-01-16", stops=[stop]))
    events = with_travel_id(stop_events(messages, positions=True))
    assert [(r.tuples, r.stop_events) for r in key_collisions(events).collect()] == [(2, 2)]  # train 2, two dates
    assert [(r.trainNumber, r.scheduledTime) for r in rescheduled_stops(events).collect()] == [(1, stop[2])]
