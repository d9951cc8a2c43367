"""Streams that are cut into batches, stopped half way and repeated; messages are made up for the tests where no table is named."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import BASE, rows_of, topic_df
from trackside.operators.flatten import public
from trackside.plans.backfill import backfill_standard
from trackside.plans.zones import Zones
from trackside.sources.snapshots import split_snapshots
from trackside.sources.tables import load
from trackside.sources.topic import read_topic
from trackside.streaming import silence, snapshots


def _report(spark, minute, train=1, running=True, station="AAA"):
    stops = [{"stationShortCode": station, "actualTime": "x"}, {"stationShortCode": "ZZZ"}]
    text = json.dumps({"trainNumber": train, "departureDate": "2024-01-15", "runningCurrently": running, "timeTableRows": stops})
    return topic_df(spark, [text], start_offset=minute, base=BASE + dt.timedelta(minutes=minute))


def _seen(watch):
    minute = lambda t: None if t is None else int((t - BASE.replace(tzinfo=None)).total_seconds() // 60)
    return sorted((r.trainNumber, minute(r.silent_since), r.last_station, minute(r.resumed_at)) for r in watch.alerts().collect())


def test_silences_are_raised_corrected_and_closed_once(spark, workdir):
    watch = silence.SilenceWatch(spark, workdir)
    batches = [
        ([(0, 1), (20, 1)], []),
        ([(51, 2)], [(1, 20, "AAA", None)]),                        # raised by another train's message
        ([(90, 1)], [(1, 20, "AAA", 90), (2, 51, "AAA", None)]),    # closed
        ([(45, 1)], [(1, 45, "AAA", 90), (2, 51, "AAA", None)]),    # a late message moves the start
        ([(70, 1)], [(2, 51, "AAA", None)]),                        # and another one fills the pause
    ]
    for number, (reports, expected) in enumerate(batches):
        batch = _report(spark, *reports[0])
        for r in reports[1:]:
            batch = batch.unionByName(_report(spark, *r))
        for _ in range(2):  # the second time as after a stop
            watch.take(batch, number, f"batch-{number}")
            assert _seen(watch) == expected
        logged = watch.log.read().count()
    watch.take(_report(spark, 70), 9, "batch-9")
    assert watch.log.read().count() == logged and _seen(watch) == batches[-1][1]


def test_trains_that_stand_are_not_silent(spark, workdir):
    watch = silence.SilenceWatch(spark, workdir)
    watch.take(_report(spark, 0, running=False).unionByName(_report(spark, 100, train=2)), 0, "one")
    watch.take(_report(spark, 0).where("false"), 1, "two")
    assert _seen(watch) == []


def test_responses_reach_every_table_once(spark, sf001, workdir, monkeypatch):
    cut_off = spark.createDataFrame([(-1, BASE, "/api/v2/live-trains", 200, '[{"trainNumber":1}')], snapshots.SNAPSHOTS)  # made up
    responses = load(spark, sf001, "api_snapshots").unionByName(cut_off)
    part = F.pmod(F.xxhash64("snapshot_id"), F.lit(3))
    for i in range(3):  # the last batch also repeats responses of the first
        responses.where((part == i) | ((i == 2) & (part == 0))).coalesce(1).write.parquet(f"{workdir}/src/part{i}")
    target, ck = snapshots.Ingestion(spark, f"{workdir}/out"), f"{workdir}/ck"
    start = lambda: snapshots.stream_snapshots(target, snapshots.snapshot_stream(spark, f"{workdir}/src/part*", max_files=1), ck)
    with monkeypatch.context() as m:
        m.setattr(snapshots, "merge_documents", lambda *a: (_ for _ in ()).throw(OSError("made to fail")))
        with pytest.raises(Exception):
            start()
    start()
    zones = Zones(spark, f"{workdir}/batch")
    backfill_standard(zones, responses)
    documents = split_snapshots(responses).count()
    assert rows_of(public(target.zones.read_standard())) == rows_of(public(zones.read_standard()))
    assert target.zones.read_landing().count() == documents == read_topic(spark, target.topic_path).count()
    assert target.zones.read_quality().count() == 3
    log = target.responses.read()
    assert log.count() == responses.select("snapshot_id").distinct().count()
    assert {r[0] for r in log.select("problem").distinct().collect()} == {None, "failed", "malformed"}
