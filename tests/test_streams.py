"""Streaming jobs across several micro-batches and restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import BASE, rows_of, topic_df

from trackside.operators.flatten import public
from trackside.operators.sessions import sessions
from trackside.operators.standardize import standardize
from trackside.plans.store import Table
from trackside.plans.zones import Zones
from trackside.queries import streams
from trackside.sources.tables import load, topic_dump
from trackside.sources.topic import decode_envelope
from trackside.streaming import alerts, jobs


def _split_topic(spark, data_dir, folder, parts):
    """Copy the dump into ``parts`` files ordered by offset, so a stream sees several batches."""
    topic = topic_dump(spark, data_dir)
    bounds = topic.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("offset") <= edges[i + 1])
        topic.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return topic


def _rows(df):
    return rows_of(public(df))


def test_stream_standardize_with_restart(spark, sf001, workdir):
    topic = _split_topic(spark, sf001, f"{workdir}/src", 4)
    zones, ck = Zones(spark, f"{workdir}/zones"), f"{workdir}/ck"
    first = jobs.topic_stream(spark, f"{workdir}/src/part[01]", max_files=1)
    jobs.stream_standardize(zones, first, ck)
    # Restart on the same checkpoint with more files available.
    rest = jobs.topic_stream(spark, f"{workdir}/src/part*", max_files=1)
    jobs.stream_standardize(zones, rest, ck)
    assert _rows(zones.read_standard()) == _rows(standardize(decode_envelope(topic, keep_position=True)))


def test_stream_landing_exactly_once(spark, sf001, workdir):
    topic = _split_topic(spark, sf001, f"{workdir}/src", 3)
    zones, ck = Zones(spark, f"{workdir}/zones"), f"{workdir}/ck"
    for _ in range(2):
        jobs.stream_landing(zones, jobs.topic_stream(spark, f"{workdir}/src/part*", max_files=1), ck)
    assert zones.read_landing().count() == topic.count()


def test_stream_windows_equal_batch(spark, sf001, workdir):
    topic = _split_topic(spark, sf001, f"{workdir}/src", 3)
    zones = Zones(spark, f"{workdir}/zones")
    windows = jobs.window_table(spark, f"{workdir}/windows")
    jobs.stream_delay_windows(zones, windows, jobs.topic_stream(spark, f"{workdir}/src/part*", max_files=1),
                              f"{workdir}/ck")
    expected = jobs.passed_windows(standardize(decode_envelope(topic, keep_position=True)))
    cols = ["stationShortCode", "window_start", "passed"]
    assert rows_of(windows.read().select(*cols)) == rows_of(expected.select(*cols))


def test_alerts_are_corrected_but_never_repeated(spark, workdir):
    """Messages made up for the test: a train gets late, catches up, and an older report comes in last."""
    def report(minute, late, train=1):
        stops = [{"stationShortCode": "AAA", "actualTime": "x", "differenceInMinutes": late}, {"stationShortCode": "BBB"}]
        text = json.dumps({"trainNumber": train, "departureDate": "2024-01-15", "timeTableRows": stops})
        return topic_df(spark, [text], start_offset=minute, base=BASE + dt.timedelta(minutes=minute))
    batches = [[report(5, 20), report(6, 30), report(7, 0), report(1, 3), report(5, 90, train=2)], [report(8, 40), report(5, 20)], [report(2, 15)]]
    log, seen = Table(spark, f"{workdir}/alerts"), []
    for i, batch in enumerate(batches):
        for part in batch:
            part.coalesce(1).write.mode("append").parquet(f"{workdir}/src/part{i}")
        alerts.stream_delay_alerts(log, jobs.topic_stream(spark, f"{workdir}/src/part*"), f"{workdir}/ck")
        seen.append(log.read().count())
    assert seen == [2, 2, 3]
    assert {(r.trainNumber, r.delay_minutes, r.stationShortCode) for r in alerts.current_alerts(log).collect()} == {(1, 15, "AAA"), (2, 90, "AAA")}


def test_batches_of_a_backlog_do_not_multiply_with_its_files(spark, sf0001, workdir):
    topic_dump(spark, sf0001).repartition(9, "offset").write.parquet(f"{workdir}/train_messages.parquet")
    assert streams.files_per_batch(spark, streams.dump_files(workdir)) == 3
    assert streams.quality(spark, workdir).select("batch").distinct().count() == 3
    whole = topic_dump(spark, sf0001)
    assert _rows(streams.standard(spark, workdir)) == _rows(standardize(decode_envelope(whole, keep_position=True)))


@pytest.mark.parametrize("job, source", [
    (streams.standard, "train_messages"),
    (streams.silent_trains, "train_messages"),
    (streams.sessions, "train_messages"),
    (streams.delay_alerts, "train_messages"),
    (streams.snapshots_to_zones, "api_snapshots"),
    (streams.quality, "train_messages"),
])
def test_nine_files_take_three_batches(spark, sf001, workdir, monkeypatch, job, source):
    load(spark, sf001, source).repartition(9).write.parquet(f"{workdir}/{source}.parquet")
    monkeypatch.setattr(streams, "new_work_dir", lambda *_: f"{workdir}/out")
    job(spark, workdir)
    assert sorted(f for f in os.listdir(f"{workdir}/out/_checkpoint/commits") if f.isdigit()) == ["0", "1", "2"]
