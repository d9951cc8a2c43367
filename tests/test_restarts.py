"""Topics that grow, jobs that stop half way and replay, and stores that start empty."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpers import GOLDEN, UTC, rows_of, topic_df
from trackside.operators.flatten import public, stop_events
from trackside.operators.standardize import standardize
from trackside.plans.incremental import incremental_run
from trackside.plans.store import Table
from trackside.plans.zones import Zones, three_zone_run
from trackside.sources.snapshots import split_snapshots
from trackside.sources.topic import decode_envelope, read_topic, write_topic
from trackside.streaming import jobs

RUN_TIME = dt.datetime(2024, 1, 16, tzinfo=UTC)


def _rows(df):
    return rows_of(public(df))


def _check(zones, topic, out):
    assert _rows(out) == _rows(standardize(decode_envelope(topic, keep_position=True)))
    assert rows_of(zones.read_landing()) == rows_of(decode_envelope(topic))


def test_incremental_follows_a_growing_topic_and_new_partitions(spark, workdir):
    zones = Zones(spark, workdir)
    first = topic_df(spark, GOLDEN[:3])
    _check(zones, first, incremental_run(zones, first, 2))
    grown = topic_df(spark, GOLDEN).unionByName(topic_df(spark, GOLDEN[:2], partition=5, start_offset=10**12))
    _check(zones, grown, incremental_run(zones, grown, 2))
    _check(zones, grown, incremental_run(zones, grown, 2))


def test_incremental_follows_a_written_topic(spark, workdir):
    zones, folder = Zones(spark, f"{workdir}/zones"), f"{workdir}/topic"
    for _ in range(2):
        write_topic(topic_df(spark, GOLDEN).repartition(2), folder, "live-trains")
        topic = read_topic(spark, folder)
        _check(zones, topic, incremental_run(zones, topic, 3))
    assert topic.agg(F.max("offset")).first()[0] < 14
    assert topic.select("partition", "offset").distinct().count() == 14


def test_empty_first_run(spark, workdir):
    for i, run in enumerate((lambda z, t: three_zone_run(z, t, RUN_TIME), incremental_run)):
        zones = Zones(spark, f"{workdir}/{i}")
        assert run(zones, topic_df(spark, GOLDEN).where("false")).count() == 0
        assert run(zones, topic_df(spark, GOLDEN)).count() == 6


def test_failed_partition_switch_keeps_the_table(spark, workdir):
    table = Table(spark, workdir, partition_by=["day"])
    table.replace(spark.sql("select * from values (1, date'2024-01-01'), (2, date'2024-01-02'), (3, null) t(id, day)"))
    bad = table.read().withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(9).cast("int"))
    with pytest.raises(Exception):
        table.replace_partitions(bad, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    assert [r[0] for r in table.read().orderBy("id").collect()] == [1, 2, 3]
    table.replace_partitions(table.read().where("id = 1").withColumn("id", F.lit(7)), [dt.date(2024, 1, 1), None])
    assert [r[0] for r in table.read().orderBy("id").collect()] == [2, 7]


def test_replayed_sessions_count_once(spark, workdir):
    table, batch = jobs.session_table(spark, workdir), topic_df(spark, GOLDEN)
    for name in ("one", "one"):
        jobs.update_sessions(table, batch, name)
    assert table.read().agg(F.sum("messages")).first()[0] == 5


def test_late_and_repeated_messages_join_sessions_once(spark, workdir):
    """Messages made up for the test: ``(offset, minute)`` of one train in three micro-batches, over midnight."""
    batches = [[(0, 0), (1, 20), (2, 200), (2, 200)], [(1, 20), (4, 70), (7, 1500), (6, 1490)], [(5, 45), (7, 1500), (3, -20), (8, 225)]]
    table, start = jobs.session_table(spark, workdir), dt.datetime(2024, 1, 15, 21, tzinfo=UTC)
    for i, batch in enumerate(batches):
        parts = [topic_df(spark, ['{"trainNumber":1}'], start_offset=o, base=start + dt.timedelta(minutes=m)) for o, m in batch]
        jobs.update_sessions(table, reduce(DataFrame.unionByName, parts), f"batch {i}")
    got = table.read().orderBy("session_start").select(
        *[(F.unix_seconds(c) - int(start.timestamp())) / 60 for c in ("session_start", "session_end")], "messages").collect()
    assert [tuple(r) for r in got] == [(-20, 70, 5), (200, 225, 2), (1490, 1500, 2)]
    assert [tuple(r) for r in Table(spark, f"{workdir}/_offsets").read().select("first", "last").collect()] == [(0, 8)]


def test_replayed_windows_forget_replaced_stops(spark, workdir, monkeypatch):
    def stop(minute):
        return ('{"trainNumber":1,"departureDate":"2024-01-15","timeTableRows":[{"stationShortCode":"AAA","type":"ARRIVAL",'
                f'"scheduledTime":"2024-01-15T10:00:00.000Z","actualTime":"2024-01-15T10:{minute}:00.000Z","differenceInMinutes":3}}]}}')

    zones, windows = Zones(spark, f"{workdir}/zones"), jobs.window_table(spark, f"{workdir}/windows")
    jobs.update_windows(zones, windows, topic_df(spark, [stop("03")]), "one")
    late = topic_df(spark, [stop("33")], start_offset=1, base=RUN_TIME)
    with monkeypatch.context() as m:
        m.setattr(windows, "replace_partitions", lambda *a, **k: (_ for _ in ()).throw(OSError("made to fail")))
        with pytest.raises(OSError):
            jobs.update_windows(zones, windows, late, "two")
    for _ in range(2):
        jobs.update_windows(zones, windows, late, "two")
    assert [r["passed"] for r in windows.read().collect()] == [1]
    assert windows.read().first()["window_start"].minute == 30


# Made-up texts: what follows or is missing decides whether they are one value.
TEXTS = {'{"trainNumber":1}': None, ' {"trainNumber":1}\n': None, '{"trainNumber":1,"trainNumber":1}': None,
         '{"trainNumber":1} junk': "invalid_json", '{"trainNumber":1}{"trainNumber":2}': "invalid_json",
         '{"trainNumber":1}}': "invalid_json", '{"trainNumber":1},{}': "invalid_json", '{"trainNumber":1': "invalid_json",
         '{"trainNumber":1},{"trainNumber":2}]': "invalid_json", '{"trainNumber":1},0] junk': "invalid_json",
         '{"trainNumber":1},': "invalid_json", '{"trainNumber":1}]': "invalid_json", '[{"trainNumber":1}]': "not_object",
         " ": "invalid_json", "[]": "not_object", "null": "not_object", '"x"': "not_object"}


def test_only_one_complete_array_is_split(spark):
    bodies = ['[{"a":1}]', '[{"a":1}],[{"b":2}]]', '[{"a":1}],0]', '﻿ [{"a":1}, {"b":2}] ', '[{"a":1}]]', '[{"a":1}][{"b":1}]', '[{"a":1}', "[]", None]
    snapshots = spark.createDataFrame([(i, RUN_TIME, b) for i, b in enumerate(bodies)], "snapshot_id long, requested_at timestamp, body string")
    assert sorted(r["snapshot_id"] for r in split_snapshots(snapshots).collect()) == [0, 3, 3]
