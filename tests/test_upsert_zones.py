"""Upserts and the zone tables, as sequences of batches."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN, UTC, rows_of, topic_df
from trackside.operators.flatten import public
from trackside.operators.standardize import standardize
from trackside.operators.upsert import upsert, upsert_newer_wins
from trackside.plans.catalog import CatalogTable
from trackside.plans.incremental import incremental_run
from trackside.plans.partitioned import PARTITION_COLUMN, create_or_merge_partitioned
from trackside.plans.store import Table
from trackside.plans.zones import Zones, compact_landing, create_or_merge, rebuild_standard, \
    standardize_messages, three_zone_run
from trackside.sources.tables import topic_dump
from trackside.sources.topic import decode_envelope

RUN_1 = dt.datetime(2024, 1, 16, tzinfo=UTC)
RUN_2 = dt.datetime(2024, 1, 17, tzinfo=UTC)


def _rows(df):
    return rows_of(public(df))


def _aaa(df):
    return df.where(F.col("stationShortCode") == "AAA").first()


def test_batches_in_order(spark, workdir):
    zones = Zones(spark, workdir)
    msgs = decode_envelope(topic_df(spark, GOLDEN), keep_position=True)
    create_or_merge(zones, standardize_messages(msgs.where("offset = 0")))
    assert zones.read_standard().count() == 2
    create_or_merge(zones, standardize_messages(msgs.where("offset > 0")))
    assert zones.read_standard().count() == 6
    assert _aaa(zones.read_standard())["version"] == 2


def test_stale_batch_default_and_newer_wins(spark, workdir):
    msgs = decode_envelope(topic_df(spark, GOLDEN), keep_position=True)
    one, zero = standardize_messages(msgs.where("offset = 1")), standardize_messages(msgs.where("offset = 0"))
    stale = upsert(one, zero.select(*one.columns))
    assert _aaa(stale)["version"] == 1 and _aaa(stale)["actualTime"] is None
    kept = upsert_newer_wins(one, zero)
    assert _aaa(kept)["version"] == 2


def test_newer_wins_equals_full_state_either_order(spark, sf001):
    msgs = decode_envelope(topic_dump(spark, sf001), keep_position=True)
    split = F.col("kafkaMessageTimestamp") < F.lit(dt.datetime(2026, 3, 9, tzinfo=UTC))
    a, b = standardize(msgs.where(split)), standardize(msgs.where(~split))
    full = _rows(standardize(msgs))
    assert _rows(upsert_newer_wins(a, b)) == full
    assert _rows(upsert_newer_wins(b, a)) == full


def test_empty_batch_gives_zeros_and_keeps_table(spark, workdir):
    zones = Zones(spark, workdir)
    three_zone_run(zones, topic_df(spark, GOLDEN), RUN_1)
    empty = topic_df(spark, GOLDEN).where("false")
    out = three_zone_run(zones, empty, RUN_2)
    assert out.count() == 6
    last = zones.read_quality().where(F.col("data_quality_generation_time") == F.lit(RUN_2)).first()
    assert last["total_train_travel_records"] == 0 and last["duplicate_records"] == 0


def test_failed_write_raises_and_keeps_current_version(spark, workdir):
    table = Table(spark, f"{workdir}/t")
    table.replace(spark.range(3))
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        table.replace(bad)
    assert table.read().count() == 3


def test_incremental_with_stops_equals_standardize(spark, sf001, workdir):
    topic = topic_dump(spark, sf001)
    zones = Zones(spark, workdir)
    incremental_run(zones, topic, 97, stop_after=3)
    incremental_run(zones, topic, 97, stop_after=1)
    out = incremental_run(zones, topic, 97)
    assert _rows(out) == _rows(standardize(decode_envelope(topic, keep_position=True)))
    assert zones.read_landing().count() == topic.count()


def test_partitioned_merge_equals_standardize(spark, sf001, workdir):
    msgs = decode_envelope(topic_dump(spark, sf001), keep_position=True)
    split = F.col("kafkaMessageTimestamp") < F.lit(dt.datetime(2026, 3, 9, tzinfo=UTC))
    table = Table(spark, workdir, partition_by=[PARTITION_COLUMN])
    create_or_merge_partitioned(table, standardize_messages(msgs.where(split)))
    create_or_merge_partitioned(table, standardize_messages(msgs.where(~split)))
    got = public(table.read()).drop(PARTITION_COLUMN)
    full = standardize(msgs)
    assert _rows(got.select(*full.columns)) == _rows(full)


def test_merge_touches_only_the_dates_in_its_keys(spark, workdir):
    day = "2024-01-{}T10:00:00.000Z"
    # Made up: the second stop lacks its time, and its station code spells the first one's key.
    stops = [f'"stationShortCode":"A","scheduledTime":"{day.format(15)}"', f'"stationShortCode":"A_{day.format(15)}"',
             f'"stationShortCode":"B","scheduledTime":"{day.format(16)}"', f'"stationShortCode":"B","scheduledTime":"{day.format(17)}"']
    docs = [f'{{"trainNumber":1,"version":{i},"timeTableRows":[{{"type":"ARRIVAL",{s}}}]}}' for i, s in enumerate(stops)]
    msgs = decode_envelope(topic_df(spark, docs), keep_position=True)
    for first, second in ((0, 1), (1, 0)):
        table = Table(spark, f"{workdir}/{first}", partition_by=[PARTITION_COLUMN])
        create_or_merge_partitioned(table, standardize_messages(msgs.where(f"offset in ({first}, 2, 3)")))
        before = set(table.read().where("version > 1").inputFiles())
        create_or_merge_partitioned(table, standardize_messages(msgs.where(f"offset = {second}")))
        assert sorted(r["version"] for r in table.read().collect()) == [second, 2, 3]
        untouched = {f for f in before if "2024-01-16" in f or "2024-01-17" in f}
        assert len(untouched) == 2 and untouched <= set(table.read().inputFiles())


def test_standard_zone_in_a_catalog_table(spark, workdir, monkeypatch):
    """The formats with MERGE are not at hand here, so this only checks what is asked of the catalog."""
    calls, frame = [], type(spark.range(1))
    monkeypatch.setattr(CatalogTable, "exists", lambda self: bool(calls))
    monkeypatch.setattr(frame, "writeTo", lambda df, name: SimpleNamespace(create=lambda: calls.append(("create", name, df.columns))))
    writer = SimpleNamespace(whenMatched=lambda condition: calls.append(("matched", condition is not None)) or writer,
                             updateAll=lambda: writer, whenNotMatched=lambda: writer, insertAll=lambda: writer, merge=lambda: calls.append("merged"))
    monkeypatch.setattr(frame, "mergeInto", lambda df, name, condition: calls.append(("merge", name)) or writer)
    zones = Zones(spark, workdir, standard_table="lake.trains.standard")
    batch = standardize_messages(decode_envelope(topic_df(spark, GOLDEN), keep_position=True))
    create_or_merge(zones, batch)
    create_or_merge(zones, batch, newer_wins=True)
    assert calls == [("create", "lake.trains.standard", [c for c in batch.columns if c != "_key_dates"]),
                     ("merge", "lake.trains.standard"), ("matched", True), "merged"]


def test_rebuild_and_compaction(spark, workdir):
    zones = Zones(spark, workdir)
    topic = topic_df(spark, GOLDEN)
    three_zone_run(zones, topic, RUN_1)
    three_zone_run(zones, topic, RUN_2)
    assert zones.read_landing().count() == 14
    assert compact_landing(zones).count() == 7
    rebuilt = rebuild_standard(zones)
    assert rebuilt.count() == 6


def test_incremental_on_unpartitioned_standard(spark, sf001, workdir):
    topic = topic_dump(spark, sf001)
    zones = Zones(spark, workdir, partition_standard_by=[])
    incremental_run(zones, topic, 150, stop_after=2)
    out = incremental_run(zones, topic, 150)
    assert _rows(out) == _rows(standardize(decode_envelope(topic, keep_position=True)))
    assert PARTITION_COLUMN not in out.columns
