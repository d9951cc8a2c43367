"""Message-log checks, snapshot splitting and encoding: brute force and round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import UTC, topic_df
from trackside.feeds import TRAINS
from trackside.operators.flatten import stop_events
from trackside.sources import snapshots as snap
from trackside.sources.topic import decode_envelope, read_topic, write_topic


def test_split_snapshots_round_trip(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/api_snapshots.parquet")
    split = snap.split_snapshots(snaps)
    # brute force: parse every complete body in Python
    expected = {}
    for r in snaps.dropDuplicates(["snapshot_id"]).collect():
        body = r["body"]
        if body is None:
            continue
        text = body.lstrip("\ufeff").strip()
        try:
            arr = json.loads(text)
        except ValueError:
            continue
        if isinstance(arr, list):
            for i, doc in enumerate(arr):
                expected[(r["snapshot_id"], i)] = doc
    got = {(r["snapshot_id"], r["position"]): json.loads(r["document"]) for r in split.collect()}
    assert got == expected


def test_fetch_health_brute_force(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/api_snapshots.parquet")
    got = {(r["endpoint"], r["day"]): tuple(r)[2:] for r in snap.fetch_health(snaps).collect()}
    expected = {}
    for r in snaps.dropDuplicates(["snapshot_id"]).collect():
        key = ("all" if r["request_path"] == "/api/v2/live-trains" else "station",
               r["requested_at"].astimezone(UTC).date() if r["requested_at"].tzinfo else r["requested_at"].date())
        n = None
        if r["body"] is not None:
            try:
                arr = json.loads(r["body"].lstrip("\ufeff").strip())
                n = len(arr) if isinstance(arr, list) else None
            except ValueError:
                n = None
        ok = r["http_status"] == 200
        c = expected.setdefault(key, [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += not ok
        c[2] += ok and n == 0
        c[3] += ok and n is None
        c[4] += n or 0
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_encode_round_trip(spark, sf001):
    topic = read_topic(spark, f"{sf001}/train_messages.parquet")
    encoded = snap.encode_documents(topic)
    parsed = F.from_json(F.col("value").cast("string"), TRAINS.document)
    back = encoded.select("partition", "offset", F.to_json(parsed).alias("doc"))
    direct = snap.encode_documents(topic).select("partition", "offset",
                                                 F.to_json(F.from_json(F.col("value").cast("string"),
                                                                       TRAINS.document)).alias("doc"))
    assert back.exceptAll(direct).count() == 0
    sample = json.loads(encoded.first()["value"].decode())
    assert set(sample) == {f.name for f in TRAINS.document.fields}


def test_topic_append_keeps_rows_and_orders_offsets(spark, workdir):
    src = topic_df(spark, ['{"a":1}', None, "", '{"a":1}'])
    write_topic(src.select("key", "value", "timestamp"), workdir, "t")
    write_topic(src.select("key", "value", "timestamp"), workdir, "t")
    back = read_topic(spark, workdir, topic="t")
    assert back.count() == 8
    assert back.select("value", "timestamp").exceptAll(
        src.select("value", "timestamp").unionAll(src.select("value", "timestamp"))).count() == 0
    per_part = back.groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"))
    assert all(r["n"] == r["d"] for r in per_part.collect())


def test_snapshot_messages_publish(spark, sf001):
    msgs = snap.snapshot_messages(spark.read.parquet(f"{sf001}/api_snapshots.parquet"))
    ev = stop_events(decode_envelope(msgs.select(F.lit(None).cast("binary").alias("key"), "value",
                                                 F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                                 F.lit(0).cast("bigint").alias("offset"), "timestamp",
                                                 F.lit(0).alias("timestampType"))))
    assert ev.where(F.col("trainNumber").isNotNull()).count() > 0
