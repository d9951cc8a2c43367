"""The seven hand-written messages: report, standard rows and keys."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from helpers import GOLDEN, UTC, topic_df
from trackside.operators.flatten import stop_events
from trackside.operators.quality import quality_report
from trackside.operators.standardize import standardize
from trackside.sources.topic import decode_envelope


def test_report(spark):
    events = stop_events(decode_envelope(topic_df(spark, GOLDEN)))
    assert events.count() == 9
    r = quality_report(events, dt.datetime(2024, 1, 16, tzinfo=UTC)).first().asDict()
    assert r["total_train_travel_records"] == 9
    assert [r[f"missing_{c}"] for c in ["trainNumber", "departureDate", "scheduledTime", "stationShortCode",
                                        "type"]] == [2, 2, 4, 5, 4]
    assert r["duplicate_records"] == 3
    assert r["departureTime_format_errors"] == 2
    assert r["arrivalTime_format_errors"] == 1


def test_standard_rows(spark):
    rows = standardize(decode_envelope(topic_df(spark, GOLDEN), keep_position=True)).collect()
    by_key = {r["trainTravelId"]: r for r in rows}
    assert len(rows) == 6
    texts = ["1_AAA_2024-01-15T10:00:00.000Z_DEPARTURE", "1_BBB_2024-01-15T11:00:00.000Z_ARRIVAL", "2",
             "3_CCC_15.01.2024 12:00_ARRIVAL", "3_2024-01-15T12:05:00.000+02_DEPARTURE", ""]
    ids = {t: hashlib.sha1(t.encode()).hexdigest() for t in texts}
    assert set(by_key) == set(ids.values())
    aaa = by_key[ids[texts[0]]]
    assert aaa["version"] == 2 and aaa["differenceInMinutes"] == 3
    assert aaa["actualTime"] == dt.datetime(2024, 1, 15, 10, 3)
    assert aaa["causes"][0]["categoryCodeId"] == 7 and aaa["trainReady"]["source"] == "PHONE"
    bbb = by_key[ids[texts[1]]]
    assert bbb["cancelled"] is True and bbb["trainCancelled"] is False
    two = by_key[ids["2"]]
    assert two["departureDate"] == dt.date(2024, 1, 16)
    ccc = by_key[ids[texts[3]]]
    assert ccc["departureDate"] is None and ccc["scheduledTime"] is None
    assert by_key[ids[texts[4]]]["scheduledTime"] is None
    empty = by_key[ids[""]]
    assert empty["trainNumber"] is None
    assert empty["kafkaMessageTimestamp"] == dt.datetime(2024, 1, 15, 9, 6)
    assert ids[""].startswith("da39a3ee")


def test_standard_schema_order(spark):
    df = standardize(decode_envelope(topic_df(spark, GOLDEN), keep_position=True))
    assert df.columns[:3] == ["trainNumber", "departureDate", "operatorUICCode"]
    assert df.columns[12] == "kafkaMessageTimestamp" and df.columns[-1] == "trainTravelId"
    types = dict(df.dtypes)
    assert types["departureDate"] == "date" and types["scheduledTime"] == "timestamp"
    assert types["timetableAcceptanceDate"] == "string"


def test_session_zone_does_not_change_times(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = standardize(decode_envelope(topic_df(spark, GOLDEN), keep_position=True))
        secs = df.where(F.col("actualTime").isNotNull()).select(F.unix_seconds("actualTime")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == int(dt.datetime(2024, 1, 15, 10, 3, tzinfo=UTC).timestamp())
