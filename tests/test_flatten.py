"""Parsing and flattening edge cases."""

from pyspark.sql import functions as F

from helpers import topic_df
from trackside.operators.flatten import stop_events
from trackside.sources.topic import decode_envelope

# Made-up values for the test: a document cut off inside a stop, a mistyped
# field, an undeclared and a wrongly cased field, non-objects and empties.
ODD_VALUES = [
    '{"trainNumber":7,"departureDate":"2026-03-02","timeTableRows":[{"stationShortCode":"A","type":"ARRIVAL"},'
    '{"stationShortCode":"B","commercialStop":t',
    '{"trainNumber":8,"timeTableRows":[{"stationShortCode":"C","differenceInMinutes":"5"}],"notes":"x"}',
    '{"TrainNumber":9,"timeTableRows":[{},{},{}]}',
    '[]', '"text"', '{}', '', None,
]


def test_broken_documents_give_all_null_fields(spark):
    ev = stop_events(decode_envelope(topic_df(spark, ODD_VALUES)))
    rows = ev.collect()
    # 1 (cut off) + 1 + 3 + five single rows
    assert len(rows) == 10
    assert sorted(r["trainNumber"] for r in rows if r["trainNumber"] is not None) == [8]
    mistyped = [r for r in rows if r["trainNumber"] == 8][0]
    assert mistyped["stationShortCode"] == "C" and mistyped["differenceInMinutes"] is None


def test_row_count_is_sum_of_stops(spark):
    ev = stop_events(decode_envelope(topic_df(spark, ODD_VALUES)))
    assert ev.count() == 1 + 1 + 3 + 5


def test_narrow_aggregate_over_events(spark, sf001):
    """Aggregating two fields of all events (Spark prunes the parsed schema here)."""
    from trackside.queries import common
    ev = common.events(spark, sf001)
    r = ev.agg(F.count(F.lit(1)), F.count("trainNumber"), F.sum("differenceInMinutes")).first()
    assert r[0] == 29717 and r[1] == 29717 - 123


def test_optional_parsed_flag(spark):
    ev = stop_events(decode_envelope(topic_df(spark, ODD_VALUES)), parsed_flag="parsed")
    flags = [(r["trainNumber"], r["parsed"]) for r in ev.collect()]
    # the mistyped document's stop, the three empty stops and the empty object are parsed objects
    assert sum(1 for _, ok in flags if ok) == 1 + 3 + 1
    assert sum(1 for _, ok in flags if ok is False) == 5 and ev.columns[13] == "parsed"
