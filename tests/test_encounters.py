"""Meetings of trains, timetable edits, delay levels and critical links against plain Python; all rows are made up for the tests."""

import datetime as dt
import json
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import BASE, rows_of, topic_df
from trackside.operators import encounters, levels, network, timetables
from trackside.sources.topic import decode_envelope

ROWS = ("trainNumber long, departureDate date, stationShortCode string, type string, scheduledTime timestamp, actualTime timestamp, "
        "differenceInMinutes long, commercialTrack string, cancelled boolean, trainTravelId string")


def _stops(seed, trains=40):
    rng, rows = random.Random(seed), []
    for train in range(trains):
        at = BASE + dt.timedelta(minutes=rng.randrange(300))
        leave = at + dt.timedelta(minutes=rng.choice([0, 1, 5, 45, 200]))
        late = rng.randrange(8)
        station, track = rng.choice("AB"), rng.choice(["1", "2", "", None])
        for kind, time in (("ARRIVAL", at), ("DEPARTURE", leave)):
            rows.append((train // 2, BASE.date() + dt.timedelta(days=train % 2), station, kind, time, time + dt.timedelta(minutes=late), late, track,
                         rng.choice([None, False, False, False, True]), f"{train}{kind}"))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_track_conflicts_match_all_pairs(spark, seed):
    rows = _stops(seed)
    orphaned = {"3ARRIVAL", "8DEPARTURE"}
    valid = {r[9]: r for r in rows if not r[8] and r[9] not in orphaned}
    stays = [(valid[f"{i}ARRIVAL"], valid[f"{i}DEPARTURE"][4]) for i in range(40) if {f"{i}ARRIVAL", f"{i}DEPARTURE"} <= set(valid)]
    expected = set()
    for (a, a_end), (b, b_end) in combinations(sorted(stays, key=lambda s: s[0][:2]), 2):
        start, end = max(a[4], b[4]), min(a_end, b_end)
        if a[2] == b[2] and a[7] and a[7] == b[7] and start <= end:
            expected.add((a[0], a[1], b[0], b[1], start.timestamp(), end.timestamp()))
    found = encounters.track_conflicts(spark.createDataFrame(rows, ROWS), spark.createDataFrame([(k,) for k in orphaned], "trainTravelId string"))
    got = [(r.train_a, r.date_a, r.train_b, r.date_b, r.s / 1e6, r.e / 1e6) for r in found.withColumns(
        {"s": F.unix_micros("conflict_start"), "e": F.unix_micros("conflict_end")}).collect()]
    assert sorted(got) == sorted(expected) and expected


def test_knock_on_delays_match_all_pairs(spark):
    rows = _stops(5, 120)
    expected = {(a[9], d[9]) for a in rows for d in rows if a[3] == "ARRIVAL" and d[3] == "DEPARTURE" and a[2] == d[2] and a[:2] != d[:2]
                and a[6] > 3 and d[6] > 3 and dt.timedelta() <= d[5] - a[5] <= dt.timedelta(minutes=10)}
    found = encounters.knock_on_delays(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.arrival_id, r.departure_id) for r in found) == sorted(expected)
    assert {r.gap_seconds for r in found} >= {0, 600}


def test_timetable_edits_number_repeated_stops(spark):
    def message(version, *stops):
        return json.dumps({"trainNumber": 1, "departureDate": "d", "version": version, "timeTableRows": [
            {"stationShortCode": c, "type": "ARRIVAL", "scheduledTime": t} for c, t in stops]})
    texts = [message(5, ("A", "1"), ("B", "2"), ("A", "3")), message(1, ("A", "1"), ("B", "9")), message(7), message(7, ("A", "1"), (None, None)),
             message(9, ("A", "1"), (None, None)), json.dumps({"trainNumber": 1, "departureDate": "d", "version": 12})]
    edits = timetables.timetable_edits(decode_envelope(topic_df(spark, texts), keep_position=True)).drop("trainNumber", "departureDate", "type")
    assert rows_of(edits) == sorted([(5, "B", 1, "moved", "9", "2"), (5, "A", 2, "added", None, "3"), (7, "B", 1, "dropped", "2", None),
                                     (7, "A", 2, "dropped", "3", None), (7, None, 1, "added", None, None),
                                     (12, "A", 1, "dropped", "1", None), (12, None, 1, "dropped", None, None)], key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_critical_links_match_removing_each(spark, seed):
    rng = random.Random(seed)
    edges = {tuple(sorted(rng.sample(range(26), 2))) for _ in range(26)}

    def reach(start, links):
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            new = {b if a == x else a for a, b in links if x in (a, b)} - seen
            seen |= new
            todo += new
        return seen
    expected = []
    for a, b in edges:
        side = reach(a, edges - {(a, b)})
        if b not in side:
            expected.append((chr(65 + a), chr(65 + b), min(len(side), len(reach(b, edges - {(a, b)})))))
    nodes = spark.createDataFrame([(chr(65 + i),) for i in range(26)], "node string")
    links = spark.createDataFrame([(chr(65 + a), chr(65 + b)) for a, b in edges], "a string, b string")
    assert rows_of(network.critical_links(nodes, links)) == sorted(expected, key=repr) and expected


def test_change_points_across_blocks(spark):
    rng = random.Random(4)
    rows = [(1, BASE.date(), station, "ARRIVAL", None, BASE + dt.timedelta(minutes=rng.randrange(5000)), shift + rng.randrange(6) + 4 * (i > 60), None, None, f"{i:03}")
            for station, shift in (("A", 0), ("B", 0), ("C", 7)) for i in range(100 if station != "B" else 29)]
    table = spark.createDataFrame(rows + [(1, BASE.date(), "D", "ARRIVAL", None, BASE, 3, None, None, str(i)) for i in range(40)], ROWS)
    one, many = (sorted(map(tuple, levels.delay_change_points(table, block_seconds=s).collect())) for s in (10 ** 9, 600))
    assert one == many and [r[0] for r in one] == ["A", "C"]
    for station, n, at, before, after, strength in one:
        x = [r[6] for r in sorted((r for r in rows if r[2] == station), key=lambda r: (r[5], r[9]))]
        best = max(range(1, n), key=lambda k: (abs(n * sum(x[:k]) - k * sum(x)), -k))
        assert (before, after) == (sum(x[:best]) / best, sum(x[best:]) / (n - best)) and strength > 0


def test_merged_summaries_keep_ranks(spark):
    rng = random.Random(6)
    rows = [(station, BASE.date() + dt.timedelta(days=d), BASE, int(rng.expovariate(0.001)))
            for station, n in (("A", 9000), ("B", 3)) for d in (0, 1, 5, 6, 7, 20) for _ in range(n)]
    sketches = levels.daily_sketches(spark.createDataFrame(rows, "stationShortCode string, departureDate date, actualTime timestamp, differenceInMinutes long"))
    for days in (1, 7, 40):
        found = levels.trailing_percentiles(sketches, days).collect()
        assert len(found) == 12
        for r in found:
            x = sorted(v for s, d, _, v in rows if s == r.stationShortCode and 0 <= (r.departureDate - d).days < days)
            assert r["rows"] == len(x) and r.p50 <= r.p90 <= r.p99
            for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                low, high = x.index(value) + 1, len(x) - x[::-1].index(value)
                assert low - 1 - 0.01 * len(x) <= q * len(x) <= high + 1 + 0.01 * len(x)
    first = levels.range_percentiles(sketches, F.lit(BASE.date()), F.lit(BASE.date())).where("stationShortCode = 'B'").first()
    assert first["rows"] == 3
