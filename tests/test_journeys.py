"""Earliest arrivals against a plain scan of all stops in time order."""

import datetime as dt
import random

from helpers import BASE

from trackside.operators.journeys import earliest_arrivals

SCHEMA = "trainNumber long, departureDate date, stationShortCode string, type string, scheduledTime timestamp"


def _timetable(seed):
    rng, rows = random.Random(seed), []
    for train in range(40):
        at = BASE + dt.timedelta(minutes=rng.randrange(600))
        for i, station in enumerate(rng.choices("ABCDEFGHIJ", k=rng.randint(2, 5))):
            if i:
                rows.append((train, BASE.date(), station, "ARRIVAL", at))
            at += dt.timedelta(minutes=rng.randrange(4))
            rows.append((train, BASE.date(), station, "DEPARTURE", at))
            at += dt.timedelta(minutes=rng.randrange(30))
    return rows


def _scan(rows, origin, start):
    """Stops in time order, arrivals first: an arrival counts once its train was boarded strictly before."""
    best, boarded = {origin: start}, {}
    for train, _, station, kind, at in sorted(rows, key=lambda r: (r[4], r[3])):
        if kind == "ARRIVAL" and train in boarded and at > boarded[train]:
            best[station] = min(best.get(station, at), at)
        elif kind == "DEPARTURE" and station in best and at >= best[station] + dt.timedelta(minutes=0 if station == origin else 5):
            boarded.setdefault(train, at)
    return best


def test_equals_a_scan_in_time_order(spark):
    start = BASE + dt.timedelta(minutes=30)
    for seed in (1, 2):
        rows = _timetable(seed)
        got = earliest_arrivals(spark.createDataFrame(rows + rows[:5], SCHEMA), "A", start).collect()
        assert {r[0]: r[1].replace(tzinfo=None) for r in got} == {s: t.replace(tzinfo=None) for s, t in _scan(rows, "A", start).items()}
        assert len(got) > 5
    assert [r[0] for r in earliest_arrivals(spark.createDataFrame([], SCHEMA), "A", start).collect()] == ["A"]
