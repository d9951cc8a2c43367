"""Small builders shared by the tests."""

import datetime as dt

from trackside.feeds import ENVELOPE

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 15, 9, 0, tzinfo=UTC)

# Seven hand-written messages, made up for the tests: repeated and rescheduled
# stops, an empty and a missing timetable, wrong formats, a truncated value and a null.
GOLDEN = [
    '{"trainNumber":1,"departureDate":"2024-01-15","cancelled":false,"version":1,"timeTableRows":['
    '{"stationShortCode":"AAA","type":"DEPARTURE","scheduledTime":"2024-01-15T10:00:00.000Z"},'
    '{"stationShortCode":"BBB","type":"ARRIVAL","cancelled":true,"scheduledTime":"2024-01-15T11:00:00.000Z",'
    '"liveEstimateTime":"2024-01-15T11:02:00.000Z"}]}',
    '{"trainNumber":1,"departureDate":"2024-01-15","cancelled":false,"version":2,"undeclared":1,"timeTableRows":['
    '{"stationShortCode":"AAA","type":"DEPARTURE","scheduledTime":"2024-01-15T10:00:00.000Z",'
    '"actualTime":"2024-01-15T10:03:00.000Z","differenceInMinutes":3,"causes":[{"categoryCode":"X",'
    '"categoryCodeId":7}],"trainReady":{"source":"PHONE","accepted":true,"timestamp":"2024-01-15T09:58:00.000Z"}}]}',
    '{"trainNumber":2,"departureDate":"2024-01-15","timeTableRows":[]}',
    '{"trainNumber":2,"departureDate":"2024-01-16"}',
    '{"trainNumber":3,"departureDate":"15.01.2024","timeTableRows":[{"stationShortCode":"CCC","type":"ARRIVAL",'
    '"scheduledTime":"15.01.2024 12:00"},{"type":"DEPARTURE","scheduledTime":"2024-01-15T12:05:00.000+02"}]}',
    '{"trainNumber":',
    None,
]


def envelope_rows(values, partition=0, start_offset=0, base=BASE, step_minutes=1):
    rows = []
    for i, v in enumerate(values):
        rows.append((None, None if v is None else bytearray(v.encode("utf-8")), "live-trains", partition,
                     start_offset + i, base + dt.timedelta(minutes=step_minutes * i), 0))
    return rows


def topic_df(spark, values, **kw):
    return spark.createDataFrame(envelope_rows(values, **kw), ENVELOPE)


def rows_of(df):
    """All rows as tuples in a stable order (None-safe), for exact comparisons."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
