"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ["train_messages", "api_snapshots", "stations", "cause_codes", "operators", "events", "orders", "lineitem"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) and math.isfinite(v) else v for v in row))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(x, y):
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, float):
            if not (a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)):
                return False
        elif a != b:
            return False
    return True


def compare(df, data_dir, sql):
    """Return a list of differences (empty when the results are equal as multisets)."""
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns {df.columns} != {cols}")
    a, b = normalized(got), normalized(expected)
    if len(a) != len(b):
        problems.append(f"rows {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if bad:
        problems.append(f"{len(bad)} differing rows, first: {bad[0]}")
    return problems
