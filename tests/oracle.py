"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import time

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()


def duckdb_result(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return sdf.columns, [tuple(norm(x) for x in r) for r in sdf.collect()]


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_rows_equal(got, exp, ordered=False):
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def assert_same(sdf, sql: str, tables: str, ordered: bool = False):
    cols, got = spark_rows(sdf)
    exp_cols, exp = duckdb_result(sql, tables)
    assert exp_cols == cols, (cols, exp_cols)
    assert_rows_equal(got, exp, ordered)
