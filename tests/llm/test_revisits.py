"""Revisit records and the responses they repeat."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hourlake.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, page int"


def record(i, url, day, kind, status=200, headers=None, digest=None):
    at = None if day is None else datetime(2026, 1, day, i % 24)
    return (i, url, at, kind, status, headers, digest, 0)


def test_canonical_urls(spark):
    urls = [
        "http://www.Site.example/a/?b=2&a=1&utm_source=x#top", "https://site.example:443/a?a=1&b=2", "site.example/a/?a=1&b=2&ref=z",
    ]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url")).alias("u"))
    assert {r.u for r in rows.collect()} == {"site.example/a?a=1&b=2"}


@pytest.mark.parametrize("period", ["day", "year"])
def test_outcomes(spark, period):
    page = "http://a.example/x"
    rows = [
        record(1, page, 1, "response", headers={"etag": "v1", "date": "one", "server": "s"}, digest="d1"),
        record(2, page + "#part", 1, "revisit", 304, {"etag": "v1", "date": "two", "server": "other"}),
        record(3, page, 4, "revisit", 304, None, "d1"),
        record(4, page, 4, "response", 500, digest="error"),
        record(5, page, 5, "revisit", 304, {"etag": "v2"}),
        record(6, page, 6, "response", headers=None, digest="d2"),
        record(7, page, 6, "revisit", 304, {"etag": "v9"}),
        record(7, page, 6, "revisit", 304, {"etag": "v9"}),
        record(8, "http://b.example", 6, "revisit", 304),
        record(9, None, 6, "revisit", 304),
        record(10, page, None, "revisit", 304),
    ]
    out = resolve_revisits(spark.createDataFrame(rows, SCHEMA), period).collect()
    assert sorted((r.record_id, r.outcome, r.refers_to) for r in out) == [
        (2, "resolved", 1), (3, "resolved", 1), (5, "changed", None), (7, "resolved", 6), (7, "resolved", 6),
        (8, "missing", None), (9, "missing", None), (10, "missing", None),
    ]
    merged = next(r for r in out if r.record_id == 2)
    assert merged.headers == {"etag": "v1", "date": "two", "server": "s"} and merged.digest == "d1"


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
