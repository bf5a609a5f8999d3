"""Property checks on small generated inputs (rows made up by hypothesis)."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourlake.operators.dedup import keep_last
from hourlake.operators.engagement import engagement_stats, hourly_distribution
from hourlake.operators.merge import merge_by_key
from hourlake.schemas import EVENTS
from hourlake.session import shared_root
from hourlake.sources import events_table

TYPES = ["PushEvent", "PullRequestEvent", "IssuesEvent", "IssueCommentEvent",
         "PullRequestReviewCommentEvent", "issuesevent", None]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

event = st.builds(
    lambda i, t, r, day, hour: (
        f"e{i}", t, r, "ann",
        dt.datetime(2026, 1, day, hour), dt.date(2026, 1, day), hour, dt.datetime(2026, 2, 1),
    ),
    st.integers(0, 12), st.sampled_from(TYPES), st.sampled_from(["a/x", "b/y", None]),
    st.integers(1, 4), st.integers(0, 23),
)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


@SETTINGS
@given(rows=st.lists(event, min_size=1, max_size=25))
def test_type_counts_sum_and_partitioning_does_not_matter(spark, rows):
    df = frame(spark, rows)
    one = ordered(engagement_stats(df.repartition(1)).collect())
    many = ordered(engagement_stats(df.repartition(5)).collect())
    assert one == many
    for r in one:
        assert r[6] == r[2] + r[3] + r[4] + r[5]
    hourly = hourly_distribution(df).agg(F.sum("total_events")).first()[0]
    assert hourly == len(rows)


@SETTINGS
@given(target=st.lists(event, max_size=15), batch=st.lists(event, min_size=1, max_size=15))
def test_merge_is_idempotent_and_keys_unique(spark, target, batch):
    source = keep_last(frame(spark, batch), ["id"], ["created_at"])
    once = merge_by_key(frame(spark, target), source)
    twice = merge_by_key(once, source)
    assert ordered(once.collect()) == ordered(twice.collect())
    batch_ids = {r[0] for r in batch}
    ids = [r.id for r in once.collect() if r.id in batch_ids]
    assert len(ids) == len(set(ids)) == len(batch_ids)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=40))
def test_keep_last_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(f"k{k}", h, n, f"v{i}") for i, (k, h, n) in enumerate(rows)],
                               "id string, hour int, line long, v string")
    got = {r.id: r.v for r in keep_last(df, ["id"], ["hour", "line"]).collect()}
    best = {}
    for i, (k, h, n) in enumerate(rows):
        key = f"k{k}"
        if key not in best or (h, n) >= best[key][0]:
            best[key] = ((h, n), f"v{i}")
    for key, ((h, n), v) in best.items():
        ties = [f"v{i}" for i, (k2, h2, n2) in enumerate(rows) if f"k{k2}" == key and (h2, n2) == (h, n)]
        assert got[key] in ties


def _table(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hl_prop LOCATION '{shared_root(spark)}/prop-warehouse'")
    name = f"hl_prop.t_{uuid.uuid4().hex[:8]}"
    events_table.ensure_events_table(spark, name)
    return name


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(event, min_size=1, max_size=20, unique_by=lambda r: r[0]))
def test_day_by_day_equals_whole_range(spark, rows):
    whole, daily = _table(spark), _table(spark)
    df = frame(spark, rows)
    events_table.upsert_events(spark, df, whole)
    for day in sorted({r[5] for r in rows}):
        events_table.upsert_events(spark, df.where(F.col("date") == F.lit(day)), daily)
    read = lambda t: ordered(events_table.read_events_table(spark, t).collect())
    assert read(whole) == read(daily)
    events_table.upsert_events(spark, df, whole)
    assert read(whole) == read(daily)
