import duckdb
import numpy as np
from pyspark.sql import functions as F

from hourlake.operators.sketches import heavy_hitters
from hourlake.plans import approximate
from tests.oracle import assert_same


def test_distinct_actors_within_bound(spark, tables):
    got = {r.repo_name: r.approx_actors for r in approximate.approx_distinct_actors_per_repo(spark, tables).collect()}
    exact = dict(duckdb.sql(f"SELECT repo.name, count(DISTINCT actor.id) FROM '{tables}/raw_events.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(1, 0.05 * n), (name, got[name], n)


def test_heavy_hitters_bounds(spark, tables):
    got = {r.repo_name: r.est_events for r in approximate.approx_heavy_hitter_repos(spark, tables).collect()}
    rows = duckdb.sql(f"SELECT repo.name, count(*) FROM '{tables}/raw_events.parquet' GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    counts = {k: c for k, c in rows if k is not None}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n
    assert "orbitforge/monorepo" in got


def test_heavy_hitters_on_skewed_small_input(spark):
    # One value holds a third of the rows; many values are rare.
    values = ["hot"] * 3000 + [f"v{i % 2000}" for i in range(6000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "repo_name string").repartition(7)
    got = {r.repo_name: r.est_events for r in heavy_hitters(df, "repo_name", phi=0.2, k=50).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= len(values) / 51


def test_payload_quantiles_rank_bounds(spark, tables):
    got = approximate.approx_payload_quantiles(spark, tables).collect()
    sizes = {}
    for t, s in duckdb.sql(f"SELECT type, length(payload) FROM '{tables}/raw_events.parquet'").fetchall():
        sizes.setdefault(t, []).append(s)
    assert {r.type for r in got} == set(sizes)
    for r in got:
        arr = np.array(sizes[r.type])
        assert r.n == len(arr)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in arr
            assert (arr <= v).sum() >= (q - 0.01) * len(arr)
            assert (arr >= v).sum() >= (1 - q - 0.01) * len(arr)


def test_label_conflicts(spark, tables):
    assert_same(approximate.label_conflicts(spark, tables), approximate.LABEL_CONFLICTS_SQL, tables)


def test_heavy_hitters_with_empty_partitions(spark):
    df = spark.createDataFrame([("only",)], "repo_name string").repartition(4)
    assert [tuple(r) for r in heavy_hitters(df, "repo_name").collect()] == [("only", 1)]
    assert heavy_hitters(df.where("repo_name is null"), "repo_name").count() == 0
