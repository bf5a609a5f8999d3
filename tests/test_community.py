import duckdb
import numpy as np
import pytest

from hourlake.operators.graph import bipartite_components, bipartite_pagerank
from hourlake.plans import community


def _union_find(pairs, repos):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, a in pairs:
        parent[find(("r", r))] = find(("a", a))
    groups = {}
    for r in repos:
        groups.setdefault(find(("r", r)), []).append(r)
    return {r: min(rs) for rs in groups.values() for r in rs}


def test_components_match_union_find(spark, tables):
    got = {r.repo_id: r.component_id for r in community.repo_actor_components(spark, tables).collect()}
    con = duckdb.connect()
    pairs = con.execute(f"SELECT DISTINCT repo.id, actor.id FROM '{tables}/raw_events.parquet' "
                        "WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL").fetchall()
    repos = [r for (r,) in con.execute(f"SELECT DISTINCT repo.id FROM '{tables}/raw_events.parquet' "
                                       "WHERE repo.id IS NOT NULL").fetchall()]
    assert got == _union_find(pairs, repos)


def test_components_small_graph(spark):
    # Two components joined through actor 100, one lone repository.
    edges = spark.createDataFrame([(5, 100), (3, 100), (9, 101), (9, 102), (7, 102)], "repo_id long, actor_id long")
    repos = spark.createDataFrame([(5,), (3,), (9,), (7,), (11,)], "repo_id long")
    got = {r.repo_id: r.component_id for r in bipartite_components(edges, repos).collect()}
    assert got == {5: 3, 3: 3, 9: 7, 7: 7, 11: 11}


def _numpy_pagerank(pairs, d=0.85):
    nodes = sorted({("a", a) for a, _ in pairs} | {("r", r) for _, r in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, r in pairs:
        m[idx[("r", r)], idx[("a", a)]] = 1
        m[idx[("a", a)], idx[("r", r)]] = 1
    m = m / m.sum(axis=0)
    n = len(nodes)
    # Fixed point of p = (1-d)/n + d M p, solved directly.
    p = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {node: p[i] for node, i in idx.items()}


def test_pagerank_matches_linear_solve(spark, tables):
    got = {r.repo_id: r.score for r in community.repo_actor_pagerank(spark, tables).collect()}
    pairs = duckdb.sql(f"SELECT DISTINCT actor.id, repo.id FROM '{tables}/raw_events.parquet' "
                       "WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL").fetchall()
    exp = {k[1]: v for k, v in _numpy_pagerank(pairs).items() if k[0] == "r"}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-12)


def test_pagerank_sums_to_one(spark):
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 12)], "actor_id long, repo_id long")
    total = sum(r.score for r in bipartite_pagerank(edges).collect())
    assert total == pytest.approx(1.0, abs=1e-9)


def _brute_jaccard(tables):
    sets = {}
    for r, a in duckdb.sql(f"SELECT DISTINCT repo.id, actor.id FROM '{tables}/raw_events.parquet' "
                           "WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL").fetchall():
        sets.setdefault(r, set()).add(a)
    sets = {r: s for r, s in sets.items() if len(s) >= 5}
    ids = sorted(sets)
    out = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_repositories_bounds(spark, scale):
    from tests.conftest import data_dir

    tables = data_dir(scale)
    got = {(r.repo_a, r.repo_b): r.jaccard for r in community.similar_repositories(spark, tables).collect()}
    exact = _brute_jaccard(tables)
    for pair, j in exact.items():
        if j >= 0.35:
            assert pair in got, (pair, j)
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert exact.get(pair, 0.0) >= 0.25
        assert abs(j - exact.get(pair, 0.0)) <= 0.1


def test_similar_sets_exact_on_small_input(spark):
    import itertools
    import random

    from hourlake.operators.similarity import similar_sets

    # Made-up membership: one member in every set (a hot key), clusters of
    # overlapping sets, and singletons.
    rnd = random.Random(11)
    sets = {s: {0} | {rnd.randint(1, 40) for _ in range(rnd.randint(1, 8))} for s in range(60)}
    rows = [(s, m) for s, ms in sets.items() for m in ms]
    df = spark.createDataFrame(rows, "set_id long, member long")
    got = {(r.a, r.b): r.jaccard for r in similar_sets(df, 0.3).collect()}
    exp = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.3:
            exp[(a, b)] = j
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v)


def test_similar_repositories_matches_sql(spark, tables):
    from tests.oracle import assert_same

    assert_same(community.similar_repositories(spark, tables), community.SIMILAR_REPOSITORIES_SQL, tables)


def test_components_on_a_long_chain(spark):
    # A made-up chain r0 - a0 - r1 - a1 - ... - r40, plus a separate pair.
    n = 40
    edges = [(i, 1000 + i) for i in range(n)] + [(i + 1, 1000 + i) for i in range(n)] + [(500, 2000), (501, 2000)]
    repos = [(i,) for i in range(n + 1)] + [(500,), (501,)]
    got = {r.repo_id: r.component_id for r in bipartite_components(
        spark.createDataFrame(edges, "repo_id long, actor_id long"),
        spark.createDataFrame(repos, "repo_id long")).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 500: 500, 501: 500}
