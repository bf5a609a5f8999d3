"""Repository communities and rankings from who contributes where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.graph import bipartite_components, bipartite_pagerank
from hourlake.operators.similarity import similar_sets
from hourlake.session import use_utc
from hourlake.sources.tables import read_table


def _contribution_edges(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id")).where(
        F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull()).distinct()


def repo_actor_components(spark: SparkSession, tables: str) -> DataFrame:
    """Repositories grouped into components linked through shared actors."""
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    repos = raw.select(F.col("repo.id").alias("repo_id")).where(F.col("repo_id").isNotNull()).distinct()
    return bipartite_components(_contribution_edges(raw), repos)


def repo_actor_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of repositories over the actor-repository graph (damping 0.85)."""
    use_utc(spark)
    ranks = bipartite_pagerank(_contribution_edges(read_table(spark, tables, "raw_events")))
    return ranks.where(F.col("kind") == "r").select(F.col("id").alias("repo_id"), "score")



def similar_repositories(spark: SparkSession, tables: str, threshold: float = 0.30,
                         min_actors: int = 5) -> DataFrame:
    """Repository pairs whose contributor sets overlap strongly (Jaccard).

    Repositories with at least `min_actors` distinct actors are compared;
    every pair at or above `threshold` is reported with its exact
    similarity (prefix-filtered candidates, exact verification).
    """
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    members = _contribution_edges(raw).select(F.col("repo_id").alias("set_id"), F.col("actor_id").alias("member"))
    pairs = similar_sets(members, threshold, min_size=min_actors)
    return pairs.select(F.col("a").alias("repo_a"), F.col("b").alias("repo_b"), "jaccard")


SIMILAR_REPOSITORIES_SQL = """
WITH e AS (SELECT DISTINCT repo.id AS r, actor.id AS a FROM raw_events WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL),
n AS (SELECT r, count(*) AS n FROM e GROUP BY r HAVING count(*) >= 5),
k AS (SELECT e.* FROM e JOIN n USING (r)),
s AS (SELECT x.r AS repo_a, y.r AS repo_b, count(*) AS shared FROM k x JOIN k y ON x.a = y.a AND x.r < y.r GROUP BY 1, 2)
SELECT repo_a, repo_b, shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.r = repo_a JOIN n nb ON nb.r = repo_b
WHERE shared / (na.n + nb.n - shared) >= 0.30
"""
