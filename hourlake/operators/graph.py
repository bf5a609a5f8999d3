"""Iterative graph algorithms on the actor-repository contribution graph.

Both run as repeated joins and grouped aggregates over an edge table, with
the per-node state checkpointed to the shared folder so the lineage (and
the plan) stays short however many rounds a graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import ensure_checkpoint_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_components(edges: DataFrame, repos: DataFrame) -> DataFrame:
    """Label each repository with the smallest repository id of its component.

    `edges` holds distinct (repo_id, actor_id) pairs; `repos` every repository
    node, also those without edges.  Each round moves labels repository ->
    actor -> repository by two grouped minimums, then lets each repository
    adopt its label's own label (pointer jumping), which shortens long
    chains geometrically; rounds stop when no label changes.  Minimums
    combine map-side, so a repository with very many actors does not gather
    its edges in one task.
    """
    edges = _checkpointed(edges.select("repo_id", "actor_id"))
    labels = _checkpointed(repos.select("repo_id", F.col("repo_id").alias("label")).distinct())
    while True:
        actor_label = edges.join(labels, "repo_id").groupBy("actor_id").agg(F.min("label").alias("a_label"))
        offered = edges.join(actor_label, "actor_id").groupBy("repo_id").agg(F.min("a_label").alias("offer"))
        new = labels.join(offered, "repo_id", "left").select(
            "repo_id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        hop = new.select(F.col("repo_id").alias("label"), F.col("label").alias("label_of_label"))
        new = new.join(hop, "label", "left").select(
            "repo_id", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label"))
        new = _checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "repo_id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select("repo_id", F.col("label").alias("component_id"))


def _inflow(edges: DataFrame, scores: DataFrame, source: str, target: str) -> DataFrame:
    """Per target node: the score its neighbours pass on."""
    share = scores.select(source, (F.col("score") / F.col("deg")).alias("share"))
    return edges.join(share, source).groupBy(target).agg(F.sum("share").alias("inflow"))


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1000,
) -> DataFrame:
    """PageRank over an undirected bipartite graph given as (actor_id, repo_id) pairs.

    Every node has an edge, so no rank is lost and scores sum to 1.  A round
    updates all actors from the repositories, then all repositories from the
    new actor scores.  Such a double step shrinks errors by factors between 0
    and the squared damping, so Chebyshev steps, which also look at the scores
    before the last, take about a quarter of the rounds.  Rounds start from
    uniform scores and continue until a double step would change the
    repositories by less than `tol` in total, i.e. to the fixed point; it is an
    error if `max_rounds` do not get there.  The edges are stored once by
    repository and once by actor, so that rounds move scores only.  Repository
    scores are checkpointed to the shared folder so that the plan does not
    grow.  Returns (kind, id, score), where kind is 'a' for actors and 'r' for
    repositories.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_repo = _checkpointed(edges.select("actor_id", "repo_id").distinct().repartition(parts, "repo_id"))
    by_actor = _checkpointed(by_repo.repartition(parts, "actor_id"))
    actor_deg = _checkpointed(by_actor.groupBy("actor_id").agg(F.count(F.lit(1)).alias("deg")))
    repos = by_repo.groupBy("repo_id").agg(F.count(F.lit(1)).alias("deg"))
    n = repos.count() + actor_deg.count()
    score = (F.lit(1 - damping) / n + damping * F.col("inflow")).alias("score")
    repos = _checkpointed(repos.select("repo_id", "deg", (F.lit(1.0) / n).alias("score"), F.lit(0.0).alias("before")))

    def passed_on(repos: DataFrame) -> DataFrame:
        return _inflow(by_repo, repos, "repo_id", "actor_id").select("actor_id", score)

    spread = damping**2 / (2 - damping**2)
    weight = 1.0
    for k in range(max_rounds if n else 0):
        actors = passed_on(repos).join(actor_deg, "actor_id")
        stepped = _inflow(by_actor, actors, "actor_id", "repo_id").select("repo_id", score.alias("stepped"))
        weight = 1.0 if k == 0 else 1 / (1 - spread**2 * weight / (2 if k == 1 else 4))
        ahead = F.col("score") + (F.col("stepped") - F.col("score")) * (2 / (2 - damping**2))
        new = _checkpointed(repos.join(stepped, "repo_id").select(
            "repo_id", "deg", (weight * ahead + (1 - weight) * F.col("before")).alias("score"),
            F.col("score").alias("before"), "stepped"))
        change = new.agg(F.sum(F.abs(F.col("stepped") - F.col("before")))).first()[0]
        repos = new.drop("stepped")
        if change < tol:
            break
    else:
        if n:
            raise RuntimeError(f"PageRank did not converge to {tol} in {max_rounds} rounds")
    actors = passed_on(repos).select(F.lit("a").alias("kind"), F.col("actor_id").alias("id"), "score")
    return actors.unionByName(repos.select(F.lit("r").alias("kind"), F.col("repo_id").alias("id"), "score"))
