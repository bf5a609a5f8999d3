"""Approximate reports cheap enough for the whole archive, and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.sketches import heavy_hitters
from hourlake.session import use_utc
from hourlake.sources.tables import read_table


def approx_distinct_actors_per_repo(spark: SparkSession, tables: str, precision: int = 14) -> DataFrame:
    """Estimated distinct actors per repository name (HyperLogLog sketches).

    Sketches merge map-side, so a repository with a tenth of all events
    costs one sketch per partition in the shuffle.  A sketch of few actors is
    a short list; it grows to 2**precision counters (an error under 1%).
    """
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    return raw.groupBy(F.col("repo.name").alias("repo_name")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("actor.id"), precision)).alias("approx_actors")
    )


def approx_heavy_hitter_repos(spark: SparkSession, tables: str, phi: float = 0.01) -> DataFrame:
    """Repositories that each hold at least `phi` of all events, in one pass."""
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events").select(F.col("repo.name").alias("repo_name"))
    return heavy_hitters(raw, "repo_name", phi=phi, k=1000)


def approx_payload_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload length per type.

    Lengths are in Unicode code points; the rank error is at most n/accuracy.
    """
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    size = F.length(F.col("payload"))
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return raw.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "type", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Actors labelled both bot and human, with their current label.

    The current label is that of the latest labelling; when two labels
    share the latest time and disagree it is null.
    """
    use_utc(spark)
    labels = read_table(spark, tables, "actor_labels")
    per_actor = labels.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.max("labeled_at").alias("last_labeled_at"),
        F.min("is_bot").alias("lo"),
        F.max("is_bot").alias("hi"),
    ).where((F.col("lo") == 0) & (F.col("hi") == 1))
    latest = labels.join(per_actor.select("actor_id", "last_labeled_at"), "actor_id").where(
        F.col("labeled_at") == F.col("last_labeled_at")
    ).groupBy("actor_id").agg(F.min("is_bot").alias("l0"), F.max("is_bot").alias("l1"))
    return per_actor.join(latest, "actor_id").select(
        "actor_id", "labels",
        F.when(F.col("l0") == F.col("l1"), F.col("l0")).cast("int").alias("current_label"),
        "last_labeled_at",
    )


LABEL_CONFLICTS_SQL = """
WITH a AS (SELECT actor_id, count(*) AS labels, max(labeled_at) AS last_labeled_at
           FROM actor_labels GROUP BY actor_id HAVING min(is_bot) = 0 AND max(is_bot) = 1),
l AS (SELECT a.actor_id, min(x.is_bot) AS l0, max(x.is_bot) AS l1 FROM a
      JOIN actor_labels x ON x.actor_id = a.actor_id AND x.labeled_at = a.last_labeled_at GROUP BY a.actor_id)
SELECT a.actor_id, labels, CASE WHEN l0 = l1 THEN l0 END::INTEGER AS current_label, last_labeled_at
FROM a JOIN l USING (actor_id)
"""
