"""Aggregations behind the engagement and hourly reports.

Each report is one grouped aggregate: partial counts are combined map-side,
so a repository with a tenth of all events costs one row per input
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.engagement import engagement_count, is_engagement, pct_half_up, type_counts
from hourlake.functions.text import login_looks_automated
from hourlake.functions.time import utc_hour
from hourlake.schemas import ENGAGEMENT_TYPES

TYPE_COUNT_COLUMNS = list(ENGAGEMENT_TYPES.values())


def is_engagement_events(events: DataFrame, types=None) -> DataFrame:
    """Keep rows whose type is exactly one of the engagement types."""
    return events.where(is_engagement(F.col("type"), types))


def exclude_bots(events: DataFrame, login_col: str = "actor_login") -> DataFrame:
    """Drop rows whose login contains 'bot'; null logins stay."""
    return events.where(~login_looks_automated(F.col(login_col)))


def count_events(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """Rows per group (a null key is a group of its own)."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("total_events"))


def count_by_type(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """The four engagement-type counts per group, 0 when none match."""
    return events.groupBy(key).agg(*type_counts(F.col("type")))


def count_engagement(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """Rows of any engagement type per group."""
    return events.groupBy(key).agg(engagement_count(F.col("type")))


def engagement_pct(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """Total, engagement count and rounded share per group."""
    return (
        events.groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_events"), engagement_count(F.col("type")))
        .withColumn("engagement_pct", pct_half_up(F.col("engagement_events"), F.col("total_events")))
    )


def engagement_stats(events: DataFrame, key: str = "repo_name") -> DataFrame:
    """All engagement-report columns per group, in one aggregate."""
    agg = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_events"),
        *type_counts(F.col("type")),
    )
    engaged = sum((F.col(c) for c in TYPE_COUNT_COLUMNS[1:]), F.col(TYPE_COUNT_COLUMNS[0]))
    return agg.withColumn("engagement_events", engaged).withColumn(
        "engagement_pct", pct_half_up(F.col("engagement_events"), F.col("total_events"))
    )


def cap_engagement(stats: DataFrame, max_pct: float = 95.0) -> DataFrame:
    """Keep groups whose rounded engagement share is strictly below max_pct."""
    return stats.where(F.col("engagement_pct") < F.lit(max_pct))


def top_by(df: DataFrame, metric: str, k: int, tie_break: str) -> DataFrame:
    """The k rows with the largest metric; ties broken by tie_break ascending.

    Plans as TakeOrderedAndProject: each partition keeps its own top k and
    only those reach the final merge.
    """
    return df.orderBy(F.col(metric).desc(), F.col(tie_break).asc_nulls_last()).limit(k)


def engagement_report(events: DataFrame, max_pct: float = 95.0, limit: int = 20) -> DataFrame:
    """Top repositories by engagement events, below the engagement cap."""
    stats = cap_engagement(engagement_stats(events), max_pct)
    return top_by(stats, "engagement_events", limit, "repo_name")


def top_repositories(events: DataFrame, k: int = 20) -> DataFrame:
    """The k repositories with the most engagement events, before any cap."""
    return top_by(count_engagement(events), "engagement_events", k, "repo_name")


def hourly_distribution(events: DataFrame, types=None) -> DataFrame:
    """Events per UTC hour of created_at, pooled over dates; unordered.

    The hour is recomputed from created_at; a null time is its own group.
    With `types`, only those event types are kept first.
    """
    if types is not None:
        events = is_engagement_events(events, types)
    return events.groupBy(utc_hour(F.col("created_at")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_events"), *type_counts(F.col("type"))
    )


def hourly_report(events: DataFrame, types=None) -> DataFrame:
    """The hourly distribution in ascending hour, null hour first."""
    return hourly_distribution(events, types).orderBy(F.col("hour_of_day").asc_nulls_first())
