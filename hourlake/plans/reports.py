"""Reports over the events table.

Each job reads the events table (``core_events``) from a folder and returns
one report.  The SQL constants state the same results in plain SQL over a
view named ``core_events``; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.engagement import engagement_count, pct_half_up, type_counts
from hourlake.functions.time import utc_date, utc_hour
from hourlake.operators import engagement as eng
from hourlake.operators.events import filter_event_dates
from hourlake.session import use_utc
from hourlake.sources.tables import read_table

EVENTS_TABLE = "core_events"
PERIOD_START = dt.date(2026, 1, 5)
PERIOD_END = dt.date(2026, 1, 11)


def _events(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, EVENTS_TABLE)


# --- engagement ranking -----------------------------------------------------

_STATS_SQL = """
  SELECT repo_name,
         count(*) AS total_events,
         count(*) FILTER (WHERE type = 'PullRequestEvent') AS pr_events,
         count(*) FILTER (WHERE type = 'IssuesEvent') AS issue_events,
         count(*) FILTER (WHERE type = 'IssueCommentEvent') AS issue_comment_events,
         count(*) FILTER (WHERE type = 'PullRequestReviewCommentEvent') AS pr_review_comment_events,
         count(*) FILTER (WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                                         'PullRequestReviewCommentEvent')) AS engagement_events
  FROM {source}
  GROUP BY repo_name
"""

_PCT_SQL = "((engagement_events * 20000 + total_events) // (2 * total_events))::DOUBLE / 100"


def _engagement_report_sql(source: str) -> str:
    return f"""
WITH stats AS ({_STATS_SQL.format(source=source)}),
pct AS (SELECT *, {_PCT_SQL} AS engagement_pct FROM stats)
SELECT * FROM pct WHERE engagement_pct < 95
ORDER BY engagement_events DESC, repo_name ASC NULLS LAST
LIMIT 20
"""


ENGAGEMENT_REPORT_SQL = _engagement_report_sql("core_events")

ENGAGEMENT_REPORT_FOR_PERIOD_SQL = _engagement_report_sql(
    "(SELECT * FROM core_events WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-01-11')"
)

ENGAGEMENT_REPORT_WITHOUT_BOTS_SQL = _engagement_report_sql(
    "(SELECT * FROM core_events WHERE actor_login IS NULL OR NOT contains(actor_login, 'bot'))"
)

CAP_ENGAGEMENT_SQL = f"""
WITH stats AS ({_STATS_SQL.format(source="core_events")})
SELECT * FROM (SELECT *, {_PCT_SQL} AS engagement_pct FROM stats) WHERE engagement_pct < 95
"""

TOP_REPOSITORIES_SQL = """
SELECT repo_name,
       count(*) FILTER (WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                                       'PullRequestReviewCommentEvent')) AS engagement_events
FROM core_events GROUP BY repo_name
ORDER BY engagement_events DESC, repo_name ASC NULLS LAST LIMIT 20
"""

COUNT_EVENTS_SQL = "SELECT repo_name, count(*) AS total_events FROM core_events GROUP BY repo_name"

COUNT_BY_TYPE_SQL = """
SELECT repo_name,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (WHERE type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE type = 'IssueCommentEvent') AS issue_comment_events,
       count(*) FILTER (WHERE type = 'PullRequestReviewCommentEvent') AS pr_review_comment_events
FROM core_events GROUP BY repo_name
"""

COUNT_ENGAGEMENT_SQL = """
SELECT repo_name,
       count(*) FILTER (WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                                       'PullRequestReviewCommentEvent')) AS engagement_events
FROM core_events GROUP BY repo_name
"""

ENGAGEMENT_PCT_SQL = f"""
WITH stats AS ({_STATS_SQL.format(source="core_events")})
SELECT repo_name, total_events, engagement_events, {_PCT_SQL} AS engagement_pct FROM stats
"""


def engagement_report(spark: SparkSession, tables: str) -> DataFrame:
    """Top 20 repositories by engagement events, excluding those at 95% or more."""
    return eng.engagement_report(_events(spark, tables))


def engagement_report_for_period(
    spark: SparkSession, tables: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The engagement report over events dated in [start, end].

    The date filter is on the table's partition column, so only the
    period's partitions are scanned.
    """
    return eng.engagement_report(filter_event_dates(_events(spark, tables), start, end))


def engagement_report_without_bots(spark: SparkSession, tables: str) -> DataFrame:
    """The engagement report after dropping logins that contain 'bot'."""
    return eng.engagement_report(eng.exclude_bots(_events(spark, tables)))


def cap_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Every repository whose rounded engagement share is below 95%."""
    return eng.cap_engagement(eng.engagement_stats(_events(spark, tables)))


def top_repositories(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k repositories with the most engagement events, before any cap."""
    return eng.top_repositories(_events(spark, tables), k)


def count_events(spark: SparkSession, tables: str) -> DataFrame:
    """Events per repository."""
    return eng.count_events(_events(spark, tables))


def count_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, the counts of the four engagement types."""
    return eng.count_by_type(_events(spark, tables))


def count_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, events of any engagement type."""
    return eng.count_engagement(_events(spark, tables))


def engagement_pct(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, the engagement share rounded half up to two decimals."""
    return eng.engagement_pct(_events(spark, tables))


# --- row filters ------------------------------------------------------------

IS_ENGAGEMENT_SQL = """
SELECT * FROM core_events
WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewCommentEvent')
"""

EXCLUDE_BOTS_SQL = """
SELECT * FROM core_events WHERE actor_login IS NULL OR NOT contains(actor_login, 'bot')
"""

FILTER_EVENT_DATES_SQL = """
SELECT * FROM core_events WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-01-11'
"""


def is_engagement_events(spark: SparkSession, tables: str) -> DataFrame:
    """Only the engagement events, all columns unchanged."""
    return eng.is_engagement_events(_events(spark, tables))


def exclude_bots(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose actor login does not contain 'bot'."""
    return eng.exclude_bots(_events(spark, tables))


def filter_events_by_date(
    spark: SparkSession, tables: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Events dated in [start, end]; pruned to those date partitions."""
    return filter_event_dates(_events(spark, tables), start, end)


# --- hourly reports ---------------------------------------------------------

_HOURLY_SQL = """
SELECT hour(created_at AT TIME ZONE 'UTC')::BIGINT AS hour_of_day,
       count(*) AS total_events,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (WHERE type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE type = 'IssueCommentEvent') AS issue_comment_events,
       count(*) FILTER (WHERE type = 'PullRequestReviewCommentEvent') AS pr_review_comment_events
FROM {source}
GROUP BY 1
"""

HOURLY_DISTRIBUTION_SQL = _HOURLY_SQL.format(source="core_events")
HOURLY_REPORT_SQL = HOURLY_DISTRIBUTION_SQL + "ORDER BY hour_of_day ASC NULLS FIRST\n"
HOURLY_ENGAGEMENT_REPORT_SQL = (
    _HOURLY_SQL.format(
        source="(SELECT * FROM core_events WHERE type IN ('PullRequestEvent', 'IssuesEvent', "
        "'IssueCommentEvent', 'PullRequestReviewCommentEvent'))"
    )
    + "ORDER BY hour_of_day ASC NULLS FIRST\n"
)

HOURLY_REPORT_BY_DATE_SQL = """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date,
       hour(created_at AT TIME ZONE 'UTC')::BIGINT AS hour_of_day,
       count(*) AS total_events,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS pr_events,
       count(*) FILTER (WHERE type = 'IssuesEvent') AS issue_events,
       count(*) FILTER (WHERE type = 'IssueCommentEvent') AS issue_comment_events,
       count(*) FILTER (WHERE type = 'PullRequestReviewCommentEvent') AS pr_review_comment_events
FROM core_events WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_HOUR_DISTRIBUTION_SQL = """
SELECT isodow(created_at AT TIME ZONE 'UTC')::INTEGER AS weekday,
       hour(created_at AT TIME ZONE 'UTC')::BIGINT AS hour_of_day,
       count(*) AS total_events,
       count(*) FILTER (WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                                       'PullRequestReviewCommentEvent')) AS engagement_events
FROM core_events WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def hourly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Events per UTC hour of day, ascending, null hour first."""
    return eng.hourly_report(_events(spark, tables))


def hourly_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Events per UTC hour of day, in no particular order."""
    return eng.hourly_distribution(_events(spark, tables))


def hourly_engagement_report(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly report restricted to engagement events."""
    return eng.hourly_report(_events(spark, tables), types=list(eng.ENGAGEMENT_TYPES))


def hourly_report_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Events per UTC date and hour of created_at, for single-day charts."""
    events = _events(spark, tables).where(F.col("created_at").isNotNull())
    return events.groupBy(
        utc_date(F.col("created_at")).alias("date"), utc_hour(F.col("created_at")).alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("total_events"), *type_counts(F.col("type")))


def weekday_hour_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Events by ISO weekday (1 Monday .. 7 Sunday) and UTC hour of day."""
    events = _events(spark, tables).where(F.col("created_at").isNotNull())
    return events.groupBy(
        (F.weekday(utc_date(F.col("created_at"))) + 1).cast("int").alias("weekday"),
        utc_hour(F.col("created_at")).alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("total_events"), engagement_count(F.col("type")))


WEEKLY_ENGAGEMENT_TREND_SQL = f"""
WITH stats AS (
  SELECT repo_name, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS total_events,
         count(*) FILTER (WHERE type IN ('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent',
                                         'PullRequestReviewCommentEvent')) AS engagement_events
  FROM core_events WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT *, {_PCT_SQL} AS engagement_pct FROM stats
"""


def weekly_engagement_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Events, engagement events and their share per repository and ISO week, by its Monday."""
    events = _events(spark, tables).where(F.col("created_at").isNotNull())
    monday = F.date_trunc("week", utc_date(F.col("created_at"))).cast("date").alias("week_start")
    weekly = events.groupBy("repo_name", monday).agg(F.count(F.lit(1)).alias("total_events"), engagement_count(F.col("type")))
    return weekly.withColumn("engagement_pct", pct_half_up(F.col("engagement_events"), F.col("total_events")))


# --- daily and table-level summaries ---------------------------------------

DAILY_TYPE_COUNTS_SQL = "SELECT date, type, count(*) AS events FROM core_events GROUP BY date, type"

ENGAGEMENT_ROLLUP_SQL = """
SELECT 'repo_type' AS level, repo_name, type, count(*) AS events FROM core_events GROUP BY repo_name, type
UNION ALL
SELECT 'repo', repo_name, NULL, count(*) FROM core_events GROUP BY repo_name
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM core_events
"""

TABLE_PARTITION_STATS_SQL = """
SELECT date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS duplicate_rows,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at
FROM core_events GROUP BY date
"""


def daily_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events per date and exact type spelling."""
    return _events(spark, tables).groupBy("date", "type").agg(F.count(F.lit(1)).alias("events"))


def engagement_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per (repository, type), per repository and overall, in one pass.

    A ROLLUP expands each row into its three grouping levels before the
    partial aggregate; the grouping id tells a subtotal from a null value.
    """
    events = _events(spark, tables)
    level = (
        F.when(F.grouping_id() == 0, "repo_type").when(F.grouping_id() == 1, "repo").otherwise("all")
    )
    return events.rollup("repo_name", "type").agg(
        level.alias("level"), F.count(F.lit(1)).alias("events")
    ).select("level", "repo_name", "type", "events")


def table_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct ids and time bounds of each date partition."""
    return (
        _events(spark, tables)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.min("created_at").alias("min_created_at"),
            F.max("created_at").alias("max_created_at"),
        )
        .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_ids"))
        .select("date", "rows", "distinct_ids", "duplicate_rows", "min_created_at", "max_created_at")
    )

