import pytest
from pyspark.sql import functions as F

from hourlake.operators.engagement import cap_engagement, engagement_pct
from hourlake.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.engagement_report, reports.ENGAGEMENT_REPORT_SQL, True),
    (reports.engagement_report_for_period, reports.ENGAGEMENT_REPORT_FOR_PERIOD_SQL, True),
    (reports.engagement_report_without_bots, reports.ENGAGEMENT_REPORT_WITHOUT_BOTS_SQL, True),
    (reports.cap_engagement, reports.CAP_ENGAGEMENT_SQL, False),
    (reports.top_repositories, reports.TOP_REPOSITORIES_SQL, True),
    (reports.count_events, reports.COUNT_EVENTS_SQL, False),
    (reports.count_by_type, reports.COUNT_BY_TYPE_SQL, False),
    (reports.count_engagement, reports.COUNT_ENGAGEMENT_SQL, False),
    (reports.engagement_pct, reports.ENGAGEMENT_PCT_SQL, False),
    (reports.is_engagement_events, reports.IS_ENGAGEMENT_SQL, False),
    (reports.exclude_bots, reports.EXCLUDE_BOTS_SQL, False),
    (reports.filter_events_by_date, reports.FILTER_EVENT_DATES_SQL, False),
    (reports.hourly_report, reports.HOURLY_REPORT_SQL, True),
    (reports.hourly_distribution, reports.HOURLY_DISTRIBUTION_SQL, False),
    (reports.hourly_engagement_report, reports.HOURLY_ENGAGEMENT_REPORT_SQL, True),
    (reports.hourly_report_by_date, reports.HOURLY_REPORT_BY_DATE_SQL, False),
    (reports.weekday_hour_distribution, reports.WEEKDAY_HOUR_DISTRIBUTION_SQL, False),
    (reports.weekly_engagement_trend, reports.WEEKLY_ENGAGEMENT_TREND_SQL, False),
    (reports.daily_type_counts, reports.DAILY_TYPE_COUNTS_SQL, False),
    (reports.engagement_rollup, reports.ENGAGEMENT_ROLLUP_SQL, False),
    (reports.table_partition_stats, reports.TABLE_PARTITION_STATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables, job, sql, ordered):
    assert_same(job(spark, tables), sql, tables, ordered=ordered)


@pytest.mark.parametrize("engaged, total, pct, kept", [
    (0, 2, 0.0, True), (1, 32, 3.13, True), (23, 4000, 0.58, True),
    (9499, 10000, 94.99, True), (18999, 20000, 95.0, False), (19, 20, 95.0, False),
])
def test_share_rounds_half_up_before_the_cap(spark, engaged, total, pct, kept):
    kind = F.when(F.col("id") < engaged, "IssuesEvent").otherwise("PushEvent")
    events = spark.range(total).select(F.lit("a/x").alias("repo_name"), kind.alias("type"))
    stats = engagement_pct(events)
    assert [r.engagement_pct for r in stats.collect()] == [pct]
    assert cap_engagement(stats).count() == kept
