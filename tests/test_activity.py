import pytest

from hourlake.plans import activity
from tests.oracle import assert_same

CASES = [
    (activity.duplicate_id_report, activity.DUPLICATE_ID_REPORT_SQL, False),
    (activity.type_vocabulary, activity.TYPE_VOCABULARY_SQL, False),
    (activity.late_arrival_report, activity.LATE_ARRIVAL_REPORT_SQL, False),
    (activity.repo_name_case_conflicts, activity.REPO_NAME_CASE_CONFLICTS_SQL, False),
    (activity.actor_activity_summary, activity.ACTOR_ACTIVITY_SUMMARY_SQL, False),
    (activity.top_actors_by_engagement, activity.TOP_ACTORS_BY_ENGAGEMENT_SQL, True),
    (activity.actor_inter_event_gaps, activity.ACTOR_INTER_EVENT_GAPS_SQL, False),
    (activity.active_actors_by_hour, activity.ACTIVE_ACTORS_BY_HOUR_SQL, False),
    (activity.bot_share_by_repo, activity.BOT_SHARE_BY_REPO_SQL, False),
    (activity.repo_daily_cumulative, activity.REPO_DAILY_CUMULATIVE_SQL, False),
    (activity.daily_top_repositories, activity.DAILY_TOP_REPOSITORIES_SQL, False),
    (activity.new_repositories_per_day, activity.NEW_REPOSITORIES_PER_DAY_SQL, False),
    (activity.hourly_event_series, activity.HOURLY_EVENT_SERIES_SQL, False),
    (activity.trending_repositories, activity.TRENDING_REPOSITORIES_SQL, True),
    (activity.push_commit_stats, activity.PUSH_COMMIT_STATS_SQL, False),
    (activity.issue_pr_action_breakdown, activity.ISSUE_PR_ACTION_BREAKDOWN_SQL, False),
    (activity.pull_request_merge_rate, activity.PULL_REQUEST_MERGE_RATE_SQL, False),
    (activity.comment_length_stats, activity.COMMENT_LENGTH_STATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_matches_sql(spark, tables, job, sql, ordered):
    assert_same(job(spark, tables), sql, tables, ordered=ordered)


def test_org_activity_summary(spark, tables):
    assert_same(activity.org_activity_summary(spark, tables), activity.ORG_ACTIVITY_SUMMARY_SQL, tables)


def test_repo_newcomers_per_day(spark, tables):
    assert_same(activity.repo_newcomers_per_day(spark, tables), activity.REPO_NEWCOMERS_PER_DAY_SQL, tables)
