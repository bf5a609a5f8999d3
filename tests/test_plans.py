"""Plan shape: one shuffle for the engagement report, pruned lake scans, no Python in reports."""

import datetime as dt

import pytest

from hourlake.plans import activity, reports, staging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_engagement_report_has_one_shuffle(spark, tables):
    plan = physical(reports.engagement_report(spark, tables))
    initial = plan.split("Initial Plan")[-1] if "Initial Plan" in plan else plan
    assert initial.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan


def test_period_filter_reaches_the_scan(spark, tables):
    plan = physical(reports.engagement_report_for_period(spark, tables))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-01-05)" in plan


@pytest.mark.parametrize("job", [reports.engagement_report, reports.hourly_report, staging.stage_files,
                                 activity.actor_activity_summary, activity.push_commit_stats,
                                 activity.daily_top_repositories])
def test_reports_stay_in_the_jvm(spark, tables, job):
    plan = physical(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)
