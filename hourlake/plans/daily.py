"""The scheduled run: land, stage, upsert and publish, for a date range.

Each step is also a function of its own: ``land_archives`` (landing),
``load_range`` (staging by event date over the whole lake and the keyed
upsert) and
``table_jobs.register_report_views`` (publishing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators.events import stage_events
from hourlake.sources.lake import LAKE_ORDER
from hourlake.plans.summary import refresh_summary
from hourlake.plans.table_jobs import register_report_views
from hourlake.session import use_utc
from hourlake.sources import events_table, lake
from hourlake.sources.landing import Fetch, land_archives


def stage_lake_events(spark: SparkSession, lake_root: str, start, end, run_ts=None) -> DataFrame:
    """Stage lake events whose UTC event date lies in [start, end].

    Every lake file is read, since a late event can sit in a file of any other
    day; ``incremental_load`` is the way to read each file only once.  The batch
    keeps its read order (``LAKE_ORDER``) for deduplication.
    """
    use_utc(spark)
    return stage_events(lake.read_lake_ordered(spark, lake_root), start, end, run_ts, keep=LAKE_ORDER)


def load_range(spark: SparkSession, lake_root: str, table: str, start, end, run_ts=None) -> dict:
    """Stage the range's events and merge them into the table; returns the upsert counts."""
    batch = stage_lake_events(spark, lake_root, start, end, run_ts)
    events_table.ensure_events_table(spark, table)
    return events_table.upsert_events(spark, batch, table, order_by=LAKE_ORDER)


def run_daily(
    spark: SparkSession,
    base_url: str,
    lake_root: str,
    table: str,
    start,
    end,
    run_ts: dt.datetime | None = None,
    fetch: Fetch | None = None,
    engagement_view: str = "engagement_report_view",
    hourly_view: str = "hourly_report_view",
    summary_table: str | None = None,
) -> dict:
    """Land missing archives, stage by event date, upsert, publish the views.

    With a summary table, its counts of the dates that the load touched are renewed.

    A host error other than 404 fails the run before anything is staged.
    Returns the landing statuses and upsert counts for the run's log.
    """
    use_utc(spark)
    statuses = land_archives(spark, start, end, base_url, lake_root, fetch)
    landed = {r.status: r["count"] for r in statuses.groupBy("status").count().collect()}
    upserted = load_range(spark, lake_root, table, start, end, run_ts)
    if summary_table:
        refresh_summary(spark, table, summary_table, upserted["dates"])
    register_report_views(spark, table, engagement_view, hourly_view)
    return {"landing": landed, "upsert": upserted}
