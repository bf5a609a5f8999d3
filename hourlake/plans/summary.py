"""A stored table of daily event counts per repository, kept in step with the events table.

Dashboards read it instead of counting all events on each request: its counts per
repository, summed over dates, are those of the engagement report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.engagement import type_counts
from hourlake.schemas import ENGAGEMENT_TYPES
from hourlake.sources.events_table import on_dates, overwrite_dates, read_events_table

_COUNTS = ["total_events", *ENGAGEMENT_TYPES.values()]
SUMMARY_COLUMNS = ["date", "repo_name", *_COUNTS]


def daily_counts(events: DataFrame) -> DataFrame:
    """Events, in total and of each engagement type, per date and exact repository name."""
    counts = events.groupBy("date", "repo_name").agg(F.count(F.lit(1)).alias("total_events"), *type_counts(F.col("type")))
    return counts.select(*SUMMARY_COLUMNS)


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    """The stored counts."""
    return spark.table(summary).select(*SUMMARY_COLUMNS)


def refresh_summary(
    spark: SparkSession, events: str, summary: str, dates: Collection[dt.date | None] | None = None
) -> DataFrame:
    """Count anew the dates that a load touched, and store them in the summary table.

    `dates` are those that ``upsert_events`` returns, which include dates that events moved
    away from.  Without them, or if the table does not exist yet, all dates are counted.
    A date left without events loses its partition.  Returns the summary.
    """
    if not spark.catalog.tableExists(summary):
        counts = ", ".join(f"{c} BIGINT" for c in _COUNTS)
        spark.sql(f"CREATE TABLE {summary} (repo_name STRING, {counts}, date DATE) USING parquet PARTITIONED BY (date)")
        dates = None
    chosen = F.lit(True) if dates is None else on_dates(dates)
    source, stored = read_events_table(spark, events).where(chosen), spark.table(summary).where(chosen)
    # Dates are partitions of both tables, so neither list reads a column.
    present, known = ({r.date for r in t.select("date").distinct().collect()} for t in (source, stored))
    if present or known:
        overwrite_dates(spark, daily_counts(source), summary, known - present)
    return read_summary(spark, summary)
