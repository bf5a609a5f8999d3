"""Jobs that merge staged batches into the events table and publish views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators.dedup import keep_last
from hourlake.operators.events import READ_POSITION, stage_events
from hourlake.operators.merge import difference_by_key, key_moves, merge_by_key
from hourlake.plans.staging import stage_files_frame
from hourlake.schemas import ENGAGEMENT_TYPES, EVENT_COLUMNS
from hourlake.session import new_work_dir, use_utc
from hourlake.sources import events_table
from hourlake.sources.tables import read_table

RUN_TS = dt.datetime(2026, 2, 1)
BATCH_START = dt.date(2026, 1, 10)
BATCH_END = dt.date(2026, 1, 20)


def event_date_batch(raw: DataFrame, start, end, run_ts=None) -> DataFrame:
    """stage_events of a range, keeping the read position for deduplication."""
    return stage_events(raw, start, end, run_ts, keep=READ_POSITION)


def deduplicated_batch(raw: DataFrame, start, end, run_ts=None) -> DataFrame:
    """A range's events by event date, one row per id, last read copy wins."""
    batch = event_date_batch(raw, start, end, run_ts)
    return keep_last(batch, ["id"], READ_POSITION).select(*EVENT_COLUMNS)


def merge_batch(spark: SparkSession, tables: str, start=BATCH_START, end=BATCH_END, run_ts=RUN_TS) -> DataFrame:
    """The events table merged with the files of [start, end] by id.

    The batch is stage_files (one row per id, last read wins); each of its
    rows replaces every stored row of that id, and new ids are added.
    """
    use_utc(spark)
    target = read_table(spark, tables, "core_events").select(*EVENT_COLUMNS)
    source = stage_files_frame(read_table(spark, tables, "raw_events"), start, end, run_ts)
    return merge_by_key(target, source, ["id"])


def key_moves_report(
    spark: SparkSession, tables: str, start=BATCH_START, end=BATCH_END, run_ts=RUN_TS
) -> DataFrame:
    """Stored events whose date partition changes when the batch is merged."""
    use_utc(spark)
    target = read_table(spark, tables, "core_events")
    batch = deduplicated_batch(read_table(spark, tables, "raw_events"), start, end, run_ts)
    return key_moves(target, batch, "id", "date")


KEY_MOVES_REPORT_SQL = """
WITH b AS (
  SELECT id, (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS new_date FROM raw_events
  WHERE (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC, line_no DESC) = 1)
SELECT DISTINCT c.id, c.date AS old_date, b.new_date FROM core_events c JOIN b USING (id)
WHERE c.date IS DISTINCT FROM b.new_date
"""


def upsert_range(spark: SparkSession, raw: DataFrame, table: str, start, end, run_ts=None) -> dict:
    """Stage a range by event date and upsert it into the table."""
    use_utc(spark)
    batch = event_date_batch(raw, start, end, run_ts)
    return events_table.upsert_events(spark, batch, table, order_by=READ_POSITION)


def export_events_by_date(
    spark: SparkSession, tables: str, folder: str | None = None, run_ts=RUN_TS
) -> DataFrame:
    """Stage every lake file (one row per id) and write it partitioned by date."""
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    staged = stage_files_frame(raw, None, None, run_ts)
    return events_table.export_by_date(spark, staged, folder or new_work_dir(spark, "export"))


def reconcile_events_table(spark: SparkSession, tables: str) -> DataFrame:
    """Events that loads missed, repeated or left outdated: the events table against the whole lake."""
    use_utc(spark)
    staged = stage_files_frame(read_table(spark, tables, "raw_events"), None, None, RUN_TS)
    compared = ["type", "repo_name", "actor_login", "created_at"]
    return difference_by_key(read_table(spark, tables, "core_events"), staged, "id", compared)


# --- report views -------------------------------------------------------------

_ENGAGEMENT_IN = ", ".join(f"'{t}'" for t in ENGAGEMENT_TYPES)
_TYPE_COUNTS = ",\n       ".join(f"count_if(type = '{t}') AS {c}" for t, c in ENGAGEMENT_TYPES.items())


def engagement_view_sql(table: str, max_pct: float = 95.0, limit: int = 20) -> str:
    """Spark SQL of the engagement report over a table."""
    return f"""
WITH stats AS (
  SELECT repo_name, count(*) AS total_events,
       {_TYPE_COUNTS},
       count_if(type IN ({_ENGAGEMENT_IN})) AS engagement_events
  FROM {table} GROUP BY repo_name),
pct AS (
  SELECT *, CAST((engagement_events * 20000 + total_events) div (2 * total_events) AS DOUBLE) / 100
         AS engagement_pct
  FROM stats)
SELECT * FROM pct WHERE engagement_pct < {max_pct}
ORDER BY engagement_events DESC, repo_name ASC NULLS LAST LIMIT {limit}
"""


def hourly_view_sql(table: str) -> str:
    """Spark SQL of the hourly report over a table."""
    return f"""
SELECT CAST(pmod(floor(unix_seconds(created_at) / 3600), 24) AS BIGINT) AS hour_of_day, count(*) AS total_events,
       {_TYPE_COUNTS}
FROM {table} GROUP BY 1 ORDER BY hour_of_day ASC NULLS FIRST
"""


def register_report_views(
    spark: SparkSession,
    table: str,
    engagement_view: str = "engagement_report_view",
    hourly_view: str = "hourly_report_view",
) -> tuple[str, str]:
    """Publish both reports as catalog views over the table.

    The views hold query text, so every read re-plans against the table's
    current partitions and files.  Registering again replaces them.
    """
    use_utc(spark)
    spark.sql(f"CREATE OR REPLACE VIEW {engagement_view} AS {engagement_view_sql(table)}")
    spark.sql(f"CREATE OR REPLACE VIEW {hourly_view} AS {hourly_view_sql(table)}")
    return engagement_view, hourly_view


def read_view(spark: SparkSession, view: str) -> DataFrame:
    """Rows of a published view."""
    return spark.table(view)


def _stage_files_sql(where: str) -> str:
    return f"""
  SELECT id, type, repo.name AS repo_name, actor.login AS actor_login, created_at::TIMESTAMPTZ AS created_at,
         (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date,
         hour(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::BIGINT AS hour,
         TIMESTAMPTZ '2026-02-01 00:00:00+00' AS extracted_at
  FROM raw_events {where}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC, line_no DESC) = 1"""


MERGE_BY_KEY_SQL = f"""
WITH s AS ({_stage_files_sql("WHERE file_date BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'")})
SELECT * FROM core_events WHERE id NOT IN (SELECT id FROM s)
UNION ALL SELECT * FROM s
"""

EXPORT_EVENTS_BY_DATE_SQL = _stage_files_sql("")

RECONCILE_EVENTS_TABLE_SQL = f"""
WITH s AS ({_stage_files_sql("")}),
t AS (SELECT id, count(*) AS n, any_value(struct_pack(type, repo_name, actor_login, created_at)) AS r FROM core_events GROUP BY id),
b AS (
  SELECT coalesce(t.id, s.id) AS id, n,
         CASE WHEN s.id IS NULL THEN 'not_in_lake' WHEN t.id IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' END AS status,
         list_filter([CASE WHEN r.type IS DISTINCT FROM s.type THEN 'type' END,
                      CASE WHEN r.repo_name IS DISTINCT FROM s.repo_name THEN 'repo_name' END,
                      CASE WHEN r.actor_login IS DISTINCT FROM s.actor_login THEN 'actor_login' END,
                      CASE WHEN r.created_at IS DISTINCT FROM s.created_at THEN 'created_at' END], lambda x: x IS NOT NULL) AS changed
  FROM t FULL JOIN s ON t.id = s.id)
SELECT id, coalesce(status, 'changed') AS status, coalesce(n, 0) AS table_rows,
       CASE WHEN status IS NULL THEN changed ELSE [] END AS changed_columns
FROM b WHERE status IS NOT NULL OR len(changed) > 0
"""
