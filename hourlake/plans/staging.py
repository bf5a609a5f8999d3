"""Staging jobs over the raw events extract (``raw_events``).

``raw_events`` holds one row per archive line as a declared nested schema
reads it, with the line's position in the lake: ``file_date``, ``file_hour``
and ``line_no``.  Read order is that position, and "last read" decides which
copy of a redelivered event id wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import parse_date
from hourlake.operators.dedup import keep_last
from hourlake.operators.events import (
    READ_POSITION,
    conform_columns as conform,
    derive_time_columns as derive,
    flatten_events as flatten,
    flatten_nested,
    stage_events as stage,
    stamp_extracted_at as stamp,
)
from hourlake.schemas import EVENT_COLUMNS
from hourlake.session import use_utc
from hourlake.sources.tables import read_table

RAW_TABLE = "raw_events"
MONTH_START = dt.date(2026, 1, 1)
MONTH_END = dt.date(2026, 1, 31)
FILES_START = dt.date(2026, 1, 10)
FILES_END = dt.date(2026, 1, 20)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, RAW_TABLE)


def flatten_events(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with repo.name and actor.login lifted to flat text columns."""
    return flatten(_raw(spark, tables), keep=READ_POSITION)


FLATTEN_EVENTS_SQL = """
SELECT file_date, file_hour, line_no, id, type, repo.name AS repo_name, actor.login AS actor_login, created_at
FROM raw_events
"""


def derive_time_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw row's event time as a UTC instant with its UTC date and hour."""
    raw = _raw(spark, tables).select(*READ_POSITION, "created_at")
    return derive(raw)


DERIVE_TIME_COLUMNS_SQL = """
SELECT file_date, file_hour, line_no, created_at::TIMESTAMPTZ AS created_at,
       (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date,
       hour(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::BIGINT AS hour
FROM raw_events
"""


def stamp_extracted_at(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Each raw row with the run's single load time."""
    return stamp(_raw(spark, tables).select(*READ_POSITION), run_ts)


def conform_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened raw rows forced to the events table's eight columns."""
    return conform(flatten(_raw(spark, tables), keep=READ_POSITION))


CONFORM_COLUMNS_SQL = """
SELECT id, type, repo.name AS repo_name, actor.login AS actor_login,
       created_at::TIMESTAMPTZ AS created_at, NULL::DATE AS date, NULL::BIGINT AS hour,
       NULL::TIMESTAMPTZ AS extracted_at
FROM raw_events
"""


def dedup_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    """One row per id: the copy read last (file date, hour, line)."""
    flat = flatten(_raw(spark, tables), keep=READ_POSITION)
    last = keep_last(flat, ["id"], READ_POSITION)
    return last.select("id", "type", "repo_name", "actor_login", "created_at", *READ_POSITION)


DEDUP_KEEP_LAST_SQL = """
SELECT id, type, repo.name AS repo_name, actor.login AS actor_login, created_at, file_date, file_hour, line_no
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC, line_no DESC) = 1
"""


def union_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Two overlapping file-date batches concatenated, tagged with their number.

    Both batches come from one scan; each row is emitted once per batch
    whose range holds its file date, so the overlap appears twice.
    """
    raw = flatten(_raw(spark, tables), keep=READ_POSITION)
    batches = [
        (1, dt.date(2026, 1, 1), dt.date(2026, 1, 20)),
        (2, dt.date(2026, 1, 15), dt.date(2026, 1, 31)),
    ]
    tags = F.filter(
        F.array(*[
            F.when(F.col("file_date").between(parse_date(s), parse_date(e)), F.lit(n).cast("int"))
            for n, s, e in batches
        ]),
        lambda x: x.isNotNull(),
    )
    return raw.select(F.explode(tags).alias("batch"), *raw.columns)


UNION_BATCHES_SQL = """
SELECT 1::INTEGER AS batch, file_date, file_hour, line_no, id, type, repo.name AS repo_name,
       actor.login AS actor_login, created_at
FROM raw_events WHERE file_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-20'
UNION ALL
SELECT 2::INTEGER, file_date, file_hour, line_no, id, type, repo.name, actor.login, created_at
FROM raw_events WHERE file_date BETWEEN DATE '2026-01-15' AND DATE '2026-01-31'
"""


def stage_events(
    spark: SparkSession, tables: str, start=MONTH_START, end=MONTH_END, run_ts=None
) -> DataFrame:
    """Raw events to the eight typed columns, selected by UTC event date."""
    return stage(_raw(spark, tables), start, end, run_ts)


def stage_events_sql(start: str, end: str, run_ts: str) -> str:
    """SQL of stage_events for a range and a fixed run time."""
    return f"""
SELECT id, type, repo.name AS repo_name, actor.login AS actor_login,
       created_at::TIMESTAMPTZ AS created_at,
       (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date,
       hour(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::BIGINT AS hour,
       TIMESTAMPTZ '{run_ts}+00' AS extracted_at
FROM raw_events
WHERE (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE BETWEEN DATE '{start}' AND DATE '{end}'
"""


def stage_files_frame(raw: DataFrame, start, end, run_ts=None) -> DataFrame:
    """Events of the files dated in [start, end], one row per id, last read wins.

    Rows with a null event time are kept with null date and hour.  With no
    range, every file is staged.
    """
    in_range = raw
    if start is not None and end is not None:
        in_range = raw.where(F.col("file_date").between(parse_date(start), parse_date(end)))
    flat = flatten(in_range, keep=READ_POSITION)
    last = keep_last(flat, ["id"], READ_POSITION)
    return stamp(derive(last), run_ts).select(*EVENT_COLUMNS)


def stage_files(
    spark: SparkSession, tables: str, start=FILES_START, end=FILES_END, run_ts=None
) -> DataFrame:
    """Stage the events of the files dated in a range, one row per id."""
    return stage_files_frame(_raw(spark, tables), start, end, run_ts)


def stage_files_sql(start: str, end: str, run_ts: str) -> str:
    """SQL of stage_files for a range and a fixed run time."""
    return f"""
SELECT id, type, repo.name AS repo_name, actor.login AS actor_login,
       created_at::TIMESTAMPTZ AS created_at,
       (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date,
       hour(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::BIGINT AS hour,
       TIMESTAMPTZ '{run_ts}+00' AS extracted_at
FROM raw_events
WHERE file_date BETWEEN DATE '{start}' AND DATE '{end}'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC, line_no DESC) = 1
"""


def flatten_nested_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every nested field of the raw events as its own dotted column."""
    return flatten_nested(_raw(spark, tables))


FLATTEN_NESTED_EVENTS_SQL = """
SELECT id, type,
       actor.id AS "actor.id", actor.login AS "actor.login", actor.display_login AS "actor.display_login",
       actor.url AS "actor.url",
       repo.id AS "repo.id", repo.name AS "repo.name", repo.url AS "repo.url",
       org.id AS "org.id", org.login AS "org.login",
       payload, public, created_at, file_date, file_hour, line_no
FROM raw_events
"""
