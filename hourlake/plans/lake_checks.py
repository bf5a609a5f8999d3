"""Jobs on the lake's listing, the host catalog and raw archive lines.

``lake_objects`` is a listing of the lake (relative path, size, time);
``hour_slots`` is the archive host's catalog; ``archive_lines`` holds the
archives' lines as text with their file and position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.json import json_object
from hourlake.operators import validation
from hourlake.operators.events import derive_time_columns, flatten_events, stamp_extracted_at
from hourlake.schemas import RAW_EVENT
from hourlake.session import new_work_dir, use_utc
from hourlake.sources import lake
from hourlake.sources.tables import read_table

RANGE_START = dt.date(2026, 1, 1)
RANGE_END = dt.date(2026, 1, 31)


def pending_hours(spark: SparkSession, tables: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Slots of [start, end] whose archive is not in the lake listing yet."""
    use_utc(spark)
    manifest = lake.hourly_manifest(spark, start, end)
    pending = lake.pending_hours(manifest, read_table(spark, tables, "lake_objects"))
    return pending.select("date", "hour", "rel_path")


def available_hours(spark: SparkSession, tables: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Slots of [start, end] whose archive is in the lake listing, with its size."""
    use_utc(spark)
    manifest = lake.hourly_manifest(spark, start, end)
    found = lake.available_hours(manifest, read_table(spark, tables, "lake_objects"))
    return found.select("date", "hour", "rel_path", "size_bytes")


_MANIFEST_SQL = """
WITH m AS (
  SELECT d::DATE AS date, h::BIGINT AS hour,
         'year=' || strftime(d, '%Y') || '/month=' || strftime(d, '%m') || '/day=' || strftime(d, '%d')
           || '/' || h || '.json.gz' AS rel_path
  FROM generate_series(DATE '2026-01-01', DATE '2026-01-31', INTERVAL 1 DAY) t(d), range(24) r(h)
)"""

PENDING_HOURS_SQL = _MANIFEST_SQL + """
SELECT date, hour, rel_path FROM m WHERE rel_path NOT IN (SELECT rel_path FROM lake_objects)
"""

AVAILABLE_HOURS_SQL = _MANIFEST_SQL + """
SELECT date, hour, m.rel_path, size_bytes FROM m JOIN lake_objects o ON o.rel_path = m.rel_path
"""


def slot_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of the host catalog: published, landed, empty, pending and failing slots."""
    use_utc(spark)
    slots = read_table(spark, tables, "hour_slots").withColumn(
        "rel_path", lake.lake_rel_path(F.col("slot_date"), F.col("slot_hour"))
    )
    listing = read_table(spark, tables, "lake_objects").select(
        "rel_path", F.col("size_bytes"), F.lit(True).alias("landed")
    )
    joined = slots.join(listing, "rel_path", "left")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    return joined.groupBy("slot_date").agg(
        F.count_if(F.col("status") == 200).alias("published_slots"),
        F.count_if(landed).alias("landed_slots"),
        F.count_if(landed & (F.col("size_bytes") == 0)).alias("empty_objects"),
        F.count_if((F.col("status") == 200) & ~landed).alias("pending_slots"),
        F.count_if(~F.col("status").isin(200, 404)).alias("failing_slots"),
    )


SLOT_COVERAGE_REPORT_SQL = """
WITH s AS (
  SELECT slot_date, status,
         'year=' || strftime(slot_date, '%Y') || '/month=' || strftime(slot_date, '%m') || '/day='
           || strftime(slot_date, '%d') || '/' || slot_hour || '.json.gz' AS rel_path
  FROM hour_slots),
j AS (SELECT s.*, o.rel_path IS NOT NULL AS landed, o.size_bytes FROM s LEFT JOIN lake_objects o USING (rel_path))
SELECT slot_date,
       count(*) FILTER (WHERE status = 200) AS published_slots,
       count(*) FILTER (WHERE landed) AS landed_slots,
       count(*) FILTER (WHERE landed AND size_bytes = 0) AS empty_objects,
       count(*) FILTER (WHERE status = 200 AND NOT landed) AS pending_slots,
       count(*) FILTER (WHERE status NOT IN (200, 404)) AS failing_slots
FROM j GROUP BY slot_date
"""


def quarantine_archive_lines(lines: DataFrame, folder: str, run_ts=None) -> tuple[DataFrame, DataFrame]:
    """Set aside the lines that would stop staging, and stage the others.

    Both kinds are written to the folder in one pass, and read back from there, so that
    what is staged is exactly what was not set aside.  Returns the quarantine (``file_path``,
    ``line_no``, ``reason`` and the ``line``, to mend it) and the staged events, which keep
    ``file_path`` and ``line_no``.  Blank lines are dropped.
    """
    spark = use_utc(lines.sparkSession)
    judged = validation.judge_lines(lines).where(~validation.is_blank(F.col("line")))
    judged = judged.select("file_path", "line_no", "reason", "line", F.col("reason").isNotNull().alias("bad"))
    judged.write.mode("overwrite").partitionBy("bad").parquet(folder)
    judged = spark.read.schema(judged.schema).parquet(folder)
    event = json_object(F.col("line"), RAW_EVENT)
    good = judged.where("not bad").select("file_path", "line_no", event.alias("event")).select("file_path", "line_no", "event.*")
    staged = derive_time_columns(flatten_events(good, keep=("file_path", "line_no")))
    return judged.where("bad").drop("bad"), stamp_extracted_at(staged, run_ts)


def validate_archive_lines(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every archive line that would stop staging, with the first reason, from the quarantine."""
    lines = read_table(spark, tables, "archive_lines")
    bad, _ = quarantine_archive_lines(lines, folder or new_work_dir(spark, "quarantine"))
    return bad.drop("line")


VALIDATE_ARCHIVE_LINES_SQL = r"""
WITH j AS (
  SELECT file_path, line_no, line,
         regexp_matches(line, '^\s*$') AS blank,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND regexp_matches(line, '^\s*\{.*\}\s*$')
              ELSE false END AS is_obj
  FROM archive_lines),
f AS (
  SELECT *, CASE WHEN is_obj THEN json_extract(line, '$.id') END AS id_j,
            CASE WHEN is_obj THEN json_extract(line, '$.created_at') END AS ts_j
  FROM j),
r AS (
  SELECT file_path, line_no,
         CASE WHEN blank THEN NULL
              WHEN NOT is_obj THEN 'invalid_json'
              WHEN id_j IS NULL OR json_type(id_j) = 'NULL' THEN 'missing_id'
              WHEN ts_j IS NOT NULL AND json_type(ts_j) <> 'NULL'
                   AND NOT regexp_full_match(coalesce(ts_j ->> '$', ''),
                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN 'bad_created_at'
         END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level fields of valid archive lines, how often, and whether staging reads them."""
    return validation.top_level_keys(read_table(spark, tables, "archive_lines"))


SCHEMA_DRIFT_REPORT_SQL = r"""
WITH v AS (SELECT file_path, line_no, line FROM archive_lines
           WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND regexp_matches(line, '^\s*\{.*\}\s*$')
                      ELSE false END),
k AS (SELECT DISTINCT file_path, line_no, unnest(json_keys(line)) AS key_name FROM v)
SELECT key_name, count(*) AS line_count,
       key_name IN ('id', 'type', 'repo', 'actor', 'created_at') AS declared
FROM k GROUP BY key_name
"""


def slot_publication_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of the host catalog: how long after its hour each file appeared.

    The delay of a published slot is published_at minus the end of its hour,
    in minutes.  late_slots counts files that appeared more than an hour
    after their hour ended.
    """
    use_utc(spark)
    slots = read_table(spark, tables, "hour_slots").where(F.col("status") == 200)
    hour_end = F.unix_seconds(F.to_timestamp(F.col("slot_date"))) + (F.col("slot_hour") + 1) * 3600
    delay = ((F.unix_seconds(F.col("published_at")) - hour_end) / 60.0).alias("delay_minutes")
    return slots.select("slot_date", delay).groupBy("slot_date").agg(
        F.count(F.lit(1)).alias("published_slots"),
        F.avg("delay_minutes").alias("avg_delay_minutes"),
        F.max("delay_minutes").alias("max_delay_minutes"),
        F.count_if(F.col("delay_minutes") > 60).alias("late_slots"),
    )


SLOT_PUBLICATION_DELAY_SQL = """
WITH d AS (
  SELECT slot_date,
         (epoch(published_at) - (epoch(slot_date::TIMESTAMP) + (slot_hour + 1) * 3600)) / 60.0 AS delay_minutes
  FROM hour_slots WHERE status = 200)
SELECT slot_date, count(*) AS published_slots, avg(delay_minutes) AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes, count(*) FILTER (WHERE delay_minutes > 60) AS late_slots
FROM d GROUP BY slot_date
"""
