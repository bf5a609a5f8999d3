"""Structured Streaming jobs over the raw-event feed and the lake.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted: file sources remember which files they have read, stateful
operators restore their state, and sinks are idempotent per micro-batch.
``trigger(availableNow=True)`` runs a job as a bounded catch-up; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.functions.engagement import type_counts
from hourlake.functions.time import parse_event_time
from hourlake.operators import validation
from hourlake.operators.dedup import keep_first, keep_last
from hourlake.operators.engagement import cap_engagement, top_by
from hourlake.operators.sessions import sessionize
from hourlake.operators.events import READ_POSITION, derive_time_columns, flatten_events, stamp_extracted_at
from hourlake.functions.engagement import pct_half_up
from hourlake.session import use_utc
from hourlake.sources import events_table
from hourlake.sources.lake import LAKE_ORDER, parse_lines_strict
from hourlake.streaming.feeds import has_updates, number_lines, order_lines, read_latest, run_available, write_updates

FLAT_EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("file_hour", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def flat_events(feed: DataFrame) -> DataFrame:
    """Raw-event rows flattened to the columns the streaming reports use."""
    return feed.select(
        F.col("id").cast("string").alias("id"), "type",
        F.col("repo.name").alias("repo_name"), F.col("actor.login").alias("actor_login"),
        F.col("actor.id").alias("actor_id"), "created_at", *READ_POSITION,
    )


# --- first copy of each id -------------------------------------------------------


def read_first_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``dedup_events`` has stored in a folder."""
    return spark.read.schema(FLAT_EVENT).option("recursiveFileLookup", "true").parquet(folder)


def first_copy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that ``dedup_events`` adds to a folder, as a stream."""
    return spark.readStream.schema(FLAT_EVENT).option("recursiveFileLookup", "true").parquet(folder)


def dedup_events(spark: SparkSession, feed: DataFrame, out_folder: str, checkpoint: str) -> DataFrame:
    """Add each id's first copy to a Parquet folder, once, and return the folder's rows.

    Of the copies in a micro-batch the first in read order counts; copies of ids that
    the folder holds are dropped, however late they come.  The folder itself is the
    memory of seen ids: a micro-batch reads its id column, and nothing is kept per id
    elsewhere.  A replayed micro-batch whose rows are stored adds nothing, so streams
    that follow the folder see each row once.
    """
    use_utc(spark)

    def add_new(batch: DataFrame, epoch: int) -> None:
        if has_updates(batch.sparkSession, epoch, out_folder):
            return
        seen = read_first_copies(batch.sparkSession, out_folder).select(F.col("id").alias("seen"))
        firsts = keep_first(batch, ["id"], READ_POSITION)
        new = firsts.join(seen, F.col("id").eqNullSafe(F.col("seen")), "left_anti")
        write_updates(new.select(*FLAT_EVENT.names), epoch, out_folder)

    run_available(flat_events(feed).writeStream.foreachBatch(add_new), checkpoint)
    return read_first_copies(spark, out_folder)


# --- windowed counts ---------------------------------------------------------------


HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("type", T.StringType()), T.StructField("events", T.LongType()),
])


def hourly_type_counts(spark: SparkSession, feed: DataFrame, out_folder: str, checkpoint: str) -> DataFrame:
    """Running event counts per one-hour event-time window and type.

    No watermark: an event a day or more late still lands in its window.
    The state is one counter per (hour, type), small next to the events.
    Each micro-batch stores the windows it changed; the result is the
    newest count of each window.
    """
    use_utc(spark)
    timed = feed.select("type", parse_event_time(F.col("created_at")).alias("t")).where(F.col("t").isNotNull())
    counts = timed.groupBy(F.window("t", "1 hour"), "type").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "type", "events")
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_updates(df, epoch, out_folder)),
        checkpoint,
    )
    return read_latest(spark, out_folder, ["window_start", "type"], HOURLY_COUNTS)


REPO_HOURS = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("repo_name", T.StringType()),
    T.StructField("events", T.LongType()),
])


def sliding_repo_activity(spark: SparkSession, firsts: DataFrame, out_folder: str, checkpoint: str) -> DataFrame:
    """Events per repository in 24-hour windows sliding every hour.

    The stream counts events per repository and hour; the windows are sums of the
    newest counts.  So an event changes one stored count, not 24, and only hourly
    counts are shuffled.
    """
    use_utc(spark)
    timed = firsts.select("repo_name", parse_event_time(F.col("created_at")).alias("t")).where(
        F.col("t").isNotNull() & F.col("repo_name").isNotNull())
    counts = timed.groupBy(F.window("t", "1 hour"), "repo_name").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("hour"), "repo_name", "events")
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_updates(df, epoch, out_folder)),
        checkpoint,
    )
    hours = read_latest(spark, out_folder, ["hour", "repo_name"], REPO_HOURS).repartition("repo_name")
    starts = F.sequence(F.col("hour") - F.expr("INTERVAL 23 HOURS"), F.col("hour"), F.expr("INTERVAL 1 HOUR"))
    windows = hours.select(F.explode(starts).alias("window_start"), "repo_name", "events")
    return windows.groupBy("window_start", "repo_name").agg(F.sum("events").alias("events")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 24 HOURS")).alias("window_end"), "repo_name", "events")


ENGAGEMENT_STATS = T.StructType([
    T.StructField("repo_name", T.StringType()), T.StructField("total_events", T.LongType()),
    T.StructField("pr_events", T.LongType()), T.StructField("issue_events", T.LongType()),
    T.StructField("issue_comment_events", T.LongType()), T.StructField("pr_review_comment_events", T.LongType()),
])


def engagement_report(spark: SparkSession, firsts: DataFrame, out_folder: str, checkpoint: str,
                      max_pct: float = 95.0, limit: int = 20) -> DataFrame:
    """The engagement report kept up to date over the first copies of events.

    The stream maintains per-repository counts (update mode, one state row
    per repository); the ranked report is read from the newest counts.
    """
    use_utc(spark)
    stats = firsts.groupBy("repo_name").agg(F.count(F.lit(1)).alias("total_events"), *type_counts(F.col("type")))
    run_available(
        stats.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_updates(df, epoch, out_folder)),
        checkpoint,
    )
    latest = read_latest(spark, out_folder, ["repo_name"], ENGAGEMENT_STATS)
    engaged = F.col("pr_events") + F.col("issue_events") + F.col("issue_comment_events") + F.col(
        "pr_review_comment_events")
    report = latest.withColumn("engagement_events", engaged).withColumn(
        "engagement_pct", pct_half_up(F.col("engagement_events"), F.col("total_events")))
    return top_by(cap_engagement(report, max_pct), "engagement_events", limit, "repo_name")


def actor_sessions(firsts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each actor's events into sessions broken by more than `gap_minutes` of silence.

    session_end is the last event plus `gap_minutes`; a gap of exactly
    `gap_minutes` stays in the session.  Computed per (actor, hour) bucket
    and then across buckets, so a very active actor is spread over many
    tasks.
    """
    timed = firsts.select("actor_id", parse_event_time(F.col("created_at")).alias("t")).where(
        F.col("t").isNotNull() & F.col("actor_id").isNotNull())
    return sessionize(timed, "actor_id", "t", gap_minutes * 60).select(
        "actor_id", "session_start", "session_end", "events")


# --- lake streams ------------------------------------------------------------------


def incremental_load(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    run_ts: dt.datetime | None = None,
    every: str | None = None,
):
    """Merge events of lake files not seen before into the events table.

    The file stream's checkpoint records which files are done, so a restart
    neither loses nor repeats a file, and late files are picked up whenever
    they land.  Each micro-batch is staged like ``stage_files`` (null event
    times kept), reduced to the last read copy of each id, and upserted; a
    later micro-batch wins over an earlier one.  One load time per run.

    By default the job catches up with the files present and stops; with
    `every` it keeps running and returns the streaming query.
    """
    use_utc(spark)
    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    events_table.ensure_events_table(spark, table)

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parse_lines_strict(order_lines(batch))
        raw = parsed.select(*[F.col("_e").getField(c).alias(c) for c in ("id", "type", "repo", "actor", "created_at")],
                            *LAKE_ORDER)
        flat = flatten_events(raw, keep=LAKE_ORDER)
        last = keep_last(flat, ["id"], LAKE_ORDER)
        staged = stamp_extracted_at(derive_time_columns(last), stamp)
        events_table.upsert_events(spark, staged, table)

    return run_available(lines.writeStream.foreachBatch(merge_batch), checkpoint, spark, every=every)


QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])
GOOD_LINES = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def quarantine_lines(spark: SparkSession, lines: DataFrame, good_folder: str, quarantine_folder: str,
                     checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Judge lines of newly landed files; bad ones go to quarantine, good ones on.

    The job never stops on a bad line.  Both outputs are written per
    micro-batch epoch, so a replayed batch replaces its own rows.
    """
    use_utc(spark)

    def route(batch: DataFrame, epoch: int) -> None:
        numbered = number_lines(batch).select(
            F.col("rel_path").alias("file_path"), "line_no", F.col("value").alias("line"))
        judged = validation.judge_lines(numbered, "line").cache()
        write_updates(judged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason"),
                      epoch, quarantine_folder)
        write_updates(judged.where(F.col("reason").isNull() & ~validation.is_blank(F.col("line"))).select(
            "file_path", "line_no", "line"), epoch, good_folder)
        judged.unpersist()

    run_available(lines.writeStream.foreachBatch(route), checkpoint)
    bad = spark.read.schema(T.StructType(QUARANTINE.fields + [T.StructField("epoch", T.LongType())])).parquet(
        quarantine_folder).drop("epoch")
    good = spark.read.schema(T.StructType(GOOD_LINES.fields + [T.StructField("epoch", T.LongType())])).parquet(
        good_folder).drop("epoch")
    return bad, good
