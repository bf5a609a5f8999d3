"""Sessions and gaps per key, without sorting any key's whole history in one task.

Events are cut into (key, hour) buckets.  Inside a bucket a window finds
where a gap exceeds the limit; a second, much smaller window over one row
per bucket connects each bucket to the previous non-empty one.  A key that
holds a third of all rows is spread over as many tasks as it has active
hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int) -> DataFrame:
    """One row per session: key, session_start, session_end, events.

    A new session starts at a key's first event and wherever the silence
    since the previous event is longer than `gap_seconds` (a gap of exactly
    `gap_seconds` stays in the session).  session_end is the last event's
    time plus the gap.
    """
    gap_us = gap_seconds * 1_000_000
    ev = events.select(
        F.col(key).alias("k"),
        F.unix_micros(F.col(time_col)).alias("us"),
    ).withColumn("bucket", F.floor(F.col("us") / (BUCKET_SECONDS * 1_000_000)))

    in_bucket = Window.partitionBy("k", "bucket").orderBy("us")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("us").over(in_bucket)
    marked = ev.withColumn(
        "inner_start", F.when(prev.isNotNull() & (F.col("us") - prev > gap_us), F.col("us"))
    ).withColumn("inner_so_far", F.max("inner_start").over(running))

    buckets = marked.groupBy("k", "bucket").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.max("inner_start").alias("inner_last"),
    )
    across = Window.partitionBy("k").orderBy("bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_us").over(across)
    first_starts = prev_last.isNull() | (F.col("first_us") - prev_last > gap_us)
    linked = buckets.withColumn("first_start", F.when(first_starts, F.col("first_us"))).withColumn(
        "bucket_last_start", F.coalesce(F.col("inner_last"), F.col("first_start"))
    ).withColumn("carry_in", F.last("bucket_last_start", ignorenulls=True).over(before))

    starts = marked.join(linked.select("k", "bucket", "first_start", "carry_in"), ["k", "bucket"])
    session = F.coalesce(F.col("inner_so_far"), F.col("first_start"), F.col("carry_in"))
    return (
        starts.withColumn("start_us", session)
        .groupBy("k", "start_us")
        .agg(F.count(F.lit(1)).alias("events"), F.max("us").alias("last_us"))
        .select(
            F.col("k").alias(key),
            F.timestamp_micros("start_us").alias("session_start"),
            F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end"),
            F.col("events"),
        )
    )


def gaps(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Per key with at least two events: events, mean and longest gap in seconds.

    The mean is (last - first) / (events - 1); the longest gap is the
    largest difference between neighbouring times, found inside each
    (key, hour) bucket and between consecutive non-empty buckets.
    """
    ev = events.select(F.col(key).alias("k"), F.unix_micros(F.col(time_col)).alias("us")).withColumn(
        "bucket", F.floor(F.col("us") / (BUCKET_SECONDS * 1_000_000)))
    in_bucket = Window.partitionBy("k", "bucket").orderBy("us")
    buckets = (
        ev.withColumn("gap", F.col("us") - F.lag("us").over(in_bucket))
        .groupBy("k", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first_us"), F.max("us").alias("last_us"),
             F.max("gap").alias("inner_gap"))
    )
    across = Window.partitionBy("k").orderBy("bucket")
    spans = buckets.withColumn("cross_gap", F.col("first_us") - F.lag("last_us").over(across))
    out = spans.groupBy("k").agg(
        F.sum("n").alias("events"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap_us"),
    )
    return out.where(F.col("events") >= 2).select(
        F.col("k").alias(key),
        F.col("events").cast("long").alias("events"),
        ((F.col("last_us") - F.col("first_us")) / 1e6 / (F.col("events") - 1)).alias("mean_gap_seconds"),
        F.floor(F.col("max_gap_us") / 1_000_000).cast("long").alias("max_gap_seconds"),
    )
