"""The events table: a date-partitioned Parquet table in the Spark catalog.

Writes go through the catalog so that Spark itself replaces and drops
partitions: a keyed upsert rewrites only the date partitions its batch
touches (dynamic partition overwrite) and drops those it leaves empty
(``ALTER TABLE ... DROP PARTITION``).  Partitions of other dates keep their
files.  Every write path rejects a row with a null id before anything is
committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import utc_date, utc_hour
from hourlake.operators.dedup import keep_last
from hourlake.operators.merge import merge_by_key
from hourlake.schemas import EVENT_COLUMNS, EVENTS
from hourlake.session import new_work_dir

# The table's column order: Spark keeps partition columns last.
TABLE_COLUMNS = [c for c in EVENT_COLUMNS if c != "date"] + ["date"]

_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENTS.fields)


def ensure_events_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create the date-partitioned events table if it does not exist.

    An existing table is left untouched.  With a location that already
    holds date partitions, those are registered as the table's contents.
    Returns the table's rows in the events column order.
    """
    loc = f" LOCATION '{location}'" if location else ""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_DDL}) USING parquet PARTITIONED BY (date){loc}")
    if not existed and location:
        spark.catalog.recoverPartitions(name)
    return read_events_table(spark, name)


def read_events_table(spark: SparkSession, name: str) -> DataFrame:
    """The table in the events column order."""
    return spark.table(name).select(*EVENT_COLUMNS)


def reject_null_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Fail the job on a null key; the check runs inside the write itself."""
    return df.withColumn(
        key,
        F.when(F.col(key).isNull(), F.raise_error(F.lit("events table: a row has a null id")))
        .otherwise(F.col(key)),
    )


def append_events(df: DataFrame, name: str) -> None:
    """Append rows (null ids rejected) to the table."""
    reject_null_ids(df).select(*TABLE_COLUMNS).write.insertInto(name)


def _materialize(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write a frame to a fresh folder under the shared root and read it back.

    This cuts the lineage, and it lets a job read a table and then overwrite
    the same table's partitions.
    """
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def on_dates(dates: Collection[dt.date | None]) -> Column:
    """True for rows of these partitions; null is a date of its own."""
    known = F.col("date").isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(False)) | F.col("date").isNull() if None in dates else known


def overwrite_dates(spark: SparkSession, rows: DataFrame, name: str, emptied: Collection[dt.date | None] = ()) -> None:
    """Replace the date partitions that rows fall on, and drop those named as emptied.

    The rows may come from the table itself: old files go only when all new ones are
    complete.  Rows are dealt out by date, so a date gets few files however many tasks
    wrote them, and a date that holds much is still written by several.
    """
    columns = spark.table(name).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.select(*columns).hint("rebalance", "date").write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for date in emptied:
        value = "NULL" if date is None else f"'{date.isoformat()}'"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (date = {value})")
    spark.catalog.refreshTable(name)


def upsert_events(
    spark: SparkSession,
    batch: DataFrame,
    name: str,
    order_by: Sequence[str] | None = None,
    also_rewrite: Collection[dt.date | None] = (),
) -> dict:
    """Persist a batch into the table by id, without duplicating ids.

    Steps: reject null ids; keep the last copy of each id (by `order_by`,
    the read position, or else by the values themselves); find the affected dates (the batch's and
    those of stored rows with a batch id); rewrite only those partitions, once, as
    the keyed merge of stored rows and batch; drop affected partitions left
    empty.  Replaying the same batch leaves the same rows.  Dates in
    `also_rewrite` are written anew as well, which merges their files.

    The run is not atomic across partitions and assumes a single writer.
    Returns counts for the run's log and the affected ``dates``.
    """
    checked = reject_null_ids(batch)
    checked = keep_last(checked, ["id"], order_by or EVENT_COLUMNS)
    staged, staged_path = _materialize(spark, checked.select(*EVENT_COLUMNS), "upsert-batch")
    table = read_events_table(spark, name)
    # One small aggregate gives the batch's rows per date and the stored rows they replace.
    counted = lambda rows, added: rows.select("date", F.lit(added).alias("added"), F.lit(1 - added).alias("replaced"))
    changes = counted(table.join(staged.select("id"), "id", "left_semi"), 0).unionByName(counted(staged, 1))
    per_date = changes.groupBy("date").agg(F.sum("added").alias("added"), F.sum("replaced").alias("replaced")).collect()
    dates = {r.date for r in per_date} | set(also_rewrite)
    dates = sorted(dates, key=lambda d: (d is not None, d))
    emptied = []
    if dates:
        # A date that only loses rows is left empty if it loses all; the count reads no column.
        losing = {r.date: r.replaced for r in per_date if not r.added}
        if losing:
            stored = table.where(on_dates(losing)).groupBy("date").count().collect()
            emptied = [r.date for r in stored if r["count"] == losing[r.date]]
        overwrite_dates(spark, merge_by_key(table.where(on_dates(dates)), staged, ["id"]), name, emptied)
    _remove_own_folder(spark, staged_path)
    return {
        "batch_rows": sum(r.added for r in per_date), "affected_partitions": len(dates),
        "dropped_partitions": len(emptied), "dates": dates,
    }


def fragmented_dates(spark: SparkSession, name: str, small_file_bytes: int = 4 << 20) -> set:
    """Dates whose partition holds several files that are small on average."""
    each = spark.table(name).select("date", "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = each.groupBy("date").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    return {r.date for r in sizes.where(F.col("files") > F.greatest(F.lit(1), F.col("bytes") / small_file_bytes)).collect()}


def repair_events_table(spark: SparkSession, name: str, small_file_bytes: int = 4 << 20) -> dict:
    """Mend repeated ids, rows under a wrong date and many small files, in place.

    Of each id, the row loaded last stays, whole; its date and hour become those of its
    event time.  Whole rows move only for ids that have a fault, and only partitions with
    a fault are written.  A second run finds nothing to do.  Returns what
    ``upsert_events`` returns.
    """
    table = read_events_table(spark, name)
    right = {"date": utc_date(F.col("created_at")), "hour": utc_hour(F.col("created_at"))}
    misfiled = F.lit(False)
    for column, value in right.items():
        misfiled = misfiled | ~F.col(column).eqNullSafe(value)
    by_id = table.groupBy("id").agg(F.count("*").alias("copies"), F.max(misfiled).alias("misfiled"))
    faulty = table.join(by_id.where("copies > 1 or misfiled").select("id"), "id", "left_semi")
    order = ["extracted_at", *[c for c in EVENT_COLUMNS if c not in ("id", "extracted_at")]]
    return upsert_events(spark, faulty.withColumns(right), name, order, fragmented_dates(spark, name, small_file_bytes))


def export_by_date(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Write events as a folder partitioned by date, replacing its contents.

    A null date goes to Spark's default partition.  Returns the folder read
    back with the events schema.
    """
    rows = reject_null_ids(events).select(*EVENT_COLUMNS).hint("rebalance", "date")
    rows.write.mode("overwrite").partitionBy("date").parquet(folder)
    return spark.read.schema(EVENTS).parquet(folder).select(*EVENT_COLUMNS)
