"""Row-level operators that turn raw events into the flat events table.

None of these shuffles: they are projections and filters that Catalyst fuses
into the scan's stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.time import parse_date, parse_event_time, utc_date, utc_hour
from hourlake.schemas import EVENTS

# Columns that fix where a raw line sits in the lake; read order sorts on them.
READ_POSITION = ("file_date", "file_hour", "line_no")


def _field(df: DataFrame, struct: str, field: str) -> Column:
    """A nested field, or null when the struct or field is not in the schema."""
    if struct in df.columns:
        st = df.schema[struct].dataType
        if hasattr(st, "fieldNames") and field in st.fieldNames():
            return F.col(struct).getField(field)
    return F.lit(None).cast("string")


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift repo.name and actor.login to flat text columns.

    id and type are cast to text unchanged; a missing struct gives null.
    `keep` names extra columns (such as the read position) carried along.
    """
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("id").cast("string").alias("id"),
        F.col("type").cast("string").alias("type"),
        _field(raw, "repo", "name").alias("repo_name"),
        _field(raw, "actor", "login").alias("actor_login"),
        F.col("created_at"),
    )


def derive_time_columns(df: DataFrame, text_col: str = "created_at") -> DataFrame:
    """Replace event-time text by its UTC instant and add UTC date and hour."""
    ts = parse_event_time(F.col(text_col))
    return df.withColumn(text_col, ts).withColumns(
        {"date": utc_date(F.col(text_col)), "hour": utc_hour(F.col(text_col))}
    )


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """The load time of a run: captured once, in UTC, unless given."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def stamp_extracted_at(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Give every row the same load time, fixed as a literal in the plan.

    The time is taken once on the driver, so re-evaluating the DataFrame
    (a retried task, a second action) yields the same value.
    """
    ts = run_timestamp(run_ts)
    return df.withColumn("extracted_at", timestamp_literal(ts))


def timestamp_literal(ts: dt.datetime) -> Column:
    """A UTC instant as a literal, independent of the session time zone."""
    return F.to_timestamp(F.lit(ts.isoformat(sep="T") + "Z"))


def conform_columns(df: DataFrame) -> DataFrame:
    """Force a frame to the events table's eight columns, order and types.

    Present columns are cast, absent ones are null, extras are dropped.  A
    text created_at is parsed to its UTC instant.
    """
    cols = []
    for field in EVENTS.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if field.name == "created_at" and df.schema["created_at"].dataType.typeName() == "string":
                c = parse_event_time(c)
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def filter_event_dates(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Keep rows whose date lies in [start, end]; a null date is dropped."""
    return df.where(F.col(date_col).between(parse_date(start), parse_date(end)))


def stage_events(raw: DataFrame, start, end, run_ts=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw events to the eight typed columns, selected by UTC event date.

    No deduplication happens here; rows with a null event time are dropped
    by the date filter.
    """
    flat = flatten_events(raw, keep=keep)
    timed = derive_time_columns(flat)
    staged = stamp_extracted_at(filter_event_dates(timed, start, end), run_ts)
    return staged.select(*keep, *[F.col(f.name) for f in EVENTS.fields])


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand every nested struct into top-level columns named by their path.

    ``actor.login`` becomes a column literally named ``actor.login``; arrays
    and maps stay whole.  One projection of field accesses, built by walking
    the schema, so it runs in the scan's stage.
    """
    from pyspark.sql.types import StructType

    cols = []

    def walk(col: Column, path: list[str], dtype) -> None:
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                walk(col.getField(field.name), path + [field.name], field.dataType)
        else:
            cols.append(col.alias(sep.join(path)))

    for field in df.schema.fields:
        walk(F.col(f"`{field.name}`"), [field.name], field.dataType)
    return df.select(*cols)


def union_batches(*frames: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Concatenate staged frames, keeping every row and its batch number (1, 2, ...).

    Columns are matched by name; a column missing from a frame is null
    there.  Deduplication is left to a later step that orders by batch.
    """
    tagged = [f.withColumn(batch_col, F.lit(i).cast("int")) for i, f in enumerate(frames, start=1)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(batch_col, *[c for c in out.columns if c != batch_col])
