"""Keyed merge of a batch into a table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row.

    A source row replaces all target rows of its key, whole, even where its
    values are null or older.  Nothing else is removed; duplicate target
    rows of untouched keys stay.  Plans as one anti-join (the source's keys
    are broadcast at run time when small, otherwise both sides shuffle on
    the key) and a union.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def key_moves(target: DataFrame, batch: DataFrame, key: str = "id", part: str = "date") -> DataFrame:
    """Stored keys whose partition value changes under the batch.

    One row per (key, old value) where the old value differs from the
    batch's, nulls compared as values.
    """
    new = batch.select(F.col(key), F.col(part).alias("new_" + part))
    old = target.select(F.col(key), F.col(part).alias("old_" + part))
    moved = old.join(new, key).where(~F.col("old_" + part).eqNullSafe(F.col("new_" + part)))
    return moved.select(key, "old_" + part, "new_" + part).distinct()


def difference_by_key(table: DataFrame, lake: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys on which a table and its source disagree, and how.

    `lake` has one row per key.  ``status`` is 'not_in_lake' or 'missing' when one side lacks
    the key, 'repeated' when the table has several rows of it, and 'changed' when its row
    differs in the given columns, listed in ``changed_columns``; null equals null.
    ``table_rows`` counts the key's table rows.  The table's rows are grouped before the
    join, so repeated keys never multiply.
    """
    values = F.struct(*columns)
    stored = table.groupBy(key).agg(F.count(F.lit(1)).alias("table_rows"), F.min(values).alias("stored"))
    both = stored.join(lake.select(key, values.alias("source")), key, "full")
    differs = lambda c: F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c))
    changed = F.array_compact(F.array(*[differs(c) for c in columns]))
    status = (
        F.when(F.col("source").isNull(), "not_in_lake")
        .when(F.col("stored").isNull(), "missing")
        .when(F.col("table_rows") > 1, "repeated")
        .when(F.size(changed) > 0, "changed")
    )
    return both.withColumn("status", status).where("status is not null").select(
        key, "status", F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
        F.when(F.col("status") == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
