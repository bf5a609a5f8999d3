"""Keep one row per key, chosen by read order.

A key's winning row is found with a grouped ``max_by`` / ``min_by`` over the
order columns rather than a window: the aggregate combines map-side, so a key
that holds a large share of all rows is reduced within each input partition
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    chooser = F.max_by if last else F.min_by
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(chooser(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]).select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in `order_by` (nulls sort first)."""
    return _pick(df, keys, order_by, last=True)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least in `order_by`."""
    return _pick(df, keys, order_by, last=False)
