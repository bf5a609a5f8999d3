"""Exact medians of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """The median of a whole-number column per group, as ``median``.

    Values are counted in bins of the given width first.  Running totals over a
    group's bins tell which one or two hold its middle values, and only the distinct
    values of those bins are put in order, so a group never meets in one task.
    Null values are ignored; keys must not be null.
    """
    keys = list(keys)
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("bin", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = counted.groupBy(*keys, "bin").agg(F.sum("n").alias("n")).select(
        *keys, "bin", "n", F.sum("n").over(group).alias("total"), earlier(group.orderBy("bin")).alias("before")
    )
    # Places of the two middle values, counted from 0; the same one if the count is odd.
    middle = [F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)]
    holds = lambda place: ((F.col("before") <= place) & (place < F.col("before") + F.col("n"))).cast("int")
    wanted = bins.where(holds(middle[0]) + holds(middle[1]) > 0).drop("n").withColumnRenamed("before", "bin_before")
    inside = counted.join(wanted, [*keys, "bin"]).withColumn(
        "before", F.col("bin_before") + earlier(Window.partitionBy(*keys, "bin").orderBy(value))
    )
    share = (holds(middle[0]) + holds(middle[1])) * F.col(value)
    return inside.groupBy(*keys).agg((F.sum(share) / 2).alias("median"))
