"""Bounded-memory summaries: heavy hitters by mergeable Misra-Gries counters.

Each input partition keeps at most ``k`` counters while it streams its
Arrow batches; the per-partition summaries (``k`` rows each at most) are
then summed per value.  With ``k`` counters per partition, every estimate
lies in ``[count - N/(k+1), count]`` where N is the number of rows, so a
threshold on the estimate finds every value above ``phi * N`` and none
below ``(phi - 1/(k+1)) * N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "value string, count long"


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition summaries of `column` as (value, count) rows, without nulls."""

    def summarize(batches):
        import pandas as pd

        counters: dict = {}
        for pdf in batches:
            for value, n in pdf[column].dropna().value_counts().items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and
                # drop the ones that reach zero: the batched Misra-Gries step.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        if counters:  # an empty frame would lack the text type
            yield pd.DataFrame({"value": list(counters.keys()), "count": list(counters.values())})

    return df.select(F.col(column).cast("string").alias(column)).mapInPandas(summarize, SUMMARY_SCHEMA)


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.01, k: int = 1000) -> DataFrame:
    """Values holding at least a `phi` share of rows, with estimated counts.

    Reports values whose estimate reaches ``phi * N - N/(k+1)``: none
    above the share is missed, and each estimate is within N/(k+1).
    """
    merged = misra_gries(df, column, k).groupBy(F.col("value").alias(column)).agg(F.sum("count").alias("est_events"))
    # N counts null values too.  It comes from a scan of its own that reads no
    # values, so the counters never meet in one task.
    rows = df.agg(F.count(F.lit(1))).scalar()
    return merged.where(F.col("est_events") >= rows * (phi - 1 / (k + 1)))
