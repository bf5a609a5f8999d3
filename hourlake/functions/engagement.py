"""Engagement predicates, per-type counts and rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.schemas import ENGAGEMENT_TYPES


def is_engagement(type_col: Column, types=None) -> Column:
    """Exact, case-sensitive test against the engagement types."""
    return type_col.isin(list(types or ENGAGEMENT_TYPES))


def type_counts(type_col: Column) -> list[Column]:
    """One count per engagement type, zero when nothing matches."""
    return [F.count_if(type_col == t).alias(name) for t, name in ENGAGEMENT_TYPES.items()]


def engagement_count(type_col: Column, name: str = "engagement_events") -> Column:
    """Rows of any engagement type."""
    return F.count_if(is_engagement(type_col)).alias(name)


def pct_half_up(part: Column, whole: Column) -> Column:
    """part * 100 / whole rounded half up to two decimals, exactly.

    Integer arithmetic avoids binary floating point: the result is
    floor((part * 20000 + whole) / (2 * whole)) / 100.
    """
    num = part.cast("long") * 20000 + whole.cast("long")
    den = whole.cast("long") * 2
    hundredths = (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return hundredths.cast("double") / 100.0
