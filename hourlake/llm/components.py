"""Connected components of links between keys, by contracting the graph round by round."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourlake.llm.scratch import stored

#: Links that a task joins before it passes the groups on.  The bound affects speed and memory alone.
LINKS_PER_TASK = 200_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the same keys, each to the first key of the group that the task's links form."""
    nearer: dict[tuple, tuple] = {}

    def first(key: tuple) -> tuple:
        while nearer.setdefault(key, key) != key:
            nearer[key] = nearer[nearer[key]]
            key = nearer[key]
        return key

    def links(kind: pa.DataType) -> pa.RecordBatch:
        ends = [(key[1], first(key)[1]) for key in nearer]
        a, b = zip(*((a, b) for a, b in ends if a != b))
        return pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    seen = 0
    for batch in batches:
        place_a, a, place_b, b = (column.to_pylist() for column in batch.columns)
        for one, other in zip(zip(place_a, a), zip(place_b, b)):
            one, other = first(one), first(other)
            nearer[max(one, other)] = min(one, other)
        seen += batch.num_rows
        if seen >= LINKS_PER_TASK:
            yield links(batch.schema.field("a").type)
            nearer.clear()
            seen = 0
    if nearer:
        yield links(batch.schema.field("a").type)


def connected(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` of every key in a link; linked keys share a root.

    Takes one row per link with the columns ``a`` and ``b``.  Each round, every key
    moves to the neighbour (or itself) that comes first in an order drawn anew, and
    links between keys that met vanish, so that few rounds suffice for chains and
    stars alike.  Each task joins its own links first, so all that fit in one task
    meet in one round.  The neighbour is a grouped minimum, which combines before the
    shuffle: a key with very many links never gathers them in one task.
    """
    left = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    kind = links.schema["a"].dataType.simpleString()
    moves = []
    while count := left.count():
        place = lambda key: F.xxhash64(F.lit(len(moves)), key)
        order = lambda key: F.struct(place(key), F.col(key))
        placed = left.select(place("a").alias("place_a"), "a", place("b").alias("place_b"), "b")
        near = placed.coalesce(count // LINKS_PER_TASK + 1).mapInArrow(_joined, f"a {kind}, b {kind}")
        ends = near.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        nearest = ends.groupBy(F.col("a").alias("key")).agg(F.min_by("b", order("b")).alias("b"))
        stays = order("key") < order("b")
        moves.append(stored(nearest.select("key", F.when(stays, F.col("key")).otherwise(F.col("b")).alias("root")), "moves"))
        to = {end: moves[-1].select(F.col("key").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"}
        moved = left.join(to["a"], "a").join(to["b"], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        left = stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("key"), F.col("b").alias("root"))
    roots = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("key").alias("root"), F.col("root").alias("last"))
        roots = roots.join(later, "root", "left").select("key", F.coalesce("last", "root").alias("root"))
    return roots
