"""Find every window of units (words or bytes) that starts more than once in a corpus.

A window is ``length`` consecutive units of one document.  Comparing all windows
of all documents would shuffle the corpus many times over, so the search narrows:

1. Every window has an *anchor*: its leftmost smallest gram of ``gram`` units by
   hash.  Equal windows have equal anchors.  Consecutive windows with the same
   anchor form a *run*; only runs are shuffled, about one for every few units.
2. Runs whose anchor gram occurs once hold no repeated window and go.
3. Runs with wholly equal text repeat in full.  Copies collapse here, before any
   text moves, so a passage copied a million times costs one row.
4. One text of each different run with a shared anchor is resolved window by
   window, in shards, by the caller's exact text matcher.  Anchors with very many
   different surroundings are resolved by counting window hashes instead, which
   needs no group in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourlake.llm.scratch import stored
from hourlake.llm.text import SpanHasher, anchors, mix, pieces, signed

RUN = "key long, whole long, row long, first int, last int"
SPAN = "shard long, row long, first int, last int, copies long, hash long, text binary"
#: Different runs of one anchor beyond which window hashes are counted instead.
WIDE_ANCHOR = 5_000
#: Runs per shard of the text matcher, of which about one in thirty needs it.
RUNS_PER_SHARD = 50_000


@dataclass(frozen=True)
class Units:
    """How a text divides into units.

    ``split`` gives a text's units, ``codes`` a 64-bit code for each unit, ``cut``
    the text of the units between two positions.
    """

    length: int
    gram: int
    split: Callable[[bytes], object]
    codes: Callable[[object], np.ndarray]
    cut: Callable[[object, int, int], bytes]


#: Takes texts, their numbers of copies and the window length; returns for each
#: text the window starts that occur more than once.
Matcher = Callable[[list[bytes], list[int], int], list[list[int]]]


def with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row``, ``doc_id`` and ``text`` (binary, null as empty).

    Rows repeated in full share a key; their windows count once for each row.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"),
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
    )


def _runs(units: Units):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = []
            rows = batch.column("row").to_pylist()
            for row, text in zip(rows, batch.column("text").to_pylist()):
                codes = units.codes(units.split(text))
                if len(codes) < units.length:
                    continue
                hasher = SpanHasher(codes)
                grams = mix(hasher.every(units.gram))
                places = anchors(grams, units.length - units.gram + 1)
                first = np.flatnonzero(np.diff(places, prepend=-1))
                last = np.append(first[1:], len(places)) - 1
                place = places[first]
                # Equal only if the texts and the anchor's place in them are.
                shape = ((place - first) << 20) + (last - first)
                whole = mix(hasher.spans(first, last + units.length) + mix(shape.astype(np.uint64)))
                found.append((signed(grams[place]), signed(whole), np.full(len(first), row), first, last))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                columns[3:] = [c.astype(np.int32) for c in columns[3:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["key", "whole", "row", "first", "last"]
                )

    return find


def _spans(units: Units):
    """The text of each requested run, or the hashes of its windows for wide anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found: list[tuple] = []
            wanted = batch.column("wanted").to_pylist()
            for row, text, runs in zip(
                batch.column("row").to_pylist(), batch.column("text").to_pylist(), wanted
            ):
                parts = units.split(text)
                hashes = None
                for run in runs:
                    first, last = run["first"], run["last"]
                    if run["wide"]:
                        if hashes is None:
                            hashes = signed(mix(SpanHasher(units.codes(parts)).every(units.length)))
                        found += [
                            (None, row, at, at, run["copies"], int(hashes[at]), None)
                            for at in range(first, last + 1)
                        ]
                    else:
                        span = units.cut(parts, first, last + units.length)
                        found.append((run["shard"], row, first, last, run["copies"], None, span))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), _SPAN_TYPES)], _SPAN_NAMES
                )

    return cut


_SPAN_NAMES = ["shard", "row", "first", "last", "copies", "hash", "text"]
_SPAN_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def _matched(units: Units, matcher: Matcher):
    def match(shard: pa.Table) -> pa.Table:
        copies = shard.column("copies").to_pylist()
        starts = matcher(shard.column("text").to_pylist(), copies, units.length)
        rows, firsts = shard.column("row").to_pylist(), shard.column("first").to_pylist()
        found = [
            (row, first + at)
            for row, first, n, repeated in zip(rows, firsts, copies, starts)
            if n == 1
            for at in repeated
        ]
        row, first = zip(*found) if found else ((), ())
        first = pa.array(first, pa.int32())
        return pa.table({"row": pa.array(row, pa.int64()), "first": first, "last": first})

    return match


def repeated_windows(texts: DataFrame, units: Units, matcher: Matcher) -> DataFrame:
    """Per row key with any, ``ranges``: first and last starts of its repeated windows.

    ``texts`` comes from :func:`with_row_key`.  Ranges may overlap and come in no
    order.
    """
    runs = stored(texts.select("row", "text").mapInArrow(_runs(units), RUN), "runs")
    shards = runs.count() // RUNS_PER_SHARD + 1
    # Counts are stored before they are joined: only then can Spark split the rows of
    # a key that very many documents share.
    keys = stored(runs.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    shared = stored(runs.join(keys, "key"), "shared-runs")

    wholes = shared.groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("run")
    )
    wholes = stored(wholes, "different-runs")
    full = shared.join(wholes.where("copies > 1").select("key", "whole"), ["key", "whole"]).select(
        "row", "first", "last"
    )
    kinds = wholes.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        wholes.join(kinds, "key")
        .select(
            "run.row",
            F.struct(
                F.pmod("key", F.lit(shards)).alias("shard"),
                "run.first",
                "run.last",
                "copies",
                (F.col("kinds") > WIDE_ANCHOR).alias("wide"),
            ).alias("run"),
        )
        .groupBy("row")
        .agg(F.collect_list("run").alias("wanted"))
    )
    # One of the rows that share a key is enough: their texts are the same.
    spans = stored(texts.join(wanted, "row").mapInArrow(_spans(units), SPAN), "spans")
    matched = (
        spans.where("text is not null")
        .groupBy("shard")
        .applyInArrow(_matched(units, matcher), "row long, first int, last int")
    )
    wide = spans.where("hash is not null").select("hash", "row", "first", "last", "copies")
    repeated = wide.groupBy("hash").agg(F.sum("copies").alias("total")).where("total > 1").select("hash")
    counted = wide.join(repeated, "hash").select("row", "first", "last")
    return (
        full.unionByName(matched)
        .unionByName(counted)
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    )


def covered(count: int, length: int, ranges: list[dict] | None) -> np.ndarray:
    """Which of a text's units lie in a repeated window."""
    edges = np.zeros(count + 1, np.int64)
    if ranges:
        np.add.at(edges, [r["first"] for r in ranges], 1)
        np.add.at(edges, [r["last"] + length for r in ranges], -1)
    return np.cumsum(edges[:-1]) > 0
