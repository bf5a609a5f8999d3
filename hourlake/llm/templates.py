"""Find benchmark questions in documents, also with other numbers, names and units.

Windows of words that a document shares with a benchmark item are joined by hash, both
as they are and as templates, in which numbers, names and units turn into typed
placeholders.  Where template windows line up, each original value must stand for one
replaced value throughout, or the match is chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hourlake.llm.scratch import free_name, stored
from hourlake.llm.text import SpanHasher, mix, pieces, signed

WINDOW = 8
#: Words of a template window that must not be placeholders.
LITERALS = 5
#: Items with fewer words only match documents that consist of them: in longer texts, such
#: words are no sign of the item.
PHRASE = 3
#: Windows in line that make a match; items with fewer must match whole.
WINDOWS = 6
#: Benchmark windows that one pass over the documents holds in memory (8 bytes each).
BLOCK = 4_000_000
UNITS = frozenset(
    b"mm cm m km in ft yd mi mg g kg lb oz ml l s min h hr hours minutes seconds days weeks months years "
    b"meters metres miles kilometers grams kilograms pounds liters litres dollars euros cents percent $ % usd eur".split()
)
_MARKS = b".,;:!?()[]{}\"'`*_"
_NUMBER, _UNIT, _CAPITAL, _STOP = 1, 2, 4, 8
#: Placeholder codes for a number, a unit and a name.
_PLACEHOLDERS = np.array([0, 11, 22, 33], np.uint64)


class _Words(dict):
    """Each word's hash without marks and case, with its kind in the lowest four bits."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_MARKS) or word
        kind = _STOP * (word.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b":"))
        kind |= _NUMBER * any(48 <= b < 58 for b in core) | _UNIT * (core.lower() in UNITS) | _CAPITAL * core.istitle()
        code = self[word] = xxhash.xxh3_64_intdigest(core.lower()) >> 4 << 4 | kind
        return code


def template(words: list[bytes], known: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words, their template codes and types of placeholder (0: the word itself).

    A name is a capitalised word that does not start a sentence; a unit follows a
    number.
    """
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    kinds = (codes & np.uint64(15)).astype(np.uint8)
    before = np.append(np.uint8(_STOP), kinds[:-1])[: len(kinds)]
    number = kinds & _NUMBER > 0
    unit = ~number & (kinds & _UNIT > 0) & (before & _NUMBER > 0)
    name = ~number & ~unit & (kinds & _CAPITAL > 0) & (before & _STOP == 0)
    slots = number * 1 + unit * 2 + name * 3
    plain = codes >> np.uint64(4)
    return plain, np.where(slots > 0, _PLACEHOLDERS[slots], plain), slots


_FOUND = "at int, window long, slots array<string>, exact boolean, size int"


def _windows(only: np.ndarray | None, short: list[int]):
    """Windows as they are (``exact``) and as templates with enough literal words.

    Of items, all windows, or the whole item if it is shorter; of documents, those whose
    hash is in ``only``, also of the lengths in ``short``.  ``size`` is the text's words.
    """

    def held(hashes: np.ndarray) -> np.ndarray:
        if only is None:
            return np.ones(len(hashes), bool)
        return only[np.minimum(np.searchsorted(only, hashes), len(only) - 1)] == hashes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in pieces(batches, "text", 1 << 20):
            if len(known) > 100_000:
                known.clear()
            out: list[tuple] = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                words = text.split()
                size = len(words)
                plain, codes, slots = template(words, known)
                spans = SpanHasher(plain)
                found = []
                for length in [min(size, WINDOW)] if only is None else [*short, WINDOW]:
                    if 0 < length <= size and (length >= PHRASE or length == size):
                        hashes = mix(spans.every(length))
                        found.append((length, True, hashes, held(hashes)))
                if size >= WINDOW:
                    hashes = mix(SpanHasher(codes).every(WINDOW))
                    hits = held(hashes)
                    if hits.any():
                        open_slots = np.append(0, np.cumsum(slots > 0))
                        filled = open_slots[WINDOW:] - open_slots[:-WINDOW]
                        found.append((WINDOW, False, hashes, hits & (filled > 0) & (filled <= WINDOW - LITERALS)))
                for length, exact, hashes, hits in found:
                    for at in np.flatnonzero(hits).tolist():
                        values = [words[at + i].strip(_MARKS).lower() for i in np.flatnonzero(slots[at : at + length])]
                        values = [v.decode(errors="replace") for v in values]
                        out.append((key, at, int(hashes[at : at + 1].view(np.int64)[0]), values, exact, size))
            if out:
                kinds = [batch.column("key").type, pa.int32(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["key", "at", "window", "slots", "exact", "size"]
                )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Documents that hold benchmark items: ``row``, ``item_id`` and ``n_windows``.

    A document holds an item if ``WINDOWS`` windows (all, for shorter items) match in
    line.  Template windows count if each original value has one replacement within
    their run; windows that match word for word always count.  Items under ``WINDOW``
    words match word for word as a whole.  ``row`` is the hash of the document's id and
    text.  Null or empty texts and empty tables match nothing.  ``benchmark`` has the
    item column and the text column; a benchmark of any size is searched, in blocks.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).cast("binary").alias("text")
    )
    items = benchmark.where(F.col(text_column).isNotNull()).select(
        F.col(item_column).alias("key"), F.col(text_column).cast("binary").alias("text")
    )
    kind = benchmark.schema[item_column].dataType.simpleString()
    asked = stored(items.mapInArrow(_windows(None, []), f"key {kind}, {_FOUND}"), "items")
    short = sorted(r["size"] for r in asked.where(F.col("size") < WINDOW).select("size").distinct().collect())
    blocks = asked.select("window").distinct().count() // BLOCK + 1
    found = None
    for block in range(blocks):
        held = asked.select("window").distinct().where(F.pmod("window", F.lit(blocks)) == block).toPandas()
        wanted = np.sort(held["window"].to_numpy(np.int64).view(np.uint64))
        # With nothing to look for, one value that stands for no window.
        wanted = wanted if len(wanted) else np.zeros(1, np.uint64)
        part = texts.mapInArrow(_windows(wanted, short), f"key long, {_FOUND}").drop("exact", "size")
        found = part if found is None else found.unionByName(part)

    windows = F.greatest(F.lit(1), F.col("size") - WINDOW + 1)
    item = asked.select(
        "window", F.col("key").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"),
        "exact", windows.alias("windows"),
    ).distinct()
    line = ["row", "item_id", "windows", "shift"]
    met = found.join(item, "window").select(
        F.col("key").alias("row"), "item_id", "windows", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "exact",
        F.when(F.col("exact"), F.col("item_slots")).otherwise(F.col("slots")).alias("slots"), "item_slots",
    )
    # Another word in place of a literal one parts the windows before and after it; windows
    # that are left out for their many placeholders do not.
    in_line = Window.partitionBy(*line).orderBy("item_at")
    parted = F.coalesce(F.col("item_at") - F.lag("item_at").over(in_line) > WINDOW, F.lit(False)).cast("int")
    runs = (
        met.withColumn("parted", parted)
        .withColumn("run", F.sum("parted").over(in_line))
        .groupBy(*line, "run")
        .agg(
            F.size(F.collect_set("item_at")).alias("all"),
            F.size(F.collect_set(F.when(F.col("exact"), F.col("item_at")))).alias("exact"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "item_slots")))).alias("pairs"),
        )
    )
    agree = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))
    return (
        runs.groupBy(*line)
        .agg(F.sum(F.when(agree, F.col("all")).otherwise(F.col("exact"))).alias("n_windows"))
        .where(F.col("n_windows") >= F.least(F.lit(WINDOWS), "windows"))
        .groupBy("row", "item_id")
        .agg(F.max("n_windows").alias("n_windows"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    row = free_name(docs, "row")
    leaks = find_leaks(docs, benchmark, id_column, text_column).select(F.col("row").alias(row)).distinct()
    keyed = docs.withColumn(row, F.xxhash64(id_column, text_column))
    return keyed.join(leaks, row, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with a benchmark item in it, with the items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = leaks.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("n_windows").alias("n_windows"))
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id").join(items, "row").drop("row")
