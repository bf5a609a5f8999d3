"""Remove byte strings that recur in a corpus, found by sorting suffixes.

Anchors narrow the corpus to stretches that may recur (see :mod:`.repeats`).  In
each shard the suffixes of these stretches are sorted deep-shallow: a multikey
sort on the first bytes, then a blind trie for each group whose suffixes agree
that far.  Neighbours in the order that agree over a whole window repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.repeats import Units, covered, repeated_windows, with_row_key
from hourlake.llm.text import mix, pieces

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Bytes that the shallow sort compares, eight at a time.
SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings of equal length share."""
    if a == b:
        return len(a)
    difference = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (difference.bit_length() + 7) // 8


class BlindTrie:
    """A trie of equal-length strings that keeps only the depths where they part.

    A string is placed by walking down without looking at skipped bytes, comparing
    once with the leaf reached, and branching where the two first differ.
    """

    def __init__(self, text: bytes, item: int):
        self.root: list = [text, [item]]

    def add(self, text: bytes, item: int) -> None:
        node = self.root
        while len(node) == 3:
            # Any child will do where the byte is new: the comparison finds the depth.
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        leaf = node[0]
        depth = common_prefix(leaf, text)
        if depth == len(text):
            node[1].append(item)
            return
        node = self.root
        while len(node) == 3 and node[0] < depth:
            node = node[1][text[node[0]]]
        if len(node) == 3 and node[0] == depth:
            node[1][text[depth]] = [text, [item]]
        else:
            below = node[:]
            node[:] = [depth, {leaf[depth]: below, text[depth]: [text, [item]]}, None]

    def leaves(self) -> Iterator[list[int]]:
        """The items in order of their strings, those with equal strings together."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if len(node) == 2:
                yield node[1]
            else:
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))


def sorted_suffixes(suffixes: list[bytes]) -> Iterator[list[int]]:
    """Positions of equal-length strings in sorted order, equal strings together."""
    width = len(suffixes[0]) if suffixes else 0
    shallow = b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in suffixes)
    keys = np.frombuffer(shallow, ">u8").reshape(len(suffixes), SHALLOW // 8)
    order = np.lexsort(keys.T[::-1])
    ordered = keys[order]
    parts = np.flatnonzero((ordered[1:] != ordered[:-1]).any(axis=1)) + 1
    for group in np.split(order, parts) if len(order) else []:
        items = group.tolist()
        if len(items) == 1 or width <= SHALLOW:
            yield items
            continue
        trie = BlindTrie(suffixes[items[0]], items[0])
        for item in items[1:]:
            trie.add(suffixes[item], item)
        yield from trie.leaves()


def recurring_strings(texts: list[bytes], copies: list[int], length: int) -> list[list[int]]:
    """For each text, the starts of its ``length``-byte strings that occur more than once."""
    owners = [(text, start) for text, t in enumerate(texts) for start in range(len(t) - length + 1)]
    repeated: list[list[int]] = [[] for _ in texts]
    for equal in sorted_suffixes([texts[text][start : start + length] for text, start in owners]):
        if len(equal) > 1 or copies[owners[equal[0]][0]] > 1:
            for item in equal:
                text, start = owners[item]
                repeated[text].append(start)
    return repeated


def _byte_units(length: int) -> Units:
    return Units(
        length,
        max(1, length * 3 // 4),
        lambda text: text,
        lambda text: _CODES[np.frombuffer(text, np.uint8)],
        lambda text, start, end: text[start:end],
    )


def remove_recurring_strings(
    docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary: a cut may fall inside a
    character) for every input row.  All occurrences go, the first included, and
    strings are judged on the input, not on what is left.  A null text counts as
    empty; null and repeated ids are fine; other columns are ignored.
    """
    texts = with_row_key(docs, id_column, text_column)
    ranges = repeated_windows(texts, _byte_units(length), recurring_strings)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                counts.append(len(text))
                if found:
                    gone = covered(len(text), length, found)
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(text)
            numbers = [pa.array(c, pa.int64()) for c in (counts, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return texts.join(ranges, "row", "left").mapInArrow(remove, schema)


def string_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What string removal leaves of each document, as counts and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_recurring_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
