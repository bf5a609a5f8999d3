"""Words, hashes and content-chosen anchors of texts, vectorised per document.

Words are maximal runs of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return),
which is exactly what ``bytes.split()`` yields for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

#: Odd multiplier of the polynomial span hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return text.split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order looks random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        table = _tables[base] = np.multiply.accumulate(factors)
    return table[:count]


class SpanHasher:
    """Hashes of any span of a sequence of 64-bit codes, after one pass over it."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of that length, by start."""
        sums = self.sums[length:] - self.sums[: len(self.sums) - length]
        return sums * _powers(_INVERSE, len(sums))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the spans between the given bounds."""
        inverse = _powers(_INVERSE, len(self.sums))
        return (self.sums[ends] - self.sums[starts]) * inverse[starts]


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` consecutive grams, the position of the leftmost smallest."""
    values, places, covered = grams, np.arange(len(grams)), 1
    while covered < width:
        step = min(covered, width - covered)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        places = np.where(right, places[step:], places[:-step])
        covered += step
    return places


def signed(values: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark columns hold."""
    return values.view(np.int64)


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of the column at most.

    A single longer value is a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        parts = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
