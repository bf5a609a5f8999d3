"""Near-duplicate groups by SimHash, found through deletion-variant signatures.

A text's fingerprint has the majority of its shingles' hashes in every bit.  Two
fingerprints that differ in 4 bits at most differ in one bit at most in one of three
segments.  So each fingerprint is listed, segment by segment, under the segment's
bits with one of them left out, once for each bit: fingerprints to be linked meet
under such a signature, where all 64 bits are compared.

A signature with very many fingerprints is not compared.  Its fingerprints go to
another round, which cuts the bits outside that segment in three once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.components import connected
from hourlake.llm.scratch import settled, stored
from hourlake.llm.text import mix, pieces

#: Bits in which linked fingerprints may differ, and segments that leave one of them
#: with a single differing bit at most.
DISTANCE = 4
SEGMENTS = DISTANCE // 2 + 1
#: Fingerprints that are compared under one signature.
LARGEST = 50_000
#: With so few bits outside the segments cut so far, a signature has a bounded number of fingerprints.
_FEW_BITS = 12
_ALL = (1 << 64) - 1
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, width: int = 4, seed: int = 42) -> int:
    """Bits set in over half of the XXH64 hashes of a text's word n-grams.

    Repeated n-grams count each time; A-Z count as a-z.  A text with fewer words is
    one n-gram; one without words, or null, has the fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, width = b" ".join(tokens), min(width, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(ends) - width + 1].tolist()
    spans = zip(starts, ends[width - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in spans), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * counts > len(hashes)].sum(dtype=np.uint64))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", 1 << 20):
        found = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def segments(left: int) -> list[list[int]]:
    """The bits set in a mask, cut into neighbouring runs of about equal length."""
    bits = [b for b in range(64) if left >> b & 1]
    cuts = [len(bits) * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return [bits[a:b] for a, b in zip(cuts, cuts[1:])]


def signatures(found: np.ndarray, left: int, parent: int = 0) -> Iterator[tuple[np.ndarray, int]]:
    """Each deletion variant of the segments of the bits in ``left``, and the bits outside its segment."""
    for bits in segments(left):
        mask = sum(1 << b for b in bits)
        for b in bits:
            kept = np.uint64(mask & ~(1 << b))
            yield mix(mix(found & kept ^ np.uint64(parent)) + kept), left & ~mask


def _listed(found: np.ndarray, left: int, parent: int = 0) -> Iterator[pa.RecordBatch]:
    for keys, rest in signatures(found, left, parent):
        rest = np.full(len(found), rest, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, rest, found)], ["key", "rest", "fingerprint"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _listed(batch.column("fingerprint").to_numpy().view(np.uint64), _ALL)


def linking_pairs(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs at most ``DISTANCE`` bits apart that connect all such pairs, without spare ones."""
    rest = found
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= DISTANCE
            if near.any():
                yield from ((int(one), int(other)) for other in rest[near])
                reached += list(rest[near])
                rest = rest[~near]


def _whole_runs(batches: Iterator[pa.RecordBatch], largest: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Rows sorted by signature, in blocks that end where a signature does.

    A signature with more rows than ``largest`` is marked and comes in parts as it is
    read, so that no more than a batch and ``largest`` rows are held.
    """
    held, long = np.zeros((3, 0), np.int64), None
    for batch in batches:
        held = np.concatenate([held, [batch.column(c).to_numpy() for c in ("key", "rest", "fingerprint")]], axis=1)
        if long and held.shape[1]:
            same = (held[0] == long[0]) & (held[1] == long[1])
            end = held.shape[1] if same.all() else int(same.argmin())
            if end:
                yield held[:, :end], True
            held = held[:, end:]
        if not held.shape[1]:
            continue
        last = int(((held[0] == held[0, -1]) & (held[1] == held[1, -1])).argmax())
        if last:
            yield held[:, :last], False
        held, long = held[:, last:], None
        if held.shape[1] > largest and int(held[1, 0].view(np.uint64)).bit_count() > _FEW_BITS:
            long = tuple(held[:2, 0])
            yield held, True
            held = held[:, :0]
    if held.shape[1]:
        yield held, False


def _links(rows: np.ndarray, short: int = 6) -> np.ndarray:
    """Links among the fingerprints of each signature, as two rows of fingerprints."""
    found = rows[2].view(np.uint64)
    starts = np.flatnonzero(np.append(True, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)))
    lengths = np.diff(np.append(starts, len(found)))
    brief = np.repeat((lengths > 1) & (lengths <= short), lengths)
    owner = np.repeat(np.arange(len(starts)), lengths)[brief]
    few, pairs = found[brief], [np.zeros((2, 0), np.uint64)]
    for step in range(1, short):
        one, other = few[:-step], few[step:]
        near = (owner[:-step] == owner[step:]) & (np.bitwise_count(one ^ other) <= DISTANCE)
        pairs.append(np.stack([one[near], other[near]]))
    for start, length in zip(starts[lengths > short], lengths[lengths > short]):
        pairs += [np.array(p, np.uint64)[:, None] for p in linking_pairs(found[start : start + length])]
    return np.concatenate(pairs, axis=1)


def _compare(largest: int):
    """Links among the fingerprints of each signature, or further signatures if they are too many."""
    names = ["key", "rest", "fingerprint", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, long in _whole_runs(batches, largest):
            if long:
                key, rest = rows[:2, 0].view(np.uint64).tolist()
                for more in _listed(rows[2].view(np.uint64), rest, key):
                    none = pa.nulls(more.num_rows, pa.int64())
                    yield pa.RecordBatch.from_arrays([*more.columns, none, none], names)
                continue
            pairs = np.sort(_links(rows).view(np.int64), axis=0)
            none = pa.nulls(pairs.shape[1], pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(pairs[0]), pa.array(pairs[1])], names)

    return run


def linked_fingerprints(fingerprints: DataFrame, largest: int = LARGEST) -> DataFrame:
    """``a`` and ``b`` of links that connect all fingerprints at most ``DISTANCE`` bits apart.

    Takes distinct values in the column ``fingerprint``.  A group of alike
    fingerprints gives about as many links as it has members, not all its pairs.
    """
    listed, links = fingerprints.mapInArrow(_index, "key long, rest long, fingerprint long"), None
    while True:
        met = listed.repartition("key").sortWithinPartitions("key", "rest").mapInArrow(
            _compare(largest), "key long, rest long, fingerprint long, a long, b long"
        )
        met = stored(met, "signatures")
        found = met.where("a is not null").select("a", "b")
        links = found if links is None else links.unionByName(found)
        listed = met.where("key is not null").select("key", "rest", "fingerprint")
        if listed.isEmpty():
            return links


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by fingerprints at most ``DISTANCE`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (a long holding its 64 bits) and
    ``component_id``, the smallest id reachable by links, for every input row.  Texts
    without words, or null, have the fingerprint 0 and link like any other.  Repeated
    rows stay; null ids never name a group that has others; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints, f"doc_id {kind}, fingerprint long"), "fingerprints")
    # Copies meet in one row, combined before the shuffle.
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected(linked_fingerprints(firsts.select("fingerprint"))).withColumnRenamed("key", "fingerprint")
    linked = firsts.join(groups, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "root").select("fingerprint", "smallest")
    component = F.coalesce("smallest", "first").alias("component_id")
    # Stored, so that the join below can split a fingerprint with very many documents.
    components = stored(firsts.join(named, "fingerprint", "left").select("fingerprint", component), "components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def alike_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint, in hexadecimal, and the group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    groups = settled(lambda: fingerprint_groups(docs), "groups")
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
