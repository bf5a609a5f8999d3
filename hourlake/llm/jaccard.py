"""Exact near-duplicate groups by Jaccard similarity of word shingles.

An inverted index over rare shingles finds which sets can be similar, as in prefix
filtering, but lists *units* of alike sets instead of single sets:

* Sets with the same smallest shingle in two orders of hashes form a unit (large units
  are split); sets that share a phrase alone seldom do.
  A shingle's index list holds one block per unit, with the bounds of its
  sets' sizes and positions; pairs of blocks whose bounds rule out the threshold are
  skipped whole, as are pairs of units that share too few shingles for their sizes.
* Small sketches of the sets rule out most pairs: two sets differ in at least as many
  shingles as their sketches in bits.  Each unit has an outline, one set's short sketch
  and how far the others are from it, which drops pairs of blocks as they are formed:
  phrases that unlike texts share connect no units, however large the corpus.  Sets of
  units that stay connected compare their own sketches.
* Sets connected by what is left form small clusters (large ones are split).  Each
  set moves to its cluster once and is compared exactly there.  A set linked to
  another takes over its group, so sets of one group are never compared again, and
  only links that join groups leave the task: never all pairs.

The order of shingles and the choice of units affect speed alone: two sets that
reach the threshold always share a shingle of their prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hourlake.llm.components import connected
from hourlake.llm.membership import likely_in
from hourlake.llm.scratch import free_name, settled, stored
from hourlake.llm.text import SpanHasher, mix, pieces, signed, word_hashes

#: Frequent shingles that sort last in the index.  The bound affects speed alone.
FREQUENT = 50_000
#: Sets of a unit before it is split, and sketches per task that compares them.
UNIT_SIZE = 2_000
SKETCHES_PER_SHARD = 4_000
#: Shingles of a cluster before it is split, and per task of the exact comparison.
SHINGLES_PER_SHARD = 2_000_000
#: Bits of the smallest sketches, and shingles from which they grow with the set.
_SKETCH, _SKETCHED = 1024, 2048
#: An odd factor, which puts hashes in another order.
_REORDER = np.uint64(0x9E3779B97F4A7C15)
#: Whole numbers of 64 bits in the short sketch of a unit's outline.
_OUTLINE = 8


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    return np.unique(mix(SpanHasher(word_hashes(tokens)).every(min(width, len(tokens)))))


def prefix_length(size: int, percent: int) -> int:
    """First shingles among which a set shares one with any set similar to it."""
    return size - (percent * size + 99) // 100 + 1


def sketch(found: np.ndarray) -> bytes:
    """Parities of how many of a set's hashes end in each value, as bits.

    Larger sets get longer sketches, as unlike sets would differ in too few bits else.
    """
    bits = _SKETCH << (len(found) // _SKETCHED).bit_length()
    counts = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def folded(bits: bytes) -> np.ndarray:
    """The short sketch that a longer one folds to, as signed numbers of 64 bits."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.int64).reshape(-1, _OUTLINE))


def _bits_apart(one: str, other: str) -> Column:
    """In how many bits two columns of short sketches differ."""
    return sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(_OUTLINE))


def _outlines(units: DataFrame) -> DataFrame:
    """Each unit's ``centre``, the short sketch of one of its sets, the ``radius`` in bits around it, and the ``largest`` size."""
    centre = F.first("short").over(Window.partitionBy("unit").orderBy("digest"))
    return units.select("unit", "size", "short", centre.alias("centre")).groupBy("unit").agg(
        F.first("centre").alias("centre"),
        F.max(_bits_apart("centre", "short")).alias("radius"),
        F.max("size").alias("largest"),
    )


class Sketches:
    """Sketches of several lengths, to compare one with many."""

    def __init__(self, sketches: list[bytes]):
        self.widths = np.fromiter(map(len, sketches), np.int64, len(sketches))
        self.levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        rows, bits = np.zeros(0, np.int64), None
        for width in np.unique(self.widths)[::-1].tolist():
            own = np.flatnonzero(self.widths == width)
            added = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
            # The halves of a longer sketch make the one of half its length.
            while bits is not None and bits.shape[1] > added.shape[1]:
                bits = bits[:, : bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2 :]
            rows, bits = np.append(rows, own), added if bits is None else np.concatenate([bits, added])
            places = np.zeros(len(sketches), np.int64)
            places[rows] = np.arange(len(rows))
            self.levels[width] = places, bits

    def apart(self, i: int, others: np.ndarray) -> np.ndarray:
        """In how many bits others differ from sketch ``i``, at the shorter length of the two."""
        common = np.minimum(self.widths[others], self.widths[i])
        found = np.zeros(len(others), np.int64)
        for width, (places, bits) in self.levels.items():
            chosen = common == width
            if chosen.any():
                found[chosen] = np.bitwise_count(bits[places[others[chosen]]] ^ bits[places[i]]).sum(axis=1, dtype=np.int64)
        return found


def _possible(i: int, others: np.ndarray, sizes: np.ndarray, sketches: Sketches, percent: int) -> np.ndarray:
    """Those of the other sets that sizes and sketches let be similar to set ``i``."""
    small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
    others = others[100 * small >= percent * large]
    return others[(100 + percent) * sketches.apart(i, others) <= (100 - percent) * (sizes[others] + sizes[i])]


def _frequent(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            sets = [shingles(t, width) for t in batch.column("text").to_pylist()]
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            many = counts >= 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(values[many])), pa.array(counts[many].astype(np.int64))], ["shingle", "sets"]
            )

    return count


def _describe(width: int, percent: int, frequent: np.ndarray, ranks: np.ndarray):
    """Size, digest, sketch, unit key and prefix of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            sizes, digests, sketches, shorts, units, prefixes = [], [], [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, width)
                sizes.append(len(found))
                if not len(found):
                    for column in (digests, sketches, shorts, units, prefixes):
                        column.append(None)
                    continue
                sketches.append(sketch(found))
                shorts.append(folded(sketches[-1]))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                units.append(int((found[0] ^ (found * _REORDER).min()) >> np.uint64(1)))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    rank = np.where(frequent[at] == found, ranks[at], 0)
                    found = found[np.argsort(rank, kind="stable")]
                prefixes.append(signed(found[: prefix_length(len(found), percent)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), pa.array(shorts, pa.list_(pa.int64())),
                 pa.array(units, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["row", "doc_id", "size", "digest", "sketch", "short", "unit", "prefix"],
            )

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index blocks of the sets in a batch: one row per unit and prefix shingle.

    ``rest`` bounds what a set holds from that shingle's position on.
    """
    for batch in batches:
        prefixes = batch.column("prefix")
        shingle = prefixes.flatten().to_numpy()
        if not len(shingle):
            continue
        lengths = prefixes.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]
        unit, size = batch.column("unit").to_numpy()[owner], batch.column("size").to_numpy()[owner]
        order = np.lexsort((shingle, unit))
        shingle, unit, size, rest = shingle[order], unit[order], size[order], (size - position)[order]
        starts = np.flatnonzero(np.append(True, (np.diff(shingle) != 0) | (np.diff(unit) != 0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(shingle[starts]), pa.array(unit[starts]), pa.array(np.minimum.reduceat(size, starts)),
             pa.array(np.maximum.reduceat(size, starts)), pa.array(np.maximum.reduceat(rest, starts))],
            ["shingle", "unit", "least", "most", "rest"],
        )


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    """How many hashes two sorted sets share."""
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    return int(np.count_nonzero(one[at] == other))


def joining_links(sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all groups of linked sets, without spare ones.

    Compares the first ``left`` sets with the others, or all with each other if
    ``left`` is 0.
    """
    count = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, count)
    sketches = Sketches(list(map(sketch, sets)))
    group = np.arange(count)
    links = []
    for i in range(left or count):
        others = np.arange(left or i + 1, count)
        for j in _possible(i, others[group[others] != group[i]], sizes, sketches, percent):
            if group[j] == group[i]:
                continue
            shared = _overlap(sets[i], sets[j])
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _cuts(shard: pa.Table) -> Iterator[tuple[int, int, int]]:
    """Bounds of each pair's rows in a sorted shard, and the size of its first side.

    That size is 0 for a unit compared with itself, which has side 0 alone.
    """
    pairs, sides = shard.column("pair").to_numpy(), shard.column("side").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(pairs)) + 1).tolist(), len(pairs)]
    for start, end in zip(cuts, cuts[1:]):
        yield start, end, int((sides[start:end] == 1).sum())


_ORDER = [("pair", "ascending"), ("side", "ascending"), ("digest", "ascending")]


def _alike(percent: int):
    """Pairs of sets that connect all that sketches let be similar."""

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_ORDER)
        sizes, digests = shard.column("size").to_numpy(), shard.column("digest").to_pylist()
        sketches = Sketches(shard.column("sketch").to_pylist())
        group = np.arange(len(sizes))
        links = []
        for start, end, left in _cuts(shard):
            for i in range(start, start + left if left else end):
                others = np.arange(start + left if left else i + 1, end)
                for j in _possible(i, others[group[others] != group[i]], sizes, sketches, percent):
                    if group[j] != group[i]:
                        links.append((digests[i], digests[j]))
                        group[start:end][group[start:end] == group[j]] = group[i]
            group[start:end] = np.arange(start, end)
        return _link_table(links)

    return run


def _link_table(links: list[tuple[bytes, bytes]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _connected(links: DataFrame) -> DataFrame:
    """``digest`` and ``group`` of every set in a link."""
    return connected(links).select(F.col("key").alias("digest"), F.col("root").alias("group"))


def _dealt(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Add ``tasks``, in which each member meets all others of its group.

    A group beyond the limit is split into parts, of which each two meet in a task.
    """
    weighed = members.groupBy("group").agg(F.sum(weight).alias("weight"))
    shards = (weighed.agg(F.sum("weight")).first()[0] or 0) // limit + 1
    parts = weighed.select("group", F.ceil(F.col("weight") / limit).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")

    def task(other: Column) -> Column:
        pair = F.xxhash64("group", F.least("part", other), F.greatest("part", other))
        side = F.when(F.col("part") == other, 0).when(F.col("part") < other, 1).otherwise(2)
        return F.struct(F.pmod(pair, F.lit(shards)).alias("shard"), pair.alias("pair"), side.alias("side"))

    tasks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), task)
    return members.join(parts, "group").withColumn("part", part).withColumn("tasks", tasks).drop("part", "parts")


def _compare(width: int, percent: int):
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_ORDER)
        digests, texts = shard.column("digest").to_pylist(), shard.column("text")
        found = []
        for start, end, left in _cuts(shard):
            sets = [shingles(text.as_py(), width) for text in texts[start:end]]
            found += [(digests[start + i], digests[start + j]) for i, j in joining_links(sets, left, percent)]
        return _link_table(found)

    return run


def similar_groups(
    docs: DataFrame, percent: int = 85, width: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents linked by similar shingle sets.

    Two documents link when their sets of distinct ``width``-word shingles
    (lower-cased A-Z) have a Jaccard similarity of at least ``percent``.  Returns
    ``row`` (a hash of id and text), ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links, for every input row.  A text with fewer
    words is one shingle; one without words, or null, links with nothing.  Null ids
    never name a group that has others; other columns are ignored.
    """
    texts = docs.select(
        F.xxhash64(id_column, text_column).alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    counted = texts.select("text").mapInArrow(_frequent(width), "shingle long, sets long")
    top = counted.groupBy("shingle").agg(F.sum("sets").alias("sets")).orderBy(F.desc("sets"), "shingle").limit(FREQUENT)
    table = top.toPandas().sort_values(["sets", "shingle"])
    frequent = table["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"row long, doc_id {kind}, size long, digest binary, sketch binary, short array<long>, unit long, prefix array<long>"
    described = stored(texts.mapInArrow(_describe(width, percent, frequent[order], order + 1), schema), "shingles")

    # One of all documents with equal sets stands for them.
    filled = described.where("digest is not null")
    distinct = filled.groupBy("digest").agg(F.min_by(F.struct("row", "size", "sketch", "short", "unit"), "row").alias("one"))
    distinct = stored(distinct.select("digest", "one.*"), "distinct")
    parts = distinct.groupBy("unit").agg(F.ceil(F.count("*") / UNIT_SIZE).alias("parts"))
    large = stored(parts.where("parts > 1"), "large-units")

    def split_units(frame: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("digest"), F.coalesce("parts", F.lit(1)))
        return frame.join(large, "unit", "left").withColumn("unit", F.xxhash64("unit", part)).drop("parts")

    units = split_units(distinct)

    # Blocks are combined in each batch first, so that a shingle of very many copies
    # arrives as few rows and one shuffle serves both to merge blocks and to find the
    # shingles of several units.
    postings = split_units(filled.select("unit", "digest", "size", "prefix")).select("unit", "size", "prefix")
    blocks = (
        postings.mapInArrow(_blocks, "shingle long, unit long, least long, most long, rest long")
        .repartition("shingle")
        .groupBy("shingle", "unit")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.max("rest").alias("rest"))
    )
    listed = Window.partitionBy("shingle").orderBy("unit")
    neighbour = F.coalesce(F.lag("unit").over(listed), F.lead("unit").over(listed))
    several = blocks.withColumn("neighbour", neighbour).where("neighbour is not null").drop("neighbour")
    shared = stored(several.join(_outlines(units), "unit"), "index")
    a, b = shared.alias("a"), shared.alias("b")
    sizes_fit = (100 * F.col("a.most") >= percent * F.col("b.least")) & (
        100 * F.col("b.most") >= percent * F.col("a.least")
    )
    # True of the first shingle that two similar sets share, not of the later ones.
    first_fits = (100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.least") + F.col("b.least"))
    # No set of one unit is closer to one of the other than their centres less both radii.
    apart = _bits_apart("a.centre", "b.centre") - F.col("a.radius") - F.col("b.radius")
    in_reach = (100 + percent) * apart <= (100 - percent) * (F.col("a.largest") + F.col("b.largest"))
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.unit") < F.col("b.unit")) & sizes_fit & in_reach
    counted = a.join(b, same).groupBy(F.col("a.unit").alias("one"), F.col("b.unit").alias("other")).agg(
        F.count("*").alias("shared"),
        F.max(first_fits).alias("fits"),
        F.min(F.least("a.least", "b.least")).alias("least"),
        F.max(F.greatest("a.most", "b.most")).alias("most"),
    )
    # The rarer end of one prefix lies within the other, so similar sets share at least
    # their overlap less what follows the prefix.
    most = F.least("most", F.col("least") * 100 / percent)
    needed = percent * (F.col("least") + most) / (100 + percent) - percent * most / 100
    across = counted.where(F.col("fits") & (F.col("shared") + 1 >= needed)).select("one", "other")
    # Units in reach of each other, also by way of others, compare sketches together.
    reach = _connected(across.select(F.col("one").alias("a"), F.col("other").alias("b")))
    near = units.select("digest", "size", "sketch", "unit").join(
        reach.withColumnRenamed("digest", "unit"), "unit", "left"
    )
    near = stored(near.withColumn("group", F.coalesce("group", "unit")).drop("unit"), "near")
    several = near.groupBy("group").count().where("count > 1").select("group")
    compared = _dealt(near.join(several, "group"), F.length("sketch") * 8 / _SKETCH, SKETCHES_PER_SHARD)
    links = "a binary, b binary"
    alike = compared.select("digest", "size", "sketch", F.inline("tasks")).groupBy("shard").applyInArrow(
        _alike(percent), links
    )

    close = stored(units.select("digest", "row", "size").join(_connected(alike), "digest"), "clusters")
    wanted = _dealt(close, F.col("size"), SHINGLES_PER_SHARD).select("row", "digest", "tasks")
    # Texts travel, not their sets: they are smaller.  Few but the wanted ones do.
    met = texts.where(likely_in(close, "row")("row")).join(wanted, "row").dropDuplicates(["row"]).select("digest", "text", F.inline("tasks"))
    groups = _connected(met.groupBy("shard").applyInArrow(_compare(width, percent), links))

    grouped = described.select("row", "doc_id", "size", "digest").join(groups, "digest", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "digest"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "row", "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with only the smallest id of each similar group; all columns stay.

    Rows without an id or words stay; of rows repeated in full, one stays.
    """
    row = free_name(docs, "row")

    def spare() -> DataFrame:
        groups = similar_groups(docs, percent, width, id_column, text_column)
        return groups.where("n_shingles > 0 and doc_id <> component_id").select(F.col("row").alias(row)).distinct()

    keyed = docs.withColumn(row, F.xxhash64(id_column, text_column))
    kept = keyed.join(settled(spare, "spare"), row, "left_anti")
    named = kept.where(F.col(id_column).isNotNull()).dropDuplicates([id_column])
    return named.unionByName(kept.where(F.col(id_column).isNull())).select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return settled(lambda: similar_groups(docs, percent=85, width=4).drop("row"), "groups")
