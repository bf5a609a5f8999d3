"""Mix document sources to target weights with DataFrame functions alone.

Each source gets a quota of words.  Its documents lie in blocks by a seeded hash,
so block order is a random permutation, and the quota takes whole blocks from the
front (for quotas above the source's size, once more from the front).  The drawn
blocks are then dealt to output shards down a binary tree: every node sends a
random half of its blocks to either side, which gives each source's block counts
per shard a multivariate hypergeometric distribution without ever sampling one
document at a time.  Inside a shard, documents are ordered by another hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hourlake.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_BLOCK = 1_000
WORDS_PER_SHARD = 20_000_000


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Words to take of each source: ``sizes`` plus ``target``.

    Takes one row per source with ``source`` and ``source_size``.  Sources in order
    of code points, null last, weigh ``weights`` in turn.  Together they get
    ``share`` times all words by weight; none gets over ``repeats`` times its size,
    and what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    # With sources in the order in which they fill up, the level at which the rest
    # share what full sources leave rises until the last full one, then falls.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    return (
        weighed.withColumn("level", (total - before) / rest)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "documents", "target")
    )


def _deal(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """Send a random half of each node's blocks either way, ``depth`` times."""
    dealt = blocks.withColumn("shard", F.lit(0))
    for level in range(depth):
        chance = F.xxhash64(F.lit(seed + level), "source", "block", "turn")
        half = F.ntile(2).over(Window.partitionBy("shard").orderBy(chance, "source", "block", "turn"))
        dealt = dealt.withColumn("shard", F.col("shard") * 2 + half - 1)
    return dealt


def _with_ends(drawn: DataFrame, rows: DataFrame) -> DataFrame:
    """The draws of each block; where a quota ends inside it, with the last ``end`` taken.

    ``end`` is null if the whole block is taken.  A block that gives nothing has no draw.
    """
    cut = drawn.where("left < block_size").select("source", "block", "turn", "left")
    same = F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.block") == F.col("c.block"))
    alike = (
        rows.alias("r").join(cut.alias("c"), same)
        .groupBy("c.source", "c.block", "turn", "left", "chance", "size")
        .agg((F.count("*") * F.col("size")).alias("words"))
    )
    order = Window.partitionBy("source", "block", "turn").orderBy("chance", "size")
    room = F.col("left") - F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # What lies across the end is taken whole if that comes nearer than leaving it.
    ends = (
        alike.withColumn("room", room).where((F.col("room") > 0) & (2 * F.col("room") >= F.col("words")))
        .groupBy("source", "block", "turn").agg(F.max(F.struct("chance", "size")).alias("end"))
    )
    match = F.col("a.source").eqNullSafe(F.col("e.source")) & (F.col("a.block") == F.col("e.block"))
    return (
        drawn.alias("a").join(ends.alias("e"), match & (F.col("a.turn") == F.col("e.turn")), "left")
        .where("end is not null or left >= block_size")
        .groupBy("a.source", "a.block")
        .agg(F.sort_array(F.collect_list(F.struct("a.turn", "shard", "end"))).alias("draws"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    words_per_shard: int = WORDS_PER_SHARD,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words of each document a mix of the sources takes, and where they go.

    Returns one row per input row: ``document`` (a struct of all its columns),
    ``size`` in words, ``source_size``, ``target`` of its source, ``taken`` words
    (repeats counted) and ``copies``, an array of ``words``, ``shard`` and ``place``
    in the shard's order for each time it is taken.  There are two shards, or the
    next power of two that keeps them near ``words_per_shard``.
    Documents are taken whole, so a source comes within half a document of its quota.
    A null text has no words; null is a source of its own.  Repeated rows count each,
    but those with the same id and text are taken or left together.  The same input
    gives the same mix.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.struct("*").alias("document"),
        F.col(source_column).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("chance"),
    )
    # All decisions are made on these narrow rows; texts move once, to their shards.
    narrow = stored(sized.select("source", "size", "chance"), "sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(sizes, weights, share, repeats), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1, total / words_per_shard))))

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = F.pmod(F.shiftright("chance", 8), F.ceil(F.col("documents") / DOCUMENTS_PER_BLOCK))
        same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
        return rows.alias("s").join(targets.alias("t"), same_source).drop(F.col("t.source")).withColumn("block", block)

    sums = (
        in_blocks(narrow)
        .groupBy("source", "block", "source_size", "target")
        .agg(F.sum("size").alias("block_size"))
    )
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = sums.withColumn("block_before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    turns = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"))
    quota = F.least("source_size", F.round("target").cast("long") - F.col("turn") * F.col("source_size"))
    left = turns.withColumn("left", quota - F.col("block_before")).where("left > 0")
    drawn = stored(_deal(left, depth, seed), "drawn")
    draws = stored(_with_ends(drawn, in_blocks(narrow)), "draws")

    same_block = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block"))
    taken = F.filter(
        "draws", lambda d: (F.col("size") > 0) & (d["end"].isNull() | (F.struct("chance", "size") <= d["end"]))
    )
    copies = F.transform(taken, lambda d: F.struct(
        F.col("size").alias("words"), d["shard"].alias("shard"), F.xxhash64(F.lit(seed), d["turn"], "chance").alias("place")
    ))
    none = F.array().cast("array<struct<words:bigint,shard:int,place:bigint>>")
    return (
        in_blocks(sized).alias("d")
        .join(draws.alias("b"), same_block, "left")
        .withColumn("copies", F.coalesce(copies, none))
        .withColumn("taken", F.size("copies") * F.col("size"))
        .select("document", "size", "source_size", "target", "taken", "copies")
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, once for each time taken, in shards and shuffled there."""
    each = mixed.select("document", F.explode("copies").alias("copy"))
    return each.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.place").select("document.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of each document by a 5:2:1 mix of the sources."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
        F.col("copies.shard").alias("shards"),
    )
