"""Exact set-similarity join of repositories by their contributor sets.

Candidates come from prefix filtering: members are ordered globally from
rarest to most common, and each set keeps only its first
``n - ceil(t * n) + 1`` members (its prefix).  Two sets with Jaccard
similarity of at least ``t`` always share a prefix member, so joining sets on
prefix members finds every qualifying pair.  Because common members sort
last, a member shared by very many sets (an automation account active
everywhere) almost never enters a prefix and never becomes a join key for
all of its sets.  Candidates are then verified with their exact similarity.
Three exact filters drop hopeless pairs while they are formed, so that pairs of
sets that share little are never shuffled: sizes (``t * |B| <= |A| <= |B| / t``),
what both sets hold from a shared member on, and small sketches, which differ in
at most as many bits as the sets in members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Whole numbers of 64 bits in a set's sketch.
SKETCH_WORDS = 16


def sketches(members: DataFrame) -> DataFrame:
    """Per set, parities of how many members hash to each of 1,024 values, as bits."""
    slot = F.pmod(F.xxhash64("member"), F.lit(64 * SKETCH_WORDS)).cast("int")
    bit = F.expr("shiftleft(1L, slot % 64)")
    words = [F.bit_xor(F.when(F.floor(F.col("slot") / 64) == w, bit).otherwise(F.lit(0).cast("long"))) for w in range(SKETCH_WORDS)]
    return members.withColumn("slot", slot).groupBy("set_id").agg(*[w.alias(f"w{i}") for i, w in enumerate(words)]).select(
        "set_id", F.array(*[f"w{i}" for i in range(SKETCH_WORDS)]).alias("bits"))


def prefix_candidates(members: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Distinct (a, b) pairs, a < b, that share a member in both prefixes."""
    t = Fraction(str(threshold))
    freq = members.groupBy("member").agg(F.count(F.lit(1)).alias("freq"))
    ranked = members.join(freq, "member").join(sizes.join(sketches(members), "set_id"), "set_id")
    # Prefix length n - ceil(t n) + 1, in integer arithmetic.
    need = F.floor((F.col("n") * t.numerator + (t.denominator - 1)) / t.denominator)
    order = Window.partitionBy("set_id").orderBy("freq", "member")
    prefix = ranked.withColumn("pos", F.row_number().over(order)).where(
        F.col("pos") <= F.col("n") - need + 1
    ).select("member", "set_id", "n", (F.col("n") - F.col("pos") + 1).alias("rest"), "bits")
    left = prefix.select("member", *[F.col(c).alias(f"{c}a") for c in ("n", "rest", "bits")], F.col("set_id").alias("a"))
    right = prefix.select("member", *[F.col(c).alias(f"{c}b") for c in ("n", "rest", "bits")], F.col("set_id").alias("b"))
    size_ok = (F.col("na") * t.denominator >= F.col("nb") * t.numerator) & (
        F.col("nb") * t.denominator >= F.col("na") * t.numerator
    )
    total = F.col("na") + F.col("nb")
    # Holds for the first member that two similar sets share.
    rest_ok = F.least("resta", "restb") * (t.denominator + t.numerator) >= total * t.numerator
    apart = sum(F.bit_count(F.col("bitsa")[i].bitwiseXOR(F.col("bitsb")[i])) for i in range(SKETCH_WORDS))
    sketch_ok = apart * (t.denominator + t.numerator) <= total * (t.denominator - t.numerator)
    return left.join(right, "member").where((F.col("a") < F.col("b")) & size_ok & rest_ok & sketch_ok).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Exact |A and B| / |A or B| for each pair.

    The smaller set's members are joined against the larger set's, so the
    work per pair is bounded by the smaller set.
    """
    sized = (pairs.join(sizes.select(F.col("set_id").alias("a"), F.col("n").alias("na")), "a")
             .join(sizes.select(F.col("set_id").alias("b"), F.col("n").alias("nb")), "b"))
    oriented = sized.select(
        F.when(F.col("na") <= F.col("nb"), F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(F.col("na") <= F.col("nb"), F.col("b")).otherwise(F.col("a")).alias("large"),
        "a", "b",
    )
    small_members = members.select(F.col("set_id").alias("small"), "member")
    large_members = members.select(F.col("set_id").alias("large"), "member")
    shared = (oriented.join(small_members, "small").join(large_members, ["large", "member"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    return sized.join(shared, ["a", "b"], "left").select(
        "a", "b",
        (F.coalesce(F.col("shared"), F.lit(0))
         / (F.col("na") + F.col("nb") - F.coalesce(F.col("shared"), F.lit(0)))).alias("jaccard"),
    )


def similar_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Every pair (a < b) of sets with Jaccard similarity at least `threshold`, exactly.

    `members` holds (set_id, member) rows; sets smaller than `min_size` are
    left out.
    """
    distinct = members.select("set_id", "member").distinct()
    sizes = distinct.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
    kept = distinct.join(sizes.select("set_id"), "set_id", "left_semi")
    candidates = prefix_candidates(kept, sizes, threshold)
    return exact_jaccard(candidates, kept, sizes).where(F.col("jaccard") >= threshold)
