"""Reject low-quality documents at cutoffs with a guaranteed rate of false rejection.

Simple measures of a text (symbols, capitals, repetition) each give a rule "reject
at or above a cutoff".  Per stratum, bad documents against those without a label show
how strong each cutoff's evidence is, which puts the cutoffs of all rules in one order.
Good documents then test that order from strict evidence to weaker, for as long as an
exact binomial test proves that the rules together reject at most a set share of them.
They had no say in the order, so testing along it needs no correction; the error level
is divided among strata (Bonferroni), so all guarantees hold together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.scratch import free_name, stored
from hourlake.llm.text import SpanHasher, pieces, word_hashes, words

SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?.,;:"
#: ASCII white space and the bytes that continue a UTF-8 character.
_UNCOUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Measures from 0 to 1000, higher meaning worse.
RULES = ["symbols", "capitals", "marks", "repeats", "long_words"]
#: One in so many good documents helps to order the evidence instead of testing it, for
#: corpora in which every document has a label.
ORDERING = 10


def repeated_words(tokens: list[bytes]) -> int:
    """Words in windows of eight that occur at least twice in the text."""
    if len(tokens) <= REPEAT_WINDOW:
        return 0
    hashes = SpanHasher(word_hashes(tokens)).every(REPEAT_WINDOW)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    edges = np.zeros(len(tokens) + 1, np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts and rule measures of one text."""
    count = lambda characters: len(text) - len(text.translate(None, characters))
    tokens = words(text)
    chars = len(text.translate(None, _UNCOUNTED))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeats, symbols = repeated_words(tokens), count(SYMBOLS)
    share = lambda part, whole: min(1000, 1000 * part // max(1, whole))
    return (
        len(tokens), chars, symbols, dup_lines, repeats,
        share(symbols, chars), share(count(_CAPITALS), chars), share(count(_MARKS), chars),
        share(repeats, len(tokens)), min(1000, 10 * chars // max(1, len(tokens))),
    )


def measures(docs: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """The given columns with a text's counts and rule measures; null counts as empty."""
    source = docs.select(*columns, F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            found = zip(*map(measure, batch.column("_text").to_pylist()))
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(v, pa.int64()) for v in found)], [*columns, *COUNTS, *RULES]
            )

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    return source.mapInArrow(run, ", ".join([*kinds, *(f"{c} long" for c in [*COUNTS, *RULES])]))


def proves_at_most(rate: float, errors: int, trials: int, level: float) -> bool:
    """Whether an exact binomial test shows an error rate of at most ``rate``.

    True if so few errors would come with probability ``level`` or less at that
    rate, which is when the Clopper-Pearson upper bound lies at or below it.
    """
    if errors >= rate * trials:
        return False
    log = lambda k: (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(rate) + (trials - k) * math.log1p(-rate)
    )
    return math.fsum(math.exp(log(k)) for k in range(errors + 1)) <= level


def choose_cutoff(histogram: pd.DataFrame, rate: float, level: float) -> int | None:
    """The lowest proven cutoff whose rejections are mostly bad documents.

    ``histogram`` has ``value``, ``good`` and ``bad`` counts.  Cutoffs are tried from
    the highest value down until one fails the test; among those that pass, the one
    with the largest surplus of bad over good rejections wins, the higher in a tie.
    """
    trials, good, surplus = int(histogram["good"].sum()), 0, 0
    best, cutoff = 0, None
    for row in histogram.sort_values("value", ascending=False).itertuples():
        good += int(row.good)
        surplus += int(row.bad) - 10 * int(row.good)
        if not proves_at_most(rate, good, trials, level):
            break
        if surplus > best:
            best, cutoff = surplus, int(row.value)
    return cutoff


def rank_evidence(histogram: pd.DataFrame) -> np.ndarray:
    """For each rule and value from 0 to 1000, the rank of its evidence; 0 is none.

    ``histogram`` has ``rule``, ``value`` and counts of ``bad`` and ``other`` documents.
    Evidence is how much more often bad documents reach a value than others do, with
    tails of a few documents drawn towards no difference.  Ranks never fall as values
    rise, and compare across rules.
    """
    counts = np.zeros((2, len(RULES), 1001))
    counts[:, histogram["rule"], histogram["value"]] = histogram[["bad", "other"]].to_numpy().T
    reached = counts[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    totals = np.maximum(1, reached[:, :1, :1])
    bad, other = reached / totals + 3 / totals.min()
    evidence = np.where((counts[0] > 0) & (bad > other), bad / other, 0)
    evidence = np.maximum.accumulate(evidence, axis=1)
    return np.searchsorted(np.unique(np.append(0, evidence)), evidence)


def cutoffs(sample: DataFrame, rate: float, level: float) -> DataFrame:
    """One row per stratum with proven rules: an array of each rule's cutoff.

    ``sample`` has ``stratum``, the rule measures and ``good``, which is null for
    documents that only serve to order the evidence.  A rule that is not used has a
    cutoff above all values.
    """
    values = sample.select("stratum", "good", F.posexplode(F.array(*RULES)).alias("rule", "value"))
    histogram = values.groupBy("stratum", "rule", "value").agg(
        F.count_if(~F.col("good")).alias("bad"), F.count_if(F.col("good").isNull()).alias("other")
    )

    def rank(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"stratum": group["stratum"].iloc[:1], "ranks": [rank_evidence(group).tolist()]})

    ranked = stored(histogram.groupBy("stratum").applyInPandas(rank, "stratum string, ranks array<array<int>>"), "ranks")
    labelled = sample.where("good is not null")
    strata = max(1, labelled.select("stratum").distinct().count())
    strongest = F.greatest(*[F.col("ranks")[i][F.col(rule).cast("int")] for i, rule in enumerate(RULES)])
    tested = labelled.join(ranked, "stratum").groupBy("stratum", strongest.alias("value")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_cutoff(group, rate, level / strata)
        found = [] if cutoff is None else [(group["stratum"].iloc[0], cutoff)]
        return pd.DataFrame(found, columns=["stratum", "rank"])

    chosen = tested.groupBy("stratum").applyInPandas(choose, "stratum string, rank int")
    below = F.transform("ranks", lambda ranks: F.size(F.filter(ranks, lambda r: r < F.col("rank"))))
    return chosen.join(ranked, "stratum").select("stratum", below.alias("cutoffs"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    rate: float = 0.02,
    level: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
) -> DataFrame:
    """Judge every document: ``row``, ``doc_id``, counts, ``base_failed`` and ``kept``.

    ``row`` is a hash of id and text.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad); rows with nulls are
    ignored and an id labelled twice counts as good if any label says so.  With
    confidence ``1 - level``, the learned rules together reject at most ``rate`` of the
    good documents in every stratum (value of ``stratum_column``, null being one).
    Documents with under 20 words or over 30% repeated words fail the base rules
    whatever their labels.  A null text counts as empty; repeated rows are judged
    alike.  Strata with too few good labels to prove anything (about 240 are needed with
    four strata and the default rates) have the base rules only.
    """
    renamed = docs.select(
        F.xxhash64(id_column, text_column).alias("row"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        F.col(text_column).alias("text"),
    )
    measured = stored(measures(renamed, ["row", "doc_id", "stratum"]), "quality")
    verdicts = (
        labels.select(F.col(id_column).alias("doc_id"), "quality").dropna().groupBy("doc_id").agg(
            (F.max("quality") == 1).alias("good")
        )
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed)
    ordering = F.col("good") & (F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING)) == 0)
    sample = judged.where("not base_failed").join(verdicts, "doc_id", "left")
    sample = sample.withColumn("good", F.when(~F.coalesce(ordering, F.lit(False)), F.col("good")))
    chosen = stored(cutoffs(sample, rate, level), "cutoffs")
    over = [F.coalesce(F.col(rule) >= F.col("cutoffs")[i], F.lit(False)) for i, rule in enumerate(RULES)]
    rejected = F.col("base_failed") | F.greatest(*over)
    return judged.join(chosen, "stratum", "left").select(
        "row", "doc_id", *COUNTS, "base_failed", (~rejected).alias("kept")
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that pass; all columns stay."""
    judged = judge_quality(docs, labels, id_column=id_column, text_column=text_column)
    row = free_name(docs, "row")
    failed = judged.where(~F.col("kept")).select(F.col("row").alias(row)).distinct()
    keyed = docs.withColumn(row, F.xxhash64(id_column, text_column))
    return keyed.join(failed, row, "left_anti").select(*docs.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).drop("row")
