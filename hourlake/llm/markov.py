"""A hidden Markov language model of a corpus, trained and applied with Spark.

Words fall into classes: each of the most frequent words is one, the others share a
class by their last two bytes.  Latent states emit classes, and a class emits its
words by their smoothed counts, so every text has an exact probability while the
states' tables stay small however large the vocabulary grows.  Each Baum-Welch round
computes expected counts on all training documents in parallel and adds them up;
scoring runs the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hourlake.llm.scratch import stored
from hourlake.llm.text import pieces, signed, word_hashes

#: Words with a class of their own, and classes that the others share.
OWN_CLASSES = 3_840
SHARED_CLASSES = 256
#: Words whose counts every task holds; counts of rarer ones are joined.
HELD_WORDS = 60_000
#: Training cuts texts into sequences of this many tokens; scoring never cuts.
SEQUENCE = 128
#: No word can equal this token: words hold no spaces.
END = xxhash.xxh3_64_intdigest(b" end")
#: Which byte values are white space between words.
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words and the end token, and each one's shared class."""
    text = text.lower()
    found = text.split()
    codes = np.frombuffer(b"  %b " % text, np.uint8)
    space = _SPACE[codes]
    ends = np.flatnonzero(~space[:-1] & space[1:])
    before = np.where(space[ends - 1], 0, codes[ends - 1]).astype(np.int64)
    shared = (before * 256 + codes[ends]) * 40503 % 65521 % SHARED_CLASSES
    return np.append(word_hashes(found), np.uint64(END)), np.append(shared, 0)


@dataclass(frozen=True)
class Vocabulary:
    """Training counts: the held words by hash, and totals of the shared classes."""

    hashes: np.ndarray
    counts: np.ndarray
    #: The word's own class, or -1.
    classes: np.ndarray
    #: Tokens plus distinct words plus one of each shared class.
    shared_totals: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the held words, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        each = [tokens(t) for t in batch.column("text").to_pylist()]
        words, first, counts = np.unique(
            np.concatenate([h for h, _ in each]), return_index=True, return_counts=True
        )
        shared = np.concatenate([s for _, s in each])[first]
        columns = [signed(words), shared, counts.astype(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "shared", "count"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    end = F.col("word") == int(np.uint64(END).astype(np.int64))
    held = counts.orderBy(end.desc(), F.desc("count"), "word").limit(HELD_WORDS).toPandas()
    own = held.head(OWN_CLASSES)
    order = np.argsort(held["word"].to_numpy(np.int64).view(np.uint64))
    totals = np.ones(SHARED_CLASSES)
    for row in counts.groupBy("shared").agg((F.sum("count") + F.count("*")).alias("total")).collect():
        totals[row["shared"]] += row["total"]
    np.subtract.at(totals, own["shared"].to_numpy(np.int64), own["count"].to_numpy(np.float64) + 1)
    classes = np.where(np.arange(len(held)) < OWN_CLASSES, np.arange(len(held)), -1)
    return Vocabulary(
        held["word"].to_numpy(np.int64).view(np.uint64)[order],
        held["count"].to_numpy(np.int64)[order],
        classes[order],
        totals,
    )


def _encode(vocabulary: Vocabulary):
    """Each text as classes, with what its held words add to the scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                hashes, shared = tokens(text)
                at = vocabulary.look_up(hashes)
                held = at >= 0
                classes = np.where(held, vocabulary.classes[at] if len(vocabulary.classes) else -1, -1)
                common = classes < 0
                logs = np.log10(vocabulary.counts[at[held]] + 1.0)
                own = np.log10(vocabulary.counts[at[~common]] + 1.0).sum()
                inside = -own - np.log10(vocabulary.shared_totals[shared[common]]).sum()
                classes = np.where(common, OWN_CLASSES + shared, classes).astype(np.uint16)
                out.append((len(hashes), int(held.sum()), logs.sum(), inside, classes.tobytes(), signed(hashes[~held])))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *columns],
                ["doc_id", "held_out", "n_tokens", "n_held", "count_log", "inside_log", "classes", "rare"],
            )

    return run


@dataclass(frozen=True)
class Model:
    """Start, transition and emission probabilities (emissions by class, then state)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole class sequence, by the scaled forward recursion."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        flat, ends = np.concatenate(texts), np.cumsum(lengths)
        starts, lengths = (ends - lengths)[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for step, count in enumerate(active.tolist()):
            state = state[:count]
            if step:
                state = state @ self.moves
            state = state * self.emits[flat[starts[:count] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:count] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions on sequences cut from the texts."""
        cuts = [(t[i : i + SEQUENCE], i == 0) for t in texts for i in range(0, len(t), SEQUENCE)]
        cuts.sort(key=lambda c: -len(c[0]))
        lengths = np.fromiter((len(c) for c, _ in cuts), np.int64, len(cuts))
        first = np.fromiter((f for _, f in cuts), bool, len(cuts))
        seen = np.zeros((lengths[0], len(cuts)), np.int64)
        for column, (cut, _) in enumerate(cuts):
            seen[: len(cut), column] = cut
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        states = len(self.start)
        forward = np.zeros((len(seen), len(cuts), states))
        scales = np.ones((len(seen), len(cuts), 1))
        # A sequence from inside a text may start in any state.
        state = np.where(first[:, None], self.start, 1 / states)
        for step, count in enumerate(active):
            state = state[:count] @ self.moves if step else state
            state = state * self.emits[seen[step, :count]]
            scales[step, :count, 0] = state.sum(axis=1)
            state = forward[step, :count] = state / scales[step, :count]
        moves, back = np.zeros((states, states)), np.ones((len(cuts), states))
        for step in range(len(seen) - 1, 0, -1):
            count = active[step]
            ahead = self.emits[seen[step, :count]] * back[:count] / scales[step, :count]
            before = forward[step - 1, :count]
            moves += self.moves * (before.T @ ahead)
            back[:count] = ahead @ self.moves.T
            # Each step's forward values become the states' probabilities.
            forward[step - 1, :count] = before * back[:count]
        # The last token of a sequence needs no correction: nothing follows it.
        kept = np.arange(len(seen))[:, None] < lengths
        chances, classes = forward[kept], seen[kept]
        emits = np.stack([np.bincount(classes, chances[:, s], len(self.emits)) for s in range(states)], 1)
        return forward[0][first].sum(axis=0), moves, emits


def _expect(model: Model):
    """Expected counts of a partition, one row per class and table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in pieces(batches, "classes", 2 << 20):
            texts = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            found = np.vstack(model.expected(texts))
            total = found if total is None else total + found
        if total is not None:
            used = np.flatnonzero(total.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *(pa.array(c) for c in total[used].T)],
                ["line", *(f"s{i}" for i in range(total.shape[1]))],
            )

    return run


def train(encoded: DataFrame, states: int, rounds: int, seed: int) -> Model:
    """Baum-Welch on all rows of ``classes``; the same rows give the same model."""
    rng = np.random.default_rng(seed)
    classes = OWN_CLASSES + SHARED_CLASSES
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emits = rng.uniform(0.5, 1.5, (classes, states))
    model = Model(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    sums = [F.sum(f"s{i}").alias(f"s{i}") for i in range(states)]
    schema = "line long, " + ", ".join(f"s{i} double" for i in range(states))
    for _ in range(rounds):
        # As many rows as the model has, whatever the size of the corpus.
        found = encoded.select("classes").mapInArrow(_expect(model), schema).groupBy("line").agg(*sums).toPandas()
        table = np.zeros((1 + states + classes, states))
        table[found["line"].to_numpy(np.int64)] = found.drop(columns="line").to_numpy(np.float64)
        table += 0.01
        start, moves, emits = table[0], table[1 : 1 + states], table[1 + states :]
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "classes"):
            texts = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            rest = [batch.column(c) for c in batch.schema.names if c != "classes"]
            names = [c for c in batch.schema.names if c != "classes"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(model.log_probability(texts))], [*names, "class_log"])

    return run


def score_texts(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    rounds: int = 6,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every text by a model learned from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one counts of single tokens) and ``score`` (by the hidden Markov model) for
    every input row.  A null text counts as empty, a null ``held_out`` as false;
    repeated rows count each; other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    counts = texts.where(~F.col("held_out")).select("text").mapInArrow(_count, "word long, shared long, count long")
    counts = stored(
        counts.groupBy("word").agg(F.min("shared").alias("shared"), F.sum("count").alias("count")), "words"
    )
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    vocabulary = _vocabulary(counts)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_held long, count_log double, inside_log double, "
        "classes binary, rare array<long>"
    )
    encoded = texts.mapInArrow(_encode(vocabulary), schema)
    encoded = stored(encoded.withColumn("id", F.monotonically_increasing_id()), "encoded")
    model = train(encoded.where(~F.col("held_out")), states, rounds, seed)

    # Words never seen add nothing to either sum, so an inner join is enough.
    rare = (
        encoded.select("id", F.explode("rare").alias("word"))
        .join(counts.select("word", "count"), "word")
        .groupBy("id")
        .agg(F.sum(F.log10(F.col("count") + 1)).alias("rare_log"), F.count("*").alias("n_rare"))
    )
    names = ["id", "doc_id", "held_out", "n_tokens", "n_held", "count_log", "inside_log", "classes"]
    schema = f"id long, doc_id {kind}, held_out boolean, n_tokens long, n_held long, count_log double, inside_log double"
    scored = encoded.select(*names).mapInArrow(_score(model), f"{schema}, class_log double")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    counted = F.col("count_log") + rare_log
    return scored.join(rare, "id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("class_log") + F.col("inside_log") + counted).alias("score"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model scores of all documents, a seventh of them held out by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
