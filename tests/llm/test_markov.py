"""The hidden Markov model: exact likelihoods, training and base scores."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.llm import markov
from hourlake.llm.markov import Model, score_texts


def small_model(classes=4, states=3, seed=0):
    rng = np.random.default_rng(seed)
    share = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    return Model(
        share(rng.random(states), 0), share(rng.random((states, states)), 1), share(rng.random((classes, states)), 0)
    )


def paths(model, text):
    for path in itertools.product(range(len(model.start)), repeat=len(text)):
        chance = model.start[path[0]] * model.emits[text[0], path[0]]
        for i in range(1, len(text)):
            chance *= model.moves[path[i - 1], path[i]] * model.emits[text[i], path[i]]
        yield path, chance


def test_likelihood_and_expected_counts_match_all_paths():
    model = small_model()
    texts = [np.array(t) for t in ([0, 1, 2, 3, 1], [2], [3, 3], [1, 0, 0])]
    likely = [sum(c for _, c in paths(model, t)) for t in texts]
    assert model.log_probability(texts) == pytest.approx(np.log10(likely))
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text, total in zip(texts, likely):
        for path, chance in paths(model, text):
            start[path[0]] += chance / total
            for i, state in enumerate(path):
                emits[text[i], state] += chance / total
                if i:
                    moves[path[i - 1], state] += chance / total
    for got, want in zip(model.expected(texts), (start, moves, emits)):
        assert got == pytest.approx(want)


def test_words_share_a_class_by_their_last_two_bytes():
    hashes, shared = markov.tokens("a\tba  Xba\né xé b ".encode())
    assert len(hashes) == len(shared) == 7
    pair = lambda ending: int.from_bytes(ending) * 40503 % 65521 % markov.SHARED_CLASSES
    assert shared.tolist() == [pair(e) for e in (b"a", b"ba", b"ba", "é".encode(), "é".encode(), b"b")] + [0]


@pytest.mark.parametrize("held", [60_000, 5])
def test_scores(spark, monkeypatch, held):
    monkeypatch.setattr(markov, "HELD_WORDS", held)
    monkeypatch.setattr(markov, "OWN_CLASSES", min(held, 20))
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(12)] for t in ("ab", "cd", "ef")]
    texts = [" ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 300))) for _ in range(200)]
    texts += ["", None, "Never SEEN words", "AB1 ab1\tÀ"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 2, states=3).collect()}
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(split) if i % 5 != 2 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        got = rows[i]
        assert (got.held_out, got.n_tokens, got.train_tokens) == (i % 5 == 2, len(ws), total)
        assert got.n_known == sum(w in counts for w in ws)
        assert got.base_score == pytest.approx(base)
        assert got.score < 0
    new = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in new) > 0.9 * sum(r.base_score for r in new)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).count() == 0
