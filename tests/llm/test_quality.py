"""Quality counts by brute force, and the guarantee of the learned cutoffs."""

import random

import pandas as pd
import pytest

from hourlake.llm.quality import choose_cutoff, judge_quality, keep_good_documents, measure, proves_at_most


def plain_counts(text):
    words = text.encode().split()
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [l for l in text.split("\n") if l.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_counts():
    rng = random.Random(1)
    for _ in range(400):
        text = "".join(rng.choices(["a ", "b ", "é#\n", "\n", "x\ty ", " \n", "$<", "ß "], k=rng.randint(0, 80)))
        assert measure(text.encode())[:5] == plain_counts(text)


def test_binomial_bound():
    assert proves_at_most(0.05, 0, 59, 0.05) and not proves_at_most(0.05, 0, 58, 0.05)
    assert not proves_at_most(0.05, 5, 100, 0.05) and proves_at_most(0.5, 0, 10, 0.05)


def test_cutoff_stops_before_good_documents():
    histogram = pd.DataFrame({"value": [900, 800, 100, 0], "good": [0, 1, 300, 3000], "bad": [50, 60, 10, 0]})
    assert choose_cutoff(histogram, 0.01, 0.01) == 800
    assert choose_cutoff(histogram.assign(good=[0, 0, 3, 0]), 0.01, 0.01) is None


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    rows, labels = [], []
    for i in range(4000):
        bad = i % 5 == 0
        text = prose(30)
        rows.append((i, text.replace(" ", "$$$ ") if bad else text, "en", 1))
        if i % 4:
            labels.append((i, 0 if bad else 1))
    rows += [(None, None, None, 1), (9001, "", "en", 1), (9002, "too short", "xx", 1), (9003, prose(40), None, 1)]
    labels += [(1, 1), (None, 0), (2, None), (9003, 0)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum int"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def test_verdicts(corpus):
    docs, labels = corpus
    rows = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(rows) == 4004
    assert all(rows[i].kept == (i % 5 != 0) for i in range(4000))
    assert [rows[i].base_failed for i in (None, 9001, 9002, 9003)] == [True, True, True, False]
    assert rows[9003].kept
    good = keep_good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == 3201


def test_small_strata_get_proven_rules(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows, labels = [], []
    for i in range(2000):
        bad = i % 8 == 0
        rows.append((i, " ".join(word() + "$$$" * bad for _ in range(40)), "abcd"[i // 8 % 4]))
        if i % 8 < 6:
            labels.append((i, 0 if bad else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert all(r.kept == (r.doc_id % 8 != 0) for r in judged.collect())


def test_empty_tables(corpus):
    docs, labels = corpus
    assert judge_quality(docs.limit(0), labels).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 4001
