"""Removal of recurring phrases and strings against brute-force versions."""

import random
from collections import Counter

import pytest

from hourlake.llm import repeats
from hourlake.llm.phrases import recurring_phrases, remove_recurring_phrases
from hourlake.llm.suffixes import recurring_strings, remove_recurring_strings, sorted_suffixes


def brute_covered(units_by_doc, length):
    seen = Counter(tuple(u[i : i + length]) for u in units_by_doc for i in range(len(u) - length + 1))
    out = []
    for units in units_by_doc:
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if seen[tuple(units[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


def made_up_texts(seed, count=60):
    """Random texts with shared passages, near copies, periodic and odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 2)
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(8)]
    texts = []
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(0, 5)):
            tokens += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(tokens))
    near = texts[3].split()
    texts += [texts[3], " ".join(near[:10] + ["new"] + near[10:]), "ab " * 90, None, "", " \n", "é é " * 30]
    return texts


@pytest.fixture(params=[5_000, 1], ids=["matched", "counted"])
def wide(request, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE_ANCHOR", request.param)


def frame(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "once more", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, key int")


def test_phrases_match_brute_force(spark, wide):
    texts = made_up_texts(1)
    got = {r.doc_id: r for r in remove_recurring_phrases(frame(spark, texts), 7).collect()}
    assert len(got) == len(texts) + 1
    units = [(t or "").encode().split() for t in texts]
    for i, (tokens, gone) in enumerate(zip(units, brute_covered(units, 7))):
        kept = b" ".join(t for t, g in zip(tokens, gone) if not g).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(tokens), sum(gone), kept)


def test_strings_match_brute_force(spark, wide):
    texts = made_up_texts(2)
    got = {r.doc_id: r for r in remove_recurring_strings(frame(spark, texts), 24).collect()}
    units = [(t or "").encode() for t in texts]
    for i, (text, gone) in enumerate(zip(units, brute_covered(units, 24))):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (
            len(text), sum(gone), spans, kept,
        )


def test_rows_repeated_in_full_repeat_their_text(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "w0 w1 other")], "doc_id long, text string")
    got = sorted(tuple(r) for r in remove_recurring_phrases(docs, 7).collect())
    assert got == [(1, 12, 12, ""), (1, 12, 12, ""), (2, 3, 0, "w0 w1 other")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_recurring_phrases(docs).count() == 0
    assert remove_recurring_strings(docs).count() == 0


def test_suffixes_come_sorted():
    rng = random.Random(3)
    suffixes = [bytes(rng.choice(b"ab") for _ in range(20)) for _ in range(500)]
    suffixes += [b"a" * 18 + bytes([x, y]) for x in b"abc" for y in b"abc"] * 2
    groups = list(sorted_suffixes(suffixes))
    assert [suffixes[g[0]] for g in groups] == sorted(set(suffixes))
    assert sorted(i for g in groups for i in g) == list(range(len(suffixes)))


def test_copies_count_as_occurrences():
    assert recurring_phrases([b"a b c", b"b c d"], [1, 1], 2) == [[1], [0]]
    assert recurring_phrases([b"a b", b"c d"], [2, 1], 2) == [[0], []]
    assert recurring_strings([b"abc", b"bcd"], [1, 1], 2) == [[1], [0]]
