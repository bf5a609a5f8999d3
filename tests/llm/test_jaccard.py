"""Near-duplicate groups against all pairs of small made-up texts."""

import random

import pytest

from hourlake.llm import jaccard
from hourlake.llm.jaccard import keep_one_per_group, similar_groups


def brute_groups(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def made_up_texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    common = [word() for _ in range(30)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two three", "é É x y z"]
    for size in (20, 60, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = base[:]
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy + common * (size == 20)))
    texts += [" ".join([word() for _ in range(rng.randint(3, 50))] + common) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("unit_size, shard", [(2_000, 2_000_000), (3, 500)])
def test_groups_match_all_pairs(spark, monkeypatch, unit_size, shard):
    monkeypatch.setattr(jaccard, "UNIT_SIZE", unit_size)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_SHARD", shard)
    monkeypatch.setattr(jaccard, "SKETCHES_PER_SHARD", unit_size * 5)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect())
    assert got == brute_groups(texts)


def test_sketches_of_any_length_compare():
    rng = jaccard.np.random.default_rng(1)
    sets = [jaccard.np.unique(rng.integers(0, 2**63, n).astype(jaccard.np.uint64)) for n in (5, 3_000, 9_000, 9_500, 40, 3_000)]
    sets.append(sets[2][100:])
    sketches = jaccard.Sketches([jaccard.sketch(s) for s in sets])
    for i, one in enumerate(sets):
        apart = sketches.apart(i, jaccard.np.arange(len(sets)))
        real = [len(jaccard.np.setxor1d(one, other)) for other in sets]
        assert all(a <= r for a, r in zip(apart, real)) and apart[i] == 0
    assert sketches.apart(2, jaccard.np.array([3, 6])).tolist()[0] > 3_000 > 100 >= sketches.apart(2, jaccard.np.array([6]))[0]


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (4, "", 3), (5, None, 4), (None, text, 5), (6, "other words here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    kept = sorted(r.size for r in keep_one_per_group(docs).collect())
    assert kept == [2, 3, 4, 5, 6]
    assert keep_one_per_group(docs).columns == docs.columns


def test_copies_with_a_fifth_added_go(spark):
    base = [f"w{i}" for i in range(104)]
    texts = [base, base + [f"new{i}" for i in range(20)], base + [f"more{i}" for i in range(30)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == [0, 2]
    assert keep_one_per_group(docs, percent=85, width=4).count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).count() == 0


def test_a_shared_phrase_connects_no_unlike_texts(spark, monkeypatch):
    rng = random.Random(3)
    phrase = [f"p{i}" for i in range(12)]
    texts = [" ".join(phrase + [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(80, 100))]) for _ in range(60)]
    linked, real = [], jaccard._connected
    monkeypatch.setattr(jaccard, "_connected", lambda links: linked.append(links.count()) or real(links))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in similar_groups(docs).collect()} == set(range(60))
    assert linked == [0, 0, 0]
