"""SimHash groups against all pairs of small made-up texts."""

import random

import pytest
import xxhash

from hourlake.llm import simhash
from hourlake.llm.components import connected
from hourlake.llm.simhash import fingerprint, fingerprint_groups


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdéfgh", k=3))
    texts = [None, "", " \n", "one two", "ONE  two", "one two three", "É x\x0by z", "a a a a a a a", "x" * 100_000]
    for size in (30, 200, 200, 900):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = base[:]
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def test_fingerprints_match_the_definition():
    for text in made_up_texts():
        assert fingerprint(text.encode() if text is not None else None) == brute_fingerprint(text)


@pytest.mark.parametrize("largest", [50_000, 12])
def test_groups_match_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash.linked_fingerprints, "__defaults__", (largest,))
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    # Small batches, so that long signatures are met in parts.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if largest > 12 else 7)
    try:
        got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in fingerprint_groups(docs).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    prints = [brute_fingerprint(t) for t in texts]
    groups = brute_groups(prints)
    assert len(set(groups)) < len(set(prints)) - 20
    assert got == [(i, p, g) for i, (p, g) in enumerate(zip(prints, groups))]


def test_every_pair_within_the_distance_meets():
    rng = random.Random(2)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        both = simhash.np.array([a, b], simhash.np.uint64)
        assert any(keys[0] == keys[1] for keys, _ in simhash.signatures(both, simhash._ALL))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (7, "A  b c d e"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in fingerprint_groups(docs).collect())
    assert got == [(0, 4), (4, 4), (4, 4), (7, 4), (9, 9)]
    assert fingerprint_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame(chain + star + [(5, 5), (160, 100)], "a long, b long")
    roots = {r.key: r.root for r in connected(links).collect()}
    assert set(roots) == set(range(100, 161)) | set(range(1000, 1100))
    assert len({roots[k] for k in range(100, 161)}) == len({roots[k] for k in range(1000, 1100)}) == 1
    assert roots[100] != roots[1000]
