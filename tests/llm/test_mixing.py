"""The source mix against its targets, worked out by repeated resharing."""

import pytest

from hourlake.llm.mixing import mix_sources, mixed_documents


def reshared(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Targets by the plain rule: share by weight, cap, reshare the excess."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    for _ in range(100):
        room = [s for s in names if target[s] < repeats * sizes[s] - 1e-9]
        if not room or left < 1e-9:
            break
        total, spent = sum(weight[s] for s in room), 0.0
        for s in room:
            extra = min(left * weight[s] / total, repeats * sizes[s] - target[s])
            target[s] += extra
            spent += extra
        left -= spent
    return target


def documents(spark):
    rows = [
        (None if i == 7 else i // 2, [" w" * (i % 13), None, "", "a  b\tc\n"][0 if i % 9 else i % 4], s, i)
        for i, s in enumerate(["big"] * 700 + ["a"] * 20 + [None] * 30 + ["é"] * 90 + ["empty"] * 0)
    ]
    return spark.createDataFrame([*rows, (1, "", "hollow", 1)], "doc_id long, text string, source string, block int")


def test_targets_and_takings(spark):
    docs = documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        source = r.document.source
        assert r.size == len((r.document.text or "").split())
        assert 0 <= r.taken <= 2 * r.size
        assert [c.words for c in r.copies] == [r.size] * len(r.copies)
        assert r.taken == r.size * len(r.copies)
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert target == pytest.approx(reshared(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 6.5  # half the longest document
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))


def test_repeated_rows_go_together(spark):
    rows = [(i // 5, f"{i // 5} " * 4, "a") for i in range(500)] + [(i, "x " * 40, "b") for i in range(100)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, alike = {}, {}, {}
    for r in mixed:
        taken[r.document.source] = taken.get(r.document.source, 0) + r.taken
        target[r.document.source] = r.target
        alike.setdefault(r.document, set()).add(r.taken)
    assert all(len(found) == 1 for found in alike.values())
    assert abs(taken["a"] - target["a"]) <= 10.5  # half of five rows of four words
    assert abs(taken["b"] - target["b"]) <= 20.5


def test_documents_of_the_mix(spark):
    docs = documents(spark)
    mixed = mix_sources(docs)
    out = mixed_documents(mixed)
    assert out.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    drawn = [r.text for r in out.collect()]
    assert set(drawn) <= texts
    assert sum(len((t or "").split()) for t in drawn) == sum(r.taken for r in mixed.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
