"""Connected components of made-up links."""

import random

import pytest

from hourlake.llm import components


@pytest.mark.parametrize("held, tables", [(200_000, 3), (40, 40)])
def test_linked_keys_share_a_root(spark, monkeypatch, held, tables):
    stored, real = [], components.stored
    monkeypatch.setattr(components, "stored", lambda frame, label: stored.append(label) or real(frame, label))
    monkeypatch.setattr(components, "LINKS_PER_TASK", held)
    chain = [(i, i + 1) for i in range(150)]
    star = [(1_000, 1_000 + i) for i in range(1, 150)]
    links = chain + star + [(5_000, 5_001), (5_001, 5_000), (6_000, 6_000)]
    random.Random(4).shuffle(links)
    found = components.connected(spark.createDataFrame([(f"k{a}", f"k{b}") for a, b in links], "a string, b string"))
    roots = {}
    for row in found.collect():
        roots.setdefault(row.root, set()).add(int(row.key[1:]))
    assert sorted(map(sorted, roots.values())) == [list(range(151)), list(range(1_000, 1_150)), [5_000, 5_001]]
    # All links that one task holds meet in one round: the links, the moves and no links left.
    assert len(stored) <= tables
