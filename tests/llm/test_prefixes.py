"""The prefix trie against one built in memory from made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from hourlake.llm import prefixes
from hourlake.llm.prefixes import prefix_trie, with_member_digests
from hourlake.llm.turns import gather_turns

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def brute_nodes(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(ends[n]))
        for n, m in members.items()
    )


def found_nodes(spark, conversations, **options):
    nodes = with_member_digests(*prefix_trie(spark.createDataFrame(conversations, SCHEMA), **options))
    return sorted((tuple(r[c] for c in COLUMNS) for r in nodes.collect()), key=lambda r: (r[0], r[1]))


def made_up_conversations(seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, "d  e\nf"]))
    hot = [("user", "the same question"), ("assistant", "the same answer")]
    found = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))]) for i in range(300)]
    found += [(i, hot + [turn() for _ in range(i % 3 == 0)]) for i in range(300, 600)]
    found += [(600, hot * 300), (601, hot * 300 + [("user", "x")]), (602, hot * 299), (603, None), (5, hot), (5, hot)]
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("turns_per_shard", [1_000_000, 60])
def test_nodes_match_a_trie_in_memory(spark, turns_per_shard):
    conversations = made_up_conversations(turns_per_shard)
    assert found_nodes(spark, conversations, turns_per_shard=turns_per_shard) == brute_nodes(conversations)


def test_few_conversations(spark):
    assert found_nodes(spark, []) == []
    assert found_nodes(spark, [(7, [])]) == brute_nodes([(7, [])])
    rows = [(3, [("user", "a")]), (None, [("user", "a")]), (-2, [("user", "a")])]
    assert found_nodes(spark, rows) == brute_nodes([rows[0], rows[2]])


def test_common_turns():
    turn = [bytes([i]) * prefixes._DIGEST for i in range(9)]
    for shared in range(6):
        one, other = turn[:shared] + turn[6:8], turn[:shared] + turn[8:]
        assert prefixes.common_turns(b"".join(one), b"".join(other)) == shared


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "y"), (1, 2, "a", None), (1, 2, "b", "x"), (2, 0, None, "z")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [(None, "a", "y"), (2, "a", None), (2, "b", "x"), (2, "b", "x")], 2: [(0, None, "z")]}
