"""The trie of conversation prefixes: which conversations begin alike, and for how long.

Conversations are sorted by the digests of their turns, so those with a common prefix
are neighbours, and dealt to shards between sampled splitters.  Only prefixes of the
splitters themselves can reach over several shards.  Their trie, the skeleton, is small
and known to all tasks.  Each shard finishes every other node on its own in one pass
and gives partial sums for the skeleton's nodes, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourlake.llm.scratch import stored

#: Turns for each shard, and sampled conversations for each splitter.
TURNS_PER_SHARD = 1_000_000
SAMPLES = 8
_DIGEST = 16
#: Bytes of a splitter's path, which bound the skeleton.  Longer common prefixes stay in one shard.
_LONGEST = 256 * _DIGEST
_WORD = r"[^\x20\x09-\x0D]+"

_ROW = pa.schema([
    ("skeleton", pa.int64()), ("node", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("words", pa.int64()), ("part", pa.int64()), ("members", pa.list_(pa.int64())),
])
_ROW_DDL = (
    "skeleton long, node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, part long, members array<long>"
)


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths share from the start."""
    most = min(len(one), len(other)) // _DIGEST
    if one[: most * _DIGEST] == other[: most * _DIGEST]:
        return most
    low = 0
    while low < most:  # the first differing turn, by halving
        middle = (low + most) // 2
        if one[low * _DIGEST : (middle + 1) * _DIGEST] == other[low * _DIGEST : (middle + 1) * _DIGEST]:
            low = middle + 1
        else:
            most = middle
    return low


class Skeleton:
    """The trie of the splitters' paths, with a number for each node; the root is 0."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.parents, self.depths, self.numbers = [-1], [0], []
        above, numbers = b"", [0]
        for path, _ in splitters:
            numbers = numbers[: common_turns(above, path) + 1]
            while len(numbers) <= len(path) // _DIGEST:
                self.parents.append(numbers[-1])
                self.depths.append(len(numbers))
                numbers.append(len(self.parents) - 1)
            self.numbers.append(numbers)
            above = path

    def along(self, path: bytes, shard: int) -> list[int]:
        """Numbers of the skeleton's nodes that a path in a shard passes."""
        found = [0]
        for at in (shard - 1, shard):
            if 0 <= at < len(self.splitters):
                shared = common_turns(path, self.splitters[at][0])
                if shared >= len(found):
                    found = self.numbers[at][: shared + 1]
        return found

    def add_up(self, sums: dict[int, tuple]) -> list[tuple]:
        """Rows of the finished nodes from the sums of their parts, children first."""
        nodes = [list(sums.get(i, (None, 0, 0, 0, 0, 0))) for i in range(len(self.parents))]
        for number in range(len(nodes) - 1, -1, -1):
            conv, count, children, leaves, saved, words = nodes[number]
            leaves, saved = leaves or 1, saved + (count - 1) * words
            nodes[number] = [conv, count, children, leaves, saved, words]
            if number:
                to = nodes[self.parents[number]]
                to[0] = conv if to[0] is None else min(to[0], conv)
                to[1:5] = to[1] + count, to[2] + 1, to[3] + leaves, to[4] + saved
        return [
            (i, -1 - i, conv, self.depths[i], nodes[self.parents[i]][0] if i else None, count, children, leaves, saved)
            for i, (conv, count, children, leaves, saved, _) in enumerate(nodes)
        ]


class _Node:
    __slots__ = ("skeleton", "words", "conv", "count", "children", "leaves", "saved", "members", "below")

    def __init__(self, skeleton: int, words: int):
        self.skeleton, self.words, self.conv = skeleton, words, None
        self.count = self.children = self.leaves = self.saved = 0
        self.members, self.below = [], []


def _finish(skeleton: Skeleton):
    def run(shard: pa.Table) -> pa.Table:
        """All nodes of a shard, in one pass over its sorted conversations."""
        shard = shard.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        part, out, open_nodes, before = shard.column("shard")[0].as_py(), [], [], b""

        def close() -> None:
            node, depth = open_nodes.pop(), len(open_nodes)
            whole = node.skeleton < 0
            if whole:
                node.leaves, node.saved = node.leaves or 1, node.saved + (node.count - 1) * node.words
                up = open_nodes[-1]
                up.conv = node.conv if up.conv is None else min(up.conv, node.conv)
                up.count, up.children = up.count + node.count, up.children + 1
                up.leaves, up.saved = up.leaves + node.leaves, up.saved + node.saved
                up.below.append(len(out))
            for child in node.below:
                out[child][0 if not whole else 4] = node.conv if whole else node.skeleton
            number = part << 32 | len(out) if whole else None
            out.append([None if whole else node.skeleton, number, node.conv, depth, None, node.count, node.children,
                        node.leaves, node.saved, node.words, part, node.members])

        for conv, path, words in zip(*(shard.column(c) for c in ("conv_id", "path", "words"))):
            conv, path = conv.as_py(), path.as_py()
            shared = common_turns(before, path) if open_nodes else -1
            while len(open_nodes) > shared + 1:
                close()
            if len(open_nodes) <= len(path) // _DIGEST:
                known, words = skeleton.along(path, part), [0, *words.as_py()]
                for depth in range(len(open_nodes), len(words)):
                    open_nodes.append(_Node(known[depth] if depth < len(known) else -1, words[depth]))
            end, before = open_nodes[-1], path
            end.count += 1
            end.conv = conv if end.conv is None else min(end.conv, conv)
            end.members.append(conv)
        while open_nodes:
            close()
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _ROW)], schema=_ROW)

    return run


def _place(splitters: list[tuple[bytes, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shards = pa.array([bisect_right(splitters, key) for key in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shard"])

    return run


def prefix_trie(conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at them.

    Takes ``conv_id`` (a long) and ``turns``, an array of structs with ``role`` and
    ``text``.  A node stands for one sequence of turns that conversations begin with;
    the root, of depth 0, for none.  Of each node come ``conv_id`` (the smallest of its
    conversations; with ``depth`` it names the node), ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: words that
    need no second reading if each turn of its subtree is read once.  The second
    table lists ``members``, the ids of conversations without further turns, ascending
    over the rows of a ``node`` by ``part``.

    Null roles and texts count as empty.  Conversations without turns, or with null, end at the root;
    those without an id are left out; repeated ones count each.  An empty table has no
    nodes.
    """
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda t: F.md5(F.concat(F.length(text(t, "role")), F.lit(":"), text(t, "role"), text(t, "text")))
    count = lambda t: F.regexp_count(text(t, "text"), F.lit(_WORD)).cast("long")
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(F.transform("turns", digest), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", count), F.array().cast("array<long>")).alias("words"),
    )
    paths = stored(paths, "paths")
    turns = paths.agg(F.sum(F.length("path") / _DIGEST)).first()[0] or 0
    shards = max(2 * conversations.sparkSession.sparkContext.defaultParallelism, int(turns / turns_per_shard) + 1)
    drawn = paths.orderBy(F.xxhash64("conv_id", "path")).limit(SAMPLES * shards)
    sample = sorted(tuple(r) for r in drawn.select(F.substring("path", 1, _LONGEST), "conv_id").collect())
    skeleton = Skeleton(sorted(set(sample[SAMPLES // 2 :: SAMPLES])))

    placed = paths.mapInArrow(_place(skeleton.splitters), "conv_id long, path binary, words array<long>, shard long")
    found = stored(placed.groupBy("shard").applyInArrow(_finish(skeleton), _ROW_DDL), "nodes")
    parts = found.where("node is null").groupBy("skeleton").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("words")
    )
    sums = {number: tuple(rest) for number, *rest in parts.collect()}
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    reduced = conversations.sparkSession.createDataFrame(
        skeleton.add_up(sums) if sums else [], "skeleton long, " + ", ".join(f"{c} long" for c in columns)
    )
    # Nodes below the skeleton learn the names of their parents there.
    names = F.broadcast(reduced.select("skeleton", F.col("conv_id").alias("above")))
    finished = found.where("node is not null").join(names, "skeleton", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = found.where("size(members) > 0").select(F.coalesce("node", -1 - F.col("skeleton")).alias("node"), "part", "members")
    return finished.select(*columns).unionByName(reduced.select(*columns)), ends


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, joined by commas, from sorted rows."""
    node = state = None
    for batch in batches:
        done = []
        for number, members in zip(batch.column("node").to_pylist(), batch.column("members").to_pylist()):
            text = ",".join(map(str, members)).encode()
            if number == node:
                state.update(b"," + text)
                continue
            if state:
                done.append((node, state.hexdigest()))
            node, state = number, hashlib.sha256(text)
        yield _digests(done)
    if state:
        yield _digests([(node, state.hexdigest())])


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends_sha256"])


def with_member_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the digest of the ids of conversations that end at each node.

    Ids are joined by commas, ascending; without any, the digest is that of an empty text.
    """
    ordered = ends.repartition("node").sortWithinPartitions("node", "part")
    digests = ordered.mapInArrow(_hash_members, "node long, ends_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", empty))
