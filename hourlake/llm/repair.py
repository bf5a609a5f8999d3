"""Repair the structure of conversations with the fewest edits.

A sound conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant.  The edits that make one form a lattice: a point
for every turn reached and every role that came last.  Two searches run over it, from the
start and back from the sound ends, always from the cheapest point.  They go on until no
path as cheap as the best can have been missed; of all such paths, the one is taken whose
edits come first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

_SPACE = " \t\n\v\f\r"
#: Roles that may follow what came last: nothing, or a role's initial.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_INSERT, _REROLE, _DELETE, _TRUNCATED = 3, 3, 4, 3


def new_role(last: str) -> str:
    """The initial of the one role, user or assistant, that may follow."""
    return "a" if last == "u" else "u"


@lru_cache(maxsize=1024)
def _moves(turn: str | None) -> list[tuple[str, str, int, str]]:
    """(last role, edit, cost, next last role) over a turn, or without one for ``None``.

    A turn is its role's initial and its fault's, or a space for none.
    """
    if turn is None:
        return [(last, "I", _INSERT, new_role(last)) for last in _FOLLOWS]
    moves = [(last, "D", _DELETE, last) for last in _FOLLOWS]
    role, fault = turn
    if fault not in "bd":
        more = _TRUNCATED if fault == "t" else 0
        moves += [(last, "K", more, role) for last, after in _FOLLOWS.items() if role in after]
        moves += [(last, "R", _REROLE + more, new_role(last)) for last in _FOLLOWS]
    return moves


def _onward(turns: tuple[str, ...], point: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
    """Edits that leave a point: their letter, cost and end."""
    at, last = point
    found = [(edit, cost, (at, to)) for before, edit, cost, to in _moves(None) if before == last]
    if at < len(turns):
        found += [(edit, cost, (at + 1, to)) for before, edit, cost, to in _moves(turns[at]) if before == last]
    return found


def _backward(turns: tuple[str, ...], point: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
    """Edits that lead to a point: their letter, cost and start."""
    at, last = point
    found = [(edit, cost, (at, before)) for before, edit, cost, to in _moves(None) if to == last]
    if at:
        found += [(edit, cost, (at - 1, before)) for before, edit, cost, to in _moves(turns[at - 1]) if to == last]
    return found


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[str, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (Delete, Insert, Keep, Rerole) that make a sound conversation."""
    sound = [(len(turns), ""), (len(turns), "a")]
    far = [{(0, ""): 0}, dict.fromkeys(sound, 0)]
    heaps, settled, edits = [[(0, (0, ""))], [(0, p) for p in sound]], [set(), set()], (_onward, _backward)
    best = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, point = heappop(heaps[side])
        if point in settled[side]:
            continue
        settled[side].add(point)
        best = min(best, cost + far[1 - side].get(point, inf))
        for _, more, to in edits[side](turns, point):
            if cost + more < far[side].get(to, inf):
                far[side][to] = cost + more
                heappush(heaps[side], (cost + more, to))

    def crosses(cost: int, to: tuple[int, str]) -> bool:
        return cost + far[1].get(to, inf) == best

    # Points of the forward search from which a crossing of the best cost is reached.
    leads = [
        p for p in settled[0]
        if crosses(far[0][p], p) or any(crosses(far[0][p] + more, to) for _, more, to in _onward(turns, p))
    ]
    useful = set(leads)
    while leads:
        point = leads.pop()
        for _, more, before in _backward(turns, point):
            if before in settled[0] and before not in useful and far[0][before] + more == far[0][point]:
                useful.add(before)
                leads.append(before)
    point, cost, audit = (0, ""), 0, []
    while point not in sound or cost < best:
        edit, more, point = min(
            (edit, more, to) for edit, more, to in _onward(turns, point)
            if crosses(cost + more, to) or (to in useful and far[0][to] == cost + more)
        )
        cost += more
        audit.append(edit)
    return best, "".join(audit)


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each turn: (b)lank, (d)uplicate of an earlier one, (t)runcated, or a space."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        found.append("b" if not text else "d" if turn in seen else " " if text[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(found)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns, as (role, text), that edits leave."""
    rest, kept, last = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES[new_role(last)]
        kept.append((role, text))
        last = role[0]
    return kept


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    numbers = {t["turn"] for t in turns} - {None}
    turns = [(t["role"] or "", t["text"] or "") for t in turns]
    found, initials = faults(turns), [role[:1] or " " for role, _ in turns]
    cost, audit = cheapest_edits(tuple(map("".join, zip(initials, found))))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": found.count("b"),
        "duplicate": found.count("d"),
        "truncated": found.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation's faults, the edits that repair it, and what they leave.

    Takes an id column and ``turns``, an array of structs with ``turn`` (a number),
    ``role`` and ``text``, in order.  Returns the id with

    * ``gaps``: turn numbers missing between the first and the last, nulls ignored;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault (no text, role and text
      seen earlier, no full stop, question or exclamation mark at the end);
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits and their initials.  Keep is free, Rerole
      to user or assistant costs 3, Insert of an empty turn 3, Delete 4; a truncated turn that
      stays adds 3.  Blank and duplicate turns must go;
    * ``repaired``: role and text of the turns after the edits.

    Null roles and texts count as empty, which no edit but Rerole or Delete mends.  A
    conversation without turns is sound.  Repeated rows and null ids come back as they are.
    """
    key = next(c for c in conversations.columns if c != "turns")
    sums = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = [*sums, "audit", "repaired"]
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [*[pa.int64()] * len(sums), pa.string(), pa.list_(pair)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(turns.as_py() or []) for turns in batch.column("turns")]
            columns = [pa.array([f[n] for f in found], kind) for n, kind in zip(names, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, *names])

    schema = ", ".join([f"{key} {conversations.schema[key].dataType.simpleString()}", *[f"{c} long" for c in sums]])
    return conversations.select(key, "turns").mapInArrow(
        run, f"{schema}, audit string, repaired array<struct<role:string,text:string>>"
    )
