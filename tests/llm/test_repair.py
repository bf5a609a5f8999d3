"""Conversation repair against all possible edits of short made-up conversations."""

import itertools
import random
import re

from hourlake.llm.repair import apply_edits, cheapest_edits, faults, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
ROLE = {"s": "system", "u": "user", "a": "assistant", " ": ""}


def all_audits(turns):
    """Each way to edit a conversation, as (cost, letters), by trying all letters."""
    for length in range(len(turns), 2 * len(turns) + 4):
        for audit in itertools.product("DIKR", repeat=length):
            if length - audit.count("I") == len(turns):
                at, last, cost = 0, "", 0
                for edit in audit:
                    role, fault = ("", " ") if edit == "I" else turns[at]
                    at += edit != "I"
                    cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit]
                    if edit == "D":
                        continue
                    if fault in "bd":
                        break
                    cost += 3 * (fault == "t")
                    last += role if edit == "K" else "a" if last[-1:] == "u" else "u"
                else:
                    if SOUND.fullmatch(last):
                        yield cost, "".join(audit)


def test_edits_are_the_cheapest_of_all():
    for length in range(4):
        for turns in itertools.product([r + f for r in "sua " for f in " td"], repeat=length):
            if length < 3 or hash(turns) % 40 == 0:
                assert cheapest_edits(turns) == min(all_audits(turns)), turns


def one_way(turns):
    """The cheapest edits by a plain table over turns and last roles."""
    best = {"": (0, "")}

    def offer(to, last, cost, audit):
        to[last] = min(to.get(last, (10**9, "")), (cost, audit))

    def insert(table):
        for _ in range(3):
            for last, (cost, audit) in list(table.items()):
                offer(table, "a" if last == "u" else "u", cost + 3, audit + "I")
        return table

    for role, fault in turns:
        after = {}
        for last, (cost, audit) in insert(best).items():
            offer(after, last, cost + 4, audit + "D")
            if fault not in "bd":
                more = 3 * (fault == "t")
                if last + role in ("s", "u", "su", "ua", "au"):
                    offer(after, role, cost + more, audit + "K")
                offer(after, "a" if last == "u" else "u", cost + 3 + more, audit + "R")
        best = after
    return min(insert(best)[last] for last in ("", "a") if last in best)


def test_longer_conversations():
    rng = random.Random(3)
    for length in [5, 8, 13, 30] * 100 + [3_000]:
        turns = tuple(rng.choice("ssuuuuaaaa ") + rng.choice("     ttbd") for _ in range(length))
        assert cheapest_edits(turns) == one_way(turns)


def test_faults_and_repaired_turns(spark):
    user, assistant = ("user", "Is it?"), ("assistant", "It is.")
    assert faults([user, ("user", " \n"), user, ("assistant", "It is"), ("assistant", "Is it?"), ("user", "\x0b")]) == " bdt b"
    assert apply_edits([user, user, assistant], "KDK") == [user, assistant]
    rows = [
        (1, [(3, *user), (3, *user), (7, *assistant), (None, "system", None)]),
        (2, []),
        (3, None),
        (None, [(1, None, "no role."), (2, "", "x.")]),
        (None, [(1, "user", "x" * 200_000)]),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<turn:long,role:string,text:string>>")
    got = [tuple(r)[1:8] for r in repair_conversations(frame).collect()]
    assert got == [
        (3, 1, 1, 0, 2, 8, "KDKD"), (0, 0, 0, 0, 0, 0, ""), (0, 0, 0, 0, 0, 0, ""), (0, 0, 0, 0, 1, 6, "RR"), (0, 0, 0, 1, 0, 4, "D"),
    ]
    kept = repair_conversations(frame).first().repaired
    assert [tuple(t) for t in kept] == [user, assistant]
    assert repair_conversations(frame.limit(0)).count() == 0
