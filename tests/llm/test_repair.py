"""Conversation repair against a search through every sequence of edits."""

import random
import re
from itertools import product

from tidemark.llm.repair import cheapest_edits, plan_repairs, repaired_turns


def brute(initials, faults):
    """The least (cost, audit) over all edits, with up to three insertions in each gap."""
    best = None
    inserts = ["", "u", "a", "ua", "au", "uau"]
    for gaps in product(inserts, repeat=len(initials) + 1):
        for edits in product(*[["D"] if f == 1 else ["D", "K", "Ru", "Ra"] for f in faults]):
            roles, cost, audit = gaps[0], 3 * len(gaps[0]), "I" * len(gaps[0])
            for initial, fault, edit, gap in zip(initials, faults, edits, gaps[1:]):
                roles += {"D": "", "K": initial}.get(edit, edit[-1]) + gap
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (fault == 2 and edit != "D") + 3 * len(gap)
                audit += edit[0] + "I" * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for n in (0, 1, 2, 2, 2, 3, 3, 3, 3):
        for _ in range(4):
            initials, faults = [rng.choice("suax") for _ in range(n)], [rng.choice((0, 0, 1, 2)) for _ in range(n)]
            assert cheapest_edits(initials, faults)[:2] == brute(initials, faults), (initials, faults)


def test_long_conversations_are_searched_in_time():
    rng = random.Random(5)
    n = 30_000
    cost, audit, _ = cheapest_edits([rng.choice("suua") for _ in range(n)], [rng.choice((0, 0, 0, 1, 2)) for _ in range(n)])
    assert n <= len(audit) and cost > 0


def test_repaired_turns(spark):
    # Made-up chats: 1 has a blank, a repeated and a truncated row; 2 starts with the assistant; 3 is blank; the last has no id.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", " \t"), (1, 6, "assistant", "Hello"),
            (2, None, "assistant", "Yes!"), (2, 4, None, "What?"), (3, 0, "user", None), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, edits string, place int")
    plans = plan_repairs(df)
    got = {r.conv_id: tuple(r)[1:8] for r in plans.collect()}
    assert got == {1: (3, 1, 1, 1, 2, 11, "KKDDK"), 2: got[2], 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert got[2][5:] == brute(["a", "x"], [0, 0]) and got[2][:5] == (0, 0, 0, 0, 1)
    turns = {}
    for r in repaired_turns(df, plans).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")] and turns[None] == [("user", "Who?"), ("assistant", "Me.")]
    assert [r for r, _ in turns[2]] == ["user", "assistant"] and 3 not in turns
    assert plan_repairs(df.limit(0)).count() == 0 and repaired_turns(df.limit(0), plans.limit(0)).count() == 0
