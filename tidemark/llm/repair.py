"""Repair of damaged conversations: the cheapest edits that give a well-formed exchange, proved optimal.

A repaired conversation is empty, or an optional system turn followed by one or more pairs of a user and an assistant turn.  Per
row the edits are Keep, Rerole (to user or assistant) and Delete; Insert puts an empty turn anywhere.  They are found by depth-first branch
and bound: an explicit stack holds open prefixes, a lower bound of the rest's cost cuts those that cannot reach the optimum, and a table
per node (row and role state) drops a prefix that an earlier one dominates.

Texts are never held: a first pass over short marks of the rows finds the edits of each conversation, and a second one applies them as the
rows pass.  A task holds about a hundred bytes per row of its longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.runs import Batches, grouped_rows
from tidemark.llm.staging import staged

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
"""Costs of the edits, and of a truncated row that stays."""
SOUND, BROKEN, CUT = 0, 1, 2
"""Rows without a fault, blank or duplicate ones (which must go), and truncated ones."""

START, SYSTEM, USER, ASSISTANT = range(4)
"""Role states: what the last turn kept so far is."""
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_NEXT = (USER, USER, ASSISTANT, USER)
"""The state after the only user or assistant turn that may follow."""
_NAMES = {USER: "user", ASSISTANT: "assistant"}

_SPACE = r"\x20\x09-\x0D"
PLAN_DDL = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
            "edits array<struct<place: bigint, edit: string, role: string>>")


def _row_edits(initial: str, fault: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits a row allows, in ASCII order."""
    yield "D", DELETE, state
    if fault != BROKEN:
        stays = TRUNCATED if fault == CUT else 0
        if (state, initial) in _FOLLOWS:
            yield "K", stays, _FOLLOWS[state, initial]
        yield "R", REROLE + stays, _NEXT[state]


def suffix_bounds(initials: list[str], faults: list[int]) -> list[list[int]]:
    """Per row and state, the least cost at which the rest can be finished from there."""
    def with_inserts(least: list[int]) -> list[int]:
        for _ in range(2):
            least = [min(least[s], INSERT + least[_NEXT[s]]) for s in range(4)]
        return least

    never = 1 << 60
    bounds = [with_inserts([0, never, never, 0])]
    known: dict = {}
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if (initial, fault) not in known:
            known[initial, fault] = [list(_row_edits(initial, fault, s)) for s in range(4)]
        after = bounds[-1]
        bounds.append(with_inserts([min(cost + after[to] for _, cost, to in edits) for edits in known[initial, fault]]))
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, str, list[tuple[int, str, str | None]]]:
    """The least cost, its audit (edits' initials in order, the ASCII-least of equal cost), and the edits other than Keep.

    An edit is (place, initial, new role); an insertion stands before the row at its place.
    """
    n, bounds = len(initials), suffix_bounds(initials, faults)
    best, audit = bounds[0][START] + 1, []  # no incumbent yet; some audit costs less than this
    reached: list[dict[int, int]] = [{} for _ in range(n + 1)]
    stack: list[tuple[int, int, int, int, str]] = [(0, START, 0, 0, "")]
    path: list[str] = []
    while stack:
        row, state, cost, depth, edit = stack.pop()
        # Prefixes come off the stack in ASCII order, so an equal cost seen before wins the tie.
        if cost + bounds[row][state] >= best or reached[row].get(state, best) <= cost:
            continue
        reached[row][state] = cost
        if depth:
            path[depth - 1 :] = [edit]
        if row == n and state in (START, ASSISTANT):
            best, audit = cost, path[:depth]
            continue
        steps = [(row, _NEXT[state], cost + INSERT, depth + 1, "I")]
        if row < n:
            steps += [(row + 1, to, cost + more, depth + 1, e) for e, more, to in _row_edits(initials[row], faults[row], state)]
        stack += sorted(steps, key=lambda s: s[4], reverse=True)
    edits, row, state = [], 0, START
    for edit in audit:
        if edit in "IR":
            state = _NEXT[state]
            edits.append((row, edit, _NAMES[state]))
        elif edit == "K":
            state = _FOLLOWS[state, initials[row]]
        else:
            edits.append((row, edit, None))
        row += edit != "I"
    return best, "".join(audit), edits


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults, and the edits that repair it.

    Rows are taken by turn, NULL first, ties by role and text.  A row's first fault counts: ``blank`` (nothing but ASCII white space),
    ``duplicate`` (role and text stood earlier), ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``).  ``gaps`` counts turn numbers that are missing
    between the first and the last, ``illegal`` neighbours whose roles may not follow each other.  A NULL role fits no place and a NULL
    text is blank; a NULL conv_id is a conversation like any other.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marks = _ordered(rows.select("conv_id", "turn", "role", "text")).select(
        "conv_id", F.col("turn").cast("bigint"), F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"),
        text.rlike(f"[^{_SPACE}]").alias("filled"), text.rlike(f"[.!?][{_SPACE}]*\\z").alias("ended"),
        F.unhex(F.md5(F.concat(F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), text))).alias("content"))
    edit = pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: Batches | None = None
        group: list = []

        def plan() -> tuple:
            conv_id, turns, initials, faults, seen = group
            counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
            codes = [CUT if f == "truncated" else BROKEN if f else SOUND for f in faults]
            cost, audit, edits = cheapest_edits(initials, codes)
            first, last, distinct = turns
            gaps = 0 if first is None else last - first + 1 - distinct
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            return conv_id, gaps, *counts, illegal, cost, audit, [dict(zip(("place", "edit", "role"), e)) for e in edits]

        def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal out
            for batch in batches:
                if out is None:
                    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(edit)]
                    out = Batches(pa.schema([batch.schema.field(0), *map(pa.field, names, kinds)]))
                yield batch

        for new, (conv_id, turn, initial, filled, ended, content) in grouped_rows(typed(batches)):
            if new:
                if group:
                    yield from out.add(plan(), len(group[2]))
                group = [conv_id, [None, None, 0], [], [], set()]
            turns, seen = group[1], group[4]
            if turn is not None and turn != turns[1]:
                turns[:] = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            fault = "blank" if not filled else "duplicate" if content in seen else None if ended else "truncated"
            seen.add(content)
            group[2].append(initial)
            group[3].append(fault)
        if group:
            yield from out.add(plan())
            yield from out.flush()

    key = rows.schema["conv_id"].dataType.simpleString()
    return staged(marks.mapInArrow(each, f"conv_id {key}, {PLAN_DDL}"), "conversation-repairs")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of each repaired conversation, given the plans of the same rows.

    Inserted turns have empty text.  A conversation's turns stand together, in order, in one partition.
    """
    key = rows.schema["conv_id"].dataType.simpleString()
    turn = rows.schema["turn"].dataType.simpleString()
    none = F.lit(None)
    edits = plans.select("conv_id", F.lit(0).alias("kind"), none.cast(turn).alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "edits")
    texts = rows.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", none.cast(plans.schema["edits"].dataType).alias("edits"))
    mixed = _ordered(edits.unionByName(texts), "kind").select("conv_id", "kind", "role", "text", "edits")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: Batches | None = None
        conv_id, edits, row, place = None, [], 0, 0

        def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal out
            for batch in batches:
                if out is None:
                    out = Batches(pa.schema([batch.schema.field(0), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))
                yield batch

        def put(role: str | None, text: str | None) -> Iterator[pa.RecordBatch]:
            nonlocal place
            yield from out.add((conv_id, place, role, text), len(text or ""))
            place += 1

        def inserted() -> Iterator[pa.RecordBatch]:
            while edits and edits[-1]["place"] == row and edits[-1]["edit"] == "I":
                yield from put(edits.pop()["role"], "")

        for new, (key, kind, role, text, plan) in grouped_rows(typed(batches)):
            if new:
                if out is not None:
                    yield from inserted()
                conv_id, edits, row, place = key, [], 0, 0
            if kind == 0:
                edits = plan[::-1]
                continue
            yield from inserted()
            own = edits.pop() if edits and edits[-1]["place"] == row else None
            if own is None or own["edit"] == "R":
                yield from put(own["role"] if own else role, text)
            row += 1
        if out is not None:
            yield from inserted()
            yield from out.flush()

    return mixed.mapInArrow(each, f"conv_id {key}, place bigint, role string, text string")
