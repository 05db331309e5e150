"""Repairs conversations by the cheapest edits that make their roles alternate.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Roles count by their first letter. Each
turn is kept (free), gets another role (3) or is deleted (4); empty user and
assistant turns can be inserted anywhere (3). Blank turns and repeats of an
earlier turn must go, and a turn that breaks off costs 3 more if it stays. The
edits of a conversation form its audit, a string of K, R, D and I; among the
cheapest audits the least one counts.

Edits are a path through a lattice of turns and role states. Two searches, one
from each end, meet in it. Conversations are cut into blocks of turns, which
are searched on their own for every pair of states at their ends, so no task
searches a whole conversation of unusual length.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Turns of a block, the part of a conversation that is searched at once.
BLOCK = 256

REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

# States of a repaired conversation so far, and the state that each next role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
LEGAL = {"su", "ua", "au"}

#: What the search has to know of a turn: its role's first letter and whether it must go or breaks off.
Turn = tuple[str, str]
GONE, BROKEN, FINE = "gone", "broken", "fine"
Node = tuple[int, int]
Found = tuple[int, str] | None


def _alternate(state: int) -> int:
    """The state after the one role, user or assistant, that can follow ``state``."""
    return ASSISTANT if state == USER else USER


def _edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state as (letter, cost, next state)."""
    initial, fault = turn
    yield "D", DELETE, state
    if fault != GONE:
        more = BROKEN_OFF if fault == BROKEN else 0
        if initial in AFTER[state]:
            yield "K", more, AFTER[state][initial]
        yield "R", REROLE + more, _alternate(state)


class Lattice:
    """Edits of some turns from one state to another, or to any complete one."""

    def __init__(self, turns: Sequence[Turn], entry: int, leave: int | None) -> None:
        self.turns, self.source, self.last = turns, (0, entry), leave is None
        self.targets = [(len(turns), s) for s in (COMPLETE if self.last else (leave,))]

    def onward(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        at, state = node
        if at < len(self.turns) or self.last:
            # Turns are inserted before a turn of this block, or at the end of the conversation.
            yield "I", INSERT, (at, _alternate(state))
        if at < len(self.turns):
            for letter, cost, after in _edits(self.turns[at], state):
                yield letter, cost, (at + 1, after)

    def back(self, node: Node) -> Iterator[tuple[int, Node]]:
        at, state = node
        for before in STATES:
            for row in {at, at - 1} - {-1}:
                for _, cost, to in self.onward((row, before)):
                    if to == node:
                        yield cost, (row, before)

    def search(self) -> Found:
        """Cost and least audit of the cheapest edits, by Dijkstra's search from both ends.

        Ahead, a heap orders (cost, audit), so each node is reached by its
        least audit first. The searches stop once no cheaper path can remain
        and all edges at which equally cheap ones cross over are known.
        """
        ahead: dict[Node, tuple[int, str]] = {}
        behind: dict[Node, int] = {}
        forward = [(0, "", self.source)]
        reverse = [(0, target) for target in self.targets]
        best = None
        while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best):
            if forward[0][0] <= reverse[0][0]:
                cost, audit, node = heapq.heappop(forward)
                if node in ahead:
                    continue
                ahead[node] = cost, audit
                for letter, more, to in self.onward(node):
                    if to not in ahead:
                        heapq.heappush(forward, (cost + more, audit + letter, to))
                    if to in behind:
                        best = min(cost + more + behind[to], cost + more + behind[to] if best is None else best)
            else:
                cost, node = heapq.heappop(reverse)
                if node in behind:
                    continue
                behind[node] = cost
                for more, before in self.back(node):
                    if before not in behind:
                        heapq.heappush(reverse, (cost + more, before))
                    if before in ahead:
                        whole = ahead[before][0] + more + cost
                        best = whole if best is None else min(best, whole)
            if node in ahead and node in behind:
                whole = ahead[node][0] + behind[node]
                best = whole if best is None else min(best, whole)
        if best is None:
            return None
        audits = [
            audit + letter + self._rest(to, behind)
            for node, (cost, audit) in ahead.items()
            for letter, more, to in self.onward(node)
            if to in behind and cost + more + behind[to] == best
        ]
        audits += [ahead[t][1] for t in self.targets if t in ahead and ahead[t][0] == best]
        return best, min(audits)

    def _rest(self, node: Node, behind: dict[Node, int]) -> str:
        """The least audit from a node that the reverse search has reached."""
        letters = []
        while behind[node] or node not in self.targets:
            letter, node = min(
                (letter, to)
                for letter, cost, to in self.onward(node)
                if to in behind and behind[to] + cost == behind[node]
            )
            letters.append(letter)
        return "".join(letters)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: tuple[Turn, ...], entry: int = START, leave: int | None = None) -> Found:
    """Cost and least audit that lead from a state to another, or to a complete conversation."""
    return Lattice(turns, entry, leave).search()


class Piece(NamedTuple):
    """What is known of consecutive turns of one conversation."""

    first_turn: int | None
    last_turn: int | None
    turns: int
    first: str
    last: str
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    costs: list[int | None]
    audits: list[str | None]


PIECE = (
    "first_turn long, last_turn long, turns long, first string, last string, blank long, duplicate long, "
    "truncated long, illegal long, costs array<long>, audits array<string>"
)
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def piece_of(rows: list[tuple], whole: bool) -> Piece:
    """Describes rows (turn, initial, fault); a whole conversation needs only one search."""
    numbers = [turn for turn, _, _ in rows if turn is not None]
    initials = [initial for _, initial, _ in rows]
    faults = [fault for _, _, fault in rows]
    kinds = {"blank": GONE, "duplicate": GONE, "truncated": BROKEN}
    turns = tuple((initial, kinds.get(fault, FINE)) for _, initial, fault in rows)
    ends = [(START, None)] if whole else [(a, b) for a in STATES for b in STATES]
    found = [cheapest_edits(turns, a, b) or (None, None) for a, b in ends]
    return Piece(
        numbers[0] if numbers else None,
        numbers[-1] if numbers else None,
        len(set(numbers)),
        initials[0],
        initials[-1],
        faults.count("blank"),
        faults.count("duplicate"),
        faults.count("truncated"),
        sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        [cost for cost, _ in found],
        [audit for _, audit in found],
    )


def joined(pieces: list[Piece]) -> tuple:
    """The report of a conversation from its pieces in order: gaps to audit, as in ``REPORT``."""
    numbered = [p for p in pieces if p.turns]
    gaps = 0
    if numbered:
        distinct = sum(p.turns for p in numbered)
        distinct -= sum(a.last_turn == b.first_turn for a, b in zip(numbered, numbered[1:], strict=False))
        gaps = numbered[-1].last_turn - numbered[0].first_turn + 1 - distinct
    illegal = sum(p.illegal for p in pieces)
    illegal += sum(a.last + b.first not in LEGAL for a, b in zip(pieces, pieces[1:], strict=False))
    faults = [sum(getattr(p, name) for p in pieces) for name in ("blank", "duplicate", "truncated")]
    if len(pieces[0].costs) == 1:
        return gaps, *faults, illegal, pieces[0].costs[0], pieces[0].audits[0]

    # Cheapest way on from each state behind each piece, then the least audit piece by piece.
    onward = [[cheapest_edits((), state)[0] for state in STATES]]
    for piece in reversed(pieces):
        onward.append([
            min(cost + onward[-1][b] for b in STATES if (cost := piece.costs[4 * a + b]) is not None)
            for a in STATES
        ])
    onward.reverse()
    state, audits = START, []
    for i, piece in enumerate(pieces):
        ways = [
            (piece.audits[4 * state + b], b)
            for b in STATES
            if (cost := piece.costs[4 * state + b]) is not None and cost + onward[i + 1][b] == onward[i][state]
        ]
        audit, state = min(ways)
        audits.append(audit)
    audits.append(cheapest_edits((), state)[1])
    return gaps, *faults, illegal, onward[0][START], "".join(audits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: StructType, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters of text."""
    arrow = to_arrow_schema(schema)

    def packed(held):
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, arrow, strict=True)], schema=arrow
        )

    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 64 + sum(len(x) for x in row if isinstance(x, str))
        if length > size:
            yield packed(held)
            held, length = [], 0
    if held:
        yield packed(held)


# Turns are in the order of their numbers; equal numbers go by role and text. For that, the first
# letters of the text and a hash of the rest stand for it.
ORDER = ("turn", "role", "head", "digest")


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    ).withColumns({"head": F.substring("text", 1, 40), "digest": F.md5(F.to_json(F.struct("role", "text")))})


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (does not end
    in ``.``, ``!`` or ``?``) count turns by their first fault; ``illegal``
    counts neighbours whose roles can't follow each other. ``cost`` and
    ``audit`` are those of the cheapest repair.

    Null roles and texts are empty, null turns come first, and rows without a
    conv_id form one conversation. Other columns are ignored. The conversation's
    audit is one value, so the rows of its blocks come together in one task.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _keyed(turns).select("conv_id", *ORDER, last.alias("last"))
    # Repeated rows are counted before anything is shuffled.
    same = rows.groupBy("conv_id", *ORDER, "last").agg(F.count("*").alias("copies"))
    first = same.groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("seen")).agg(
        F.min(F.struct("turn")).alias("first")
    )
    known = same.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("seen")))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(~F.struct("turn").eqNullSafe(F.col("first")), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    ordered = (
        known.withColumn("fault", fault)
        .repartitionByRange("conv_id", *ORDER)
        .sortWithinPartitions("conv_id", *ORDER)
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "copies")
    )
    kind = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}"
    pieces_schema = StructType.fromDDL(f"{kind}, part int, block long, {PIECE}")
    report_schema = StructType.fromDDL(f"{kind}, {REPORT}")

    def expanded(rows):
        for conv_id, turn, initial, fault, copies in rows:
            yield conv_id, turn, initial, fault
            for _ in range(copies - 1):
                yield conv_id, turn, initial, "blank" if fault == "blank" else "duplicate"

    def blocks(rows):
        """Lists of at most BLOCK rows of one conversation, and whether each begins one or ends it."""
        for conv_id, group in groupby(expanded(rows), key=lambda row: row[0]):
            number, block = 0, []
            for row in group:
                if len(block) == BLOCK:
                    yield conv_id, number, block, False
                    number, block = number + 1, []
                block.append(row[1:])
            yield conv_id, number, block, number == 0

    def describe(batches):
        # The first and last conversation of a partition may go on in the ones beside it.
        part = TaskContext.get().partitionId()

        def described():
            held, first = None, True
            for item in blocks(_rows(batches)):
                if held:
                    yield held, first
                    first = False
                held = item
            if held:
                yield held, True

        pieces = (
            (conv_id, part, number, *piece_of(block, single and not edge))
            for (conv_id, number, block, single), edge in described()
        )
        yield from _batches(pieces, pieces_schema)

    def join(batches):
        reports = (
            (conv_id, *joined([Piece(*row[3:]) for row in rows]))
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0])
        )
        yield from _batches(reports, report_schema)

    return (
        ordered.mapInArrow(describe, pieces_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "block")
        .mapInArrow(join, report_schema)
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the audits of ``plans`` leave or insert.

    ``place`` counts from 0. A conversation's rows follow each other within one
    partition. They stream through its task, which holds one audit at a time.
    """
    kept = _keyed(turns).withColumn("audit", F.lit(None).cast("string"))
    nothing = {c: F.lit(None).cast(kept.schema[c].dataType) for c in ("turn", "role", "text", "head", "digest")}
    audits = plans.select("conv_id", *(v.alias(c) for c, v in nothing.items()), "audit")
    ordered = (
        kept.unionByName(audits)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), *ORDER)
        .select("conv_id", "role", "text", "audit")
    )
    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {kind}, place long, role string, text string")
    names = {USER: "user", ASSISTANT: "assistant"}

    def edited(rows):
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            place, state = 0, START
            for letter in next(group)[3]:
                if letter != "I":
                    _, role, text, _ = next(group)
                    if letter == "D":
                        continue
                if letter == "K":
                    state = AFTER[state][role[:1]]
                else:
                    state = _alternate(state)
                    role, text = names[state], "" if letter == "I" else text
                yield conv_id, place, role, text
                place += 1

    return ordered.mapInArrow(lambda batches: _batches(edited(_rows(batches)), schema), schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's lines ``role:text``, as (conv_id, sha256).

    ``turns`` comes straight from ``repaired_turns``: each text is hashed as it passes.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {kind}, sha256 string")

    def hashed(rows):
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for place, role, text in (row[1:] for row in group):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return turns.mapInArrow(lambda batches: _batches(hashed(_rows(batches)), schema), schema)
