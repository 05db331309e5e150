"""Conversation repair against a plain dynamic program, on made-up turns."""

from __future__ import annotations

import hashlib
import random

from repolens.llm import conversation_repair as repair

LEADS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns):
    """(cost, audit, repaired turns) over all edits, turn by turn; ``turns`` has (role, text, fault)."""

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, audit, kept) in list(best.items()):
                role = "assistant" if state == "u" else "user"
                way = (cost + 3, audit + "I", [*kept, (role, "")])
                if role[0] not in best or way[:2] < best[role[0]][:2]:
                    best[role[0]] = way
        return best

    best = with_inserts({"": (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for state, (cost, audit, kept) in best.items():
            ways = [(state, (cost + 4, audit + "D", kept))]
            if fault in (None, "truncated"):
                more = cost + 3 * (fault == "truncated")
                if role[:1] in LEADS[state]:
                    ways.append((role[:1], (more, audit + "K", [*kept, (role, text)])))
                other = "assistant" if state == "u" else "user"
                ways.append((other[0], (more + 3, audit + "R", [*kept, (other, text)])))
            for to, way in ways:
                if to not in after or way[:2] < after[to][:2]:
                    after[to] = way
        best = with_inserts(after)
    return min((best[s] for s in ("", "a") if s in best), key=lambda way: way[:2])


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        ending = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else None
        found.append(fault or (None if ending in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def test_searches_meet_at_the_cheapest_and_least_audit():
    draw = random.Random(3)
    kinds = {"blank": repair.GONE, "truncated": repair.BROKEN, None: repair.FINE}
    for _ in range(2000):
        turns = [(draw.choice(["system", "user", "assistant", "tool", ""]), "x", draw.choice(["blank", "truncated", None, None]))
                 for _ in range(draw.randrange(9))]
        known = tuple((role[:1], kinds[fault]) for role, _, fault in turns)
        assert repair.cheapest_edits(known) == cheapest(turns)[:2]
        if turns:
            rows = [(i, role[:1], fault) for i, (role, _, fault) in enumerate(turns)]
            size = draw.randrange(1, 5)
            pieces = [repair.piece_of(rows[i : i + size], False) for i in range(0, len(rows), size)]
            assert repair.joined(pieces) == repair.joined([repair.piece_of(rows, True)])


def test_repairs_of_odd_conversations(spark):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "cut of", "", " \n", "Why? ", "é.", None]
    rows = []
    for conv_id in [None, *range(40)]:
        for turn in range(draw.randrange(1, 9)):
            rows.append((conv_id, draw.choice([turn, turn + 1]), draw.choice(["user", "assistant", "system", None]), draw.choice(texts)))
    # One conversation of more than two blocks, with the same turn over and over.
    rows += [(99, i // 3, "user", f"{i // 2}.") for i in range(700)]
    rows += [(7, None, "user", "First."), (7, None, "assistant", "Second.")]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, copies int, audit string")
    plans = repair.repair_plans(table)
    found = {r["conv_id"]: r for r in plans.collect()}
    repaired = repair.repaired_turns(table, plans)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(repaired).collect()}
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))

    def order(row):
        return row[1] is not None, row[1] or 0, row[2] or "", (row[3] or "").encode()

    assert found.keys() == {r[0] for r in rows}
    for conv_id, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv_id), key=order)
        said = [(r[2] or "", r[3] or "") for r in turns]
        wrong = faults(said)
        cost, audit, left = cheapest([(*s, f) for s, f in zip(said, wrong, strict=True)])
        numbers = {r[1] for r in turns} - {None}
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        assert [row["blank"], row["duplicate"], row["truncated"]] == [wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(said, said[1:], strict=False)
        assert row["illegal"] == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs)
        assert (row["cost"], row["audit"], kept.get(conv_id, [])) == (cost, audit, left)
        text = "\n".join(f"{role}:{said}" for role, said in left)
        assert digests.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if left else None)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = repair.repair_plans(table)
    assert plans.count() == 0 and repair.repaired_turns(table, plans).count() == 0
