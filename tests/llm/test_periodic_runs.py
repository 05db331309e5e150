"""Runs of repeating words against a search over all periods, on made-up texts."""

from __future__ import annotations

import random

from repolens.llm import periodic_runs as periodic


def runs_of(words):
    """All runs as (start, length, period), by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(draw, longest):
    words = draw.choices(["a", "b", "c"][: draw.randrange(1, 4)], k=draw.randrange(longest))
    if words and draw.random() < 0.7:
        start = draw.randrange(len(words))
        period = 1 + (len(words) - start) // draw.randrange(3, 11)
        for i in range(start, draw.randrange(start, len(words)) + 1):
            words[i] = words[start + (i - start) % period]
    return words


def test_tiles_find_every_part_of_a_run(monkeypatch):
    draw = random.Random(2)
    for _ in range(1500):
        monkeypatch.setattr(periodic, "TILE_WORDS", draw.choice([4, 8, 2048]))
        words = [word.encode() for word in repetitive(draw, 90)]
        parts = {}
        for *place, numbers in periodic.tiles_of(words):
            for period, begin, end in periodic.repeats_in(*place, numbers.tolist()):
                parts.setdefault(period, set()).update(range(begin, end))
        found = []
        for period, places in parts.items():
            for begin in places:
                if begin - 1 not in places:
                    end = next(i for i in range(begin, begin + len(places) + 1) if i not in places)
                    if end - begin + period >= max(6, 4 * period):
                        found.append((begin, end - begin + period, period))
        assert sorted(found, key=lambda run: (run[0], run[2])) == runs_of(words)


def test_runs_of_odd_texts(spark):
    draw = random.Random(5)
    texts = [" ".join(repetitive(draw, 120)) for _ in range(60)]
    texts += [None, "", " \n\t", "no run here", "x\x0b" * 6, " é " * 5, "long text " * 30_000, "a b c d e f " * 3]
    rows = [(i if i % 7 else None, text, 1, "x") for i, text in enumerate(texts)] + [(1, "u v " * 9, 1, "x")] * 40
    table = spark.createDataFrame(rows, "doc_id long, text string, key int, runs string")
    found = sorted((r["doc_id"] or -1, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.periodic_runs(table).collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id or -1, runs, " ".join(word for i, word in enumerate(words) if i not in gone)))
    assert found == sorted(expected)
    assert periodic.periodic_runs(table.limit(0)).count() == 0
