"""Benchmark leaks against a search of every window in every text."""

from __future__ import annotations

import random
import re

from repolens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        parts = _words(item)
        size = min(window, len(parts))
        runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                found |= {item_id} - {None}
    return len(words), len(hit), sorted(found)


def _data():
    """Made-up items, and texts that quote them whole, in part, or in other spelling."""
    draw = random.Random(2)
    items = [(f"q{i}", " ".join(f"v{draw.randrange(60)}" for _ in range(n))) for i, n in enumerate((3, 9, 10, 14, 30, 30))]
    items += [("q10", "Ein Wörtchen, zwei Wörtchen"), ("none", None), ("blank", "..."), (None, "lonely item")]
    items.append(items[3])
    texts = [None, "", "?!", "EIN wörtchen -- zwei (WÖRTCHEN) 😀 lonely\nitem", "v1 " * 3000]
    for _ in range(40):
        words = [f"v{draw.randrange(60)}" for _ in range(40)]
        quoted = (draw.choice(items[:6])[1]).split()
        start = draw.randrange(len(quoted))
        words[7:7] = quoted[start : start + draw.randrange(25)]
        texts.append(draw.choice((" ", ", ", "\n-")).join(words).upper())
    return list(enumerate(texts)), items


def _check(spark):
    texts, items = _data()
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r["doc_id"]: r for r in dc.find_leaks(docs, benchmark).collect()}
    for i, text in texts:
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == _expected(text, items), i
        quoted = [len(_words(text[s["start"] : s["end"]])) for s in rows[i]["spans"]]
        assert sum(quoted) == rows[i]["n_hit"]
    kept = {r["doc_id"] for r in dc.without_leaks(docs, benchmark).collect()}
    assert kept == {i for i, text in texts if not _expected(text, items)[1]}


def test_leaks_equal_those_of_a_plain_search(spark):
    _check(spark)


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    monkeypatch.setattr(dc, "AUTOMATON_CHARS", 150)
    _check(spark)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert dc.find_leaks(docs, benchmark).first()["n_hit"] == 0
    assert dc.find_leaks(docs.limit(0), benchmark).count() == 0
