"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction

from repolens.llm import near_duplicates as nd
from repolens.operators.graph import components
from repolens.workspace import Workspace


def _groups(rows, width, threshold):
    def members(text):
        words = (text or "").encode().lower().split()
        span = min(width, len(words))
        return {tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if span else set()

    sets = {i: members(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _rows(seed=3):
    """Made-up texts: originals with copies that differ in a few words, and odd ones."""
    draw = random.Random(seed)
    rows = [None, "", " \n", "one", "ONE", "one two", "One  two\t"]
    for _ in range(25):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice((12, 60, 200)))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(copy) // 20)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(900)}"
            rows.append(" ".join(copy))
    draw.shuffle(rows)
    return list(enumerate(rows))


def _found(spark, rows, **settings):
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id long, text string, key string")
    found = nd.near_duplicates(docs, **settings).collect()
    assert len(found) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}


def test_groups_equal_those_of_all_pairs(spark):
    rows = _rows()
    settings = {"width": 3, "threshold": Fraction(85, 100), "miss": 1e-9}
    assert _found(spark, rows, **settings) == _groups(rows, 3, Fraction(85, 100))


def test_families_in_several_tiles_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE_SHINGLES", 300)
    rows = _rows(5)
    assert _found(spark, rows, miss=1e-9) == _groups(rows, 5, Fraction(4, 5))


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string"
    )
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in nd.near_duplicates(docs).collect()}
    assert found == {(None, None, True), (4, 2, False), (2, 2, True)}
    assert nd.without_near_duplicates(docs).count() == 1
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)] + [(7, 7)]
    edges = spark.createDataFrame(path + hub, "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges, Workspace(spark), "t").collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 260))}
    assert found == want


def test_least_matches_prunes_only_improbable_pairs():
    assert nd.least_matches(32, 0.85, 1e-4) < 32 * 0.85
    assert nd.least_matches(240, 0.85, 1e-4) > nd.least_matches(32, 0.85, 1e-4)
    rows, bands = nd.banding(0.8, 1e-4)
    assert (1 - 0.8**rows) ** bands <= 1e-4


def test_one_of_several_equal_rows_stays_whatever_their_ids(spark):
    rows = [(i, "one text that is there again", 1) for i in (None, None, 3, 3, 3)]
    rows += [(3, "quite another text under the same id", 2), (None, None, 3), (None, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [1, 2, 3, 4]
