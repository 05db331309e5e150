"""Vector search, piece counts and the source mix against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from repolens.llm import vector_search as vs
from repolens.llm.mixing import mix_plan, mixed, split_quotas, targets
from repolens.llm.piece_counts import END, PieceCounter, piece_counts
from repolens.llm.queries import tokenizer_json


def test_nearest_vectors_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(vs, "TILE", 16)
    draw = random.Random(4)
    # Small components make ties frequent; vectors of another length are apart.
    rows = [(i, [draw.randrange(-2, 3) for _ in range(3 if i % 9 else 4)]) for i in range(150)]
    rows += [(900, [1 << 30, 1, 1]), (901, [1 << 30, 1, 2]), (902, None), (903, [1, None, 1]), (None, [1, 1, 1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, score string")
    got = vs.nearest_vectors(table.where("vec_id % 10 = 0"), table).collect()
    valid = [(i, v) for i, v in rows if i is not None and v and None not in v]
    want = []
    for q, a in valid:
        if q % 10 == 0:
            scores = [(-sum(map(int.__mul__, a, b)), i) for i, b in valid if i != q and len(a) == len(b)]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vs.nearest_vectors(table.limit(0), table).count() == 0


def test_piece_counts_equal_greedy_matching():
    draw = random.Random(5)
    for _ in range(300):
        pieces = {
            "".join(draw.choices("ab", k=draw.randint(1, 4))) + draw.choice(("", END))
            for _ in range(draw.randint(1, 9))
        }
        counter = PieceCounter(pieces)
        for _ in range(10):
            word = "".join(draw.choices("abc", k=draw.randint(0, 9))) + END
            at = count = 0
            while at < len(word):
                ends = [end for end in range(len(word), at, -1) if word[at:end] in pieces]
                end = ends[0] if ends else at + 1
                count += word[at:end] != END
                at = end
            assert counter.count(word[:-1]) == count, (word, pieces)


def test_piece_counts_of_odd_texts(spark):
    texts = [None, "", " \n", "the the, THE", "🙂é", "x" * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r["doc_id"]: (r["n_words"], r["n_pieces"]) for r in piece_counts(docs, tokenizer_json()).collect()}
    assert rows[0] == rows[1] == rows[2] == (0, 0)
    assert rows[3] == (4, 4)
    assert rows[5][0] == 1 < rows[5][1]


def test_targets_share_what_capped_sources_leave():
    assert targets([10, 10], [1, 1]) == [10, 10]
    assert targets([1, 99, 100], [3, 1, 1]) == [3, 98.5, 98.5]
    assert targets([0, 0], [1, 2]) == [0, 0] and targets([], []) == []


def test_split_keeps_every_quota():
    quotas = np.array([7, 0, 1, 300])
    parts = split_quotas(quotas, 7, 1)
    assert parts.sum(axis=0).tolist() == quotas.tolist()
    assert parts.sum(axis=1).max() - parts.sum(axis=1).min() <= 2
    assert (split_quotas(quotas, 7, 1) == parts).all()


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(6)
    sources = ["a", "b", "ü", "", None, "hot", "hot", "hot"]
    rows = [(i, draw.choice(sources), draw.choice((0, 1, 5, 40, 300)), "t") for i in range(400)]
    rows += [(400, "b", None, "t"), (401, "none", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, size string")
    settings = {"block_size": 700, "shard_size": 5000}
    plan = mix_plan(docs, "words", **settings).collect()
    again = mix_plan(docs.repartition(7), "words", **settings).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    assert len(plan) == len(rows)
    taken, goal = {}, {}
    for row in plan:
        total = sum(d["taken"] for d in row["draws"])
        assert total <= 3 * row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + total
        goal[row["source"]] = row["target"]
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    size = {r[0]: r[2] or 0 for r in rows}
    out = mixed(docs, "words", **settings)
    assert out.columns == docs.columns
    assert abs(sum(size[r["doc_id"]] for r in out.collect()) - sum(size.values())) <= 150 * len(goal)
    assert mix_plan(docs.limit(0), "words").count() == 0


def test_a_query_that_is_there_twice_counts_once(spark):
    rows = [(i, [i, 1]) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = vectors.where("vec_id = 4")
    found = vs.nearest_vectors(queries.union(queries), vectors).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(i + 1, v, 4 * v + 1) for i, v in enumerate([8, 7, 6, 5, 3])]


def test_rows_of_packed_vectors_stay_small():
    table = pd.DataFrame({"vec_id": range(5000), "vector": [np.full(64, i) for i in range(5000)]})
    packed = pd.concat(vs._pack([table]))
    assert packed["vectors"].map(len).max() <= 1 << 13
    assert b"".join(packed["ids"]) == np.arange(5000).tobytes()
