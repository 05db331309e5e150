"""The mix of sources on made-up documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from repolens.llm.mixing import MOST_PASSES, mixed, placed
from repolens.llm.queries import source_mix
from repolens.workspace import Workspace


def test_rows_without_an_id_and_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(i, f"text {i}", "a", 10) for i in range(40)]
    rows += [(None, f"stray {i}", "a", 10) for i in range(20)] + [(7, "again", "a", 10)] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words long")
    assert Counter(map(tuple, mixed(docs, "words").collect())) == Counter(rows)
    # Of two sources the smaller is drawn as often as allowed, and no row more often.
    large = [(1000 + i, "large", "b", 10) for i in range(2000)]
    found = Counter(map(tuple, mixed(docs.union(spark.createDataFrame(large, docs.schema)), "words").collect()))
    assert all(found[row] == MOST_PASSES * n for row, n in Counter(rows).items())


def test_token_files_lie_in_the_order_of_the_mix(spark, sf0001):
    rows = [(i, f"text {i}", "ab"[i // 100], 10) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words long")
    work = Workspace(spark)
    mix = work.keep(placed(docs, "words", block_size=50, shard_size=500), "mix")
    want = [r["doc_id"] for r in sorted(mix.collect(), key=lambda r: (r["mix_shard"], r["mix_place"]))]
    tokens = corpus_pipeline.write_tokens(spark, mix, sf0001).collect()
    assert [r["doc_id"] for r in sorted(tokens, key=lambda r: r["start"])] == want != sorted(want)
    assert {r["mix_shard"] for r in mix.collect()} == {0, 1, 2, 3}


def test_source_mix_names_the_shards_of_each_document(spark, sf0001):
    found = source_mix(spark, sf0001).collect()
    assert all(bool(row["shards"]) == (row["taken"] > 0) for row in found)


def test_all_stages_keep_rows_without_an_id_and_repeated_rows(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").where("text rlike '[a-z]'")
    ids = F.when(F.col("doc_id") % 5 > 0, F.col("doc_id"))
    # One source, so the mix takes each row once.
    docs = documents.withColumns({"source": F.lit("s"), "doc_id": ids})
    docs = docs.union(docs.where("doc_id % 5 = 1"))
    work, before = Workspace(spark), None
    for name, stage in corpus_pipeline.STAGES:
        docs = work.keep(stage(spark, docs, sf0001), name)
        found = Counter(row["doc_id"] for row in docs.select("doc_id").collect())
        if name == "near_duplicates":
            # Of equal rows one stays; the later stages get repeated rows again.
            assert found[None] > 1 and max(n for doc_id, n in found.items() if doc_id is not None) == 1
            again = docs.where("doc_id % 5 = 1")
            found.update(row["doc_id"] for row in again.select("doc_id").collect())
            docs = docs.union(again)
        assert found[None] > 1 and 2 in found.values(), name
        if name in ("mixing", "tokens"):
            assert found == before, name
        before = found
