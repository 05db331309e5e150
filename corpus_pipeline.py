"""From raw documents to token files for training, in five stages.

Toxic documents go first, then all but one document of each group of near
duplicates, then documents with benchmark passages. What is left is mixed by
source and written as token ids. Each stage reads what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.llm import decontamination, mixing, near_duplicates, queries, toxicity
from repolens.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models take for ordinary."""
    return toxicity.without_toxic(docs, queries.training_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is at least 80 % alike by five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with their shards and random places."""
    sized = docs.withColumn("mix_words", queries.word_count("text"))
    return mixing.placed(sized, "mix_words").drop("mix_words")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files in the order of the mix and returns where in them each document lies."""
    return queries.tokens_of(spark, docs, mixing.ORDER)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet before the next reads it."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name)
    return docs
