"""Ready-to-run jobs over a folder of tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    decontamination,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    piece_counts,
    secret_scan,
    token_files,
    toxicity,
    vector_search,
)
from repolens.workspace import Workspace

#: Words as the mix and near-duplicate jobs count them.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def listed_spans(spans, kinds: tuple[str, ...] | None = None):
    """Spans as kind:start:end, joined by commas; only those of ``kinds`` if given."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def span_counts(spans, kinds: tuple[str, ...]) -> list:
    found = F.transform(spans, lambda s: s["kind"])
    return [
        (F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def word_count(text: str):
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def held_out():
    """Whether a document's labels are kept from learning, to measure scores against."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "labels").where(~held_out())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.toxicity(docs, training_labels(spark, tables_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written from all texts."""
    return tokens_of(spark, _table(spark, tables_dir, "documents"))


def tokens_of(
    spark: SparkSession, docs: DataFrame, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Writes token files of ``docs`` to the shared folder and reads their index back."""
    path = f"{Workspace(spark).root}/tokens"
    token_files.write_tokens(docs, path, tokenizer_json(), order=order)
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many words lie in benchmark passages, and of which items."""
    found = decontamination.find_leaks(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the personal data found in it."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *span_counts(F.col("sure"), personal_data.KINDS),
        F.sha2(listed_spans(F.col("sure")), 256).alias("base_sha256"),
        listed_spans(F.col("spans")).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the secrets found in it."""
    plain = ("assign", "access", "hex")
    found = secret_scan.secret_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *span_counts(F.col("spans"), plain),
        F.sha2(listed_spans(F.col("spans"), plain), 256).alias("base_sha256"),
        listed_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates by three-word shingles, 85 % alike or more."""
    return near_duplicates.near_duplicates(
        _table(spark, tables_dir, "documents"), width=3, threshold=Fraction(85, 100)
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = page_text.page_texts(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and for which shards."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["taken"])
    shards = F.array_join(F.transform("draws", lambda d: d["shard"].cast("string")), ",")
    return mixing.mix_plan(sized, "words").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), shards.alias("shards")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, tables_dir, "embeddings").where(finite)
    vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and of greedy longest-match word pieces of each document."""
    return piece_counts.piece_counts(_table(spark, tables_dir, "documents"), tokenizer_json())
