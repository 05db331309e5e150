"""Grouping operators: de-duplication, counts, sorted value lists, top-k.

All of them are hash aggregations with a map-side partial step, so a hot
key (one huge listing, one common extension) is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import key_value_line, list_text


# Registers of the HLL sketches, as log2: 2^14 registers give about 1%
# relative error once a sketch leaves its exact small-cardinality mode.
HLL_LG_K = 14


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values, as a BIGINT aggregate.

    Uses the mergeable HLL sketch of Spark's DataSketches functions: exact
    while the number of values is small, about 1% relative error beyond,
    with bounded memory per group and partial sketches merged across tasks.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact de-duplication on ``cols`` (partial distinct before the shuffle)."""
    return df.select(*cols).distinct()


def group_values(
    df: DataFrame, key: str | Sequence[str], value: str, alias: str
) -> DataFrame:
    """Distinct values per key as an array sorted ascending by code point.

    Pairs are de-duplicated first (a balanced shuffle on key and value), so
    the list step only gathers distinct values. A key that holds most values
    still ends in one output row; prefer the flat pairs for such keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pairs = df.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(alias))


def count_per_value(df: DataFrame, col: str, alias: str = "file_count") -> DataFrame:
    """Occurrences of each non-null value of ``col``.

    Nulls are grouped and their single group dropped after the aggregation.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(alias))
    return counts.where(F.col(col).isNotNull())


def distinct_non_null(df: DataFrame, cols: Sequence[str], not_null: str) -> DataFrame:
    """Distinct rows of ``cols``, without those where ``not_null`` is null."""
    return df.select(*cols).distinct().where(F.col(not_null).isNotNull())


def count_matching_per_file(
    df: DataFrame, keys: Sequence[str], predicate: Column, alias: str = "file_count"
) -> DataFrame:
    """Per group of ``keys``, the number of rows where ``predicate`` holds."""
    return df.groupBy(*keys).agg(F.count_if(predicate).alias(alias))


def filter_min_count(df: DataFrame, min_count: int, col: str = "file_count") -> DataFrame:
    """Keep groups whose count is at least ``min_count``."""
    return df.where(F.col(col) >= F.lit(min_count))


def format_key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Render each row as one text line 'key: value' in column ``line``."""
    return df.select(key_value_line(F.col(key), F.col(value)).alias("line"))


def format_key_list(df: DataFrame, key: str, values: str) -> DataFrame:
    """Render a key and its value list as one line 'key: [a, b]'."""
    return df.select(key_value_line(F.col(key), list_text(F.col(values))).alias("line"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    The limit runs first as a distributed top-k (each task keeps its own k
    best rows), so only k rows ever reach the single numbering step.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col(rank_col).cast("int").alias(rank_col), *df.columns)
