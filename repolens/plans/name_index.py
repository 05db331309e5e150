"""Search index from file names to the repositories that have such a file.

The repositories of a name are kept in numbered blocks of limited size, so a
name that every repository has is no single row, and no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.text import entry_path
from repolens.workspace import Workspace

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("block_no", T.LongType()),
        T.StructField("repository_ids", T.ArrayType(T.StringType())),
        T.StructField("repositories", T.LongType()),
    ]
)
DEFAULT_BLOCK_SIZE = 64


def value_blocks(pairs: DataFrame, key: str, value: str, block_size: int, work: Workspace) -> DataFrame:
    """Each key's distinct values, sorted and cut into blocks: ``key, block_no, values, total``.

    Pairs are sorted across all tasks, so a frequent key spans several of them.
    The tasks' counts of a key then tell where each part goes on numbering. The
    sorted parts are written first, as a repeated sort may cut them elsewhere.
    """
    parts = pairs.select(key, value).distinct().repartitionByRange(key, value)
    parts = work.keep(parts.withColumn("part", F.spark_partition_id()), "sorted-pairs")
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(key, "part").agg(F.count(F.lit(1)).alias("held"))
    offsets = counts.select(
        key,
        "part",
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"),
        F.sum("held").over(Window.partitionBy(key)).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(value)) - 1
    numbered = parts.withColumn("place", place).join(offsets, [key, "part"])
    block = F.floor((F.col("offset") + F.col("place")) / F.lit(block_size)) + 1
    return numbered.groupBy(key, block.alias("block_no"), "total").agg(
        F.array_sort(F.collect_list(value)).alias("values")
    )


def write_file_name_index(lines: DataFrame, path: str, block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Write the index of all file names in listings to a new folder.

    A name is what follows the last slash of an entry path. The index is sorted
    by name, so that a search skips the files and row groups of other names.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one repository")
    name = F.substring_index(entry_path(F.col("line")), "/", -1)
    pairs = lines.select(name.alias("name"), F.col("file_name").alias("repository_id")).where("name <> ''")
    blocks = value_blocks(pairs, "name", "repository_id", block_size, Workspace(lines.sparkSession)).select(
        "name", "block_no", F.col("values").alias("repository_ids"), F.col("total").alias("repositories")
    )
    blocks.repartitionByRange("name", "block_no").sortWithinPartitions("name", "block_no").write.parquet(path)


def read_file_name_index(spark: SparkSession, path: str) -> DataFrame:
    """All blocks of a written index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def repositories_with_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The blocks of one name, without reading the rest of the index."""
    return read_file_name_index(spark, path).where(F.col("name") == name)
