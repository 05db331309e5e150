"""Sinks: text outputs and the rule-run table.

Text outputs are directories of part files (one line per row), as Spark
writes them. The rule-run table is a parquet table registered in the
session catalog at a fixed location, so a later session appends to the
same files instead of replacing them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.sources.commit_log import CommitLog

# The rule-run table's columns, in table order.
RULE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("projectName", T.StringType()),
        T.StructField("ruleId", T.StringType()),
        T.StructField("entryPointCount", T.LongType()),
        T.StructField("issueCount", T.LongType()),
    ]
)

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def require_locations(**locations: str | None) -> None:
    """Fail early when a required input or output location is missing."""
    missing = [name for name, value in locations.items() if not value]
    if missing:
        raise ValueError(f"missing required location(s): {', '.join(missing)}")


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (column ``column``) under ``path``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def write_tagged_lines(
    df: DataFrame,
    output_prefix: str,
    tags: Iterable[str] = (),
    tag_column: str = "tag",
    value_column: str = "repository_id",
) -> dict[str, str]:
    """Write each tag's values to its own output ``<prefix>-<tag>.txt`` in one pass.

    One partitioned write produces a folder per tag; each folder is then
    renamed to its final name (a metadata operation). ``tags`` lists the tags
    that get an output also without rows. If any output exists already, none
    is changed and the call fails. Returns tag -> output path.
    """
    spark = df.sparkSession
    staging = f"{output_prefix}-tagged-{uuid.uuid4().hex[:8]}"
    fs, root, jvm = _hadoop_fs(spark, staging)
    outputs = {tag: f"{output_prefix}-{tag}.txt" for tag in tags}

    def refuse_existing() -> None:
        taken = [x for x in outputs.values() if fs.exists(jvm.org.apache.hadoop.fs.Path(x))]
        if taken:
            raise FileExistsError(f"{', '.join(taken)} exists already")

    refuse_existing()
    (
        df.select(F.col(tag_column).alias("tag"), F.col(value_column).cast("string").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("tag")
        .text(staging)
    )
    try:
        folders = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("tag="):
                tag = name.removeprefix("tag=")
                folders[tag] = status.getPath()
                outputs[tag] = f"{output_prefix}-{tag}.txt"
        refuse_existing()
        for tag, target in outputs.items():
            if tag not in folders:
                spark.createDataFrame([], "value string").write.text(target)
            elif not fs.rename(folders[tag], jvm.org.apache.hadoop.fs.Path(target)):
                raise OSError(f"could not move {folders[tag]} to {target}")
    finally:
        fs.delete(root, True)
    return outputs


def _check_table_name(name: str) -> str:
    if not _TABLE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def ensure_rule_table(spark: SparkSession, table: str, location: str) -> None:
    """Register the rule-run table at ``location``, creating it if missing.

    Existing files at the location are kept: the table is declared over
    them, never recreated empty.
    """
    _check_table_name(table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in RULE_TABLE_SCHEMA)
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{escaped}'")
    actual = [(f.name, f.dataType) for f in spark.table(table).schema]
    expected = [(f.name, f.dataType) for f in RULE_TABLE_SCHEMA]
    if actual != expected:
        raise ValueError(f"table {table} has columns {actual}, expected {expected}")


def append_rule_rows(spark: SparkSession, rows: DataFrame, table: str, location: str) -> None:
    """Append rule-run rows to the table, creating it with its schema if missing.

    Rows are matched to the table by column name and written in table order;
    earlier rows stay, and running the load again appends them again.
    """
    ensure_rule_table(spark, table, location)
    ordered = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RULE_TABLE_SCHEMA]
    )
    ordered.write.insertInto(table, overwrite=False)


# --- snapshot tables with an atomic switch ---------------------------------
#
# A snapshot table is a folder of complete parquet snapshots and a log whose
# last entry names the live one. Readers see the old or the new snapshot, never
# a mix. Of two writers that started from the same snapshot only one can add the
# next entry; the other computes its rows again from what is now current.

_POINTER = "_CURRENT-"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the snapshot a snapshot table currently points to, if any."""
    entries = CommitLog(spark, root, _POINTER).entries()
    return f"{root}/{entries[-1][1]}" if entries else None


def read_snapshot_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of a snapshot table (empty with ``schema`` when new)."""
    path = current_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def update_snapshot_table(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    update: Callable[[DataFrame], DataFrame],
    partition_by: Iterable[str] = (),
    attempts: int = 5,
) -> str:
    """Write ``update`` of the current rows as a new snapshot and switch the table to it.

    If another writer switched the table in the meantime, its rows are updated
    instead, so no writer's change is lost; that is tried ``attempts`` times.
    ``partition_by`` names columns whose values each get a folder of their own.
    Old snapshots stay in place for readers still holding them. Returns the
    path of the new snapshot.
    """
    log = CommitLog(spark, root, _POINTER)
    for _ in range(attempts):
        entries = log.entries()
        number = entries[-1][0] + 1 if entries else 1
        if entries:
            current = spark.read.schema(schema).parquet(f"{root}/{entries[-1][1]}")
        else:
            current = spark.createDataFrame([], schema)
        name = f"snapshot-{number:012d}-{uuid.uuid4().hex[:8]}"
        rows = update(current)
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/{name}")
        if log.add(number, name):
            return f"{root}/{name}"
    raise OSError(f"other writers switched {root} {attempts} times; retry the load")


def replace_snapshot_table(
    spark: SparkSession, root: str, rows: DataFrame, partition_by: Iterable[str] = ()
) -> str:
    """Switch a snapshot table to ``rows``, whatever it held before."""
    return update_snapshot_table(spark, root, rows.schema, lambda _: rows, partition_by)
