"""Exactly-once outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure (its input is fixed by the
stream's checkpoint, so it recomputes the same rows). Each batch therefore
writes into its own folder ``batch=<id>/attempt-<uuid>``; Spark's commit
protocol adds ``_SUCCESS`` only once an attempt is complete. A batch that
already has a committed attempt is skipped, and readers take exactly one
committed attempt per batch, so no row is written twice or lost, and no
earlier file ever has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    fs, p = _fs(spark, batch_dir)
    if not fs.exists(p):
        return None
    attempts = sorted(
        s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("attempt-")
    )
    for attempt in attempts:
        afs, ap = _fs(spark, f"{attempt}/{_SUCCESS}")
        if afs.exists(ap):
            return attempt
    return None


def write_batch_once(
    df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()
) -> bool:
    """Write ``df`` as micro-batch ``batch_id`` of ``root`` unless already written.

    Returns True when this call wrote the batch.
    """
    batch_dir = f"{root}/batch={batch_id:012d}"
    if _committed_attempt(df.sparkSession, batch_dir) is not None:
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{batch_dir}/attempt-{uuid.uuid4().hex}")
    return True


def _batch_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of each batch of ``root``, written or not, in order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(
        (int(f.getName().removeprefix("batch=")), f.toString()) for f in folders if f.getName().startswith("batch=")
    )


def committed_batches(spark: SparkSession, root: str, since: int = 0, before: int | None = None) -> list[str]:
    """One committed attempt folder per written batch of ``root``, from batch ``since`` to the one ``before``."""
    attempts = [
        _committed_attempt(spark, folder)
        for number, folder in _batch_folders(spark, root)
        if number >= since and (before is None or number < before)
    ]
    return [attempt for attempt in attempts if attempt is not None]


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, since: int = 0, before: int | None = None
) -> DataFrame:
    """The :func:`committed_batches` of ``root`` as one frame (empty when none)."""
    paths = committed_batches(spark, root, since, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The committed rows of one micro-batch of ``root``."""
    attempt = _committed_attempt(spark, f"{root}/batch={batch_id:012d}")
    if attempt is None:
        raise FileNotFoundError(f"batch {batch_id} of {root} is not committed")
    return spark.read.schema(schema).parquet(attempt)


def read_previous_batch(
    spark: SparkSession, root: str, batch_id: int, schema: T.StructType
) -> DataFrame:
    """The committed rows of the latest batch of ``root`` before ``batch_id``.

    Empty (with ``schema``) when no earlier batch was written.
    """
    for number, folder in reversed(_batch_folders(spark, root)):
        attempt = _committed_attempt(spark, folder) if number < batch_id else None
        if attempt is not None:
            return spark.read.schema(schema).parquet(attempt)
    return spark.createDataFrame([], schema)
