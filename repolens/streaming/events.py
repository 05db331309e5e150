"""File events: a stream of lines with an end-of-file row per file.

Lines of a file may arrive in any order and spread over many micro-batches;
the file's inventory row (from ``source_files``) arrives once all its lines
are in and marks the file complete. Both travel in one stream with columns
``file_path, file_name, line_no, line, eof, read_error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.streaming.batches import read_batches, write_batch_once

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("eof", T.BooleanType()),
        T.StructField("read_error", T.StringType()),
    ]
)
ENDED_SCHEMA = T.StructType([T.StructField("file_path", T.StringType())])


def line_events(lines: DataFrame) -> DataFrame:
    """Listing or log lines as file events."""
    return lines.select(
        "file_path",
        "file_name",
        F.col("line_no").cast("long"),
        F.col("line").cast("string"),
        F.lit(False).alias("eof"),
        F.lit(None).cast("string").alias("read_error"),
    )


def end_events(source_files: DataFrame) -> DataFrame:
    """Inventory rows as end-of-file events."""
    return source_files.select(
        "file_path",
        "file_name",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.lit(True).alias("eof"),
        F.col("read_error").cast("string"),
    )


def completed_files(batch: DataFrame) -> DataFrame:
    """Files whose end-of-file row is in ``batch``."""
    return batch.where(F.col("eof")).select("file_path", "file_name", "read_error")


def without_late_lines(batch: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """``batch`` without the events of files that ended in an earlier batch.

    What such a file gave is out already, so its late lines are written apart,
    where :func:`late_lines` reads them.
    """
    ended = read_batches(batch.sparkSession, f"{state_dir}/ended", ENDED_SCHEMA, before=batch_id)
    late = batch.where(~F.col("eof")).join(ended, "file_path", "left_semi")
    write_batch_once(late, f"{state_dir}/late", batch_id)
    on_time = batch.join(ended, "file_path", "left_anti")
    write_batch_once(completed_files(on_time).select("file_path"), f"{state_dir}/ended", batch_id)
    return on_time


def late_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines that came after the end of their file and are in no result: load these files again."""
    late = read_batches(spark, f"{state_dir}/late", EVENT_SCHEMA)
    return late.select("file_path", "file_name", "line_no", "line")
