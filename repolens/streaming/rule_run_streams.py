"""Streaming rule-run load and live per-rule totals.

The input is a stream of log-file events (see :mod:`repolens.streaming.events`).
Each micro-batch writes its own rule lines, and a short list of the files still
open with the batch in which each began. When a file's end-of-file row arrives,
the batch rule-run parser runs over exactly the completed files' lines, and
their closed runs are appended once to the run output. So a line is written
once, and read again only in batches that complete a file, which go back no
further than to the first line of such a file. Runs still open at the end of a
file are dropped; a bad consumed number fails the query, as the batch load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repolens.functions.logs import RULE_LINE_MARKER
from repolens.plans import log_jobs as GJ
from repolens.sources.sinks import RULE_TABLE_SCHEMA
from repolens.streaming.batches import read_batch, read_batches, read_previous_batch, write_batch_once
from repolens.streaming.events import completed_files, without_late_lines

RULE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
OPEN_FILE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("first_batch", T.LongType())]
)
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("ruleId", T.StringType()),
        T.StructField("projectName", T.StringType()),
        T.StructField("runs", T.LongType()),
        T.StructField("entry_points", T.LongType()),
        T.StructField("issues", T.LongType()),
    ]
)


def start_rule_log_stats(
    events: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every closed rule run once, as soon as its file is complete.

    Also keeps per-(rule, project) partial totals of the emitted runs, from
    which :func:`rule_stats_by_rule_result` gives live per-rule totals.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds several writes; keep it for their duration.
        batch.persist()
        try:
            _process(without_late_lines(batch, state_dir, batch_id), batch_id)
        finally:
            batch.unpersist()

    def _process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_lines = batch.where(~F.col("eof") & F.col("line").contains(RULE_LINE_MARKER)).select(
            "file_path", "file_name", "line_no", "line"
        )
        write_batch_once(new_lines, f"{state_dir}/lines", batch_id)
        written = read_batch(spark, f"{state_dir}/lines", batch_id, RULE_LINE_SCHEMA)
        begun = written.select("file_path", F.lit(batch_id).cast("long").alias("first_batch"))
        files = read_previous_batch(spark, f"{state_dir}/open", batch_id, OPEN_FILE_SCHEMA).union(begun)
        files = files.groupBy("file_path").agg(F.min("first_batch").alias("first_batch"))
        done = completed_files(batch).select("file_path")
        first = files.join(done, "file_path", "left_semi").agg(F.min("first_batch")).first()[0]
        since = batch_id if first is None else first
        lines = read_batches(spark, f"{state_dir}/lines", RULE_LINE_SCHEMA, since, before=batch_id + 1)
        runs = GJ.rule_log_stats(lines.join(done, "file_path", "left_semi"))
        write_batch_once(runs, f"{state_dir}/runs", batch_id)
        # Totals come from the committed runs of this batch, read back, so
        # they always agree with what was appended.
        emitted = read_batch(spark, f"{state_dir}/runs", batch_id, RULE_TABLE_SCHEMA)
        per_pair = emitted.groupBy("ruleId", "projectName").agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("entryPointCount").cast("long").alias("entry_points"),
            F.sum("issueCount").cast("long").alias("issues"),
        )
        write_batch_once(per_pair, f"{state_dir}/pairs", batch_id)
        write_batch_once(files.join(done, "file_path", "left_anti"), f"{state_dir}/open", batch_id)

    writer = events.writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def rule_log_stats_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every run appended so far, in the rule-run table's columns."""
    return read_batches(spark, f"{state_dir}/runs", RULE_TABLE_SCHEMA)


def rule_stats_by_rule_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Live per-rule totals: runs, distinct projects, entry points, issues."""
    pairs = read_batches(spark, f"{state_dir}/pairs", PAIR_SCHEMA)
    per_pair = pairs.groupBy("ruleId", "projectName").agg(
        F.sum("runs").alias("runs"),
        F.sum("entry_points").alias("entry_points"),
        F.sum("issues").alias("issues"),
    )
    return per_pair.groupBy("ruleId").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("projects"),
        F.sum("entry_points").cast("long").alias("entry_points"),
        F.sum("issues").cast("long").alias("issues"),
    )
