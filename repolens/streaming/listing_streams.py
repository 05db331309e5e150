"""Streaming versions of the listing jobs.

Inputs are streaming DataFrames of listing lines (``file_path, file_name,
line_no, line``) in any order and batches. Every job keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off without
counting or emitting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repolens.functions.text import entry_path
from repolens.operators import listings as P
from repolens.plans.listing_jobs import CSHARP_SUFFIX, DEFAULT_MIN_COUNT
from repolens.sources import sinks
from repolens.streaming.batches import read_batches, read_previous_batch, write_batch_once
from repolens.streaming.events import completed_files, without_late_lines

COUNT_SCHEMA = T.StructType(
    [T.StructField("extension", T.StringType()), T.StructField("file_count", T.LongType())]
)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- running extension counts ------------------------------------------------


def start_extension_histogram(
    lines: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep running counts per extension, published as a snapshot table.

    A streaming aggregation holds the counts in the checkpointed state
    store; each micro-batch emits the extensions whose counts changed
    (absolute values, so a replayed batch writes the same numbers) and they
    replace their old rows in the published snapshot.
    """
    counts = P.line_extensions(lines).groupBy("extension").agg(
        F.count(F.lit(1)).alias("file_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old = sinks.read_snapshot_table(spark, state_dir, COUNT_SCHEMA)
        changed = batch.select("extension", "file_count").where("extension is not null")
        kept = old.join(changed.select("extension"), "extension", "left_anti")
        sinks.replace_snapshot_table(spark, state_dir, kept.unionByName(changed))

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, trigger)


def extension_histogram_result(
    spark: SparkSession, state_dir: str, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Current histogram: extensions whose running count reached ``min_count``."""
    counts = sinks.read_snapshot_table(spark, state_dir, COUNT_SCHEMA)
    return counts.where(F.col("file_count") >= F.lit(min_count))


# --- incremental marker indexes ----------------------------------------------


def start_build_system_index(
    lines: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit each (tag, repository) pair once, appended under ``tag=<tag>`` folders.

    Streaming de-duplication remembers the pairs already emitted (in the
    checkpointed state), and the file sink commits each batch exactly once.
    """
    tagged = P.tag_by_marker(P.listing_entries(lines), P.MAVEN_GRADLE_MARKERS)
    pairs = tagged.select("tag", F.col("repository_id").alias("value")).dropDuplicates(
        ["tag", "value"]
    )
    writer = (
        pairs.writeStream.outputMode("append")
        .format("text")
        .partitionBy("tag")
        .option("path", output_dir)
    )
    return _start(writer, checkpoint, trigger)


def build_system_index_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All (tag, repository_id) pairs emitted so far."""
    pairs = spark.read.text(output_dir)
    if "tag" not in pairs.columns:  # nothing was emitted, so there is no folder of a tag
        pairs = pairs.withColumn("tag", F.lit("")).where("false")
    return pairs.select("tag", F.col("value").alias("repository_id"))


def start_composer_repositories(
    lines: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit each repository with a composer.json entry once, as text lines."""
    hits = P.filter_by_name(P.listing_entries(lines), P.COMPOSER_MARKER)
    repos = hits.select(F.col("repository_id").alias("value")).dropDuplicates(["value"])
    writer = repos.writeStream.outputMode("append").format("text").option("path", output_dir)
    return _start(writer, checkpoint, trigger)


def composer_repositories_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.text(output_dir).select(F.col("value").alias("repository_id"))


# --- per-file counts emitted at end of file ------------------------------------

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_count", T.LongType()),
    ]
)
FILE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("repository_id", T.StringType()),
        T.StructField("file_count", T.LongType()),
    ]
)


def start_language_file_counts(
    events: DataFrame,
    state_dir: str,
    checkpoint: str,
    suffix: str = CSHARP_SUFFIX,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per listing file, its ``suffix`` entries, emitted once when the file is complete.

    ``events`` is a stream of file events (see :mod:`repolens.streaming.events`):
    lines, and one end-of-file row per file. Each micro-batch adds the counts
    of its lines to the running counts of files still open (kept by the
    previous batch); when a file's end-of-file row arrives its count is
    emitted, unless the file had a read error or no matching entry, and the
    file leaves the running counts. A batch reads only files in flight.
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
        ends = entry_path(F.col("line")).endswith(suffix)
        new_counts = (
            batch.where(~F.col("eof") & ends)
            .groupBy("file_path", "file_name")
            .agg(F.count(F.lit(1)).alias("file_count"))
        )
        live = read_previous_batch(spark, f"{state_dir}/live", batch_id, PARTIAL_SCHEMA)
        counts = (
            live.unionByName(new_counts)
            .groupBy("file_path", "file_name")
            .agg(F.sum("file_count").cast("long").alias("file_count"))
        )
        done = completed_files(batch)
        good = done.where(F.col("read_error").isNull()).select("file_path")
        totals = counts.join(good, "file_path", "left_semi").select(
            "file_path", F.col("file_name").alias("repository_id"), "file_count"
        )
        write_batch_once(totals, f"{state_dir}/output", batch_id)
        # The next batch starts from the counts of files still open.
        still_open = counts.join(done.select("file_path"), "file_path", "left_anti")
        write_batch_once(still_open, f"{state_dir}/live", batch_id)

    writer = events.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, trigger)


def language_file_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """All per-file rows emitted so far."""
    return read_batches(spark, f"{state_dir}/output", FILE_COUNT_SCHEMA)

