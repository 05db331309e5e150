"""The end-to-end jobs over raw text files: read, compute, write.

Each job requires its input and output locations and fails before reading
anything when one is missing. Listing and log files are named by their
repository or project id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import aggregates as A
from repolens.operators.listings import MAVEN_GRADLE_MARKERS
from repolens.plans import crawl_jobs as CJ
from repolens.plans import listing_jobs as LJ
from repolens.plans import log_jobs as GJ
from repolens.sources import sinks
from repolens.sources import text_files as TF


def build_system_index(spark: SparkSession, input_glob: str, output_prefix: str) -> dict[str, str]:
    """Maven and Gradle repositories to ``<output>-pom.txt`` and ``<output>-gradle.txt``.

    A listing that fails mid-read keeps the hits read before the failure.
    """
    sinks.require_locations(input=input_glob, output=output_prefix)
    index = LJ.build_system_index(TF.read_file_lines(spark, input_glob, tolerant=True))
    return sinks.write_tagged_lines(index, output_prefix, MAVEN_GRADLE_MARKERS)


def marker_inverted_index(
    spark: SparkSession, input_glob: str, output: str, marker: str = "pom.xml"
) -> str:
    """One line per spelling of ``marker``: 'pom.xml: [a, b]'."""
    sinks.require_locations(input=input_glob, output=output)
    index = LJ.marker_inverted_index(TF.read_file_lines(spark, input_glob, tolerant=True), marker)
    sinks.write_lines(A.format_key_list(index, "entry_path", "repository_ids"), output)
    return output


def composer_repositories(spark: SparkSession, input_glob: str, output_prefix: str) -> str:
    """Composer repositories, one id per line, to ``<output>-composer.txt``."""
    sinks.require_locations(input=input_glob, output=output_prefix)
    repos = LJ.composer_repositories(TF.read_file_lines(spark, input_glob, tolerant=True))
    target = f"{output_prefix}-composer.txt"
    sinks.write_lines(repos, target, column="repository_id")
    return target


def extension_histogram(
    spark: SparkSession, input_glob: str, output: str, min_count: int = LJ.DEFAULT_MIN_COUNT
) -> str:
    """Extensions seen at least ``min_count`` times as lines 'java: 2121'.

    Reads all lines without file identity; an unreadable file fails the job.
    """
    sinks.require_locations(input=input_glob, output=output)
    lines = TF.read_lines(spark, input_glob)
    sinks.write_lines(LJ.extension_histogram_text(lines, min_count), output)
    return output


def language_file_counts(
    spark: SparkSession, input_glob: str, output: str, suffix: str = LJ.CSHARP_SUFFIX
) -> str:
    """Per listing file, its ``suffix`` entries as lines 'repo-a: 2'.

    A damaged file is dropped entirely instead of being counted short.
    """
    sinks.require_locations(input=input_glob, output=output)
    counts = LJ.suffix_counts_per_file(TF.read_whole_files(spark, input_glob), suffix)
    sinks.write_lines(A.format_key_value(counts, "repository_id", "file_count"), output)
    return output


def rule_log_stats(spark: SparkSession, log_glob: str, table: str, location: str) -> DataFrame:
    """Append one row per closed rule run of the logs to the rule-run table.

    Log files are read in line order, split across tasks; a file that fails
    mid-read keeps its runs closed before the failure. A consumed number
    that is empty or too large fails the whole load before anything is
    written. Returns the appended rows.
    """
    sinks.require_locations(log_source=log_glob, table=table, location=location)
    rows = GJ.rule_log_stats(TF.read_file_lines(spark, log_glob, tolerant=True))
    sinks.append_rule_rows(spark, rows, table, location)
    return rows


def rule_log_stats_quarantined(
    spark: SparkSession, log_glob: str, table: str, location: str, quarantine_output: str
) -> DataFrame:
    """Load the runs of every log file without unreadable numbers.

    Files with a bad consumed number are written to ``quarantine_output`` as
    lines 'path: bad rows' instead of failing the load; the good files'
    runs are appended to the rule-run table. Returns the appended rows.
    """
    sinks.require_locations(
        log_source=log_glob, table=table, location=location, quarantine=quarantine_output
    )
    logs = TF.read_file_lines(spark, log_glob, tolerant=True)
    quarantined = GJ.quarantined_log_files(logs)
    sinks.write_lines(A.format_key_value(quarantined, "file_path", "bad_rows"), quarantine_output)
    rows = GJ.rule_log_stats_quarantined(logs)
    sinks.append_rule_rows(spark, rows, table, location)
    return rows


def marker_index(spark: SparkSession, input_glob: str, marker_files: DataFrame, output_prefix: str) -> dict[str, str]:
    """Repositories per build-system tag of a marker table, one output per tag."""
    sinks.require_locations(input=input_glob, output=output_prefix)
    index = LJ.marker_index(TF.read_file_lines(spark, input_glob, tolerant=True), marker_files)
    tags = [row["tag"] for row in marker_files.select("tag").distinct().collect()]
    return sinks.write_tagged_lines(index, output_prefix, tags)


def marker_inverted_index_all(
    spark: SparkSession, input_glob: str, marker_files: DataFrame, output: str
) -> str:
    """One line per marker spelling with its sorted repositories: 'pom.xml: [a, b]'."""
    sinks.require_locations(input=input_glob, output=output)
    lines = TF.read_file_lines(spark, input_glob, tolerant=True)
    index = LJ.marker_inverted_index_all(lines, marker_files)
    sinks.write_lines(A.format_key_list(index, "entry_path", "repository_ids"), output)
    return output


def upsert_rule_stats(spark: SparkSession, logs: DataFrame, table_root: str) -> DataFrame:
    """Replace the rule-run rows of every project in ``logs`` with this run's rows.

    The table is a snapshot table (see :mod:`repolens.sources.sinks`): the
    new contents are written as a complete snapshot and the table switches
    to it atomically, so readers never see a half-replaced project and
    repeating the load on the same input gives the same table. Returns the
    new contents.
    """
    sinks.require_locations(table=table_root)
    path = sinks.update_snapshot_table(
        spark,
        table_root,
        sinks.RULE_TABLE_SCHEMA,
        lambda current: GJ.rule_stats_upsert(current, logs, GJ.rule_log_stats(logs)),
    )
    return spark.read.schema(sinks.RULE_TABLE_SCHEMA).parquet(path)


def refresh_build_system_index(
    spark: SparkSession, lines: DataFrame, source_files: DataFrame, marker_files: DataFrame, index_root: str
) -> DataFrame:
    """Bring the build-system index at ``index_root`` up to date with newly read listings.

    The index is a snapshot table with one folder per tag. What older crawls of
    a listing had put there goes, and repeating a run changes nothing. Returns
    the distinct ``tag, repository_id`` of the new index.
    """
    sinks.require_locations(index=index_root)
    path = sinks.update_snapshot_table(
        spark,
        index_root,
        CJ.INDEX_SCHEMA,
        lambda current: CJ.refreshed_index(current, CJ.index_rows(lines, source_files, marker_files)),
        partition_by=["tag"],
    )
    return CJ.indexed_repositories(spark.read.schema(CJ.INDEX_SCHEMA).parquet(path))
