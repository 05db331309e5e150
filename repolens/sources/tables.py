"""Parquet tables of listing lines, log lines, file inventories and the rule-run table.

A table directory holds one parquet dataset per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTING_LINES = "listing_lines"
ANALYSIS_LOG_LINES = "analysis_log_lines"
RECRAWLED_LISTING_LINES = "recrawled_listing_lines"
LINE_ARRIVALS = "line_arrivals"
SOURCE_FILES = "source_files"
RULE_STATS_LOADED = "rule_stats_loaded"
MARKER_FILES = "marker_files"
LANGUAGE_EXTENSIONS = "language_extensions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table from a table directory."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the tables of one table directory."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def listing_lines(self) -> DataFrame:
        return self.read(LISTING_LINES)

    @property
    def analysis_log_lines(self) -> DataFrame:
        return self.read(ANALYSIS_LOG_LINES)

    @property
    def recrawled_listing_lines(self) -> DataFrame:
        return self.read(RECRAWLED_LISTING_LINES)

    @property
    def line_arrivals(self) -> DataFrame:
        return self.read(LINE_ARRIVALS)

    @property
    def source_files(self) -> DataFrame:
        return self.read(SOURCE_FILES)

    @property
    def rule_stats_loaded(self) -> DataFrame:
        return self.read(RULE_STATS_LOADED)

    @property
    def marker_files(self) -> DataFrame:
        return self.read(MARKER_FILES)

    @property
    def language_extensions(self) -> DataFrame:
        return self.read(LANGUAGE_EXTENSIONS)
