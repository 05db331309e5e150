"""Helpers for comparing Spark results with DuckDB and with hand-made rows."""

from __future__ import annotations

import collections
from collections.abc import Iterable

import duckdb

TABLES = (
    "listing_lines",
    "analysis_log_lines",
    "source_files",
    "rule_stats_loaded",
    "marker_files",
    "language_extensions",
)


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows: Iterable) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    rel = con.sql(sql)
    return rel.columns, bag(rel.fetchall())


LISTING_SCHEMA = "file_path string, file_name string, line_no bigint, line string"


def listing_frame(spark, files: dict[str, list[str]]):
    """Listing lines from {file_path: [lines]}; base name = last path part."""
    rows = [
        (path, path.rsplit("/", 1)[-1], i + 1, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def log_frame(spark, files: dict[str, list[str]]):
    """Log lines from {file_path: [lines]}, numbered in order."""
    return listing_frame(spark, files)
