"""Operators over repository listings: entries, extensions, markers, languages.

Input frames carry ``file_path, file_name, line_no, line`` as a line reader
gives them. The repository id of a listing is its file's base name, so two
files with the same base name in different directories are one repository
for the name-keyed operators; file-keyed operators key on ``file_path``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.markers import (
    equals_ignore_case,
    equals_ignore_case_column,
    fold_key,
    fold_key_literal,
)
from repolens.functions.text import entry_path, extension

# The build-system markers of the fixed indexes: tag -> marker file name.
MAVEN_GRADLE_MARKERS = {"pom": "pom.xml", "gradle": "build.gradle"}
COMPOSER_MARKER = "composer.json"


def listing_entries(lines: DataFrame) -> DataFrame:
    """One entry per non-null listing line.

    Columns: ``file_path, repository_id, line_no, entry_path``. The entry path
    is the line's last whitespace-separated token, possibly empty.
    """
    return lines.where(F.col("line").isNotNull()).select(
        "file_path",
        F.col("file_name").alias("repository_id"),
        "line_no",
        entry_path(F.col("line")).alias("entry_path"),
    )


def entry_extensions(entries: DataFrame) -> DataFrame:
    """Entries that have a file extension, with it in column ``extension``.

    The extension is generated as a zero-or-one element list, so rows without
    one disappear without a filter that would recompute the expression.
    """
    ext = F.array_compact(F.array(extension(F.col("entry_path"))))
    return entries.withColumn("extension", F.explode(ext))


def line_extensions(lines: DataFrame) -> DataFrame:
    """The extension of every listing line, null where there is none.

    A single column ``extension``, with no file identity: a whole-table count
    needs nothing else, so the scan reads only ``line``. Aggregations keep the
    null group and drop it afterwards, which evaluates the expression once
    per line (a filter before the aggregation would evaluate it twice).
    """
    return lines.select(extension(entry_path(F.col("line"))).alias("extension"))


def line_tags(lines: DataFrame, markers: Mapping[str, str]) -> DataFrame:
    """Repository id and build-system tag of every listing line (tag null if none).

    ``markers`` maps tag -> marker name; names must not be case variants of
    each other, so a line matches at most one. One projection computes the
    entry path once per line.
    """
    keys = [fold_key_literal(name) for name in markers.values()]
    if len(set(keys)) != len(keys):
        raise ValueError("marker names must differ ignoring case")
    entry = entry_path(F.col("line"))
    tag = None
    for name_tag, name in markers.items():
        hit = equals_ignore_case(entry, name)
        tag = F.when(hit, F.lit(name_tag)) if tag is None else tag.when(hit, F.lit(name_tag))
    return lines.select(F.col("file_name").alias("repository_id"), tag.alias("tag"))


def tag_by_marker(entries: DataFrame, markers: Mapping[str, str]) -> DataFrame:
    """Route entries to build-system tags in one pass over the listing.

    ``markers`` maps tag -> marker name (for example ``{'pom': 'pom.xml'}``).
    An entry gets every tag whose marker it matches ignoring case; entries
    with none are dropped. Output adds column ``tag``.
    """
    hits = F.array_compact(
        F.array(
            *[
                F.when(equals_ignore_case(F.col("entry_path"), name), F.lit(tag))
                for tag, name in markers.items()
            ]
        )
    )
    return entries.withColumn("tag", F.explode(hits))


def filter_by_name(entries: DataFrame, name: str) -> DataFrame:
    """Entries whose whole path equals ``name`` ignoring case per character."""
    return entries.where(equals_ignore_case(F.col("entry_path"), name))


def filter_by_suffix(entries: DataFrame, suffix: str) -> DataFrame:
    """Entries whose path ends with ``suffix``, case-sensitively."""
    return entries.where(F.col("entry_path").endswith(suffix))


def marker_hits(entries: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Entries matching any marker of a marker table, with ``marker`` and ``tag``.

    Entries join the marker table (``marker, tag``) on the case-fold key, and the exact per-character
    case-insensitive comparison confirms each candidate, so the regex runs
    only for rows that already look like a marker.
    """
    markers = marker_files.select("marker", "tag", fold_key(F.col("marker")).alias("_marker_key"))
    # A key that can't be null needs no filter, which would work out the entry path again.
    key = F.coalesce(fold_key(F.col("entry_path")), F.lit(""))
    keyed = entries.withColumn("_entry_key", key)
    return (
        keyed.join(markers, keyed["_entry_key"] == markers["_marker_key"])
        .where(equals_ignore_case_column(F.col("entry_path"), F.col("marker")))
        .drop("_entry_key", "_marker_key")
    )


def line_languages(lines: DataFrame, language_extensions: DataFrame) -> DataFrame:
    """``file_path, repository_id, language``: a row for each language of each entry.

    An entry is of a language if it ends, case-sensitively, with any of the
    language's suffixes, once however many of them it ends with. A suffix has
    no white space, so it ends the entry exactly when it ends the line, and no
    entry path is worked out. Lines join the suffix table on their text after
    the last dot, and ``endswith`` decides. Languages with a suffix that has no
    dot join on the line's last character instead.
    """
    suffixes = language_extensions.select("language", "suffix").where(
        "suffix <> '' and not suffix rlike '[ \\\\t-\\\\r]'"
    )
    undotted = suffixes.where(~F.contains("suffix", F.lit("."))).select("language").distinct()
    line = F.coalesce("line", F.lit(""))

    def matched(kind: str, key) -> DataFrame:
        chosen = suffixes.join(undotted, "language", kind)
        keyed = chosen.groupBy("language", key(F.col("suffix")).alias("_key"))
        keyed = keyed.agg(F.collect_set("suffix").alias("_suffixes"))
        named = lines.select(
            "file_path", F.col("file_name").alias("repository_id"), line.alias("_line"), key(line).alias("_key")
        )
        ends = F.exists("_suffixes", lambda suffix: F.endswith("_line", suffix))
        return named.join(keyed, "_key").where(ends).select("file_path", "repository_id", "language")

    after_dot = matched("left_anti", lambda text: F.substring_index(text, ".", -1))
    return after_dot.union(matched("left_semi", lambda text: F.right(text, F.lit(1))))
