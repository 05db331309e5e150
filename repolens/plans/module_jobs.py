"""Modules within repository listings: folders with a build file of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import entry_path
from repolens.operators import listings as P


def _folder(path):
    """The text before a path's last slash, empty without one."""
    return F.regexp_replace(path, r"(?s)(^|/)[^/]*\z", "")


def _and_parents(folder):
    """A folder and all folders above it, up to the listing's root."""
    depth = F.size(F.split(folder, "/"))
    above = F.transform(F.sequence(F.lit(1), depth), lambda i: F.call_function("substring_index", folder, F.lit("/"), i))
    return F.array_distinct(F.concat(F.array(F.lit("")), above))


def module_source_files(lines: DataFrame, marker_files: DataFrame, language_extensions: DataFrame) -> DataFrame:
    """Source files of every module of each listing: ``file_path, module, source_files``.

    A module is a folder with a marker file, named in any case. A source file
    ends with a suffix of the language table and belongs to the closest module
    above it, or to none. A leading './' makes no difference to a path. Files
    are counted per folder before the folders above are looked at.
    """
    path = F.regexp_replace(entry_path(F.col("line")), r"^\./", "")
    entries = lines.where("line is not null").select("file_path", path.alias("path")).distinct()

    names = entries.select(
        "file_path", F.substring_index("path", "/", -1).alias("entry_path"), _folder(F.col("path")).alias("module")
    )
    modules = P.marker_hits(names, marker_files).select("file_path", "module").distinct()

    # The path takes the place of the repository's name, which comes back beside each language.
    named = entries.select("file_path", F.col("path").alias("file_name"), F.col("path").alias("line"))
    sources = P.line_languages(named, language_extensions).select("file_path", F.col("repository_id").alias("path"))
    folders = (
        sources.distinct()
        .groupBy("file_path", _folder(F.col("path")).alias("folder"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    owners = (
        folders.withColumn("module", F.explode(_and_parents(F.col("folder"))))
        .join(modules, ["file_path", "module"])
        .groupBy("file_path", "folder", "files")
        .agg(F.max_by("module", F.length("module")).alias("module"))
    )
    counted = owners.groupBy("file_path", "module").agg(F.sum("files").alias("source_files"))
    return modules.join(counted, ["file_path", "module"], "left").select(
        "file_path", "module", F.coalesce("source_files", F.lit(0).cast("long")).alias("source_files")
    )
