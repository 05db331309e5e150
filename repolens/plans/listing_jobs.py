"""Jobs over repository listings, composed from the listing operators.

Each job takes DataFrames and returns a typed DataFrame; writing is separate
(see :mod:`repolens.sources.sinks`). ``lines`` is a frame of listing lines
with ``file_path, file_name, line_no, line``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.globs import glob_to_regex
from repolens.functions.markers import equals_ignore_case
from repolens.functions.text import entry_path, extension
from repolens.operators import aggregates as A
from repolens.operators import listings as P
from repolens.operators.aggregates import HLL_LG_K, approx_distinct

LISTING = "listing"
DEFAULT_MIN_COUNT = 1000
CSHARP_SUFFIX = ".cs"
# The three build systems of the build profile: tag -> marker file name.
BUILD_PROFILE_MARKERS = {"pom": "pom.xml", "gradle": "build.gradle", "composer": "composer.json"}


def _read_errors(source_files: DataFrame) -> DataFrame:
    """Paths of input files whose reading stopped at an error."""
    return source_files.where(F.col("read_error").isNotNull()).select("file_path")


def _listing_repositories(source_files: DataFrame) -> DataFrame:
    """Distinct repository ids of all listing files, empty listings included."""
    return (
        source_files.where(F.col("kind") == F.lit(LISTING))
        .select(F.col("file_name").alias("repository_id"))
        .distinct()
    )


# --- build-system indexes --------------------------------------------------


def build_system_index(lines: DataFrame) -> DataFrame:
    """Distinct (tag, repository_id): 'pom' for pom.xml, 'gradle' for build.gradle.

    One pass tags every line; distinct pairs are reduced inside each task
    before the shuffle, so a huge listing sends one row per tag.
    """
    tagged = P.line_tags(lines, P.MAVEN_GRADLE_MARKERS)
    return A.distinct_non_null(tagged, ["tag", "repository_id"], "tag")


def composer_repositories(lines: DataFrame) -> DataFrame:
    """Distinct repositories whose listing has a composer.json entry."""
    tagged = P.line_tags(lines, {"composer": P.COMPOSER_MARKER})
    return A.distinct_non_null(tagged, ["tag", "repository_id"], "tag").select("repository_id")


def marker_pairs(lines: DataFrame, marker: str = "pom.xml") -> DataFrame:
    """Distinct (entry_path as spelled, repository_id) matching one marker."""
    hits = P.filter_by_name(P.listing_entries(lines), marker)
    return A.distinct_rows(hits, ["entry_path", "repository_id"])


def marker_inverted_index(lines: DataFrame, marker: str = "pom.xml") -> DataFrame:
    """Per spelling of a marker, its distinct repositories sorted by code point."""
    pairs = marker_pairs(lines, marker)
    return A.group_values(pairs, "entry_path", "repository_id", "repository_ids")


def marker_index(lines: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Distinct (tag, repository_id) for every marker of a marker table."""
    hits = P.marker_hits(P.listing_entries(lines), marker_files)
    return A.distinct_rows(hits, ["tag", "repository_id"])


def marker_repository_counts(lines: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Per tag of the marker table, its number of distinct repositories (0 if none)."""
    counts = marker_index(lines, marker_files).groupBy("tag").agg(
        F.count(F.lit(1)).alias("repositories")
    )
    tags = marker_files.select("tag").distinct()
    return tags.join(counts, "tag", "left").select(
        "tag", F.coalesce(F.col("repositories"), F.lit(0)).cast("long").alias("repositories")
    )


def marker_spelling_counts(lines: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Per marker and spelling: distinct repositories and rows giving it."""
    hits = P.marker_hits(P.listing_entries(lines), marker_files)
    per_repo = hits.groupBy("marker", "entry_path", "repository_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_repo.groupBy("marker", "entry_path").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("rows").cast("long").alias("rows")
    )


def marker_inverted_index_all(lines: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Per marker and spelling, its distinct repositories sorted by code point."""
    hits = P.marker_hits(P.listing_entries(lines), marker_files)
    return A.group_values(hits, ["marker", "entry_path"], "repository_id", "repository_ids")


def _build_profile_hits(lines: DataFrame) -> DataFrame:
    tagged = P.line_tags(lines, BUILD_PROFILE_MARKERS)
    return A.distinct_non_null(tagged, ["tag", "repository_id"], "tag")


def repository_build_profile(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per listing repository, whether it has Maven, Gradle and Composer markers."""
    flags = _build_profile_hits(lines).groupBy("repository_id").agg(
        *[F.bool_or(F.col("tag") == F.lit(tag)).alias(f"has_{tag}") for tag in BUILD_PROFILE_MARKERS]
    )
    repos = _listing_repositories(source_files)
    return repos.join(flags, "repository_id", "left").select(
        "repository_id",
        *[
            F.coalesce(F.col(f"has_{tag}"), F.lit(False)).alias(f"has_{tag}")
            for tag in BUILD_PROFILE_MARKERS
        ],
    )


def maven_and_gradle_repositories(lines: DataFrame) -> DataFrame:
    """Repositories having both a pom.xml and a build.gradle entry."""
    return (
        build_system_index(lines)
        .groupBy("repository_id")
        .agg(F.count(F.lit(1)).alias("tags"))
        .where(F.col("tags") == F.lit(len(P.MAVEN_GRADLE_MARKERS)))
        .select("repository_id")
    )


def repositories_without_build_file(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Listing repositories with none of the pom.xml, build.gradle, composer.json markers."""
    hits = _build_profile_hits(lines).select("repository_id")
    return _listing_repositories(source_files).join(hits, "repository_id", "left_anti")


def approx_marker_repository_counts(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct repositories per build system, in one pass.

    One HLL sketch per tag, all built in a single global aggregation with
    partial sketches merged across tasks; a tag without hits estimates 0.
    """
    entries = P.listing_entries(lines)
    sketches = [
        approx_distinct(
            F.when(equals_ignore_case(F.col("entry_path"), name), F.col("repository_id")), lg_k
        ).alias(tag)
        for tag, name in BUILD_PROFILE_MARKERS.items()
    ]
    counts = entries.agg(*sketches)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(tag).alias("tag"), F.col(tag).cast("long").alias("repositories"))
                for tag in BUILD_PROFILE_MARKERS
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.tag", "r.repositories")


# --- extensions ----------------------------------------------------------------


def extension_counts(lines: DataFrame) -> DataFrame:
    """Rows per file extension over all listing lines, with no threshold."""
    return A.count_per_value(P.line_extensions(lines), "extension")


def extension_histogram(lines: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Extensions occurring at least ``min_count`` times, with their counts."""
    return A.filter_min_count(extension_counts(lines), min_count)


def extension_histogram_text(lines: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The histogram as text lines 'extension: count'."""
    return A.format_key_value(extension_histogram(lines, min_count), "extension", "file_count")


def approx_extension_heavy_hitters(
    lines: DataFrame, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Extensions seen at least ``min_count`` times, with count estimates.

    Counting is a hash aggregation whose map side keeps one counter per
    extension seen in a task and spills past its memory budget, so memory per
    task is bounded. Its estimates are exact, which is the tightest answer the
    error bound allows; a sketch that drops light extensions could miss one
    just above the threshold on a large input.
    """
    return extension_histogram(lines, min_count)


def approx_distinct_extensions(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct extensions, from one mergeable HLL sketch."""
    return P.line_extensions(lines).agg(
        approx_distinct(F.col("extension"), lg_k).alias("extensions")
    )


def entry_extensions(lines: DataFrame) -> DataFrame:
    """Every entry with an extension: file_path, line_no, entry_path, extension."""
    with_ext = P.entry_extensions(P.listing_entries(lines))
    return with_ext.select("file_path", "line_no", "entry_path", "extension")


def extension_counts_per_repository(lines: DataFrame) -> DataFrame:
    """Rows per (repository_id, extension)."""
    with_ext = lines.select(
        F.col("file_name").alias("repository_id"),
        extension(entry_path(F.col("line"))).alias("extension"),
    )
    counts = with_ext.groupBy("repository_id", "extension").agg(F.count(F.lit(1)).alias("file_count"))
    return counts.where(F.col("extension").isNotNull())


def extension_repository_spread(lines: DataFrame) -> DataFrame:
    """Per extension: rows giving it and distinct repositories using it.

    Counted from per-(repository, extension) partial counts, so the distinct
    count needs no second pass over the lines.
    """
    per_repo = extension_counts_per_repository(lines)
    return per_repo.groupBy("extension").agg(
        F.sum("file_count").cast("long").alias("file_count"),
        F.count(F.lit(1)).alias("repositories"),
    )


def top_extensions(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent extensions, ranked by count then by name."""
    return A.top_k(extension_counts(lines), k, [F.col("file_count").desc(), F.col("extension").asc()])


# --- languages -----------------------------------------------------------------


def language_file_counts(
    lines: DataFrame, source_files: DataFrame, suffix: str = CSHARP_SUFFIX
) -> DataFrame:
    """Per listing file, the entries ending with ``suffix``; files with none omitted.

    Keyed on file_path, so equal base names stay separate. A file whose
    reading stopped at an error is dropped whole: its count would be partial.
    """
    counts = suffix_counts_per_file(lines, suffix)
    return counts.join(_read_errors(source_files), "file_path", "left_anti")


def matching_counts_per_file(lines: DataFrame, suffix: str = CSHARP_SUFFIX) -> DataFrame:
    """Per listing file, its entries ending with ``suffix``, zero included."""
    ends = entry_path(F.col("line")).endswith(suffix)
    return A.count_matching_per_file(lines, ["file_path", "file_name"], ends).select(
        "file_path", F.col("file_name").alias("repository_id"), "file_count"
    )


def suffix_counts_per_file(lines: DataFrame, suffix: str = CSHARP_SUFFIX) -> DataFrame:
    """Per listing file, its entries ending with ``suffix`` (files with none omitted).

    Without white space in it, a suffix that ends the line ends the entry.
    """
    if re.search(r"[ \t-\r]", suffix):
        raise ValueError("no entry ends with white space or has any in it")
    ends = F.col("line").endswith(suffix)
    return (
        lines.where(ends)
        .groupBy("file_path", "file_name")
        .agg(F.count(F.lit(1)).alias("file_count"))
        .select("file_path", F.col("file_name").alias("repository_id"), "file_count")
    )


def language_file_counts_by_language(
    lines: DataFrame, language_extensions: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Per listing file and language, its entries with one of the language's suffixes."""
    tagged = P.line_languages(lines, language_extensions)
    counts = tagged.groupBy("file_path", "repository_id", "language").agg(
        F.count(F.lit(1)).alias("file_count")
    )
    return counts.join(_read_errors(source_files), "file_path", "left_anti")


def _repository_language_counts(lines: DataFrame, language_extensions: DataFrame) -> DataFrame:
    tagged = P.line_languages(lines, language_extensions)
    return tagged.groupBy("repository_id", "language").agg(F.count(F.lit(1)).alias("file_count"))


def language_totals(lines: DataFrame, language_extensions: DataFrame) -> DataFrame:
    """Per language: entries and distinct repositories (0 and 0 when none)."""
    per_repo = _repository_language_counts(lines, language_extensions)
    totals = per_repo.groupBy("language").agg(
        F.sum("file_count").cast("long").alias("files"),
        F.count(F.lit(1)).alias("repositories"),
    )
    languages = language_extensions.select("language").distinct()
    return languages.join(totals, "language", "left").select(
        "language",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("repositories"), F.lit(0)).cast("long").alias("repositories"),
    )


def repository_dominant_language(lines: DataFrame, language_extensions: DataFrame) -> DataFrame:
    """Per repository, the language with most entries (ties: smallest name)."""
    per_repo = _repository_language_counts(lines, language_extensions)
    rank_key = F.struct((-F.col("file_count")).alias("neg"), F.col("language"))
    return per_repo.groupBy("repository_id").agg(
        F.min_by("language", rank_key).alias("language"),
        F.max("file_count").alias("file_count"),
        F.sum("file_count").cast("long").alias("total_files"),
    )


# --- listing sizes and validation ----------------------------------------------


def listing_entries(lines: DataFrame) -> DataFrame:
    """Every non-null listing line as an entry with its position."""
    return P.listing_entries(lines)


def _listing_file_sizes(lines: DataFrame) -> DataFrame:
    entry = entry_path(F.col("line"))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNotNull() & (entry != F.lit(""))).alias("entries"),
    )


def repository_entry_counts(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Lines and non-empty entries of every listing file (0 and 0 when empty)."""
    listings = source_files.where(F.col("kind") == F.lit(LISTING)).select(
        "file_path", F.col("file_name").alias("repository_id")
    )
    sizes = _listing_file_sizes(lines)
    return listings.join(sizes, "file_path", "left").select(
        "file_path",
        "repository_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
    )


def largest_repositories(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listing files with most lines, with their share of all rows."""
    sizes = lines.groupBy("file_path", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    total = sizes.select(F.sum("lines")).scalar()
    best = A.top_k(sizes, k, [F.col("lines").desc(), F.col("file_path").asc()])
    return best.select(
        "rank",
        "file_path",
        F.col("file_name").alias("repository_id"),
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def listing_line_issues(lines: DataFrame) -> DataFrame:
    """Per listing file: null lines, blank entry paths and whole-row repeats.

    Copies of a row share ``file_path`` and ``line_no``; rows are grouped on
    those and a 64-bit hash of the remaining columns, so the shuffle carries
    small keys and two flags rather than whole lines.
    """
    null_line = F.col("line").isNull()
    blank = F.col("line").isNotNull() & (entry_path(F.col("line")) == F.lit(""))
    keyed = lines.select(
        "file_path",
        "line_no",
        F.xxhash64("file_name", "line").alias("_row_hash"),
        null_line.alias("_null"),
        blank.alias("_blank"),
    )
    copies = keyed.groupBy("file_path", "line_no", "_row_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or("_null").alias("_null"),
        F.bool_or("_blank").alias("_blank"),
    )
    per_file = copies.groupBy("file_path").agg(
        F.sum(F.when(F.col("_null"), F.col("copies")).otherwise(0)).cast("long").alias("null_lines"),
        F.sum(F.when(F.col("_blank"), F.col("copies")).otherwise(0)).cast("long").alias("empty_entries"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
    )
    return per_file.where(
        (F.col("null_lines") > 0) | (F.col("empty_entries") > 0) | (F.col("repeated_rows") > 0)
    )


def approx_listing_size_quantiles(
    lines: DataFrame, source_files: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Listing count, approximate p50/p90/p99 of lines per listing, and the maximum.

    Empty listings count as size 0. Quantiles come from mergeable quantile
    summaries with rank error about 1/``accuracy``.
    """
    listings = source_files.where(F.col("kind") == F.lit(LISTING)).select("file_path")
    sizes = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    per_file = listings.join(sizes, "file_path", "left").select(
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )
    q = F.percentile_approx("lines", [0.5, 0.9, 0.99], accuracy)
    return per_file.agg(
        F.count(F.lit(1)).alias("files"), q.alias("q"), F.max("lines").alias("max_lines")
    ).select(
        "files",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.coalesce(F.col("max_lines"), F.lit(0)).cast("long").alias("max_lines"),
    )


def unreadable_files(
    source_files: DataFrame, listing_lines: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Files whose reading stopped at an error, with the lines read before it.

    Lines are first narrowed to the (few) failed files by a semi-join, which
    lets Spark filter the line scans at run time, and only then counted.
    """
    errors = source_files.where(F.col("read_error").isNotNull()).select(
        "file_path", "kind", "codec", "read_error"
    )
    failed = errors.select("file_path")
    read = (
        listing_lines.select("file_path", F.lit(LISTING).alias("kind"))
        .join(failed, "file_path", "left_semi")
        .unionByName(
            log_lines.select("file_path", F.lit("log").alias("kind")).join(
                failed, "file_path", "left_semi"
            )
        )
    )
    counts = read.groupBy("file_path", "kind").agg(F.count(F.lit(1)).alias("lines_read"))
    return errors.join(counts, ["file_path", "kind"], "left").select(
        "file_path",
        "kind",
        "codec",
        "read_error",
        F.coalesce(F.col("lines_read"), F.lit(0)).cast("long").alias("lines_read"),
    )


def shared_repository_names(source_files: DataFrame) -> DataFrame:
    """Base names used by two or more file paths of the same kind."""
    paths = source_files.select("kind", "file_name", "file_path").distinct()
    return (
        paths.groupBy("kind", "file_name")
        .agg(
            F.count(F.lit(1)).alias("paths"),
            F.array_sort(F.collect_list("file_path")).alias("file_paths"),
        )
        .where(F.col("paths") >= 2)
    )


# --- file matching -------------------------------------------------------------


def match_files(source_files: DataFrame, glob: str = "/data/listings/*/*") -> DataFrame:
    """Files of the inventory whose full path matches ``glob``; fails on no match."""
    matched = source_files.where(F.col("file_path").rlike(glob_to_regex(glob))).select(
        "file_path", "file_name", "size_bytes"
    )
    if not matched.limit(1).collect():
        raise FileNotFoundError(f"no input file matches {glob!r}")
    return matched
