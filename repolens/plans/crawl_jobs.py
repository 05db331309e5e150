"""Jobs over listings that were crawled more than once.

A crawl is a listing file in a folder ``crawl-YYYY-MM-DD``. Crawls whose paths
differ only in that date show one listing at different times. ``lines`` may
hold the lines of any number of crawls, and of listings outside such folders;
``source_files`` is the inventory, which also names empty files and those that
could not be read to the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.text import entry_path
from repolens.operators import listings as P

# The folder with the crawl's date, and the file in it.
_CRAWL = r"/crawl-(\d{4}-\d\d-\d\d)/([^/]+)\z"

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("repository_id", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("tag", T.StringType()),
    ]
)


def _crawl_date(path: Column) -> Column:
    """The date in the path of a crawl, null for other files."""
    return F.nullif(F.regexp_extract(path, _CRAWL, 1), F.lit(""))


def _listing(path: Column) -> Column:
    """The path without its date, equal for all crawls of one listing."""
    return F.regexp_replace(path, _CRAWL, "/crawl-/$2")


def _files(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """``file_path, file_name, readable`` of every listing file with lines or an inventory row."""
    named = lines.select("file_path", "file_name", F.lit(True).alias("readable"))
    listed = source_files.where("kind = 'listing'").select(
        "file_path", "file_name", F.col("read_error").isNull().alias("readable")
    )
    return named.union(listed).groupBy("file_path", "file_name").agg(F.bool_and("readable").alias("readable"))


def _compared_crawls(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Each crawl's part in each comparison with the next older or newer one.

    Columns ``file_path, old_path, new_path, is_new``: a crawl between two
    others has two rows, as the newer and as the older of a pair.
    """
    crawls = _files(lines, source_files).where("readable").select(
        "file_path", _crawl_date(F.col("file_path")).alias("date"), _listing(F.col("file_path")).alias("listing")
    )
    by_date = Window.partitionBy("listing").orderBy("date")
    pairs = (
        crawls.where("date is not null")
        .select(F.lag("file_path").over(by_date).alias("old_path"), F.col("file_path").alias("new_path"))
        .where("old_path is not null")
    )
    sides = F.array(
        F.struct(F.col("old_path").alias("file_path"), F.lit(False).alias("is_new")),
        F.struct(F.col("new_path").alias("file_path"), F.lit(True).alias("is_new")),
    )
    return pairs.select("old_path", "new_path", F.inline(sides))


def _one_sided(found: DataFrame, crawls: DataFrame, item: str, came: str, went: str) -> DataFrame:
    """Items that only one crawl of a pair has, ``change`` telling which.

    ``found`` has ``file_path`` and the item, with repeats. These shrink to one
    row within each task before the only shuffle by item.
    """
    sides = found.join(crawls, "file_path").groupBy("old_path", "new_path", item)
    seen = sides.agg(F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"))
    return seen.where("in_new <> in_old").select(
        F.substring_index("new_path", "/", -1).alias("repository_id"),
        "old_path",
        "new_path",
        item,
        F.when(F.col("in_new"), came).otherwise(went).alias("change"),
    )


def listing_snapshot_changes(lines: DataFrame, source_files: DataFrame) -> DataFrame:
    """Entries 'added' to or 'removed' from each listing between one crawl and the next.

    Files that could not be read to the end are left out, so that their missing
    entries don't look removed.
    """
    entries = lines.select("file_path", entry_path(F.col("line")).alias("entry_path")).where("entry_path <> ''")
    return _one_sided(entries, _compared_crawls(lines, source_files), "entry_path", "added", "removed")


def build_system_changes(lines: DataFrame, source_files: DataFrame, marker_files: DataFrame) -> DataFrame:
    """Build systems 'adopted' or 'dropped' by each repository between one crawl and the next.

    A marker that is respelled, or replaced by another of its build system,
    changes nothing.
    """
    tags = P.marker_hits(P.listing_entries(lines), marker_files).select("file_path", "tag")
    return _one_sided(tags, _compared_crawls(lines, source_files), "tag", "adopted", "dropped")


# --- an index that follows the newest crawl ---------------------------------------


def index_rows(lines: DataFrame, source_files: DataFrame, marker_files: DataFrame) -> DataFrame:
    """The build systems of each listing file, with the columns of ``INDEX_SCHEMA``.

    A file without a marker has one row with a null tag, since it still
    replaces what an older crawl had found.
    """
    tags = P.marker_hits(P.listing_entries(lines), marker_files).select("file_path", "tag").distinct()
    files = _files(lines, source_files).withColumnRenamed("file_name", "repository_id")
    return files.join(tags, "file_path", "left").select(INDEX_SCHEMA.names)


def refreshed_index(index: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``index`` with the rows of each listing's newest readable crawl in place of older ones.

    Rows of files outside crawl folders stay. A crawl that could not be read to
    the end adds its rows but replaces none. The order in which crawls come in
    makes no difference, nor does adding the same rows again.
    """
    date = _crawl_date(F.col("file_path"))
    newest = F.max(F.when(F.col("readable"), date)).over(Window.partitionBy(_listing(F.col("file_path"))))
    dated = index.unionByName(new_rows).distinct().select("*", date.alias("_date"), newest.alias("_newest"))
    outdated = F.coalesce(F.col("_date") < F.col("_newest"), F.lit(False))
    return dated.where(~outdated).select(INDEX_SCHEMA.names)


def indexed_repositories(index: DataFrame) -> DataFrame:
    """Distinct ``tag, repository_id`` of an index."""
    return index.where("tag is not null").select("tag", "repository_id").distinct()
