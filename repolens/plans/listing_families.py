"""Families of listings that hold nearly the same entries: forks, mirrors, repeated crawls.

Two listings are alike when the entries in both are at least four fifths of the
entries in either. A family is all listings linked by being alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import entry_path
from repolens.operators import listings as P
from repolens.operators.graph import components
from repolens.workspace import Workspace

# Entries are alike at SHARED of every OF entries, so listings with fewer than SHARED must be equal.
SHARED, OF = 4, 5
# Entries that occur equally often are told apart by this many groups.
TIE_GROUPS = 256


def _representatives(sets: DataFrame) -> DataFrame:
    """``file_path, repository_id, entries, twin``: the twin is the first listing with equal entries."""
    sums = [F.bit_xor("entry"), F.bit_xor(F.xxhash64("entry", F.lit("again")))]
    listings = sets.groupBy("file_path").agg(
        F.min("repository_id").alias("repository_id"),
        F.count(F.lit(1)).alias("entries"),
        *[total.alias(f"digest{i}") for i, total in enumerate(sums)],
    )
    twins = listings.groupBy("entries", "digest0", "digest1").agg(F.min("file_path").alias("twin"))
    return listings.join(twins, ["entries", "digest0", "digest1"]).select(
        "file_path", "repository_id", "entries", "twin"
    )


def _alike(sets: DataFrame, sizes: DataFrame, work: Workspace) -> DataFrame:
    """Pairs (a, b) of listings that are alike; ``sizes`` has ``file_path, entries``.

    Take the entries of all listings in one order, rarest first. Alike listings
    share an entry among the first fifth of each, so only listings that meet
    there are compared. Entries found in one listing only can't be shared and are
    left out. How far a listing's first fifth reaches is read off counts per
    rarity, so no listing has to be sorted.
    """
    chosen = sets.join(sizes, "file_path")
    spread = chosen.groupBy("entry").agg(F.count(F.lit(1)).alias("spread"))
    ranked = chosen.join(spread, "entry").select(
        "file_path", "entries", "entry", "spread", F.pmod("entry", F.lit(TIE_GROUPS)).alias("tie")
    )
    ranked = work.keep(ranked, "ranked-entries")
    rarest_first = Window.partitionBy("file_path").orderBy("spread", "tie")
    before = rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    steps = ranked.groupBy("file_path", "entries", "spread", "tie").agg(F.count(F.lit(1)).alias("held"))
    needed = F.col("entries") - F.ceil(F.col("entries") * SHARED / F.lit(OF)) + 1
    first = (
        steps.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .where(F.col("before") < needed)
        .where("spread > 1")
        .select("file_path", "spread", "tie")
    )
    heads = ranked.join(first, ["file_path", "spread", "tie"]).select("entry", "file_path", "entries")
    a, b = heads.alias("a"), heads.alias("b")
    near_size = (SHARED * F.col("a.entries") <= OF * F.col("b.entries")) & (
        SHARED * F.col("b.entries") <= OF * F.col("a.entries")
    )
    pairs = (
        a.join(b, (F.col("a.entry") == F.col("b.entry")) & (F.col("a.file_path") < F.col("b.file_path")) & near_size)
        .select(
            F.col("a.file_path").alias("a"),
            F.col("b.file_path").alias("b"),
            (F.col("a.entries") + F.col("b.entries")).alias("total"),
        )
        .distinct()
    )
    entries = ranked.where("spread > 1").select("file_path", "entry")
    shared = (
        pairs.join(entries.withColumnRenamed("file_path", "a"), "a")
        .join(entries.withColumnRenamed("file_path", "b"), ["b", "entry"])
        .groupBy("a", "b", "total")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return shared.where((SHARED + OF) * F.col("shared") >= SHARED * F.col("total")).select("a", "b")


def listing_families(lines: DataFrame) -> DataFrame:
    """The family of each listing with entries: ``file_path, repository_id, entries, family``.

    A family is named by its listing with most entries, the first by path among
    equals. Entries are compared by 64-bit hashes. Listings with equal entries
    count as one until the end, so thousands of copies cost no comparisons.
    """
    work = Workspace(lines.sparkSession)
    entries = lines.select("file_path", "file_name", entry_path(F.col("line")).alias("path")).where("path <> ''")
    sets = entries.groupBy("file_path", F.xxhash64("path").alias("entry")).agg(
        F.min("file_name").alias("repository_id")
    )
    sets = work.keep(sets, "entry-sets")
    listings = work.keep(_representatives(sets), "listings")
    compared = listings.where((F.col("file_path") == F.col("twin")) & (F.col("entries") >= SHARED))
    links = _alike(sets.select("file_path", "entry"), compared.select("file_path", "entries"), work)
    linked = components(links, work, "links").withColumnRenamed("node", "twin")
    grouped = listings.join(linked, "twin", "left").withColumn("component", F.coalesce("component", "twin"))
    largest = F.min(F.struct((-F.col("entries")).alias("order"), "file_path"))
    names = grouped.groupBy("component").agg(largest["file_path"].alias("family"))
    return grouped.join(names, "component").select("file_path", "repository_id", "entries", "family")


def select_analysis_batch(lines: DataFrame, language_extensions: DataFrame, k: int = 10) -> DataFrame:
    """The same ``k`` listings per language on every run, one per family: ``language, position, file_path, files``.

    A family is represented by the listing that names it, and that by the
    language of most of its entries. Listings are ordered by a digest of their
    path, so new listings rarely change the choice.
    """
    chosen = listing_families(lines).where("file_path = family").select("file_path")
    paths = lines.select("file_path", entry_path(F.col("line")).alias("path")).where("path <> ''")
    paths = paths.join(chosen, "file_path", "left_semi").distinct()
    named = paths.select("file_path", F.lit("").alias("file_name"), F.col("path").alias("line"))
    counts = P.line_languages(named, language_extensions).groupBy("file_path", "language").agg(
        F.count(F.lit(1)).alias("files")
    )
    most = F.min(F.struct((-F.col("files")).alias("order"), "language", "files"))
    main = counts.groupBy("file_path").agg(most.alias("main")).select("main.language", "file_path", "main.files")
    in_order = Window.partitionBy("language").orderBy(F.sha2("file_path", 256), "file_path")
    return main.withColumn("position", F.row_number().over(in_order)).where(F.col("position") <= k).select(
        "language", "position", "file_path", "files"
    )
