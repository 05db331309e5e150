"""Mix sources to target weights, a shard at a time, with exact quotas.

Each source's documents are dealt at random into blocks of similar size. A
source whose target exceeds its size is drawn more than once: whole passes over
its blocks, and one pass that ends where the target is met. How many blocks of
which source go to which output shard is decided by a tree: the quotas of a
range of shards are split between its halves by a multivariate hypergeometric
draw, which gives each shard a random sample of the mix while every quota is
met exactly. A shard then takes the next blocks of each source, so no two
shards share a draw, and its documents are shuffled within it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.workspace import Workspace, free_name

MOST_PASSES = 3
#: Files over which a shard is spread, each a random part of it.
PIECES = 16
#: Columns of ``placed`` by which its rows lie in the order of the mix.
ORDER = ("mix_shard", "mix_place")


def targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    What a capped source can't take goes to the others by weight, until none is above.
    """
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    result = [0.0] * len(sizes)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > most * sizes[i]}
        for i in full or open_:
            result[i] = float(most * sizes[i]) if full else weights[i] * share
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ -= full
    return result


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to the quotas."""
    result = np.zeros((shards, len(quotas)), np.int64)
    stack = [(0, shards, quotas.astype(np.int64))]
    while stack:
        first, last, counts = stack.pop()
        if last - first == 1:
            result[first] = counts
            continue
        middle = (first + last) // 2
        total = int(counts.sum())
        draw = np.random.default_rng([seed, first, last])
        taken = total * (middle - first) // (last - first)
        lower = draw.multivariate_hypergeometric(counts, taken, method="marginals")
        stack += [(first, middle, lower), (middle, last, counts - lower)]
    return result


def mix_plan(
    docs: DataFrame,
    size: str,
    weights=lambda rank: 1 + rank % 3,
    block_size: int = 1_000_000,
    shard_size: int = 64_000_000,
    seed: int = 29,
    row: str | None = None,
) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, draws), one for each row of ``docs``.

    ``size`` names the column with a document's size (null counts as 0), and
    ``weights`` gives the weight of a source from its rank by name, nulls last.
    ``draws`` has (shard, pass, taken) for each time the mix takes the document;
    only the one at which its source meets its target is taken in part.
    ``block_size`` and ``shard_size`` are in the unit of ``size``. ``row`` names a
    column that tells rows with equal doc_id apart; the result then has it too.

    The result depends on the documents and the seed alone. Documents with equal
    doc_id (and text, if there is one) are dealt to the same block. The driver holds a row for each source
    and a number for each source and shard, whatever the number of documents.
    """
    work = Workspace(docs.sparkSession)
    own = [row] if row else []
    # The text spreads documents that have no doc_id.
    told = [c for c in ("doc_id", "text") if c in docs.columns]
    sized = work.keep(
        docs.select(
            *own,
            F.col("doc_id").cast("long"),
            "source",
            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(*told, F.lit(seed)).alias("order"),
        ),
        "sized",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    # Python compares strings by code point.
    sums.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in sums]
    goals = targets(sizes, [weights(i) for i in range(len(sums))])
    blocks = [max(1, math.ceil(n / block_size)) for n in sizes]
    passes = [int(goal // n) if n else 0 for goal, n in zip(goals, sizes, strict=True)]
    rest = [round(g - p * n) for g, p, n in zip(goals, passes, sizes, strict=True)]
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [
            (i, row["source"], n, goals[i], blocks[i], passes[i], rest[i])
            for i, (row, n) in enumerate(zip(sums, sizes, strict=True))
        ],
        "number int, source string, source_size long, target double, blocks int, passes int, rest long",
    )
    dealt = (
        sized.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("d.*", "number", "source_size", "target", "passes", "blocks", "rest")
        .withColumn("block", F.pmod("order", F.col("blocks")).cast("int"))
    )

    # How much of each block the last pass takes.
    up_to = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        dealt.groupBy("number", "block", "blocks", "passes", "rest")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("before", F.coalesce(F.sum("block_size").over(up_to), F.lit(0)))
        .withColumn("part", F.greatest(F.lit(0), F.least("block_size", F.col("rest") - F.col("before"))))
    )
    rank = Window.partitionBy("number").orderBy("pass", "block")
    drawn = (
        filled.withColumn(
            "pass", F.explode(F.sequence(F.lit(0), F.col("passes")))
        )
        .where("pass < passes or part > 0")
        .withColumn("place", F.row_number().over(rank) - 1)
    )
    drawn = work.keep(
        drawn.select(
            "number",
            "block",
            "pass",
            "place",
            F.when(F.col("pass") < F.col("passes"), F.col("block_size"))
            .otherwise(F.col("part"))
            .alias("part"),
        ),
        "drawn",
    )
    quotas = np.zeros(len(sums), np.int64)
    for row in drawn.groupBy("number").count().collect():
        quotas[row["number"]] = row["count"]
    shards = max(1, math.ceil(sum(sizes) / shard_size))
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    bounds = spark.createDataFrame(
        [(i, ends[:, i].tolist()) for i in range(len(sums))], "number int, ends array<long>"
    )
    shard = F.expr("size(filter(ends, e -> e <= place))")
    by_block = (
        drawn.join(bounds, "number")
        .groupBy("number", "block")
        .agg(F.sort_array(F.collect_list(F.struct("pass", shard.alias("shard"), "part"))).alias("parts"))
    )

    # Within a block documents are taken in random order until its part is used up.
    earlier = (
        Window.partitionBy("number", "block")
        .orderBy(F.xxhash64("order"), "doc_id", "size", *own)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    draws = F.expr(
        "filter(transform(parts, p -> struct(p.shard as shard, p.pass as pass,"
        " greatest(0L, least(size, p.part - before)) as taken)), d -> d.taken > 0)"
    )
    return (
        dealt.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(by_block, ["number", "block"], "left")
        .select(
            *own,
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce(draws, F.expr("cast(array() as array<struct<shard:int,pass:int,taken:bigint>>)")).alias("draws"),
        )
    )


def placed(docs: DataFrame, size: str, seed: int = 29, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, each with its shard and random place.

    Texts stay whole: the one document of a source that the mix takes in part is
    there if at least half of it is taken. Documents of size 0 are never taken.
    Each row is drawn for itself, also if it has no doc_id or equals another.
    """
    # Written first, so that every later step sees the same numbers.
    row = free_name(docs, "row")
    numbered = Workspace(docs.sparkSession).keep(
        docs.withColumn(row, F.monotonically_increasing_id()), "numbered"
    )
    taken = (
        mix_plan(numbered, size, seed=seed, row=row, **settings)
        .select(F.col(row).alias("drawn"), "size", F.explode("draws").alias("draw"))
        .where("2 * draw.taken >= size")
        .select("drawn", F.col("draw.shard").alias("shard"), F.col("draw.pass").alias("pass"))
    )
    drawn = numbered.alias("docs").join(taken.alias("taken"), F.col(f"docs.{row}") == F.col("taken.drawn"))
    place = F.xxhash64("taken.drawn", "taken.pass", F.lit(seed))
    return drawn.select(
        *(F.col(f"docs.`{c}`") for c in docs.columns), F.col("taken.shard").alias(ORDER[0]), place.alias(ORDER[1])
    )


def mixed(docs: DataFrame, size: str, seed: int = 29, **settings) -> DataFrame:
    """The rows of ``placed`` without their places, in random order by shard."""
    return (
        placed(docs, size, seed, **settings)
        .repartition("mix_shard", F.pmod("mix_place", F.lit(PIECES)))
        .sortWithinPartitions(*ORDER)
        .select(docs.columns)
    )
