"""Near-duplicate texts: MinHash bands propose, a Bayesian test prunes, sets decide.

Texts with equal shingle sets form one class, of which only the document with
the least id goes on. Bands of its MinHash signature collide with those of
similar texts; documents that collide, directly or through others, form a
family. Within a family signatures are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it reaches the threshold is
below the chosen miss probability. What survives is verified on the full sets.

A family is compared in tiles of bounded size, and pairs that are already
connected are not compared again, so no list of pairs is ever written.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.shingles import coefficients, shingle_set, signature
from repolens.operators.graph import components
from repolens.workspace import Workspace, free_name

BATCH = 32
TILE_SHINGLES = 2_000_000


def banding(threshold: float, miss: float) -> tuple[int, int]:
    """Rows of a band and number of bands.

    A pair at the threshold shares a given band with a probability of a
    quarter or more, and shares none with at most ``miss``.
    """
    rows = max(1, int(math.log(0.25) / math.log(threshold))) if threshold < 1 else 8
    share = threshold**rows
    return rows, 1 if share >= 1 else math.ceil(math.log(miss) / math.log(1 - share))


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal hashes out of ``compared`` that keep a pair.

    With a uniform prior the posterior probability that the similarity reaches
    t after m of n matches is that of at most m successes in n + 1 trials at t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def link_family(
    ids: np.ndarray,
    texts: list[str],
    side: np.ndarray,
    width: int,
    threshold: Fraction,
    miss: float,
    seed: int,
) -> list[tuple[int, int]]:
    """Edges that connect what is linked among the texts of one or two tiles.

    ``side`` tells the tiles apart; with two of them only pairs across are compared.
    """
    sets = [shingle_set(text, width) for text in texts]
    rows, bands = banding(float(threshold), miss)
    odd, offset = coefficients(rows * bands, seed)
    signatures = np.stack([signature(s, odd, offset) for s in sets])
    sizes = np.array([len(s) for s in sets], np.int64)
    words, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    needed = [
        (at, min(at + BATCH, rows * bands)) for at in range(0, rows * bands, BATCH)
    ]
    needed = [(a, b, least_matches(b, float(threshold), miss)) for a, b in needed]
    two = side.min() != side.max()
    group = np.arange(len(ids))
    marked = np.zeros(len(words), bool)
    up, down = threshold.numerator, threshold.denominator
    links = []
    for i in range(1, len(ids)):
        near = group[:i] != group[i]
        if two:
            near &= side[:i] != side[i]
        smaller, larger = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
        left = np.flatnonzero(near & (down * smaller >= up * larger))
        matches = np.zeros(len(left), np.int64)
        for a, b, least in needed:
            if not len(left):
                break
            matches += (signatures[left, a:b] == signatures[i, a:b]).sum(axis=1)
            stay = matches >= least
            left, matches = left[stay], matches[stay]
        own = numbers[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in left:
            if group[j] == group[i]:
                continue
            shared = int(marked[numbers[starts[j] : starts[j + 1]]].sum())
            if down * shared >= up * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
        marked[own] = False
    return links


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: Fraction = Fraction(4, 5),
    miss: float = 1e-4,
    seed: int = 17,
) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one for each row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``threshold`` or more; ``component_id`` is the least
    id that links lead to and ``kept`` marks the document that has it. ``miss``
    bounds the probability that a pair at the threshold is not proposed.

    Texts that are null or have no words are linked with nothing. Rows with the
    same doc_id count as one document with several texts. A row without doc_id
    is linked with nothing, has no component and is kept. Other columns are
    ignored.
    """
    work = Workspace(docs.sparkSession)
    rows, bands = banding(float(threshold), miss)

    def describe(batches):
        odd, offset = coefficients(rows * bands, seed)
        for batch in batches:
            out = []
            for text in batch["text"]:
                members = shingle_set(text, width)
                if not len(members):
                    out.append((0, 0, 0, []))
                    continue
                least = np.ascontiguousarray(signature(members, odd, offset).reshape(bands, rows))
                keys = pd.util.hash_array(least.view(f"V{4 * rows}").ravel().astype(object))
                keys = keys + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                both = pd.util.hash_array(members), np.bitwise_xor.reduce(members)
                out.append((
                    len(members),
                    int(np.bitwise_xor.reduce(both[0]).view(np.int64)),
                    int(both[1].view(np.int64)),
                    keys.view(np.int64),
                ))
            frame = pd.DataFrame(out, columns=["n_shingles", "key", "key2", "bands"])
            yield frame.assign(doc_id=batch["doc_id"].astype("Int64").values)

    described = work.keep(
        docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            describe, "n_shingles long, key long, key2 long, bands array<long>, doc_id long"
        ),
        "described",
    )
    full = described.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("key", "key2", "n_shingles").agg(F.min("doc_id").alias("least"))
    classes = work.keep(classes, "classes")

    # One text of each class goes on, and its bands lead to its family.
    chosen = full.join(
        classes.withColumnRenamed("least", "doc_id"),
        ["key", "key2", "n_shingles", "doc_id"],
        "left_semi",
    )
    keyed = chosen.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z"))
    stars = keyed.join(shared.where("a < z"), "band").where("doc_id > a")
    families = components(stars.select("a", F.col("doc_id").alias("b")), work, "families")

    sizes = chosen.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.sum("n_shingles").alias("n"))
    members = families.join(sizes, F.col("node") == F.col("doc_id")).select(
        "doc_id", "n", F.col("component").alias("family")
    )
    members = work.keep(members, "members")
    tiles = members.groupBy("family").agg(
        F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles")
    )
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    placed = (
        members.join(tiles, "family")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "doc_id",
            "family",
            "tile",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
        )
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "tile"], kind="stable")
        links = link_family(
            frame["doc_id"].to_numpy(),
            frame["text"].tolist(),
            frame["tile"].to_numpy(),
            width,
            threshold,
            miss,
            seed,
        )
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    links = (
        placed.hint("merge")
        .join(texts, "doc_id")
        .groupBy("family", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )
    linked = components(links, work, "linked")
    found = classes.join(linked, F.col("least") == F.col("node"), "left").select(
        "key", "key2", "n_shingles", F.coalesce("component", "least").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        described.select("doc_id", "n_shingles", "key", "key2")
        .join(found, ["key", "key2", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that stay when one row of each group is kept.

    Rows count as documents of their own, also without a doc_id or with one that repeats.
    """
    row = free_name(docs, "row")
    # Written first, so that every later step sees the same numbers.
    numbered = Workspace(docs.sparkSession).keep(
        docs.withColumn(row, F.monotonically_increasing_id()), "numbered"
    )
    found = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), **settings)
    gone = found.where("not kept").select(F.col("doc_id").alias(row))
    return numbered.join(gone, row, "left_anti").select(docs.columns)
