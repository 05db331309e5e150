"""Exact nearest vectors by inner product, as products of tiles.

The candidates are dealt out to tasks, and the queries go to all of them. A task
holds its share of the candidates while the queries pass by. Each product of two
tiles is reduced to the best few columns of each row at once; the tasks' lists
are merged in the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096
#: Most bytes of vectors in a row, as Spark hands over thousands of rows at once.
PACK_BYTES = 1 << 13
NONE = -(1 << 63) + 1
PACK_COLUMNS = "size int, ids binary, vectors binary"


def _pack(batches):
    """Vectors of one length, some to a row, with ids and components as raw integers."""
    for batch in batches:
        lengths = batch["vector"].map(len)
        for size, rows in batch.groupby(lengths):
            step = max(1, PACK_BYTES // (8 * max(size, 1)))
            ids = rows["vec_id"].to_numpy(np.int64)
            vectors = np.stack(rows["vector"].tolist()).astype(np.int64)
            parts = [slice(at, at + step) for at in range(0, len(rows), step)]
            packed = {"ids": [ids[part].tobytes() for part in parts], "vectors": [vectors[part].tobytes() for part in parts]}
            yield pd.DataFrame({"size": size, **packed})


def _tiles(size: int, rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ids and vectors of packed rows, at most ``TILE`` at a time."""
    ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
    vectors = np.frombuffer(b"".join(rows["vectors"]), np.int64).reshape(len(ids), size)
    return [(ids[at : at + TILE], vectors[at : at + TILE]) for at in range(0, len(ids), TILE)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; as floats only where those are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def best_of_tile(
    asked: np.ndarray, a: np.ndarray, ids: np.ndarray, b: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """``best`` over the products of two tiles; a query's own id scores ``NONE``."""
    by_id = np.argsort(ids, kind="stable")
    ids, scores = ids[by_id], products(a, b[by_id])
    own = ids == asked[:, None]
    width = len(ids)
    if width > k and int(np.abs(scores).max()) < (1 << 62) // width:
        # Scores and positions as one number: equal scores differ by position.
        keys = scores * width - np.arange(width)
        keys[own] = NONE
        columns = np.argpartition(keys, width - k, axis=1)[:, width - k :]
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    scores[own] = NONE
    return best(ids[columns], np.take_along_axis(scores, columns, 1), k)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's ``k`` best vectors.

    Both tables have vec_id and vector, an array of integers. A query is not
    compared with rows of its own id, nor with vectors of another length. Ties
    go to the smaller vec_id; queries with fewer than ``k`` candidates get all.
    Rows without an id or with a null vector or component take no part. A query
    that is there twice counts once; the matches of different vectors with one
    id are ranked together.
    """
    spark = vectors.sparkSession
    valid = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"

    def packed(df: DataFrame, asked: bool) -> DataFrame:
        return df.mapInPandas(_pack, PACK_COLUMNS).withColumn("asked", F.lit(asked))

    def checked(df: DataFrame) -> DataFrame:
        return df.where(valid).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))

    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every_slot = F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))
    left = packed(checked(queries).distinct(), True).withColumn("slot", every_slot)
    right = packed(checked(vectors), False).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    # The candidates of a slot come before the queries.
    dealt = right.union(left).repartition(slots, "slot").sortWithinPartitions("slot", "asked")

    def multiply(batches):
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        current = None
        for batch in batches:
            for (slot, asked, size), rows in batch.groupby(["slot", "asked", "size"]):
                if slot != current:
                    held, current = {}, slot
                if not asked:
                    held.setdefault(size, []).extend(_tiles(size, rows))
                    continue
                for query_ids, a in _tiles(size, rows):
                    found = None
                    for ids, b in held.get(size, []):
                        new = best_of_tile(query_ids, a, ids, b, k)
                        if found:
                            new = best(*[np.concatenate(x, axis=1) for x in zip(found, new, strict=True)], k)
                        found = new
                    if found:
                        ids, scores = found
                        matches = {"vec_id": ids.ravel(), "score": scores.ravel()}
                        frame = pd.DataFrame({"query_id": np.repeat(query_ids, ids.shape[1]), **matches})
                        yield frame[frame["score"] > NONE]

    found = dealt.mapInPandas(multiply, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
