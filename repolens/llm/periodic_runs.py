"""Finds runs of repeating words in texts and collapses each to its first period.

A run is a stretch of words with smallest period q, of at least four periods
and six words, that no neighbouring word extends. Periods are dealt with octave
by octave. For periods from s to 2s - 1 a text is cut into blocks of s words; a
run fills two or more of them, and each word in a filled block recurs within 2s
words. Stretches of such blocks are cut into overlapping tiles, which are solved
on their own: Z-functions at the start of each block tell how far the words
before and after it repeat at each period. The parts of a run that tiles
find are then put together by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.workspace import Workspace

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words of the blocks in a tile, unless one block alone has more.
TILE_WORDS = 2048

TILE = "struct<size:int,blocks:int,first:int,start:int,words:array<int>>"
RUN = "struct<start:long,length:long,period:long>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than the space and U+0009 to U+000D."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def tiles_of(words: list[bytes]) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Tiles (size, blocks, first, start, words) that hold every block of a run.

    ``size`` is the length of the ``blocks`` blocks, ``first`` the number of the
    first word in them, ``start`` that of the first word given, and words are
    numbered by their spelling. Before the blocks come up to ``size`` more words, and up to
    three times as many behind them.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return
    column = np.empty(n, object)
    column[:] = words
    numbers = pd.factorize(column)[0].astype(np.int32)
    order = np.argsort(numbers, kind="stable")
    recurs = np.full(n, n, np.int64)
    again = numbers[order[1:]] == numbers[order[:-1]]
    recurs[order[:-1][again]] = (order[1:] - order[:-1])[again]
    size = 1
    while size * LEAST_PERIODS <= n and len(recurs) > 1:
        # recurs holds, for each block, the longest way to the next of the same words.
        filled = np.flatnonzero(recurs < 2 * size)
        for stretch in np.split(filled, np.flatnonzero(np.diff(filled) > 1) + 1):
            if len(stretch) < (LEAST_WORDS - 1 if size == 1 else 2):
                continue
            step = max(1, TILE_WORDS // size)
            for block in range(stretch[0], stretch[-1] + 1, step):
                first, last = block * size, min(block + step, stretch[-1] + 1) * size
                start = max(0, first - size)
                yield size, (last - first) // size, first, start, numbers[start : last + 3 * size]
        recurs = recurs[: len(recurs) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2


def z_function(s: list[int], upto: int) -> list[int]:
    """For each i below ``upto``, how many elements from i on equal those from the start on."""
    n, z = len(s), [0] * upto
    left = right = 0
    for i in range(1, upto):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def repeats_in(
    size: int, blocks: int, first: int, start: int, words: list[int]
) -> list[tuple[int, int, int]]:
    """Parts (period, begin, end) of a tile whose words recur after ``period`` words and no fewer."""
    found: dict[int, list[list[int]]] = {}
    for at in range(first - start, first - start + blocks * size, size):
        ahead = words[at : at + 4 * size]
        reach = z_function(ahead, min(2 * size, len(ahead)))
        # Where a shorter period reaches as far, the longer one is a multiple of it.
        shorter = max((p + reach[p] for p in range(1, min(size, len(reach)))), default=0)
        periods = [q for q in range(size, len(reach)) if reach[q] >= size and q + reach[q] > shorter]
        if not periods:
            continue
        # Words before the block, from its start backwards, against those before a later place.
        before = words[max(0, at - size) : at][::-1]
        later = words[max(0, at - size) : at + 2 * size][::-1]
        back = z_function([*before, -1, *later], len(before) + 1 + len(later))
        skip = len(before) + 1 + len(later) - len(before)
        for q in periods:
            begin = at - back[skip - q] if before else at
            end = at + min(reach[q], 2 * size)
            parts = found.setdefault(q, [])
            if parts and begin <= parts[-1][1]:
                parts[-1][1] = max(parts[-1][1], end)
            else:
                parts.append([begin, end])
    return [(q, start + a, start + b) for q, parts in found.items() for a, b in parts]


def collapsed(text: str | None, runs: list[dict]) -> str:
    """The words of a text without those of runs after their first period, joined by spaces."""
    words = words_of(text)
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join(word for word, keep in zip(words, kept, strict=True) if keep).decode("utf-8", "surrogatepass")


def _stitched(parts: DataFrame) -> DataFrame:
    """Parts (key, period, begin, end) put together where they touch."""
    so_far = Window.partitionBy("key", "period").orderBy("begin", "end")
    before = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin") > before, F.lit(True)).cast("long")
    numbered = parts.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(so_far))
    return numbered.groupBy("key", "period", "stretch").agg(
        F.min("begin").alias("start"), F.max("end").alias("end")
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, runs, collapsed), one for each row of ``docs`` (doc_id, text).

    ``runs`` lists each run's start, length and period in words, by start and
    period. ``collapsed`` has the words that no run holds after its first
    period, joined by single spaces. A null or empty text has no runs and
    collapses to an empty one; doc_id may be null or repeat. Other columns are
    ignored.
    """
    work = Workspace(docs.sparkSession)

    @F.pandas_udf(f"array<{TILE}>")
    def tiles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(tiles_of(words_of(text))), na_action=None)

    @F.pandas_udf("string")
    def without_repeats(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([collapsed(text, found) for text, found in zip(texts, runs, strict=True)], dtype=object)

    def solve(batches):
        for batch in batches:
            rows = [
                (tile.key, *part)
                for tile in batch.itertuples(index=False)
                for part in repeats_in(tile.size, tile.blocks, tile.first, tile.start, tile.words.tolist())
            ]
            yield pd.DataFrame(rows, columns=["key", "period", "begin", "end"])

    tiled = work.keep(docs.select("doc_id", "text", tiles("text").alias("tiles")), "tiled")
    periodic = tiled.where(F.size("tiles") > 0).withColumn("key", F.md5(F.col("text").cast("binary")))
    # Copies of a text have the same tiles, which are solved once.
    apart = periodic.select("key", F.inline("tiles")).dropDuplicates(["key", "size", "first"])
    parts = apart.mapInPandas(solve, "key string, period long, begin long, end long")
    length = F.col("end") - F.col("start") + F.col("period")
    runs = (
        _stitched(parts)
        .select("key", "start", length.alias("length"), "period")
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "period", "length")).alias("runs"))
        .select(
            F.col("key").alias("of"),
            F.transform(F.array_sort("runs"), lambda r: F.struct(r["start"], r["length"], r["period"]))
            .cast(f"array<{RUN}>")
            .alias("runs"),
        )
    )
    none = F.array().cast(f"array<{RUN}>")
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (
        tiled.where(F.size("tiles") == 0)
        .select("doc_id", none.alias("runs"), spaced.alias("collapsed"))
        .unionAll(
            periodic.join(runs, F.col("key") == F.col("of"), "left")
            .select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
            .select("doc_id", "runs", without_repeats("text", "runs").alias("collapsed"))
        )
    )
