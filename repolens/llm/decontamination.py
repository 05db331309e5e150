"""Benchmark passages in training texts, found by one Aho-Corasick automaton.

Texts and benchmark items are reduced to lower-case words joined by single
spaces. The automaton holds every run of ``window`` words of every item (an
item with fewer words is one run), so one pass over a text finds them all.
Matches are mapped back to words and characters of the original text.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z become a-z; a-z, digits and all non-ASCII characters stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
#: Characters of item runs in one automaton. More items take further passes.
AUTOMATON_CHARS = 20_000_000


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def automaton(runs: dict[str, set[int]]) -> ahocorasick.Automaton:
    """From item runs (UTF-8 bytes read as Latin-1) to the items that hold them."""
    found = ahocorasick.Automaton()
    for run, items in runs.items():
        found.add_word(f" {run} ", (run.count(" ") + 1, tuple(items)))
    found.make_automaton()
    return found


def scan(text: str | None, runs: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[int]]:
    """Number of words, a mark for each word inside a match, and the items matched."""
    words = words_of(text)
    hit, items = np.zeros(len(words), bool), set()
    if words and len(runs):
        flat = b" " + b" ".join(words) + b" "
        spaces = None
        for end, (length, found) in runs.iter(flat.decode("latin-1")):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
            last = int(np.searchsorted(spaces, end))
            hit[last - length : last] = True
            items.update(found)
    return len(words), hit, items


def spans_of(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character spans in ``text`` of the runs of marked words."""
    raw = np.frombuffer(text.encode("utf-8").translate(WORD_BYTES), np.uint8)
    inside = np.concatenate(([False], raw != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80)))
    marked = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [
        (int(chars[edges[a, 0]]), int(chars[edges[b - 1, 1]]))
        for a, b in marked.reshape(-1, 2)
    ]


def _batches(benchmark: DataFrame, window: int):
    """Item ids and item runs, as many at a time as one automaton may hold."""
    names: list[str | None] = []
    runs: dict[str, set[int]] = {}
    size = 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    for item_id, text in items.toLocalIterator():
        words = [word.decode("latin-1") for word in words_of(text)]
        if not words:
            continue
        names.append(item_id)
        for i in range(max(1, len(words) - window + 1)):
            run = " ".join(words[i : i + window])
            size += 0 if run in runs else len(run)
            runs.setdefault(run, set()).add(len(names) - 1)
        if size > AUTOMATON_CHARS:
            yield names, runs
            names, runs, size = [], {}, 0
    yield names, runs


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with n_words, n_hit, spans and items beside its own columns.

    ``spans`` are the start and end (exclusive) characters of leaked passages,
    ``items`` the sorted ids of the benchmark items found, as strings. Null and
    empty texts have no words. Items without words match nothing; words that
    match an item without id are hit, but it is not listed. An own column of
    one of these names is replaced.

    Benchmark items pass through the driver in batches of bounded size, each a
    pass over the texts; a usual benchmark is one batch.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "spans", "items")]
    found = docs.select(*own, F.lit(0).cast("long").alias("n_words"))
    found = found.withColumn("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)"))
    found = found.withColumn("items", F.expr("cast(array() as array<string>)"))
    found = found.withColumn("hits", F.expr("cast(array() as array<int>)"))
    for names, runs in _batches(benchmark, window):
        shared = spark.sparkContext.broadcast((names, runs))

        def search(batches, shared=shared):
            names, runs = shared.value
            tree = automaton(runs)
            for batch in batches:
                rows = []
                for text, hits, items in zip(
                    batch["text"], batch["hits"], batch["items"], strict=True
                ):
                    count, hit, numbers = scan(text, tree)
                    hit[np.asarray(hits, np.int64)] = True
                    listed = {names[i] for i in numbers if names[i] is not None}
                    rows.append((
                        count,
                        [dict(start=a, end=b) for a, b in spans_of(text, hit)] if hit.any() else [],
                        sorted(listed.union(items)),
                        np.flatnonzero(hit).astype(np.int32),
                    ))
                new = pd.DataFrame(rows, columns=["n_words", "spans", "items", "hits"])
                yield batch.assign(**{c: new[c].values for c in new})

        found = found.mapInPandas(search, found.schema)
    return found.withColumn("n_hit", F.size("hits").cast("long")).drop("hits")


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs."""
    return find_leaks(docs, benchmark, window).where("n_hit = 0").select(docs.columns)
