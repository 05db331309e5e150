"""Documents as token ids in shard files, each a run of wavelet matrices.

Documents lie in ascending order of doc_id, or of other columns. A file holds blocks of whole
documents, a row each, with the ids as a wavelet matrix (``repolens.llm.wavelet``),
so tokens can be read, counted and found without decoding a shard. The rows are
kept in Parquet: Spark then commits files whole, also after lost executors, and
reads and writes them wherever the cluster keeps its data.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.wavelet import WaveletMatrix
from repolens.llm.word_memory import WordMemory

BLOCK_TOKENS = 1 << 19
#: Words that are encoded together.
JOINED_WORDS = 1000
#: Bytes of the texts whose different words are looked up together.
ENCODED_BYTES = 3 << 21
#: Characters that can end a word and are no letters, digits or parts of a special token's name.
MARKS = b"!#$%&*+,-./:;=?@^_~()[]{}"
BLOCK_COLUMNS = (
    "part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
)


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    # Tasks already share out all cores; threads of the tokenizer's own would contend.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Slices of texts of about ``size`` bytes, or of a single longer one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(start, end)
        start = end


def encoder(tokenizer_json: str, end_id: int):
    """A function from an array of texts to their id arrays, each with ``end_id`` appended.

    The tokenizer must drop white space and encode each run of letters and each
    run of punctuation on its own. So the ids of words can be remembered, and
    those of a word before punctuation marks are its own and the marks'.
    """
    tokenizer = _tokenizer(tokenizer_json)
    kind = np.uint16 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
    end = kind(end_id).tobytes()
    ignores_case = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"

    suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        ends_word[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True

    def encoded(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, kind) for x in found]

    def ids_of(words: list[bytes]) -> list[bytes]:
        texts = [word.decode("utf-8") for word in words]
        # A word of letters alone ends with the first piece that ends a word, so many can be encoded
        # as one text. Where letters turn into something else, the number of ends tells.
        plain = [i for i, text in enumerate(texts) if suffix and text.isalpha()]
        results: list[bytes | None] = [None] * len(texts)
        runs = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        for run, ids in zip(runs, encoded([" ".join([texts[i] for i in run]) for run in runs]), strict=True):
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * ids.itemsize).tolist()
            if len(ends) == len(run):
                data = ids.tobytes()
                for i, start, end in zip(run, [0, *ends], ends, strict=False):
                    results[i] = data[start:end]
        rest = [i for i, result in enumerate(results) if result is None]
        for i, ids in zip(rest, encoded([texts[i] for i in rest]), strict=True):
            results[i] = ids.tobytes()
        return results

    def halves(word: bytes) -> tuple[bytes, bytes]:
        stem = word.rstrip(MARKS)
        return (stem, word[len(stem) :]) if stem[-1:].isalpha() else (word, b"")

    memory = WordMemory.shared(("ids", tokenizer_json), lambda: WordMemory(ids_of, halves))

    def encode(texts: pa.Array) -> list[np.ndarray]:
        # Copied, as not every string function is right on a slice of a longer array.
        plain = pa.array([text or "" for text in texts.to_pylist()], pa.large_string())
        if ignores_case:
            # A special token's name counts only as it is written.
            plain = pc.if_else(pc.match_substring(plain, "<"), plain, pc.ascii_lower(plain))
        words = pc.ascii_split_whitespace(plain)
        each = words.flatten().dictionary_encode()
        ids = [*memory.results(each.dictionary.cast(pa.large_binary()).to_pylist()), end]
        # Every text is a row of numbers into ids, with that of the end behind it.
        behind = np.cumsum(words.value_lengths().to_numpy())
        order = np.insert(each.indices.to_numpy(), behind, len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // kind().itemsize
        starts = np.cumsum(sizes) - sizes
        del plain, each
        taken = sizes[order]
        index = np.int32 if taken.sum(dtype=np.int64) < 1 << 31 else np.int64
        before = np.cumsum(taken, dtype=index) - taken
        places = np.repeat(starts.astype(index)[order] - before, taken)
        places += np.arange(len(places), dtype=index)
        found = np.frombuffer(b"".join(ids), kind)[places]
        return np.split(found, before[behind + np.arange(len(texts))][:-1] + 1)

    return encode


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 1,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Encode ``text`` of all documents and write the shard files to ``path``.

    Null texts count as empty and give the end id alone. Documents lie in the
    order of the columns that ``order`` names, nulls first, and where these are
    equal in the order of their texts. Other columns are ignored.
    """
    bits = 32

    def pack(batches):
        part, block = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer_json, end_id)
        doc_ids, parts, size = [], [], 0

        def full() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            width = bits if ids.dtype == np.uint32 else 16
            row = {
                "part": pa.array([part], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(x) for x in parts]],
                "ids": [WaveletMatrix.build(ids, width).to_bytes()],
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for some in slices(texts, ENCODED_BYTES):
                encoded = encode(texts[some])
                for doc_id, ids in zip(keys[some], encoded, strict=True):
                    if size and size + len(ids) > BLOCK_TOKENS:
                        yield full()
                        doc_ids, parts, size, block = [], [], 0, block + 1
                    doc_ids.append(doc_id)
                    # A view would keep the ids of all texts encoded with this one.
                    parts.append(ids.copy())
                    size += len(ids)
        if size:
            yield full()

    ordered = (
        docs.select(
            F.col("doc_id").cast("long"), "text", *(c for c in order if c not in ("doc_id", "text"))
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .select("doc_id", "text")
    )
    blocks = ordered.mapInArrow(pack, BLOCK_COLUMNS)
    blocks.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) from shard files.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the
    number of ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", "n_tokens")
        .withColumn("offset", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(totals, "part")
        .select("part", "block", (F.col("base") + F.col("offset")).alias("first"))
    )

    def unpack(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = WaveletMatrix.from_bytes(row.ids).decode().astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                for at in range(0, len(ends), 256):
                    a, b = starts[at : at + 256], ends[at : at + 256]
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(row.doc_ids[at : at + 256], dtype="Int64"),
                            "start": a + row.first,
                            "ids": [ids[i:j].tobytes() for i, j in zip(a, b, strict=True)],
                        }
                    )

    return blocks.join(starts, ["part", "block"]).mapInPandas(
        unpack, "doc_id long, start long, ids binary"
    )
