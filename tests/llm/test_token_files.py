"""Wavelet matrices and token files against plain arrays and the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from repolens.llm import token_files
from repolens.llm.queries import tokenizer_json
from repolens.llm.wavelet import WaveletMatrix

# Made-up texts: case, marks in odd places, special-token names, other white space.
TEXTS = [
    None,
    "",
    " \t\n ",
    "The cat, the CAT. the cat... ,the cat., <|endoftext|> <|EndOfText|>, it's 42,",
    "Ünïcode é x́,  nbsp wide \x1cfs Σίσυφος. ΣΑΣ, 漢字, 😀.",
    "a" * 5000 + ". " + "lorem ipsum, " * 3000,
]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_answers_like_the_array(size):
    values = np.random.default_rng(size).integers(0, 40, size).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 16).to_bytes())
    assert matrix.decode().tolist() == values.tolist()
    assert [matrix[i] for i in range(size)] == values.tolist()
    for value in (*range(42), 70_000):
        places = np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == len(places)
        assert [matrix.select(value, n) for n in range(len(places))] == places
        assert matrix.rank(value, size // 3) == int((values[: size // 3] == value).sum())
        with pytest.raises(IndexError):
            matrix.select(value, len(places))


def test_foreign_bytes_are_refused():
    with pytest.raises(ValueError):
        WaveletMatrix.from_bytes(b"x" * 40)


def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(7 * i % 101, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(None, "stray", "y")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_files.write_tokens(docs, f"{scratch}/t", tokenizer_json())
    got = token_files.read_tokens(spark, f"{scratch}/t").collect()
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got.sort(key=lambda r: r["start"])
    assert [(r["doc_id"], r["start"], bytes(r["ids"])) for r in got] == want


def test_no_documents_give_no_tokens(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/t", tokenizer_json())
    assert token_files.read_tokens(spark, f"{scratch}/t").count() == 0


def test_long_batches_are_encoded_slice_by_slice():
    texts = [None, "", *(f"Wörter {i} Naïve{i % 7}, don't!" * (i % 5) for i in range(200)), "ein Ende."]
    encode = token_files.encoder(tokenizer_json(), 1)
    tokenizer = token_files._tokenizer(tokenizer_json())
    column = pa.array(texts)
    for size in (1, 100, 5_000, 1 << 30):
        found = [ids.tolist() for some in token_files.slices(column, size) for ids in encode(column[some])]
        assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
