"""Compressed files piece by piece and block by block, against Python's own unpacking."""

from __future__ import annotations

import bz2
import gzip
import random
import zlib

import pytest
from pyspark.sql import functions as F

from repolens.sources import compressed_files as CF
from repolens.sources import text_files as TF

SEPARATOR = CF.SEPARATOR


def _parts(data: bytes):
    """Stored bytes as the text source cuts them: a separator at the very end gives no part."""
    return iter(data.removesuffix(SEPARATOR).split(SEPARATOR))


def _texts(draw):
    yield b""
    yield b"one line"
    yield draw.randbytes(300_000)
    yield b"a\r\n" * 500_000
    yield b"".join(b"%d %d\n" % (i, draw.getrandbits(64)) for i in range(60_000))


def test_blocks_can_be_unpacked_alone():
    draw = random.Random(1)
    for text in _texts(draw):
        for level in (1, 9):
            packed = bz2.compress(text, level) + bz2.compress(b"second stream")
            alone = [bz2.decompress(block) for block in CF.bzip2_blocks(_parts(packed))]
            assert b"".join(alone) == text + b"second stream"
            assert len(alone) > len(text) // 900_000


def test_only_whole_files_count_as_whole():
    draw = random.Random(2)
    for text in _texts(draw):
        packed = {".gz": gzip.compress(text) + gzip.compress(b"."), ".deflate": zlib.compress(text), ".bz2": bz2.compress(text)}
        for extension, data in packed.items():
            whole = CF.Unpacker(CF.STREAMS[extension])
            assert b"".join(whole.texts(_parts(data))) == text + b"." * (extension == ".gz") and whole.whole
            for damaged in (data[:-5], data + b"rest", b"?" + data):
                unpacker = CF.Unpacker(CF.STREAMS[extension])
                for _ in unpacker.texts(_parts(damaged)):
                    pass
                assert not unpacker.whole


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    """Compressed files, and the lines that each one gives."""
    root = tmp_path_factory.mktemp("logs")
    draw = random.Random(3)
    lines = [f"{i} {draw.random()} é" for i in range(90_000)]
    # A line that fills whole groups of blocks.
    lines[70_000] = draw.randbytes(1_200_000).hex()
    packed = bz2.compress("\r\n".join(lines).encode(), 1)
    blocks = [bz2.decompress(block) for block in CF.bzip2_blocks(_parts(packed))]
    expected = {"whole.bz2": lines, "marked.bz2": ["first", "", "last"], "empty.bz2": []}
    (root / "whole.bz2").write_bytes(packed)
    (root / "marked.bz2").write_bytes(bz2.compress(b"\xef\xbb\xbffirst\r\rlast\n"))
    (root / "empty.bz2").write_bytes(bz2.compress(b""))
    for share in (0.02, 0.3, 0.6, 0.99):
        # Deliberately corrupted for the test; text before the damaged block stays readable.
        at = int(len(packed) * share)
        damaged = packed[:at] + bytes(b ^ 0x5A for b in packed[at : at + 40]) + packed[at + 40 :]
        readable = b""
        for block in CF.bzip2_blocks(_parts(damaged)):
            try:
                readable += bz2.decompress(block)
            except OSError:
                break
        assert b"".join(blocks).startswith(readable) and len(readable) < len(b"".join(blocks))
        (root / f"damaged-{share}.bz2").write_bytes(damaged)
        expected[f"damaged-{share}.bz2"] = readable[: readable.rfind(b"\n") + 1].decode().splitlines()
    return str(root), expected


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_bzip2_lines_do_not_depend_on_the_number_of_tasks(spark, logs, partitions):
    root, expected = logs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = TF.read_file_lines(spark, f"{root}/*").orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    found = {name: [] for name in expected}
    for row in rows:
        found[row["file_name"]].append(row["line"])
    assert found == expected
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == len(rows)


def test_blocks_of_one_file_are_unpacked_by_many_tasks(spark, logs):
    # This file is small enough for Spark to put all its blocks into one task, and few tasks
    # may share blocks by chance, as the file's path decides.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        lines = CF.bzip2_lines(spark, f"{logs[0]}/whole.bz2")
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lines_of_whole_files_only(spark, logs, tmp_path):
    root, expected = logs
    found = {r["file_name"]: r["count"] for r in TF.read_whole_files(spark, f"{root}/*").groupBy("file_name").count().collect()}
    assert found == {name: len(lines) for name, lines in expected.items() if lines and "damaged" not in name}
    text = "".join(f"{i}\r\n" for i in range(400_000)) + "end"
    (tmp_path / "a b.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "c.deflate").write_bytes(zlib.compress(b"x\ry\n\nz"))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(text.encode())[:-9])
    rows = TF.read_whole_files(spark, f"{tmp_path}/*").orderBy("file_name", "line_no").collect()
    assert [r["line"] for r in rows] == text.split("\r\n") + ["x", "y", "", "z"]


def test_every_compressed_file_is_checked_and_counted(spark, logs, tmp_path):
    root, expected = logs
    rows = TF.check_compressed_files(spark, f"{root}/*", "7").collect()
    found = {r["file_path"].rsplit("/", 1)[-1]: (r["complete"], r["lines"], r["file_count"]) for r in rows}
    assert found == {
        name: (False, None, None) if "damaged" in name else (True, len(lines), sum(x.endswith("7") for x in lines))
        for name, lines in expected.items()
    }
    (tmp_path / "a b.gz").write_bytes(gzip.compress(b"x.cs\ry.cs\r\n\nz.cs \n.CS\nsrc/z.cs"))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"a.cs")[:-1])
    (tmp_path / "no bytes.gz").write_bytes(b"")
    (tmp_path / "plain.txt").write_bytes(b"a.cs")
    rows = TF.check_compressed_files(spark, f"{tmp_path}/*", ".cs").orderBy("file_path").collect()
    assert [tuple(r)[1:] for r in rows] == [(True, 6, 3), (False, None, None)]


def test_many_small_files_share_a_task(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.bz2").write_bytes(bz2.compress(b"a.cs\n" * i))
    parts = CF.stored_bytes(spark, f"{tmp_path}/*", ".bz2")
    assert parts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    found = TF.check_compressed_files(spark, f"{tmp_path}/*", ".cs")
    assert sorted(r.lines for r in found.where("complete and lines = file_count").collect()) == list(range(600))
