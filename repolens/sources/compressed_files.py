"""Large compressed text files: line by line, and bzip2 files block by block.

Spark's text source hands over the stored bytes of a compressed file, piece by
piece and through any file system it can read. A file of any size passes through
its task in bounded memory, and the end of its stream shows whether it is whole.

A bzip2 file consists of blocks that can be unpacked on their own. One task
finds where they start and deals them out; many tasks unpack them. Reading stops
at the first damaged block, wherever its neighbours were unpacked.
"""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Codec that leaves files with an extension as they are; client jars may rename its second setting.
PASS_THROUGH = "org.apache.hadoop.io.compress.PassthroughCodec"
EXTENSION_SETTINGS = ("io.compress.passthrough.extension", "org.apache.hadoop.shaded.io.compress.passthrough.extension")

#: Files up to this size are read at once.
SMALL_BYTES = 1 << 16
JOINED_TASKS = 16

#: Bytes at which stored data is cut into rows: they occur about once in 64 KB.
SEPARATOR = b"\x00\x01"

STREAMS: dict[str, Callable] = {
    ".gz": lambda: zlib.decompressobj(wbits=31),
    ".deflate": zlib.decompressobj,
    ".bz2": bz2.BZ2Decompressor,
}
#: Most unpacked bytes that are held at a time.
UNPACKED_BYTES = 1 << 22

#: Files whose counts are handed over together.
COUNTED_FILES = 1000

# Numbers that a bzip2 file has before each block and behind the last one, and their length.
BLOCK_START, STREAM_END, MARK_BITS = 0x314159265359, 0x177245385090, 48
#: Most bytes of a block, which the place it gives for its first byte must respect.
MOST_IN_BLOCK = 900_000
BLOCKS_IN_GROUP = 8
#: What the text source leaves off the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A line's number is its group's, shifted, plus its place there; lines that run over from the group
# before come first.
GROUP_SHIFT, OWN_LINES = 34, 1 << 33


def stored_bytes(spark: SparkSession, glob: str, extension: str) -> DataFrame:
    """Rows (path, part) of the files with an extension; each file's parts in order in one task."""
    path, size = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size")
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{extension}").load(glob)
    # The text source takes some milliseconds to open a file, however small it is.
    small = files.where((size > 0) & (size <= SMALL_BYTES)).select(path, F.col("content").alias("part"))
    # Spark gives a task some dozens of such files, which is less work than to start it.
    tasks = small.rdd.getNumPartitions() // JOINED_TASKS
    small = small.coalesce(max(tasks, spark.sparkContext.defaultParallelism))
    if files.where(size > SMALL_BYTES).select(path).isEmpty():
        return small
    reader = spark.read.option("io.compression.codecs", PASS_THROUGH).option("pathGlobFilter", f"*{extension}")
    for setting in EXTENSION_SETTINGS:
        reader = reader.option(setting, extension)
    parts = reader.option("lineSep", SEPARATOR.decode()).text(glob).where(size > SMALL_BYTES)
    return parts.select(path, F.col("value").cast("binary").alias("part")).union(small)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Each file's path and its parts; a separator is between them, and may be behind the last one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for path, group in groupby(rows, key=lambda row: row[0]):
        yield path, (part for _, part in group)


class Unpacker:
    """Unpacks the parts of one file and knows in the end whether the file was whole."""

    def __init__(self, new_stream: Callable) -> None:
        self.new_stream, self.stream, self.whole = new_stream, new_stream(), False

    def _unpack(self, data: bytes) -> Iterator[bytes]:
        while data:
            if self.stream.eof:
                # A file may hold several streams, one after the other.
                self.stream = self.new_stream()
            yield self.stream.decompress(data, UNPACKED_BYTES)
            while not self.stream.eof and (rest := getattr(self.stream, "unconsumed_tail", b"")):
                yield self.stream.decompress(rest, UNPACKED_BYTES)
            while not self.stream.eof and not getattr(self.stream, "needs_input", True):
                yield self.stream.decompress(b"", UNPACKED_BYTES)
            data = self.stream.unused_data if self.stream.eof else b""

    def texts(self, parts: Iterator[bytes]) -> Iterator[bytes]:
        """The file's text up to its end or first damage."""
        try:
            yield from self._unpack(next(parts))
            for part in parts:
                yield from self._unpack(SEPARATOR + part)
            if not self.stream.eof:
                yield from self._unpack(SEPARATOR)
            self.whole = self.stream.eof
        except (zlib.error, OSError, ValueError):
            self.whole = False


def whole_files(spark: SparkSession, glob: str, extension: str) -> DataFrame:
    """Paths (path) of the compressed files that can be unpacked to their end."""

    def check(batches):
        for path, parts in _files(batches):
            unpacker = Unpacker(STREAMS[extension])
            for _ in unpacker.texts(parts):
                pass
            for _ in parts:
                pass
            if unpacker.whole:
                yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored_bytes(spark, glob, extension).mapInArrow(check, "path string")


def _line_batches(lines: Iterator[tuple[str, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Lines (path, line_no, value) without a byte order mark, some megabytes at a time."""
    types = pa.string(), pa.int64(), pa.binary()

    def packed(held):
        columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["path", "line_no", "value"])

    held, size = [], 0
    for path, number, line in lines:
        held.append((path, number, line if number else line.removeprefix(BYTE_ORDER_MARK)))
        size += 64 + len(line)
        if size > UNPACKED_BYTES:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _unpacked_lines(unpacker: Unpacker, parts: Iterator[bytes]) -> Iterator[bytes]:
    """The lines of one file, up to its end or first damage."""
    rest = []
    for text in unpacker.texts(parts):
        # Only a line feed surely ends a line here: a carriage return may have one behind it.
        text, feed, after = text.rpartition(b"\n")
        if feed:
            yield from b"".join((*rest, text, feed)).splitlines()
            rest = []
        rest.append(after)
    yield from b"".join(rest).splitlines()
    for _ in parts:
        pass


def unpacked_lines(spark: SparkSession, glob: str, extension: str) -> DataFrame:
    """Lines (path, line_no, value) of compressed files, each up to its end or first damage."""

    def unpack(batches):
        yield from _line_batches(
            (path, number, line)
            for path, parts in _files(batches)
            for number, line in enumerate(_unpacked_lines(Unpacker(STREAMS[extension]), parts))
        )

    return stored_bytes(spark, glob, extension).mapInArrow(unpack, "path string, line_no long, value binary")


def line_counts(spark: SparkSession, glob: str, extension: str, suffix: str) -> DataFrame:
    """Per compressed file (path), whether it is ``complete``, its ``lines``, and those ending with ``suffix``.

    Both numbers are null for a file that can't be read to its end. One pass
    reads, checks and counts a file; none of its text is kept or shuffled. Spark
    passes over files of no bytes at all, so they have no row.
    """
    ending = suffix.encode()

    def counts_of(batches):
        for path, parts in _files(batches):
            unpacker, lines, hits = Unpacker(STREAMS[extension]), 0, 0
            for line in _unpacked_lines(unpacker, parts):
                lines += 1
                hits += line.endswith(ending)
            yield (path, lines, hits) if unpacker.whole else (path, None, None)

    def count(batches):
        types = pa.string(), pa.int64(), pa.int64()
        for some in batched(counts_of(batches), COUNTED_FILES):
            columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["path", "lines", "hits"])

    counts = stored_bytes(spark, glob, extension).mapInArrow(count, "path string, lines long, hits long")
    return counts.select("path", F.col("lines").isNotNull().alias("complete"), "lines", "hits")


def _bits(data: bytes, at: int, count: int) -> int:
    """``count`` bits of ``data`` from bit ``at`` on, as a number."""
    end = at + count
    whole = int.from_bytes(data[at // 8 : (end + 7) // 8], "big")
    return (whole >> (-end % 8)) & ((1 << count) - 1)


def _marks(data: bytes, start: int) -> Iterator[int]:
    """Bits at which a block or a stream's end is marked, from bit ``start`` on, in order."""
    found = []
    for mark in (BLOCK_START, STREAM_END):
        for shift in range(8):
            # The five bytes that lie wholly within a mark which begins ``shift`` bits into a byte.
            inner = (mark >> shift & ((1 << 40) - 1)).to_bytes(5, "big")
            at = data.find(inner, start // 8)
            while at >= 0:
                bit = 8 * at - 8 + shift
                if bit >= start and _bits(data, bit, MARK_BITS) == mark and (
                    mark == STREAM_END or _bits(data, bit + MARK_BITS + 33, 24) < MOST_IN_BLOCK
                ):
                    found.append(bit)
                at = data.find(inner, at + 1)
    return iter(sorted(found))


def bzip2_blocks(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Each block of a bzip2 file, as a bzip2 file of its own.

    The last block of a file that was cut off is handed over as it is.
    """

    def alone(data: bytes, start: int, end: int) -> bytes:
        # The one block's checksum follows its mark, and is that of the whole file again.
        check = _bits(data, start + MARK_BITS, 32)
        block = (_bits(data, start, end - start) << MARK_BITS | STREAM_END) << 32 | check
        length = end - start + MARK_BITS + 32
        return b"BZh9" + (block << (-length % 8)).to_bytes((length + 7) // 8, "big")

    held, begun, seen = b"", None, 0

    def cut(data: bytes, searched: int) -> tuple[list[bytes], bytes, int | None, int]:
        """Blocks that end in ``data``; what is left of it, where a block begins there, and where to go on."""
        blocks, start = [], begun
        for bit in _marks(data, searched):
            if start is not None:
                blocks.append(alone(data, start, bit))
            start = bit if _bits(data, bit, MARK_BITS) == BLOCK_START else None
            searched = bit + 1
        # Marks that are not complete yet, and what tells a block from chance, are searched again.
        searched = max(searched, 8 * len(data) - 128)
        gone = (searched if start is None else start) // 8
        return blocks, data[gone:], None if start is None else start - 8 * gone, searched - 8 * gone

    fresh, size = [], 0
    for i, part in enumerate(parts):
        fresh += [SEPARATOR, part] if i else [part]
        size += len(part)
        if size > MOST_IN_BLOCK:
            blocks, held, begun, seen = cut(b"".join((held, *fresh)), seen)
            fresh, size = [], 0
            yield from blocks
    # Zeros let marks at the very end be told, and are no part of a block.
    data = b"".join((held, *fresh))
    blocks, held, begun, seen = cut(data + SEPARATOR + bytes(16), seen)
    yield from blocks
    if begun is not None:
        yield alone(held, begun, 8 * len(held))


def _unpacked_group(blocks: list[bytes]) -> tuple[bytes, bool]:
    """The text of blocks up to the first damaged one, and whether there is one."""
    texts = []
    for block in blocks:
        try:
            texts.append(bz2.decompress(block))
        except (OSError, ValueError):
            return b"".join(texts), True
    return b"".join(texts), False


def bzip2_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Lines (path, line_no, value) of bzip2 files, each up to its first damaged block.

    Groups of blocks are unpacked by different tasks, once for the lines within
    them and once for damage and for the lines that run over from group to group.
    A damaged file gives the same lines however many tasks there are. If a
    block's own mark is damaged, the block before counts as damaged too.
    """

    def deal(batches):
        for path, parts in _files(batches):
            number, held = 0, []
            for block in bzip2_blocks(parts):
                held.append(block)
                if len(held) == BLOCKS_IN_GROUP:
                    yield pa.RecordBatch.from_pydict({"path": [path], "number": [number], "blocks": [held]})
                    number, held = number + 1, []
            if held:
                yield pa.RecordBatch.from_pydict({"path": [path], "number": [number], "blocks": [held]})

    def groups(batches):
        for batch in batches:
            for path, number, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield path, number, *_unpacked_group(blocks)

    def within(batches):
        def lines():
            for path, number, text, _ in groups(batches):
                first, last = text.find(b"\n"), text.rfind(b"\n")
                for i, line in enumerate(text[first + 1 : last + 1].splitlines()):
                    yield path, (number << GROUP_SHIFT) + OWN_LINES + i, line

        yield from _line_batches(lines())

    def edges(batches):
        for path, number, text, damaged in groups(batches):
            first, last = text.find(b"\n"), text.rfind(b"\n")
            # Text, whether it ends a line, and whether damage follows it.
            pieces = [(text, False, damaged)]
            if first >= 0:
                pieces = [(text[: first + 1], True, False), (text[last + 1 :], False, damaged)]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(pieces),
                "number": [number] * len(pieces),
                "place": list(range(len(pieces))),
                "text": [piece[0] for piece in pieces],
                "ends": [piece[1] for piece in pieces],
                "damaged": [piece[2] for piece in pieces],
            })

    def split(batches):
        def lines():
            for batch in batches:
                for path, number, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    for i, line in enumerate(b"".join(texts).splitlines()):
                        yield path, number + i, line

        yield from _line_batches(lines())

    line = "path string, line_no long, value binary"
    dealt = (
        stored_bytes(spark, glob, ".bz2")
        .mapInArrow(deal, "path string, number long, blocks array<binary>")
        .repartition("path", "number")
    )
    pieces = dealt.mapInArrow(
        edges, "path string, number long, place long, text binary, ends boolean, damaged boolean"
    )
    damage = pieces.where("damaged").groupBy("path").agg(F.min("number").alias("last"))
    readable = F.col("last").isNull() | (F.col("number") <= F.col("last"))

    before = Window.partitionBy("path").orderBy("number", "place").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.sum(F.col("ends").cast("long")).over(before), F.lit(0))
    begins = F.min(F.struct("number", "place"))
    running = (
        pieces.join(damage, "path", "left")
        .where(readable)
        .withColumn("seam", ended)
        .groupBy("path", "seam")
        .agg(
            F.array_sort(F.collect_list(F.struct("number", "place", "text"))).alias("texts"),
            F.max("damaged").alias("lost"),
            begins.alias("begins"),
        )
        .where("not lost")
        # What is left behind the last line feed of a group comes before the lines of the next one.
        .select(
            "path",
            F.shiftleft(F.col("begins.number") + F.col("begins.place"), GROUP_SHIFT).alias("line_no"),
            F.col("texts.text").alias("texts"),
        )
        .mapInArrow(split, line)
    )
    own = dealt.mapInArrow(within, line)
    number = F.shiftright("line_no", GROUP_SHIFT)
    return own.withColumn("number", number).join(damage, "path", "left").where(readable).select(
        "path", "line_no", "value"
    ).unionAll(running)
