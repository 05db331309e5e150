"""Readers for raw listing and log text files.

Each reader takes a path glob and returns one row per line with the file's
full path and base name beside it. Small plain files are read whole, many by
each task. Larger ones are split across tasks by Spark's text source, and the
blocks of a bzip2 file are dealt out to tasks; other compressed files are read by
one task each, line by line. No text passes through the driver. ``line_no`` rises
along each file, across its splits, so it orders a file's lines without a global numbering
pass; its values have gaps.

Spark's own file handling applies: names starting with '_' or '.' are
skipped, '.zip' archives are not decompressed, and a glob matching nothing
fails with PATH_NOT_FOUND. A glob may match folders, whose files are then read.
For very many files that is much faster than one that matches each file.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources import compressed_files


def _base_name(path: Column) -> Column:
    """Decoded base name of a file path as the text source reports it.

    The path is URL-encoded ('%20' for a space) but a literal '+' stays,
    so it is protected before decoding.
    """
    return _decoded_path(F.substring_index(path, "/", -1))


def _decoded_path(path: Column) -> Column:
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(path, F.lit("%")), decoded).otherwise(path)


def _reject_zip(glob: str) -> None:
    if glob.lower().endswith(".zip"):
        raise ValueError("zip archives are not read as text; unpack them first")


def match_files(spark: SparkSession, glob: str) -> DataFrame:
    """One row per file matching ``glob``: file_path, file_name, size_bytes.

    Only file metadata is listed; no file is opened. Fails when nothing
    matches.
    """
    files = spark.read.format("binaryFile").load(glob)
    # This listing reports paths as written, not URL-encoded.
    return files.select(
        F.col("path").alias("file_path"),
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        F.col("length").cast("long").alias("size_bytes"),
    )


def _reader(spark: SparkSession, tolerant: bool):
    flag = "true" if tolerant else "false"
    return spark.read.option("ignoreCorruptFiles", flag).option("ignoreMissingFiles", flag)


# Extensions of files that the text source decompresses: those that can be checked piece by piece,
# and the others.
STREAMED = "gz", "deflate", "bz2"
READ_AT_ONCE = "lz4", "snappy", "zst"

#: Spark has files read in pieces of this size. If reading a smaller one fails, no line of it is known.
SMALL_BYTES = 1 << 16

#: Spark counts each file as 4 MB more than it has, so this many partitions of small files make a full one.
MERGED_PARTITIONS = (4 << 20) // SMALL_BYTES
#: Tasks for each core that are left at least, so that all cores stay busy to the end.
CORE_TASKS = 4

# Row numbers count within a task, in the lower 33 bits of Spark's row id. The
# byte at which a split starts, shifted, ranks the splits of a file above them.
_ROW_BITS = 33
_SPLIT_SHIFT = 20


def _rising_line_no() -> Column:
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return F.shiftleft(F.col("_metadata.file_block_start"), _SPLIT_SHIFT) + row


def _numbered(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("_metadata.file_path").alias("path"), _rising_line_no().alias("line_no"), "value")


def _with_file(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        _decoded_path(F.col("path")).alias("file_path"),
        _base_name(F.col("path")).alias("file_name"),
        "line_no",
        F.make_valid_utf8("value").alias("line"),
    )


def _named(*extensions: str) -> Column:
    """Whether a file's name has one of the extensions."""
    return F.rlike("_metadata.file_name", F.lit(rf"\.({'|'.join(extensions)})$"))


def _short() -> Column:
    return F.col("_metadata.file_size") <= SMALL_BYTES


def _small() -> Column:
    """Whether a file is plain and small enough to be read at once."""
    return _short() & ~_named(*STREAMED, *READ_AT_ONCE)


def _merged(lines: DataFrame) -> DataFrame:
    """``lines`` of short files, with many of Spark's partitions in each task.

    Spark puts only a handful of files into a partition, however short they are,
    and starting a task takes longer than reading those.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.coalesce(max(CORE_TASKS * cores, lines.rdd.getNumPartitions() // MERGED_PARTITIONS))


def _pieces(content: Column) -> Column:
    """The lines of the stored bytes of a plain file, each ended by LF, CRLF or CR."""
    start = F.when(F.startswith(content, F.lit(compressed_files.BYTE_ORDER_MARK)), 4).otherwise(1)
    single = F.endswith(content, F.lit(b"\n")) | F.endswith(content, F.lit(b"\r"))
    ending = F.when(F.endswith(content, F.lit(b"\r\n")), 2).when(single, 1).otherwise(0)
    text = content.substr(start, F.octet_length(content) - ending - start + 1).cast("string")
    return F.split(text, r"\r\n|\r|\n", -1)


def _small_file_lines(files: DataFrame) -> DataFrame:
    """Lines of the small plain files among binary ``files``, with their file.

    The text source takes some milliseconds to open a file, however small it is.
    """
    path = F.col("_metadata.file_path")
    lines = files.where(_small() & (F.col("_metadata.file_size") > 0)).select(
        _decoded_path(path).alias("file_path"),
        _base_name(path).alias("file_name"),
        F.posexplode(_pieces(F.col("content"))).alias("line_no", "line"),
    )
    return _merged(
        lines.select("file_path", "file_name", F.col("line_no").cast("long"), F.make_valid_utf8("line").alias("line"))
    )


def _as_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", F.col("value").cast("string"))


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """All lines of all matching files, as column ``line``, with no file identity."""
    _reject_zip(glob)
    larger = spark.read.text(glob).where(~_small())
    lines = larger.where(~_short()).union(_merged(larger.where(_short())))
    small = _small_file_lines(spark.read.format("binaryFile").load(glob))
    return lines.select(F.make_valid_utf8("value").alias("line")).union(small.select("line"))


def read_file_lines(spark: SparkSession, glob: str, tolerant: bool = True) -> DataFrame:
    """Lines with their file: file_path, file_name, line_no, line.

    With ``tolerant``, a file that fails mid-read keeps the lines read before
    the error and the job goes on; a missing file is skipped.
    """
    _reject_zip(glob)
    files = _reader(spark, tolerant).format("binaryFile").load(glob)
    larger = _reader(spark, tolerant).text(glob).where(~_small())
    if tolerant and not files.where(_named("bz2")).select("_metadata.file_name").isEmpty():
        # A task that meets damage leaves its split, but others would go on behind it.
        # Of the compressed formats only bzip2 is split, so its blocks are read apart.
        blocks = [_as_text(compressed_files.bzip2_lines(spark, glob))]
        larger = larger.where(~_named("bz2"))
    else:
        blocks = []
    parts = [_numbered(larger.where(~_short())), _merged(_numbered(larger.where(_short()))), *blocks]
    return _with_file(functools.reduce(DataFrame.union, parts)).union(_small_file_lines(files))


def read_whole_files(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of complete files: a damaged file gives no line at all.

    For jobs whose per-file result would be wrong if partial. Only compressed
    files can be damaged in a way that reading shows. They are unpacked twice,
    piece by piece, once to tell which ones are whole; that holds for gzip,
    deflate and bzip2 files of any size. Files of the other formats are read as
    one text each, of up to 2 GB. Plain files are split across tasks, and one
    that cannot be read to its end, even when retried, fails the job. Columns as
    :func:`read_file_lines`.
    """
    _reject_zip(glob)
    plain = _reader(spark, False).text(glob).where(~_named(*STREAMED, *READ_AT_ONCE))
    parts = [_numbered(plain)]
    for extension in STREAMED:
        name = f".{extension}"
        if extension == "bz2":
            lines = compressed_files.bzip2_lines(spark, glob)
        else:
            lines = compressed_files.unpacked_lines(spark, glob, name)
        whole = compressed_files.whole_files(spark, glob, name)
        parts.append(_as_text(lines.join(whole, "path", "left_semi")))

    texts = _reader(spark, True).text(glob, wholetext=True).where(_named(*READ_AT_ONCE))
    # Split on LF, CRLF or CR, and drop the empty piece after a final newline.
    body = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    pieces = F.when(F.length("value") > 0, F.split(body, r"\r\n|\r|\n", -1))
    lines = texts.select(F.col("_metadata.file_path").alias("path"), F.posexplode(pieces).alias("line_no", "value"))
    return _with_file(functools.reduce(DataFrame.union, [*parts, lines]))


def check_compressed_files(spark: SparkSession, glob: str, suffix: str) -> DataFrame:
    """Which compressed files are whole, with their lines and their entries ending with ``suffix``.

    Columns ``file_path, complete, lines, file_count``; both numbers are null for
    a damaged file, which stops no other. Files are gzip, deflate or bzip2, of any
    size. ``suffix`` has no white space, so it ends a line exactly when it ends
    the line's last token.
    """
    counts = [compressed_files.line_counts(spark, glob, f".{extension}", suffix) for extension in STREAMED]
    return functools.reduce(DataFrame.union, counts).select(
        _decoded_path(F.col("path")).alias("file_path"), "complete", "lines", F.col("hits").alias("file_count")
    )
