"""Jobs over the free text of analysis logs: which messages fill them, and what crashed.

``logs`` is a frame of log lines with ``file_path, file_name, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import logs as L
from repolens.operators import rule_runs as R

# A word that holds a digit or a slash. It is searched at the start of words
# only, so that long words without either are read once.
VARIABLE_WORD = r"(?<![^ ])[^ 0-9/]*+[0-9/][^ ]*+"

# What the lines of a stack trace begin with.
FRAME_START = "\tat "


def _message(line):
    """The text behind a line's time and the character after it."""
    return F.substr(line, F.lit(L.TIME_LENGTH + 2))


def log_message_patterns(logs: DataFrame) -> DataFrame:
    """Kinds of log message with their lines, files, and first and last time.

    Messages are of one kind if they are equal once every word with a digit or
    a slash (numbers, paths, rule ids) is replaced by '*'. Lines that don't
    begin with a time, such as stack traces, are left out. A frequent pattern is
    counted per file first, so it is no single task's work.
    """
    line = F.col("line")
    timed = logs.select("file_path", L.line_time(line).alias("at"), line).where("at is not null")
    pattern = F.regexp_replace(_message(line), VARIABLE_WORD, "*")
    per_file = timed.groupBy(pattern.alias("pattern"), "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")
    )
    return per_file.groupBy("pattern").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def crashes(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Each line with a time that a stack frame follows directly.

    Columns ``file_path, file_name, line_no, message, frame``; the line number
    is the frame's. Null lines don't come between. Files are cut into chunks of
    line numbers that are read on their own; only their first and last lines
    are then compared across chunks. A repeated row stands next to its copy, so
    it adds no crash.
    """
    line = F.col("line")
    frame = F.substring_index(F.substr(line, F.lit(len(FRAME_START) + 1)), "(", 1)
    lines = logs.where(line.isNotNull()).select(
        "file_path",
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
        F.when(L.line_time(line).isNotNull(), _message(line)).alias("text"),
        F.when(line.startswith(FRAME_START), frame).alias("frame"),
    )
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    placed = lines.select(
        "*",
        F.lag("text").over(in_chunk).alias("message"),
        F.lag(F.lit(True)).over(in_chunk).isNull().alias("is_first"),
        F.lead(F.lit(True)).over(in_chunk).isNull().alias("is_last"),
    )
    in_file = Window.partitionBy("file_path").orderBy("line_no", "is_last")
    edges = placed.where("is_first or is_last").withColumn("message", F.lag("text").over(in_file)).where("is_first")
    found = placed.where("not is_first").unionByName(edges)
    return found.where("frame is not null and message is not null").select(
        "file_path", "file_name", "line_no", "message", "frame"
    )


def analysis_crash_causes(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Crashes by message and topmost stack frame, with the rules that were running.

    The rule of a crash is that of the run its first frame lies in, whether the
    run was closed later or not. Only rule lines and stack frames are read for it.
    """
    line = F.col("line")
    relevant = logs.where(line.contains(L.RULE_LINE_MARKER) | line.startswith(FRAME_START))
    scanned = R.scan_rule_lines(relevant, chunk_lines, all_lines=True, with_run_fields=True)
    running = (
        scanned.where("opens or inside_before")
        .groupBy("file_path", "line_no")
        .agg(F.min("run_rule_id").alias("rule"))
    )
    return (
        crashes(logs, chunk_lines)
        .join(running, ["file_path", "line_no"], "left")
        .groupBy("message", "frame")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_distinct("file_name").alias("projects"),
            F.array_sort(F.collect_set("rule")).alias("rules"),
        )
    )
