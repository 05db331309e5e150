"""Jobs over analysis logs and the rule-run table.

``logs`` is a frame of log lines with ``file_path, file_name, line_no, line``;
``loaded`` holds rows appended to the rule-run table earlier
(``projectName, ruleId, entryPointCount, issueCount``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.logs import line_time
from repolens.operators import rule_runs as R
from repolens.operators.aggregates import HLL_LG_K, approx_distinct

RULE_TABLE_COLUMNS = ["projectName", "ruleId", "entryPointCount", "issueCount"]
LOG = "log"


def classify_log_lines(logs: DataFrame) -> DataFrame:
    """Every log line with its BEGIN / ISSUES / DONE flags and captured text."""
    return R.classify_log_lines(logs)


def assign_rule_blocks(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Lines that open a rule run or are read inside one, numbered by run.

    Every line read inside a run is reported, noise and null lines included,
    so this scan carries all log lines rather than only rule lines.
    """
    return R.assign_rule_blocks(R.scan_rule_lines(logs, chunk_lines, all_lines=True))


def rule_runs(
    logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES, fail_on_bad_number: bool = True
) -> DataFrame:
    """Every run found in the logs, closed or not (see ``summarize_rule_blocks``)."""
    scanned = R.scan_rule_lines(logs, chunk_lines, with_run_fields=True)
    return R.summarize_rule_blocks(scanned, fail_on_bad_number)


def rule_log_stats(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per closed rule run: projectName, ruleId, entryPointCount, issueCount.

    A consumed number that is empty or above 2147483647 fails the job.
    Each run is read off its closing line, so nothing is grouped after the
    parallel scan.
    """
    scanned = R.scan_rule_lines(logs, chunk_lines, with_run_fields=True)
    return R.closed_rule_runs(scanned)


def unclosed_rule_blocks(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """The run still open at the end of each log file, if any.

    Read off each file's last rule line; a bad consumed number anywhere
    fails the job.
    """
    scanned = R.scan_rule_lines(logs, chunk_lines, with_run_fields=True)
    return R.runs_open_at_end(scanned)


def log_number_errors(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Consumed lines whose number is empty or too large, with the field named."""
    return R.number_errors(R.scan_rule_lines(logs, chunk_lines))


def stray_rule_lines(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Rule lines the run parser ignores, with the state they were read in."""
    return R.stray_rule_lines(R.scan_rule_lines(logs, chunk_lines))


def quarantined_log_files(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Log files with unreadable consumed numbers and their bad-row counts."""
    return (
        log_number_errors(logs, chunk_lines)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )


def rule_log_stats_quarantined(
    logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Closed runs of all log files except those with unreadable numbers.

    The job never fails on numbers: files with a bad consumed number are set
    aside (see :func:`quarantined_log_files`) instead.
    """
    scanned = R.scan_rule_lines(logs, chunk_lines, with_run_fields=True)
    return R.closed_rule_runs(scanned.where("file_bad_numbers = 0"), fail_on_bad_number=False)


def _log_projects(logs: DataFrame) -> DataFrame:
    return logs.select(F.col("file_name").alias("projectName")).distinct()


def rule_stats_table_append(loaded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rule-run table after appending ``new_rows`` to the ``loaded`` rows."""
    return loaded.select(*RULE_TABLE_COLUMNS).unionByName(new_rows.select(*RULE_TABLE_COLUMNS))


def rule_stats_upsert(loaded: DataFrame, logs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rule-run table with re-analysed projects' earlier rows replaced.

    Every project named by a log file of this run loses its earlier rows,
    whether or not it produced new ones; all other rows stay as they are.
    """
    kept = loaded.join(_log_projects(logs), "projectName", "left_anti")
    return rule_stats_table_append(kept, new_rows)


def already_loaded_projects(loaded: DataFrame, logs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Projects of the current logs that already have rows in the table."""
    loaded_counts = loaded.groupBy("projectName").agg(F.count(F.lit(1)).alias("loaded_rows"))
    new_counts = new_rows.groupBy("projectName").agg(F.count(F.lit(1)).alias("new_rows"))
    return (
        _log_projects(logs)
        .join(loaded_counts, "projectName")
        .join(new_counts, "projectName", "left")
        .select(
            "projectName",
            "loaded_rows",
            F.coalesce(F.col("new_rows"), F.lit(0)).cast("long").alias("new_rows"),
        )
    )


def projects_without_rule_runs(
    source_files: DataFrame, logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Log files, empty ones included, that yield no closed rule run."""
    log_files = source_files.where(F.col("kind") == F.lit(LOG)).select(
        "file_path", "file_name", "read_error"
    )
    with_runs = R.files_with_closed_runs(R.scan_rule_lines(logs, chunk_lines))
    line_counts = logs.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        log_files.join(with_runs, "file_path", "left_anti")
        .join(line_counts, "file_path", "left")
        .select(
            "file_path",
            "file_name",
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
            "read_error",
        )
    )


def rule_stats_by_rule(rows: DataFrame) -> DataFrame:
    """Per rule id: runs, distinct projects, summed entry points and issues.

    Runs are first summed per (rule, project), so the distinct project count
    is a plain count over already-reduced rows and a hot rule id is reduced
    inside each task before the shuffle.
    """
    per_project = rows.groupBy("ruleId", "projectName").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("entryPointCount").alias("entry_points"),
        F.sum("issueCount").alias("issues"),
    )
    return per_project.groupBy("ruleId").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("projects"),
        F.sum("entry_points").cast("long").alias("entry_points"),
        F.sum("issues").cast("long").alias("issues"),
    )


def rule_stats_by_project(rows: DataFrame) -> DataFrame:
    """Per project: runs, distinct rule ids, summed entry points and issues."""
    per_rule = rows.groupBy("projectName", "ruleId").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("entryPointCount").alias("entry_points"),
        F.sum("issueCount").alias("issues"),
    )
    return per_rule.groupBy("projectName").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("rules"),
        F.sum("entry_points").cast("long").alias("entry_points"),
        F.sum("issues").cast("long").alias("issues"),
    )


def rule_issue_changes(loaded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For (project, rule) pairs in both the table and the new rows: runs and issues of each."""

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(F.col("ruleId").isNotNull())
            .groupBy("projectName", "ruleId")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_runs"),
                F.coalesce(F.sum("issueCount"), F.lit(0)).cast("long").alias(f"{prefix}_issues"),
            )
        )

    return totals(loaded, "loaded").join(totals(new_rows, "new"), ["projectName", "ruleId"])


def rule_stats_loaded_repeats(loaded: DataFrame) -> DataFrame:
    """Rows of the rule-run table stored more than once, with their copies."""
    return (
        loaded.groupBy(*RULE_TABLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_issue_count_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per rule id: runs and approximate p50/p90/p99 of issues per run."""
    q = F.percentile_approx("issueCount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("ruleId").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "ruleId",
        "runs",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_rule_project_counts(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per rule id: runs and an estimate of its distinct projects (never above runs)."""
    agg = rows.groupBy("ruleId").agg(
        F.count(F.lit(1)).alias("runs"),
        approx_distinct(F.col("projectName"), lg_k).alias("projects"),
    )
    return agg.select("ruleId", "runs", F.least("projects", "runs").cast("long").alias("projects"))


# --- times ---------------------------------------------------------------------


def rule_run_durations(logs: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Seconds from the opening to the closing line of every closed rule run."""
    return R.run_durations(R.scan_rule_lines(logs, chunk_lines, with_run_fields=True, with_times=True))


HOUR_MS = 3_600_000


def analysis_load_by_hour(logs: DataFrame) -> DataFrame:
    """Per UTC hour, the analyses that ran in it and the most that ran at one instant.

    An analysis is a log file, running from its earliest to its latest time,
    both included. Starts and ends are counted per millisecond, then summed
    along each hour, which has at most 3.6 million of them. Only one row for
    each hour with a start or an end is left for the sum along all hours.
    """
    spans = (
        logs.select("file_path", F.unix_millis(line_time(F.col("line"))).alias("ms"))
        .groupBy("file_path")
        .agg(F.min("ms").alias("first"), (F.max("ms") + 1).alias("gone"))
        .where("first is not null")
    )

    def event(at, started: int, change: int):
        fields = {"at": at, "started": F.lit(started), "change": F.lit(change)}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def hour_of(ms):
        return F.floor(ms / F.lit(HOUR_MS))

    first, gone = F.col("first"), F.col("gone")
    # An event without effect at the start of an hour shows how many ran there.
    events = F.array(
        event(first, 1, 1),
        event(gone, 0, -1),
        event(hour_of(first) * HOUR_MS, 0, 0),
        event(hour_of(gone) * HOUR_MS, 0, 0),
    )
    instants = spans.select(F.inline(events)).groupBy("at").agg(
        F.sum("started").alias("started"), F.sum("change").alias("change")
    )
    instants = instants.withColumn("hour", hour_of(F.col("at")))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    at_start = F.col("at") == F.col("hour") * HOUR_MS
    hours = (
        instants.withColumn("running", running)
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.max("running").alias("peak"),
            F.sum(F.when(at_start, F.col("running")).otherwise(F.col("started"))).alias("analyses"),
        )
    )
    in_order = Window.orderBy("hour")
    left = F.sum("change").over(in_order)
    hours = hours.select("*", left.alias("left"), F.lead("hour").over(in_order).alias("next"))
    before = F.col("left") - F.col("change")
    busy = hours.select("hour", (before + F.col("analyses")).alias("analyses"), (before + F.col("peak")).alias("peak"))
    # Between two such hours, all that were left keep running.
    between = hours.where("left > 0 and next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
        F.col("left").alias("analyses"),
        F.col("left").alias("peak"),
    )
    return busy.union(between).where("analyses > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "analyses", "peak"
    )


# First characters that tell the two states of one log file apart while they are parsed.
NOW, AT_LOAD = "+", "-"


def log_files_to_reload(
    logs: DataFrame, arrivals: DataFrame, source_files: DataFrame, chunk_lines: int = R.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Log files whose rule runs differ from those at their load, since lines came late.

    A file was loaded when it was discovered; ``arrivals`` tells when each line
    came. Each file with late lines is parsed as two files, one without them,
    in one pass. A count is null where a number could not be read; such a file
    is always reported.
    """
    loads = source_files.where(F.col("kind") == LOG).select("file_path", "discovered_at")
    late = (
        arrivals.join(loads, "file_path").where("arrived_at > discovered_at").select("file_path", "line_no").distinct()
    )
    late_lines = (
        logs.select("file_path", "file_name", "line_no")
        .join(late, ["file_path", "line_no"])
        .groupBy("file_path", F.col("file_name").alias("projectName"))
        .agg(F.count(F.lit(1)).alias("late_lines"))
    )
    marked = logs.join(late.select("file_path").distinct(), "file_path", "left_semi").join(
        late.withColumn("late", F.lit(True)), ["file_path", "line_no"], "left"
    )
    versions = F.when(F.col("late"), F.array(F.lit(NOW))).otherwise(F.array(F.lit(NOW), F.lit(AT_LOAD)))
    both = marked.withColumn("version", F.explode(versions)).select(
        F.concat("version", "file_path").alias("file_path"), "file_name", "line_no", "line"
    )
    runs = R.runs_and_bad_numbers(R.scan_rule_lines(both, chunk_lines, with_run_fields=True))
    now = F.startswith("file_path", F.lit(NOW))
    sides = {"now": now, "at_load": ~now}
    equal_runs = runs.groupBy(
        F.substr("file_path", F.lit(2)).alias("path"), "ruleId", "entryPointCount", "issueCount"
    ).agg(
        *[F.count_if(side & F.col("closes")).alias(f"runs_{name}") for name, side in sides.items()],
        *[F.bool_or(side & F.col("bad")).alias(f"bad_{name}") for name, side in sides.items()],
    )
    compared = equal_runs.groupBy(F.col("path").alias("file_path")).agg(
        F.bool_or(F.expr("runs_now <> runs_at_load or bad_now or bad_at_load")).alias("differs"),
        *[F.when(~F.bool_or(f"bad_{name}"), F.sum(f"runs_{name}")).alias(f"runs_{name}") for name in sides],
    )
    return (
        compared.where("differs")
        .join(late_lines, "file_path")
        .select("file_path", "projectName", "late_lines", "runs_at_load", "runs_now")
    )
