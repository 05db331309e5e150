"""Rule-run parsing of analysis logs as a parallel prefix scan.

Each log file is read in line order by a two-state machine (outside a run /
inside a run). Per line, the machine's effect depends only on which patterns
match:

* BEGIN only  -> *set*: outside opens a run; inside, the BEGIN is ignored;
* DONE only   -> *clear*: inside closes the run; outside, nothing happens;
* BEGIN+DONE  -> *toggle*: outside opens, inside closes;
* otherwise   -> *keep*.

So the state after a line is ``v XOR parity(toggles since the last set or
clear)``, where ``v`` is 1 for a set and 0 for a clear (0 at file start).
Both the toggle count and "last set/clear" are associative prefix scans, so
the file does not have to be walked in one task: it is cut into chunks of
``chunk_lines`` consecutive line numbers, every chunk is scanned locally for
both possible entry states, a per-file window over the (few) chunk summaries
carries the state and the run count into each chunk, and a join on the chunk
key picks the right local variant (the summaries are small, so adaptive
execution broadcasts them; the line side keeps its partitioning either way).
A single huge log file is therefore spread over many tasks like any other
data.

Only lines containing the literal '[INFO] rule:' can match a pattern, so that
filter runs at the scan, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions import logs as L

# Consecutive line numbers per scan chunk. A chunk is the unit of ordered
# work; larger files are split into several.
DEFAULT_CHUNK_LINES = 1 << 16

# The file's name depends on its path only; it is carried along as part of the key.
CHUNK_KEY = ["file_path", "file_name", "chunk"]


def classify_log_lines(logs: DataFrame) -> DataFrame:
    """Flag every log line as BEGIN / ISSUES / DONE and capture its fields.

    One row per input row. Captures stay text, null where the pattern does
    not match; a null line gives three false flags.
    """
    line = F.col("line")
    return logs.select(
        "file_path",
        "line_no",
        L.is_begin(line).alias("is_begin"),
        L.is_issues(line).alias("is_issues"),
        L.is_done(line).alias("is_done"),
        L.begin_rule_id(line).alias("begin_rule_id"),
        L.begin_number(line).alias("begin_number"),
        L.issues_rule_id(line).alias("issues_rule_id"),
        L.issues_number(line).alias("issues_number"),
    )


def _rule_lines(logs: DataFrame, all_lines: bool, chunk_lines: int) -> DataFrame:
    """Classified lines: only those that can match a pattern, or all of them.

    Lines are dealt to tasks by file and chunk before they are classified. So
    whatever a caller reads of them later, all parts of its plan need the same
    columns of this shuffle, and Spark runs it once.
    """
    line = F.col("line")
    rule_line = line.contains(L.RULE_LINE_MARKER)
    candidates = logs.withColumn("line", F.when(rule_line, line)) if all_lines else logs.where(rule_line)
    chunk = F.coalesce(F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long"), F.lit(0).cast("long"))
    dealt = candidates.select("file_path", "file_name", "line_no", "line", chunk.alias("chunk"))
    return dealt.repartition(*CHUNK_KEY).select(
        *CHUNK_KEY,
        "line_no",
        "line",
        L.is_begin(line).alias("b"),
        L.is_issues(line).alias("s"),
        L.is_done(line).alias("d"),
        L.begin_rule_id(line).alias("begin_rule_id"),
        L.begin_number(line).alias("begin_number"),
        L.issues_number(line).alias("issues_number"),
    )


def _parity(x: Column) -> Column:
    return (x % 2) == 1


def scan_rule_lines(
    logs: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    all_lines: bool = False,
    with_run_fields: bool = False,
    with_times: bool = False,
) -> DataFrame:
    """Run the rule-run machine over every rule line of every log file.

    Lines without '[INFO] rule:' never change the state, so by default they
    are dropped at the scan; ``all_lines`` keeps them, without their text, for
    callers that report every line read inside a run.

    Lines are ordered by ``line_no`` within a file.

    Returns one row per scanned line with its captures and:
    ``inside_before`` (a run was open before the line), ``opens`` (the line
    opens a run), ``closes`` (it closes one), ``block_no`` (runs opened so
    far in its file, this one included) and ``file_bad_numbers`` (lines of its
    file that were consumed with an unreadable number).

    With ``with_run_fields`` every row also carries the fields of the run it
    belongs to, as far as read: ``run_rule_id`` and ``run_entry_text`` from
    the opening line, ``run_opened_line_no``, and ``run_issues_text``, the
    last ISSUES number read inside up to this line. They are carried like
    the state: per chunk as "last value" scans for both entry states, and
    across chunks through the chunk summaries, so a closing line holds its
    finished run without any grouping. ``with_times`` adds
    ``run_opened_text``, the start of the opening line, which holds its time.
    """
    rows = _rule_lines(logs, all_lines, chunk_lines)
    toggle = F.col("b") & F.col("d")
    anchor = F.col("b") != F.col("d")

    in_chunk = Window.partitionBy(*CHUNK_KEY).orderBy("line_no")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Each select below is one Window operator: the window functions in it
    # share one partitioning and order and do not depend on each other.
    def level(df: DataFrame, **cols: Column) -> DataFrame:
        return df.select("*", *[c.alias(n) for n, c in cols.items()])

    local = level(
        rows,
        t=F.sum(toggle.cast("int")).over(running),
        is_last=F.lead(F.lit(1)).over(in_chunk).isNull(),
    )
    # Anchor value v + toggles-so-far at the last set/clear line, else null.
    local = level(
        local,
        a=F.last(F.when(anchor, F.col("b").cast("int") + F.col("t")), ignorenulls=True).over(running),
    )
    # State after each line, for both possible states at the chunk's start.
    after = {s0: _parity(F.coalesce(F.col("a"), F.lit(s0)) + F.col("t")) for s0 in (0, 1)}
    local = level(
        local,
        **{
            f"before{s0}": F.coalesce(F.lag(after[s0]).over(in_chunk), F.lit(bool(s0)))
            for s0 in (0, 1)
        },
    )
    local = local.select(
        "*", *[(F.col("b") & ~F.col(f"before{s0}")).alias(f"opens{s0}") for s0 in (0, 1)]
    )
    bad = {s0: _bad_field(F.col(f"opens{s0}"), F.col(f"before{s0}") & F.col("s")) for s0 in (0, 1)}
    local = level(
        local,
        **{f"run{s0}": F.sum(F.col(f"opens{s0}").cast("long")).over(running) for s0 in (0, 1)},
        **{f"bad{s0}": F.count_if(bad[s0].isNotNull()).over(running) for s0 in (0, 1)},
    )

    run_fields = []
    if with_run_fields:
        latest = {}
        for s0 in (0, 1):
            # Latest opening line and latest ISSUES line read inside, each
            # tagged with its run's ordinal within the chunk.
            opened = F.struct(
                F.col(f"run{s0}").alias("run"),
                F.col("begin_rule_id").alias("rule"),
                F.col("begin_number").alias("entry"),
                F.col("line_no").alias("opened"),
                *([F.left("line", F.lit(L.TIME_LENGTH)).alias("text")] if with_times else []),
            )
            issue = F.struct(F.col(f"run{s0}").alias("run"), F.col("issues_number").alias("issues"))
            latest[f"lo{s0}"] = F.last(F.when(F.col(f"opens{s0}"), opened), ignorenulls=True).over(running)
            latest[f"li{s0}"] = F.last(
                F.when(F.col(f"before{s0}") & F.col("s"), issue), ignorenulls=True
            ).over(running)
        local = level(local, **latest)
        run_fields = [F.col(name).alias(f"end_{name}") for name in latest]

    # Every running value at a chunk's last row summarises the whole chunk
    # (toggles, last anchor, runs opened, latest run and issue), so the
    # summary is that row: no grouping is needed.
    summary = local.where(F.col("is_last")).select(
        *CHUNK_KEY,
        F.col("t").cast("long").alias("chunk_toggles"),
        F.col("a").alias("chunk_anchor"),
        F.col("run0").alias("chunk_opens0"),
        F.col("run1").alias("chunk_opens1"),
        "bad0",
        "bad1",
        *run_fields,
    )
    per_file = Window.partitionBy("file_path", "file_name").orderBy("chunk")
    upto = per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_chunk = per_file.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn(
        "toggles_before", F.sum("chunk_toggles").over(upto) - F.col("chunk_toggles")
    )
    carried = carried.withColumn(
        "global_anchor",
        F.when(F.col("chunk_anchor").isNotNull(), F.col("chunk_anchor") + F.col("toggles_before")),
    )
    carried = carried.withColumn(
        "state_in",
        _parity(
            F.coalesce(F.last("global_anchor", ignorenulls=True).over(before_chunk), F.lit(0))
            + F.col("toggles_before")
        ),
    )
    carried = carried.withColumn(
        "opens_before",
        F.coalesce(
            F.sum(
                F.when(F.col("state_in"), F.col("chunk_opens1")).otherwise(F.col("chunk_opens0"))
            ).over(before_chunk),
            F.lit(0),
        ),
    )

    def pick(name: str) -> Column:
        return F.when(F.col("state_in"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))

    carried = carried.withColumn("last_chunk", F.lead(F.lit(1)).over(per_file).isNull())
    whole_file = Window.partitionBy("file_path", "file_name")
    carried = carried.withColumn("bad_numbers", F.sum(pick("bad")).over(whole_file))
    carried_cols = [*CHUNK_KEY, "state_in", "opens_before", "last_chunk", "bad_numbers"]
    if with_run_fields:
        # The run open at a chunk's end and its latest issue, numbered in
        # the file, carried to the following chunks.
        end_open, end_issue = pick("end_lo"), pick("end_li")
        open_global = F.when(
            end_open.isNotNull(),
            F.struct(
                (F.col("opens_before") + end_open["run"]).alias("block"),
                end_open["rule"].alias("rule"),
                end_open["entry"].alias("entry"),
                end_open["opened"].alias("opened"),
                *([end_open["text"].alias("text")] if with_times else []),
            ),
        )
        issue_global = F.when(
            end_issue.isNotNull(),
            F.struct(
                (F.col("opens_before") + end_issue["run"]).alias("block"),
                end_issue["issues"].alias("issues"),
            ),
        )
        carried = carried.withColumn(
            "open_before", F.last(open_global, ignorenulls=True).over(before_chunk)
        ).withColumn("issue_before", F.last(issue_global, ignorenulls=True).over(before_chunk))
        carried_cols += ["open_before", "issue_before"]
    carried = carried.select(*carried_cols)

    joined = local.join(carried, CHUNK_KEY)

    extra = []
    if with_run_fields:
        run, last_open, last_issue = pick("run"), pick("lo"), pick("li")
        block_no = F.col("opens_before") + run
        in_chunk_open = run > 0

        def from_open(field: str) -> Column:
            return F.when(in_chunk_open, last_open[field]).otherwise(F.col("open_before")[field])

        issues = F.when(last_issue.isNotNull() & (last_issue["run"] == run), last_issue["issues"]).when(
            ~in_chunk_open & (F.col("issue_before")["block"] == block_no),
            F.col("issue_before")["issues"],
        )
        inside_after = (pick("before") & ~F.col("d")) | (~pick("before") & F.col("b"))
        extra = [
            from_open("rule").alias("run_rule_id"),
            from_open("entry").alias("run_entry_text"),
            from_open("opened").alias("run_opened_line_no"),
            *([from_open("text").alias("run_opened_text")] if with_times else []),
            issues.alias("run_issues_text"),
            (F.col("is_last") & F.col("last_chunk")).alias("ends_file"),
            inside_after.alias("inside_after"),
        ]

    return joined.select(
        "file_path",
        "file_name",
        "line_no",
        "line",
        F.col("b").alias("is_begin"),
        F.col("s").alias("is_issues"),
        F.col("d").alias("is_done"),
        "begin_rule_id",
        "begin_number",
        "issues_number",
        pick("before").alias("inside_before"),
        pick("opens").alias("opens"),
        (pick("before") & F.col("d")).alias("closes"),
        (F.col("opens_before") + pick("run")).alias("block_no"),
        F.col("bad_numbers").alias("file_bad_numbers"),
        *extra,
    )


def _bad_field(opens: Column, reads_issues: Column) -> Column:
    """Name of the unreadable number in a line that opens a run or is read for issues, else null."""
    bad_begin = opens & L.is_bad_number(F.col("begin_number"))
    bad_issues = reads_issues & L.is_bad_number(F.col("issues_number"))
    return F.when(bad_begin, F.lit("entrypoints")).when(bad_issues, F.lit("issues"))


def _consumed_bad_number() -> tuple[Column, Column]:
    """(field, number) of a consumed line's unreadable number, else nulls."""
    field = _bad_field(F.col("opens"), F.col("inside_before") & F.col("is_issues"))
    number = F.when(field == "entrypoints", F.col("begin_number")).when(field == "issues", F.col("issues_number"))
    return field, number


def assign_rule_blocks(scanned: DataFrame) -> DataFrame:
    """Rows that open a run or are read inside one, with the run number."""
    return scanned.where(F.col("opens") | F.col("inside_before")).select(
        "file_path", "line_no", "block_no", "opens", "closes"
    )


def stray_rule_lines(scanned: DataFrame) -> DataFrame:
    """Rule lines the machine ignores: ``state`` 'outside' or 'inside'."""
    matches = F.col("is_begin") | F.col("is_issues") | F.col("is_done")
    stray_out = ~F.col("inside_before") & ~F.col("is_begin")
    stray_in = F.col("inside_before") & ~F.col("is_issues") & ~F.col("is_done")
    state = F.when(stray_out, F.lit("outside")).when(stray_in, F.lit("inside"))
    return (
        scanned.where(matches)
        .select("file_path", "line_no", state.alias("state"), "line")
        .where(F.col("state").isNotNull())
    )


def number_errors(scanned: DataFrame) -> DataFrame:
    """Consumed lines whose number is empty or above 2147483647."""
    field, number = _consumed_bad_number()
    return (
        scanned.select("file_path", "line_no", field.alias("field"), number.alias("number"), "line")
        .where(F.col("field").isNotNull())
    )


def summarize_rule_blocks(scanned: DataFrame, fail_on_bad_number: bool = True) -> DataFrame:
    """One row per run, closed or still open at the end of its file.

    ``scanned`` must come from :func:`scan_rule_lines` with
    ``with_run_fields``. Columns: ``file_path, file_name, block_no, ruleId,
    entryPointCount, issueCount, closed, opened_line_no``. A run is read off
    its closing line, or off the file's last rule line when it never
    closes, so no grouping is needed. With ``fail_on_bad_number`` a consumed
    number that is empty or too large fails the job.
    """
    run_row = F.col("closes") | (F.col("ends_file") & F.col("inside_after"))
    keep = _number_check(run_row) if fail_on_bad_number else run_row
    return scanned.where(keep).select(
        "file_path",
        "file_name",
        "block_no",
        F.col("run_rule_id").alias("ruleId"),
        F.col("run_entry_text").try_cast("int").cast("long").alias("entryPointCount"),
        F.coalesce(F.col("run_issues_text").try_cast("int").cast("long"), F.lit(0).cast("long")).alias(
            "issueCount"
        ),
        F.col("closes").alias("closed"),
        F.col("run_opened_line_no").alias("opened_line_no"),
    )


def _number_check(consumed_or_closing: Column) -> Column:
    """A filter that fails the job on a consumed line with a bad number."""
    field, number = _consumed_bad_number()
    message = F.concat(
        F.lit("unreadable rule-run number in "),
        F.col("file_path"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.coalesce(field, F.lit("")),
        F.lit(" '"),
        F.coalesce(number, F.lit("")),
        F.lit("'"),
    )
    return F.coalesce(
        F.when(field.isNotNull(), F.raise_error(message)).cast("boolean"), consumed_or_closing
    )


def closed_rule_runs(scanned: DataFrame, fail_on_bad_number: bool = True) -> DataFrame:
    """The rule-run table rows, read straight off the closing lines.

    ``scanned`` must come from :func:`scan_rule_lines` with
    ``with_run_fields``. No grouping or shuffle follows the scan: each
    closing line already holds its run's rule id, entry points and last
    issue count. Every consumed line is still checked, so a bad number
    anywhere fails the job as :func:`summarize_rule_blocks` does.
    """
    closes = F.col("closes")
    keep = _number_check(closes) if fail_on_bad_number else closes
    return to_rule_table(scanned.where(keep))


def runs_open_at_end(scanned: DataFrame, fail_on_bad_number: bool = True) -> DataFrame:
    """The run still open after each file's last rule line, read off that line.

    ``scanned`` must come from :func:`scan_rule_lines` with
    ``with_run_fields``. Columns: ``file_path, projectName, ruleId,
    entryPointCount, issueCount, opened_line_no``.
    """
    open_at_end = F.col("ends_file") & F.col("inside_after")
    keep = _number_check(open_at_end) if fail_on_bad_number else open_at_end
    return scanned.where(keep).select(
        "file_path",
        F.col("file_name").alias("projectName"),
        F.col("run_rule_id").alias("ruleId"),
        F.col("run_entry_text").try_cast("int").cast("long").alias("entryPointCount"),
        F.coalesce(F.col("run_issues_text").try_cast("int").cast("long"), F.lit(0).cast("long")).alias(
            "issueCount"
        ),
        F.col("run_opened_line_no").alias("opened_line_no"),
    )


def run_durations(scanned: DataFrame) -> DataFrame:
    """Each closed run with the times of its first and last line and the seconds between.

    ``scanned`` must come from :func:`scan_rule_lines` with ``with_run_fields``
    and ``with_times``. Counts are not read, so a bad number fails nothing.
    """
    return scanned.where("closes").select(
        "file_path",
        "block_no",
        F.col("file_name").alias("projectName"),
        F.col("run_rule_id").alias("ruleId"),
        L.line_time(F.col("run_opened_text")).alias("started_at"),
        L.line_time(F.col("line")).alias("finished_at"),
    ).withColumn("seconds", (F.unix_millis("finished_at") - F.unix_millis("started_at")) / F.lit(1000.0))


def runs_and_bad_numbers(scanned: DataFrame) -> DataFrame:
    """Lines that close a run (``closes``) or hold an unreadable consumed number (``bad``).

    Each has the fields of its run. ``scanned`` as for :func:`closed_rule_runs`.
    """
    field, _ = _consumed_bad_number()
    return scanned.select(
        "file_path",
        F.col("run_rule_id").alias("ruleId"),
        F.col("run_entry_text").try_cast("int").alias("entryPointCount"),
        F.coalesce(F.col("run_issues_text").try_cast("int"), F.lit(0)).alias("issueCount"),
        "closes",
        field.isNotNull().alias("bad"),
    ).where("closes or bad")


def files_with_closed_runs(scanned: DataFrame, fail_on_bad_number: bool = True) -> DataFrame:
    """Distinct ``file_path`` of the files that close at least one run."""
    closes = F.col("closes")
    keep = _number_check(closes) if fail_on_bad_number else closes
    return scanned.where(keep).select("file_path").distinct()


def to_rule_table(closing_lines: DataFrame) -> DataFrame:
    """Project closing lines onto the rule-run table's four columns.

    Counts are parsed here without failing: the number check that fails the
    job runs in the filter before, over every consumed line, and rows may
    reach this cast in any order.
    """
    return closing_lines.select(
        F.col("file_name").cast("string").alias("projectName"),
        F.col("run_rule_id").cast("string").alias("ruleId"),
        F.col("run_entry_text").try_cast("int").cast("long").alias("entryPointCount"),
        F.coalesce(F.col("run_issues_text").try_cast("int").cast("long"), F.lit(0).cast("long")).alias(
            "issueCount"
        ),
    )
