"""The parallel rule-run parser against a line-by-line model of the machine."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.errors import SparkRuntimeException

from repolens.functions import logs as L
from repolens.plans import log_jobs as GJ
from tests.helpers import bag, log_frame

AT = "[INFO] rule:"
BEGIN = re.compile(L.BEGIN_PATTERN, re.ASCII)
ISSUES = re.compile(L.ISSUES_PATTERN, re.ASCII)
DONE = re.compile(L.DONE_PATTERN, re.ASCII)


def model(lines):
    """Walk one file line by line: (runs, block rows, stray rows)."""
    runs, blocks, strays, _ = model_with_open_run(lines)
    return runs, blocks, strays


def model_with_open_run(lines):
    """As :func:`model`, plus the run left open at the end (or None)."""
    runs, blocks, strays = [], [], []
    inside, block_no = False, 0
    rule = entry = opened = None
    issues = 0
    for pos, line in enumerate(lines, start=1):
        b, s, d = (p.search(line) if line is not None else None for p in (BEGIN, ISSUES, DONE))
        if not inside:
            if b:
                inside, block_no = True, block_no + 1
                rule, entry, issues, opened = b.group(1), int(b.group(2)), 0, pos
                blocks.append((pos, block_no, True, False))
            elif s or d:
                strays.append((pos, "outside"))
        else:
            if s:
                issues = int(s.group(2))
            closes = bool(d)
            blocks.append((pos, block_no, False, closes))
            if not s and not d:
                if b:
                    strays.append((pos, "inside"))
            if closes:
                runs.append((rule, entry, issues))
                inside = False
    open_run = (rule, entry, issues, opened) if inside else None
    return runs, blocks, strays, open_run


def line_of(kind, pos):
    b, s, d = kind
    parts = []
    if b:
        parts.append(f"{AT} R{pos}, entrypoints: {10 + pos}")
    if s:
        parts.append(f"{AT} R{pos}, issues: {20 + pos}")
    text = " ".join(parts) if parts else f"noise {pos}"
    if d:
        text = text + " done" if parts else f"{AT} R{pos} done"
    return text


KINDS = list(itertools.product([False, True], repeat=3))


@pytest.fixture(scope="module")
def all_sequences():
    files = {}
    for length in range(1, 5):
        for seq in itertools.product(KINDS, repeat=length):
            path = f"/logs/{len(files)}.log"
            files[path] = [line_of(kind, pos) for pos, kind in enumerate(seq, start=1)]
    return files


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1 << 16])
def test_scan_matches_model_on_every_short_sequence(spark, all_sequences, chunk_lines):
    logs = log_frame(spark, all_sequences)
    exp_runs, exp_blocks, exp_strays, exp_open = [], [], [], []
    for path, lines in all_sequences.items():
        name = path.rsplit("/", 1)[-1]
        runs, blocks, strays, open_run = model_with_open_run(lines)
        exp_runs += [(name, *r) for r in runs]
        exp_blocks += [(path, *b) for b in blocks]
        exp_strays += [(path, pos, state, lines[pos - 1]) for pos, state in strays]
        if open_run is not None:
            exp_open.append((path, name, *open_run))
    assert bag(GJ.rule_log_stats(logs, chunk_lines).collect()) == bag(exp_runs)
    assert bag(GJ.unclosed_rule_blocks(logs, chunk_lines).collect()) == bag(exp_open)
    assert bag(GJ.assign_rule_blocks(logs, chunk_lines).collect()) == bag(exp_blocks)
    assert bag(GJ.stray_rule_lines(logs, chunk_lines).collect()) == bag(exp_strays)


# Golden cases: lines of one file each, '@' standing for the rule-line prefix.
GOLDEN = {
    "plain": (["12:00 @ S1, entrypoints: 3", "noise", "@ S1, issues: 2", "@ S1 done"], [("S1", 3, 2)]),
    "last_issue_wins": (
        ["@ S1, entrypoints: 3", "@ S1, issues: 9", "@ S2, issues: 4", "@ S3 done"],
        [("S1", 3, 4)],
    ),
    "issues_reset": (
        ["@ S1, entrypoints: 1", "@ S1, issues: 5", "@ done", "@ S2, entrypoints: 2", "@ done"],
        [("S1", 1, 5), ("S2", 2, 0)],
    ),
    "first_begin_wins": (
        ["@ S1, entrypoints: 1", "@ S2, entrypoints: 2", "@ S2 done"],
        [("S1", 1, 0)],
    ),
    "stray_lines": (
        ["@ S1, issues: 7", "@ S1 done", "@ S1, entrypoints: 1", "@ S1 done"],
        [("S1", 1, 0)],
    ),
    "unclosed": (["@ S1, entrypoints: 1", "@ S1, issues: 2"], []),
    "issues_and_done": (["@ S1, entrypoints: 1", "@ S1, issues: 6 done"], [("S1", 1, 6)]),
    "toggle": (
        ["@ S1, entrypoints: 1 done", "@ S2, entrypoints: 2 done", "@ S3, entrypoints: 3 done"],
        [("S1", 1, 0)],
    ),
    "done_substring": (
        ["@ S1, entrypoints: 1", "@ S1 abandoned", "@ S1, issues: 2"],
        [("S1", 1, 0)],
    ),
    "odd_rule_ids": (
        ["@ java:S1, entrypoints: 1", "@ done", "@ , entrypoints: 007", "@ done"],
        [("", 7, 0)],
    ),
    "repeated_rule": (
        ["@ S1, entrypoints: 1", "@ done", "@ S1, entrypoints: 1", "@ done"],
        [("S1", 1, 0), ("S1", 1, 0)],
    ),
    "bad_but_ignored": (
        ["@ S1, issues: ", "@ S1, entrypoints: 1", "@ S2, entrypoints: ", "@ done"],
        [("S1", 1, 0)],
    ),
}


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_golden_case(spark, case):
    lines, expected = GOLDEN[case]
    logs = log_frame(spark, {f"/g/{case}.log": [x.replace("@", AT) for x in lines]})
    got = GJ.rule_log_stats(logs).collect()
    assert bag(got) == bag([(f"{case}.log", *row) for row in expected])


@pytest.mark.parametrize(
    "lines",
    [
        ["@ S1, entrypoints: x"],
        ["@ S1, entrypoints: "],
        ["@ S1, entrypoints: 1", "@ S1, issues: 2147483648", "@ done"],
        ["@ S1, entrypoints: 1", "@ S1, issues: 99999999999999999999"],
    ],
)
def test_bad_consumed_number_fails_the_job(spark, lines):
    logs = log_frame(spark, {"/g/bad.log": [x.replace("@", AT) for x in lines]})
    with pytest.raises(SparkRuntimeException):
        GJ.rule_log_stats(logs).collect()


def test_quarantine_sets_bad_files_aside(spark):
    files = {
        "/q/good.log": [f"{AT} S1, entrypoints: 2", f"{AT} S1, issues: 0002", f"{AT} done"],
        "/q/bad.log": [f"{AT} S1, entrypoints: 1", f"{AT} S1, issues: 2147483648", f"{AT} done"],
    }
    logs = log_frame(spark, files)
    assert bag(GJ.rule_log_stats_quarantined(logs).collect()) == bag([("good.log", "S1", 2, 2)])
    errors = GJ.log_number_errors(logs).collect()
    assert bag(errors) == bag([("/q/bad.log", 2, "issues", "2147483648", files["/q/bad.log"][1])])
    assert bag(GJ.quarantined_log_files(logs).collect()) == bag([("/q/bad.log", 1)])


def test_a_bad_number_sets_aside_runs_far_before_and_after_it(spark):
    run = [f"{AT} S1, entrypoints: 1", f"{AT} S1, issues: 2", f"{AT} done"]
    files = {
        "/q/late.log": [*run, f"{AT} S2, entrypoints: 1", f"{AT} S2, issues: ", f"{AT} done", *run],
        # Not consumed, so it does no harm: no run is open there.
        "/q/stray.log": [f"{AT} S2, issues: ", *run],
    }
    for chunk_lines in (1, 2, 5, 100):
        rows = GJ.rule_log_stats_quarantined(log_frame(spark, files), chunk_lines).collect()
        assert bag(rows) == bag([("stray.log", "S1", 1, 2)])


def test_same_project_name_in_two_folders_stays_apart(spark):
    files = {"/d1/p.log": [f"{AT} S1, entrypoints: 1"], "/d2/p.log": [f"{AT} S1 done"]}
    assert GJ.rule_log_stats(log_frame(spark, files)).count() == 0


def test_repeated_rows_are_repeated_lines(spark):
    rows = [
        ("/r/p.log", "p.log", 1, f"{AT} S1, entrypoints: 1"),
        ("/r/p.log", "p.log", 2, f"{AT} S1 done"),
        ("/r/p.log", "p.log", 2, f"{AT} S1 done"),
        ("/r/p.log", "p.log", 3, f"{AT} S2, entrypoints: 4 done"),
        ("/r/p.log", "p.log", 3, f"{AT} S2, entrypoints: 4 done"),
        ("/r/p.log", "p.log", 4, None),
    ]
    logs = spark.createDataFrame(rows, "file_path string, file_name string, line_no bigint, line string")
    assert bag(GJ.rule_log_stats(logs).collect()) == bag([("p.log", "S1", 1, 0), ("p.log", "S2", 4, 0)])


def test_line_order_not_row_order(spark):
    rows = [
        ("/o/p.log", "p.log", 30, f"{AT} S1 done"),
        ("/o/p.log", "p.log", 10, f"{AT} S1, entrypoints: 5"),
        ("/o/p.log", "p.log", 20, f"{AT} S1, issues: 3"),
    ]
    logs = spark.createDataFrame(rows, "file_path string, file_name string, line_no bigint, line string")
    assert bag(GJ.rule_log_stats(logs, chunk_lines=15).collect()) == bag([("p.log", "S1", 5, 3)])


def _random_files(seed: int, files: int = 400):
    """Longer random logs: gaps in line numbers, repeated rows, null lines, noise."""
    import random

    rng = random.Random(seed)
    rows, expected_runs, expected_blocks = [], [], []
    for f in range(files):
        path, name = f"/r/{f}.log", f"{f}.log"
        lines, line_no = [], rng.randint(0, 5)
        for _ in range(rng.randint(1, 40)):
            line_no += rng.randint(1, 4)
            kind = rng.choice(KINDS + [None, "noise"])
            if kind is None:
                text = None
            elif kind == "noise":
                text = f"2026-11-01 [DEBUG] rule S{line_no} skipped"
            else:
                text = line_of(kind, line_no).replace(f"{10 + line_no}", f"0{10 + line_no}")
            copies = 2 if rng.random() < 0.1 else 1
            lines += [(line_no, text)] * copies
        rows += [(path, name, n, t) for n, t in lines]
        rng.shuffle(rows)
        runs, blocks, _ = model([t for _, t in lines])
        expected_runs += [(name, *r) for r in runs]
        expected_blocks += [(path, lines[pos - 1][0], *rest) for pos, *rest in blocks]
    return rows, expected_runs, expected_blocks


@pytest.mark.parametrize("chunk_lines", [1, 5, 64])
def test_scan_matches_model_on_random_long_logs(spark, chunk_lines):
    rows, runs, blocks = _random_files(seed=chunk_lines)
    logs = spark.createDataFrame(rows, "file_path string, file_name string, line_no bigint, line string")
    assert bag(GJ.rule_log_stats(logs, chunk_lines).collect()) == bag(runs)
    assert bag(GJ.assign_rule_blocks(logs, chunk_lines).collect()) == bag(blocks)


def test_results_do_not_depend_on_row_order_or_split_size(spark, sf001):
    from pyspark.sql import functions as F

    logs = spark.read.parquet(f"{sf001}/analysis_log_lines.parquet")
    expected = bag(GJ.rule_log_stats(logs).collect())
    scrambled = logs.orderBy(F.xxhash64("file_path", "line_no", "line")).repartition(7)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert bag(GJ.rule_log_stats(scrambled, chunk_lines=50).collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
