"""Streaming jobs on small hand-made micro-batches, with stops and restarts."""

from __future__ import annotations

import os

import pytest

from repolens.streaming import listing_streams as LS
from repolens.streaming import rule_run_streams as RS
from repolens.streaming.batches import committed_batches
from repolens.streaming.events import EVENT_SCHEMA, late_lines
from tests.helpers import bag

AT = "[INFO] rule:"
LINES = "file_path string, file_name string, line_no bigint, line string"


def _run_batches(spark, batches, schema, root, start):
    """Append each batch to the input folder, then run the query to the end of it."""
    inp = os.path.join(root, "input")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inp)
        stream = spark.readStream.schema(schema).parquet(inp)
        query = start(stream)
        query.awaitTermination()
        assert query.exception() is None


ONCE = {"availableNow": True}


def test_build_index_emits_each_pair_once_across_restarts(spark, scratch):
    batches = [
        [("/a/r1", "r1", 1, "pom.xml"), ("/a/r2", "r2", 1, "x")],
        [("/a/r1", "r1", 2, "POM.XML"), ("/b/r1", "r1", 1, "build.gradle")],
        [("/a/r2", "r2", 2, "build.gradle"), ("/a/r1", "r1", 3, "pom.xml")],
    ]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_batches(spark, batches, LINES, scratch, lambda s: LS.start_build_system_index(s, out, ck, ONCE))
    got = LS.build_system_index_result(spark, out).collect()
    assert bag(got) == bag([("pom", "r1"), ("gradle", "r1"), ("gradle", "r2")])


def test_extension_counts_survive_restarts(spark, scratch):
    batches = [[("/a/r", "r", i, f"f{i}.x") for i in range(3)], [("/a/r", "r", 9, "g.x"), ("/a/r", "r", 10, "h.y")]]
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    _run_batches(spark, batches, LINES, scratch, lambda s: LS.start_extension_histogram(s, state, ck, ONCE))
    assert bag(LS.extension_histogram_result(spark, state, min_count=1).collect()) == bag([("x", 4), ("y", 1)])
    assert bag(LS.extension_histogram_result(spark, state, min_count=2).collect()) == bag([("x", 4)])


def _events(rows):
    return [(p, n, no, line, eof, err) for p, n, no, line, eof, err in rows]


def test_rule_runs_wait_for_the_end_of_file(spark, scratch):
    batches = [
        # Lines arrive out of order; p.log completes in the second batch.
        _events([
            ("/l/p.log", "p.log", 3, f"{AT} S1 done", False, None),
            ("/l/q.log", "q.log", 1, f"{AT} S9, entrypoints: 4", False, None),
        ]),
        _events([
            ("/l/p.log", "p.log", 1, f"{AT} S1, entrypoints: 2", False, None),
            ("/l/p.log", "p.log", 2, f"{AT} S1, issues: 7", False, None),
            ("/l/p.log", "p.log", None, None, True, None),
        ]),
        _events([
            ("/l/q.log", "q.log", None, None, True, None),
        ]),
    ]
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    _run_batches(spark, batches, EVENT_SCHEMA, scratch, lambda s: RS.start_rule_log_stats(s, state, ck, ONCE))
    assert bag(RS.rule_log_stats_result(spark, state).collect()) == bag([("p.log", "S1", 2, 7)])
    assert bag(RS.rule_stats_by_rule_result(spark, state).collect()) == bag([("S1", 1, 1, 2, 7)])
    # Each line is written by its own batch only, however long its file stays open.
    assert [spark.read.parquet(p).count() for p in committed_batches(spark, f"{state}/lines")] == [2, 2, 0]


def test_language_counts_emitted_once_per_complete_file(spark, scratch):
    batches = [
        _events([("/l/a", "a", 1, "x.cs", False, None), ("/l/b", "b", 1, "y.cs", False, None)]),
        _events([
            ("/l/a", "a", 2, "z.cs", False, None),
            ("/l/a", "a", None, None, True, None),
            ("/l/b", "b", None, None, True, "connection reset by peer"),
        ]),
    ]
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    _run_batches(spark, batches, EVENT_SCHEMA, scratch, lambda s: LS.start_language_file_counts(s, state, ck, trigger=ONCE))
    assert bag(LS.language_file_counts_result(spark, state).collect()) == bag([("/l/a", "a", 2)])


@pytest.mark.parametrize("repeat", [1, 2])
def test_replayed_batch_writes_nothing_twice(spark, scratch, repeat):
    from repolens.streaming.batches import read_batches, write_batch_once

    df = spark.createDataFrame([("a", 1)], "k string, v long")
    root = os.path.join(scratch, "once")
    results = [write_batch_once(df, root, 7) for _ in range(repeat)]
    assert results[0] is True and all(r is False for r in results[1:])
    assert read_batches(spark, root, df.schema).count() == 1


def test_lines_without_extension_are_never_published(spark, scratch):
    lines = "file_path string, file_name string, line_no bigint, line string"
    for number in range(3):
        rows = [("/l/a", "a", 10 * number + i, line) for i, line in enumerate(("Makefile", "x.c", None, "LICENSE"))]
        spark.createDataFrame(rows, lines).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(lines).parquet(f"{scratch}/in")
        LS.start_extension_histogram(
            stream, f"{scratch}/state", f"{scratch}/checkpoint", {"availableNow": True}
        ).awaitTermination()
    found = LS.extension_histogram_result(spark, f"{scratch}/state", min_count=1).collect()
    assert [tuple(row) for row in found] == [("c", 3)]


def test_an_index_without_hits_is_empty(spark, scratch):
    lines = "file_path string, file_name string, line_no bigint, line string"
    spark.createDataFrame([("/l/a", "a", 1, "x.c")], lines).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(lines).parquet(f"{scratch}/in")
    LS.start_build_system_index(
        stream, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}
    ).awaitTermination()
    assert LS.build_system_index_result(spark, f"{scratch}/out").count() == 0


@pytest.mark.parametrize("job", ["rule runs", "language counts"])
def test_lines_after_the_end_of_their_file_are_reported(spark, scratch, job):
    def whole(path, line):
        return [(path, path[3:], 1, line, False, None), (path, path[3:], None, None, True, None)]

    line = f"{AT} S1, entrypoints: 2" if job == "rule runs" else "x.cs"
    late = ("/l/a", "a", 2, line, False, None)
    batches = [whole("/l/a", line), [late, *whole("/l/b", line)], [late]]
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")

    def start(stream):
        if job == "rule runs":
            return RS.start_rule_log_stats(stream, state, ck, ONCE)
        return LS.start_language_file_counts(stream, state, ck, trigger=ONCE)

    _run_batches(spark, batches, EVENT_SCHEMA, scratch, start)
    assert bag(late_lines(spark, state).collect()) == bag([late[:4]] * 2)
    if job == "language counts":
        found = LS.language_file_counts_result(spark, state).collect()
        assert bag(found) == bag([("/l/a", "a", 1), ("/l/b", "b", 1)])
