"""Physical plans: built-in expressions only, pushed filters, pruned scans, partial aggregation."""

from __future__ import annotations

import inspect

import pytest

from repolens.plans import queries as Q

BATCH_QUERIES = [
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_rule_parser_filters_rule_lines_at_the_scan(spark, sf001):
    plan = _plan(Q.rule_log_stats(spark, sf001))
    assert "StringContains(line,[INFO] rule:)" in plan


def test_extension_histogram_reads_only_the_line_column(spark, sf001):
    plan = _plan(Q.extension_histogram(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_build_index_reduces_before_the_shuffle(spark, sf001):
    plan = _plan(Q.build_system_index(spark, sf001))
    assert plan.count("Scan parquet") == 1
    # A partial aggregate below the exchange: each task sends distinct pairs only.
    assert "partial_" in plan or plan.count("HashAggregate") >= 2


def test_marker_table_is_broadcast(spark, sf001):
    plan = _plan(Q.marker_index(spark, sf001))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name",
    [
        "rule_log_stats",
        "rule_log_stats_quarantined",
        "log_number_errors",
        "stray_rule_lines",
        "projects_without_rule_runs",
        "assign_rule_blocks",
    ],
)
def test_rule_parser_shuffles_the_lines_once(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    df.collect()
    # Adaptive execution reports the final plan once the query has run.
    final = _plan(df).split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
