"""Approximate queries against exact answers computed in DuckDB, within their error bounds."""

from __future__ import annotations

import math

import pytest

from repolens.plans import listing_sql as LS
from repolens.plans import log_sql as GS
from repolens.plans import queries as Q
from tests.helpers import duckdb_rows


def _exact(tables_dir, sql):
    columns, rows = duckdb_rows(tables_dir, sql)
    return [dict(zip(columns, r)) for r in rows.elements()]


def _within(estimate, exact, rel=0.05):
    return (exact == 0 and estimate == 0) or abs(estimate - exact) <= rel * exact


def _rank_ok(value, values, q):
    """Some rank of ``value`` among its ties is within 0.01*n of ceil(q*n)."""
    ordered = sorted(values)
    n = len(ordered)
    if value not in ordered:
        return False
    first = ordered.index(value) + 1
    last = n - ordered[::-1].index(value)
    target = math.ceil(q * n)
    return first - 0.01 * n <= target <= last + 0.01 * n


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_distinct_extensions(spark, tables):
    exact = len(_exact(tables, LS.EXTENSION_COUNTS_SQL))
    [row] = Q.approx_distinct_extensions(spark, tables).collect()
    assert _within(row["extensions"], exact)


def test_marker_repository_counts(spark, tables):
    sql = LS.ENTRIES_CTE + """
    SELECT t.tag, count(DISTINCT f.repository_id) AS n
    FROM (VALUES ('pom', 'pom.xml'), ('gradle', 'build.gradle'), ('composer', 'composer.json')) t(tag, m)
    LEFT JOIN folded f ON f.fold = t.m GROUP BY t.tag"""
    exact = {r["tag"]: r["n"] for r in _exact(tables, sql)}
    got = {r["tag"]: r["repositories"] for r in Q.approx_marker_repository_counts(spark, tables).collect()}
    assert set(got) == {"pom", "gradle", "composer"}
    assert all(_within(got[t], exact[t]) for t in exact)


def test_extension_heavy_hitters_bounds(spark, tables):
    counts = {r["extension"]: r["file_count"] for r in _exact(tables, LS.EXTENSION_COUNTS_SQL)}
    n = sum(counts.values())
    got = {r["extension"]: r["file_count"] for r in Q.approx_extension_heavy_hitters(spark, tables).collect()}
    assert {e for e, c in counts.items() if c >= 1000} <= set(got)
    assert all(counts.get(e, 0) >= 1000 - 0.001 * n for e in got)
    assert all(counts[e] <= got[e] <= counts[e] + 0.001 * n for e in got)


def test_listing_size_quantiles(spark, tables):
    sql = """
    SELECT coalesce(c.n, 0) AS n FROM source_files s
    LEFT JOIN (SELECT file_path, count(*) AS n FROM listing_lines GROUP BY file_path) c
      ON c.file_path = s.file_path WHERE s.kind = 'listing'"""
    sizes = [r["n"] for r in _exact(tables, sql)]
    [row] = Q.approx_listing_size_quantiles(spark, tables).collect()
    assert row["files"] == len(sizes) and row["max_lines"] == max(sizes)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _rank_ok(row[col], sizes, q)


def test_issue_count_quantiles(spark, tables):
    issues: dict[str, list[int]] = {}
    for r in _exact(tables, GS.RULE_LOG_STATS_SQL):
        issues.setdefault(r["ruleId"], []).append(r["issueCount"])
    got = Q.approx_issue_count_quantiles(spark, tables).collect()
    assert {r["ruleId"] for r in got} == set(issues)
    for r in got:
        values = issues[r["ruleId"]]
        assert r["runs"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(r[col], values, q), (r["ruleId"], col)


def test_rule_project_counts(spark, tables):
    runs, projects = {}, {}
    for r in _exact(tables, GS.RULE_LOG_STATS_SQL):
        runs[r["ruleId"]] = runs.get(r["ruleId"], 0) + 1
        projects.setdefault(r["ruleId"], set()).add(r["projectName"])
    got = Q.approx_rule_project_counts(spark, tables).collect()
    assert {r["ruleId"] for r in got} == set(runs)
    for r in got:
        assert r["runs"] == runs[r["ruleId"]]
        assert r["projects"] <= r["runs"]
        assert _within(r["projects"], len(projects[r["ruleId"]]))


def test_marker_counts_without_hits_are_zero(spark):
    from repolens.plans import listing_jobs as LJ
    from tests.helpers import listing_frame

    lines = listing_frame(spark, {"/a/r1": ["pom.xml", "x.java"], "/a/r2": ["POM.XML"]})
    got = {r["tag"]: r["repositories"] for r in LJ.approx_marker_repository_counts(lines).collect()}
    assert got == {"pom": 2, "gradle": 0, "composer": 0}
    empty = listing_frame(spark, {"/a/r3": ["README"]})
    assert LJ.approx_distinct_extensions(empty).collect()[0]["extensions"] == 0
