"""Every query with reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from repolens.plans import listing_sql, log_sql
from repolens.plans import queries as Q
from tests.helpers import bag, duckdb_rows


def _reference_sql() -> dict[str, str]:
    found = {}
    for module in (listing_sql, log_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                found[name[: -len("_SQL")].lower()] = value
    return found


REFERENCE = _reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(Q, name)(spark, sf001)
    columns, expected = duckdb_rows(sf001, REFERENCE[name])
    assert df.columns == columns
    assert bag(df.collect()) == expected


def test_every_reference_has_a_query():
    assert all(hasattr(Q, name) for name in REFERENCE)


# Queries that parse rule runs fail on the odd tables, which hold a consumed
# number above 2147483647; the others must match there too.
FAILING_ON_BAD_NUMBERS = {
    "rule_log_stats",
    "unclosed_rule_blocks",
    "projects_without_rule_runs",
    "rule_stats_by_rule",
    "rule_stats_by_project",
    "rule_stats_table_append",
    "rule_stats_upsert",
    "already_loaded_projects",
    "rule_issue_changes",
    "summarize_rule_blocks",
}


@pytest.fixture(scope="module")
def odd(data_root):
    import os

    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(set(REFERENCE) - FAILING_ON_BAD_NUMBERS))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(Q, name)(spark, odd)
    columns, expected = duckdb_rows(odd, REFERENCE[name])
    assert df.columns == columns
    assert bag(df.collect()) == expected


@pytest.mark.parametrize("name", sorted(FAILING_ON_BAD_NUMBERS))
def test_rule_run_queries_fail_on_a_bad_consumed_number(spark, odd, name):
    from pyspark.errors import SparkRuntimeException

    with pytest.raises(SparkRuntimeException):
        getattr(Q, name)(spark, odd).collect()
