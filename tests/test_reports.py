"""Report jobs on a few listings and logs, with every expected row written by hand."""

from __future__ import annotations

import pytest

from repolens.plans import listing_jobs as LJ
from repolens.plans import log_jobs as GJ
from repolens.sources.sinks import RULE_TABLE_SCHEMA
from tests.helpers import LISTING_SCHEMA, bag, log_frame

AT = "[INFO] rule:"
LISTINGS = {
    "/x/app": ["pom.xml", "src/A.cs", "src/B.java", "POM.xml", "", None, "pom.xml"],
    "/y/app": ["composer.json", "C.java", "blank at the end.cs "],
    "/x/lib": ["build.gradle", "a.cs", "b.java", "Z.CS"],
    "/x/tie": ["a.java", "b.cs", "README"],
}
FILES = [
    ("/x/app", "app", "listing", None, None),
    ("/y/app", "app", "listing", None, None),
    ("/x/lib", "lib", "listing", None, "connection reset"),
    ("/x/tie", "tie", "listing", None, None),
    ("/x/none", "none", "listing", None, None),
    ("/l/done", "done", "log", None, None),
    ("/l/open", "open", "log", None, None),
    ("/l/none", "none", "log", "gzip", "unexpected end"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(p, p[3:], i, line) for p, listing in LISTINGS.items() for i, line in enumerate(listing)]
    # One row is stored twice.
    return spark.createDataFrame([*rows, ("/x/lib", "lib", 1, "a.cs")], LISTING_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(
        FILES, "file_path string, file_name string, kind string, codec string, read_error string"
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(".cs", "csharp"), (".java", "java"), (".kt", "kotlin")]
    return spark.createDataFrame(rows, "suffix string, language string")


@pytest.fixture(scope="module")
def logs(spark):
    done = [f"{AT} S1, entrypoints: 1", f"{AT} S1 done"]
    return log_frame(spark, {"/l/done": done, "/l/open": [f"{AT} S1, entrypoints: 1", "[WARN] slow"]})


def test_language_reports(lines, files, languages):
    assert bag(LJ.language_totals(lines, languages).collect()) == bag(
        [("csharp", 4, 3), ("java", 4, 3), ("kotlin", 0, 0)]
    )
    # Equal counts go to the smaller name; both files named app are one repository.
    assert bag(LJ.repository_dominant_language(lines, languages).collect()) == bag(
        [("app", "java", 2, 3), ("lib", "csharp", 2, 3), ("tie", "csharp", 1, 2)]
    )
    # Here they are two files, and the one with a read error is left out.
    assert bag(LJ.language_file_counts_by_language(lines, languages, files).collect()) == bag(
        [
            ("/x/app", "app", "csharp", 1),
            ("/x/app", "app", "java", 1),
            ("/y/app", "app", "java", 1),
            ("/x/tie", "tie", "csharp", 1),
            ("/x/tie", "tie", "java", 1),
        ]
    )


def test_marker_reports(spark, lines, files):
    markers = [("pom.xml", "pom"), ("build.gradle", "gradle"), ("composer.json", "composer")]
    markers = spark.createDataFrame(markers, "marker string, tag string")
    assert bag(LJ.marker_spelling_counts(lines, markers).collect()) == bag(
        [
            ("pom.xml", "pom.xml", 1, 2),
            ("pom.xml", "POM.xml", 1, 1),
            ("build.gradle", "build.gradle", 1, 1),
            ("composer.json", "composer.json", 1, 1),
        ]
    )
    profile = LJ.repository_build_profile(lines, files)
    assert bag(profile.select("repository_id", "has_pom", "has_gradle", "has_composer").collect()) == bag(
        [
            ("app", True, False, True),
            ("lib", False, True, False),
            ("tie", False, False, False),
            ("none", False, False, False),
        ]
    )


def test_listing_health_reports(lines, files, logs):
    assert bag(LJ.listing_line_issues(lines).collect()) == bag(
        [("/x/app", 1, 1, 0), ("/y/app", 0, 1, 0), ("/x/lib", 0, 0, 1)]
    )
    # /y/app has three lines too, but its path comes later.
    assert bag(LJ.largest_repositories(lines, 3).collect()) == bag(
        [(1, "/x/app", "app", 7, 7 / 18), (2, "/x/lib", "lib", 5, 5 / 18), (3, "/x/tie", "tie", 3, 3 / 18)]
    )
    assert bag(LJ.top_extensions(lines, 4).collect()) == bag(
        [(1, "cs", 4), (2, "java", 4), (3, "xml", 3), (4, "CS", 1)]
    )
    assert bag(LJ.unreadable_files(files, lines, logs).collect()) == bag(
        [("/x/lib", "listing", None, "connection reset", 5), ("/l/none", "log", "gzip", "unexpected end", 0)]
    )


def test_log_files_without_a_finished_run(files, logs):
    assert bag(GJ.projects_without_rule_runs(files, logs).collect()) == bag(
        [("/l/open", "open", 2, None), ("/l/none", "none", 0, "unexpected end")]
    )


def test_rule_table_reports(spark):
    new = [("p", "R1", 2, 3), ("p", "R1", 1, 0), ("p", "", 5, 1), ("q", "R1", 4, 4)]
    loaded = [
        ("p", "R1", 1, None),
        ("p", "R1", 1, 2),
        ("p", None, 1, 9),
        ("q", "R2", 1, 1),
        ("r", "R9", 1, 1),
        ("older", "R1", 1, 1),
    ]
    new, loaded = (spark.createDataFrame(rows, RULE_TABLE_SCHEMA) for rows in (new, loaded))
    logs = log_frame(spark, {"/l/p": ["x"], "/m/p": ["x"], "/l/q": ["x"], "/l/r": ["x"]})
    assert bag(GJ.rule_stats_by_rule(new).collect()) == bag([("R1", 3, 2, 7, 7), ("", 1, 1, 5, 1)])
    assert bag(GJ.rule_stats_by_project(new).collect()) == bag([("p", 3, 2, 8, 4), ("q", 1, 1, 4, 4)])
    assert bag(GJ.rule_issue_changes(loaded, new).collect()) == bag([("p", "R1", 2, 2, 2, 3)])
    assert bag(GJ.already_loaded_projects(loaded, logs, new).collect()) == bag(
        [("p", 3, 3), ("q", 1, 1), ("r", 1, 0)]
    )
