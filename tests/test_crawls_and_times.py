"""Listings crawled again, and the times and late lines of analysis logs."""

from __future__ import annotations

from datetime import datetime

import pytest

from repolens.plans import crawl_jobs, file_jobs, log_jobs
from tests.helpers import bag, listing_frame, log_frame

MARKERS = [("pom.xml", "pom"), ("build.gradle", "gradle"), ("build.gradle.kts", "gradle")]
INVENTORY = "file_path string, file_name string, kind string, discovered_at timestamp, read_error string"


def _crawl(day: int, name: str = "r") -> str:
    return f"/l/crawl-2026-11-{day:02d}/{name}"


def _inventory(spark, errors: dict[str, str | None], kind="listing", found=None):
    rows = [(path, path.rsplit("/", 1)[-1], kind, found, error) for path, error in errors.items()]
    return spark.createDataFrame(rows, INVENTORY)


@pytest.fixture(scope="module")
def markers(spark):
    return spark.createDataFrame(MARKERS, "marker string, tag string")


@pytest.fixture(scope="module")
def crawled(spark):
    """Crawls of two listings; one was cut short, one is empty, and one lies outside."""
    lines = listing_frame(
        spark,
        {
            _crawl(1): ["100 a.c", "100 pom.xml", "a.c", None, "blank "],
            _crawl(5): ["200 a.c", "BUILD.GRADLE", "b.c"],
            _crawl(7): ["pom.xml"],
            _crawl(9): ["a.c", "build.gradle.kts", "b.c", "b.c"],
            _crawl(2, "s"): ["pom.xml"],
            "/l/r": ["composer.json", "pom.xml"],
        },
    )
    files = {_crawl(1): None, _crawl(7): "connection reset", _crawl(3, "s"): None}
    return lines, _inventory(spark, files)


def test_each_crawl_is_compared_with_the_one_before(crawled):
    first, second, third = _crawl(1), _crawl(5), _crawl(9)
    assert bag(crawl_jobs.listing_snapshot_changes(*crawled).collect()) == bag(
        [
            ("r", first, second, "pom.xml", "removed"),
            ("r", first, second, "BUILD.GRADLE", "added"),
            ("r", first, second, "b.c", "added"),
            ("r", second, third, "BUILD.GRADLE", "removed"),
            ("r", second, third, "build.gradle.kts", "added"),
            ("s", _crawl(2, "s"), _crawl(3, "s"), "pom.xml", "removed"),
        ]
    )


def test_another_marker_of_the_same_build_system_is_no_change(crawled, markers):
    first, second = _crawl(1), _crawl(5)
    assert bag(crawl_jobs.build_system_changes(*crawled, markers).collect()) == bag(
        [
            ("r", first, second, "pom", "dropped"),
            ("r", first, second, "gradle", "adopted"),
            ("s", _crawl(2, "s"), _crawl(3, "s"), "pom", "dropped"),
        ]
    )


def test_the_index_follows_the_newest_readable_crawl(spark, markers, scratch):
    root = f"{scratch}/index"

    def refresh(files, errors=None):
        inventory = _inventory(spark, errors) if errors else spark.createDataFrame([], INVENTORY)
        lines = listing_frame(spark, files)
        return bag(file_jobs.refresh_build_system_index(spark, lines, inventory, markers, root).collect())

    assert refresh({_crawl(3): ["pom.xml"], "/m/t": ["pom.xml"]}) == bag([("pom", "r"), ("pom", "t")])
    newer = {_crawl(5): ["x.c"]}
    assert refresh(newer) == bag([("pom", "t")])
    assert refresh(newer) == bag([("pom", "t")])
    # A crawl that comes in late finds its place taken.
    assert refresh({_crawl(4): ["build.gradle"]}) == bag([("pom", "t")])
    # One that broke off adds to what the last whole one found.
    assert refresh({_crawl(8): ["build.gradle"]}, {_crawl(8): "timeout"}) == bag([("pom", "t"), ("gradle", "r")])


def _at(time: str, text: str = "") -> str:
    return f"2026-11-03T{time} {text}"


def test_run_durations_use_the_opening_and_closing_lines(spark):
    rule = "[INFO] rule: S1"
    files = {
        "/l/a": [
            _at("10:00:00.250", f"{rule}, entrypoints: 99999999999"),
            _at("10:00:05.000", f"{rule}, entrypoints: 1"),
            _at("10:00:02.000", f"{rule} done"),
            f"{rule}, entrypoints: 1",
            _at("10:00:09.000", f"{rule} done"),
            f"2026-02-30T10:00:00.000 {rule}, entrypoints: 1",
        ],
        "/l/b": [_at("10:00:01.000", f"{rule}, entrypoints: "), _at("10:00:00.500", f"{rule} done")],
    }

    def when(*time):
        return datetime(2026, 11, 3, 10, 0, *time)

    expected = [
        ("/l/a", 1, "a", "S1", when(0, 250000), when(2), 1.75),
        ("/l/a", 2, "a", "S1", None, when(9), None),
        ("/l/b", 1, "b", "S1", when(1), when(0, 500000), -0.5),
    ]
    for chunk_lines in (1, 2, 100):
        assert bag(log_jobs.rule_run_durations(log_frame(spark, files), chunk_lines).collect()) == bag(expected)


def test_load_by_hour_counts_touching_and_long_analyses(spark):
    files = {
        "/l/a": [_at("08:30:00.000"), "no time", _at("08:10:00.000")],
        "/l/b": [_at("08:30:00.000"), _at("08:59:59.999")],
        "/l/c": [_at("08:45:00.000"), _at("12:00:00.000")],
        "/m/c": [_at("12:00:00.000")],
        "/l/d": [_at("12:00:00.001"), None],
        "/l/e": ["2026-11-03T25:00:00.000", ""],
        "/l/f": [_at("20:00:00.000")],
    }
    found = log_jobs.analysis_load_by_hour(log_frame(spark, files)).collect()
    assert bag(found) == bag(
        [
            (datetime(2026, 11, 3, hour), analyses, peak)
            for hour, analyses, peak in [(8, 3, 2), (9, 1, 1), (10, 1, 1), (11, 1, 1), (12, 3, 2), (20, 1, 1)]
        ]
    )


def test_files_whose_runs_changed_by_late_lines_are_reloaded(spark):
    rule = "[INFO] rule: S1"
    run = [f"{rule}, entrypoints: 1", f"{rule}, issues: 2", f"{rule} done"]
    bad = [f"{rule}, entrypoints: ", "noise"]
    files = {"/l/issue": run, "/l/end": run, "/l/noise": [*run, "noise"], "/l/bad": bad, "/l/on-time": run}
    late = {("/l/issue", 2), ("/l/end", 3), ("/l/noise", 4), ("/l/bad", 2), ("/l/gone", 1)}
    loaded, before, after = (datetime(2026, 11, day) for day in (3, 2, 4))
    arrivals = [(path, i + 1, before) for path, lines in files.items() for i in range(len(lines))]
    arrivals += [(path, number, after) for path, number in late]
    found = log_jobs.log_files_to_reload(
        log_frame(spark, files),
        spark.createDataFrame(arrivals, "file_path string, line_no long, arrived_at timestamp"),
        _inventory(spark, dict.fromkeys([*files, "/l/gone"]), "log", loaded),
    )
    assert bag(found.collect()) == bag(
        [("/l/issue", "issue", 1, 1, 1), ("/l/end", "end", 1, 0, 1), ("/l/bad", "bad", 1, None, None)]
    )
