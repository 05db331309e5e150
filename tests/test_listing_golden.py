"""Hand-made listings covering the edge cases of entry paths, markers and extensions."""

from __future__ import annotations

import pytest

from repolens.functions.globs import glob_to_regex
from repolens.plans import listing_jobs as LJ
from tests.helpers import bag, listing_frame

# Listing files keyed by path; the base name is the repository id.
FILES = {
    "/l/repo-a": [
        "100644 blob a1\tpom.xml",
        "100644 blob a2\tPOM.XML",
        "100644 blob a3\tbuild.gradle",
        "100644 blob a4\tsrc/A.cs",
        "100644 blob a4\tsrc/A.cs",
        "100644 blob a5\tsrc/B.CS",
    ],
    "/l/repo-b": [
        "-rw-r--r-- 1 u g 10 pom.xml",
        "pom.xml",
        "Composer.JSON",
        ".gitignore",
        "conf/.gitignore",
        "v1.2/LICENSE",
        "notes.",
        "",
    ],
    "/l/repo-c": [
        "module/pom.xml",
        "build.gradle ",
        "my composer.json",
        ".cs",
        "dist/a.tar.gz",
        "./Makefile",
    ],
    "/l/repo d": ["BUILD.GRADLE", "./pom.xml"],
}


@pytest.fixture(scope="module")
def lines(spark):
    return listing_frame(spark, FILES)


@pytest.fixture(scope="module")
def source_files(spark):
    rows = [(p, p.rsplit("/", 1)[-1], "listing", None) for p in FILES] + [
        ("/l/repo-empty", "repo-empty", "listing", None)
    ]
    return spark.createDataFrame(rows, "file_path string, file_name string, kind string, read_error string")


def test_build_system_index(lines):
    expected = [("pom", "repo-a"), ("pom", "repo-b"), ("gradle", "repo-a"), ("gradle", "repo d")]
    assert bag(LJ.build_system_index(lines).collect()) == bag(expected)


def test_marker_inverted_index(lines):
    got = LJ.marker_inverted_index(lines).collect()
    assert bag(got) == bag([("pom.xml", ["repo-a", "repo-b"]), ("POM.XML", ["repo-a"])])


def test_composer_repositories(lines):
    assert bag(LJ.composer_repositories(lines).collect()) == bag([("repo-b",), ("repo-c",)])


def test_extension_counts(lines):
    expected = [
        ("xml", 5), ("XML", 1), ("gradle", 1), ("GRADLE", 1), ("cs", 2), ("CS", 1),
        ("json", 1), ("JSON", 1), ("gitignore", 1), ("2/LICENSE", 1), ("", 1), ("gz", 1),
    ]
    assert bag(LJ.extension_counts(lines).collect()) == bag(expected)
    assert LJ.extension_histogram(lines).count() == 0


def test_language_file_counts(lines, source_files):
    got = LJ.language_file_counts(lines, source_files).collect()
    assert bag(got) == bag([("/l/repo-a", "repo-a", 2), ("/l/repo-c", "repo-c", 1)])


def test_language_file_counts_drops_files_read_with_error(spark, lines):
    errors = spark.createDataFrame(
        [("/l/repo-a", "repo-a", "listing", "EOF in gzip stream")],
        "file_path string, file_name string, kind string, read_error string",
    )
    got = LJ.language_file_counts(lines, errors).collect()
    assert bag(got) == bag([("/l/repo-c", "repo-c", 1)])


def test_repositories_without_build_file_includes_empty_listings(lines, source_files):
    got = LJ.repositories_without_build_file(lines, source_files).collect()
    assert bag(got) == bag([("repo-empty",)])


def test_threshold_counts_every_row_over_several_files(spark):
    files = {f"/x/f{i}": ["a.x"] * 333 + ["a.y"] * 333 for i in range(3)}
    files["/x/f0"].append("a.y")
    lines = listing_frame(spark, files)
    got = LJ.extension_histogram(lines, min_count=1000).collect()
    assert bag(got) == bag([("y", 1000)])


def test_same_base_name_in_two_folders(spark):
    files = {"/d1/repo": ["pom.xml", "A.cs"], "/d2/repo": ["pom.xml", "A.cs"]}
    lines = listing_frame(spark, files)
    none = spark.createDataFrame([], "file_path string, file_name string, kind string, read_error string")
    assert bag(LJ.build_system_index(lines).collect()) == bag([("pom", "repo")])
    counts = LJ.language_file_counts(lines, none).collect()
    assert bag(counts) == bag([("/d1/repo", "repo", 1), ("/d2/repo", "repo", 1)])


def test_unicode_case_variants_match_markers(spark):
    # Look-alike spellings: dotless i, dotted capital I, long s, Kelvin sign.
    files = {
        "/u/r1": ["buıld.gradle"],
        "/u/r2": ["BUİLD.GRADLE"],
        "/u/r3": ["compoſer.json"],
        "/u/r4": ["pom.xml\u000b"],
        "/u/r5": ["x\u000bpom.xml"],
        "/u/r6": ["build.gradle.kts"],
        "/u/r7": ["pom.xml\r"],
    }
    lines = listing_frame(spark, files)
    got = LJ.build_system_index(lines).collect()
    assert bag(got) == bag([("gradle", "r1"), ("gradle", "r2"), ("pom", "r5")])
    assert bag(LJ.composer_repositories(lines).collect()) == bag([("r3",)])


def test_marker_table_join_matches_listed_markers(spark):
    # The Kelvin sign (U+212A) matches 'k' ignoring case.
    lines = listing_frame(
        spark,
        {
            "/m/a": ["Build.Gradle.KTS", "Cargo.TOML"],
            "/m/b": ["cargo.toml.bak", "GEMFILE"],
            "/m/c": ["pac\u212aage.json"],
        },
    )
    markers = spark.createDataFrame(
        [
            ("build.gradle", "gradle"),
            ("build.gradle.kts", "gradle"),
            ("Cargo.toml", "cargo"),
            ("Gemfile", "bundler"),
            ("package.json", "npm"),
        ],
        "marker string, tag string",
    )
    got = LJ.marker_index(lines, markers).collect()
    assert bag(got) == bag([("gradle", "a"), ("cargo", "a"), ("bundler", "b"), ("npm", "c")])
    counts = LJ.marker_repository_counts(lines, markers).collect()
    assert bag(counts) == bag([("gradle", 1), ("cargo", 1), ("bundler", 1), ("npm", 1)])


def test_glob_translation():
    rx = glob_to_regex("/data/{listings,logs}/*/a?[bc].txt")
    import re

    pattern = re.compile(rx.replace("\\A", "^").replace("\\z", "$"))
    assert pattern.match("/data/logs/x/aZb.txt")
    assert not pattern.match("/data/logs/x/y/aZb.txt")
    assert not pattern.match("/data/other/x/aZb.txt")
    assert not pattern.match("/data/logs/x/aZd.txt")


def test_match_files_fails_without_match(spark):
    files = spark.createDataFrame([("/a/b", "b", 3)], "file_path string, file_name string, size_bytes bigint")
    with pytest.raises(FileNotFoundError):
        LJ.match_files(files, "/z/*")
    assert LJ.match_files(files, "/a/*").count() == 1


def test_any_suffix_tells_a_language_once_per_entry(spark, source_files):
    lines = listing_frame(
        spark,
        {
            "/l/repo-a": ["x/a.d.ts", "b.ts", "b.TS", "c.ts ", "x.y/Makefile", "GNUmakefile", "d.go"],
            "/l/repo-b": ["1\td_test.go", "_test.go", "Makefile", "Makefile.in", "", "a.mk"],
        },
    )
    suffixes = [(".ts", "typescript"), (".d.ts", "typescript"), (".d.ts", "types"), ("_test.go", "tests")]
    suffixes += [("Makefile", "make"), (".mk", "make"), ("e", "make"), ("a b.go", "none")]
    table = spark.createDataFrame(suffixes, "suffix string, language string")
    found = LJ.language_file_counts_by_language(lines, table, source_files)
    assert bag(found.select("repository_id", "language", "file_count").collect()) == bag(
        [
            ("repo-a", "typescript", 2),
            ("repo-a", "types", 1),
            ("repo-a", "make", 2),
            ("repo-b", "tests", 2),
            ("repo-b", "make", 2),
        ]
    )


@pytest.mark.parametrize(
    ("glob", "path", "matches"),
    [("/a/[[]x", "/a/[x", True), ("/a/{x", "/a/{x", True), ("/a/[a&&b]", "/a/&", True), ("/a/{x,y}", "/a/y", True), ("/a/[!x]", "/a/x", False)],
)
def test_glob_characters_match_themselves(spark, glob, path, matches):
    table = spark.createDataFrame([(path,)], "file_path string")
    assert table.where(table["file_path"].rlike(glob_to_regex(glob))).count() == matches
