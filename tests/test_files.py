"""Raw text sources and the text and table sinks, on files the tests write."""

from __future__ import annotations

import bz2
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from repolens.plans import file_jobs as FJ
from repolens.plans import log_jobs as GJ
from repolens.sources import sinks
from repolens.sources import text_files as TF
from tests.helpers import bag

AT = "[INFO] rule:"


def _write(path: str, lines: list[str], gz: bool = False, truncate: int = 0) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if gz:
        data = gzip.compress(data)
        if truncate:
            data = data[:-truncate]
    with open(path, "wb") as f:
        f.write(data)


def _read_output(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


@pytest.fixture()
def listings(scratch):
    root = os.path.join(scratch, "listings")
    _write(f"{root}/a/repo-a", ["100644 blob x\tpom.xml", "src/A.cs", "src/B.cs", "POM.XML"])
    _write(f"{root}/a/repo 100% b", ["build.gradle", "composer.json", "x.cs"])
    _write(f"{root}/b/repo-a", ["build.gradle", "C.cs"])
    _write(f"{root}/b/zipped.gz", ["pom.xml", "Z.cs"], gz=True)
    return root


def test_read_file_lines_keeps_names_and_order(spark, listings):
    df = TF.read_file_lines(spark, f"{listings}/*/*")
    rows = df.orderBy("file_path", "line_no").collect()
    names = {r.file_name for r in rows}
    assert names == {"repo-a", "repo 100% b", "zipped.gz"}
    a = [r.line for r in rows if r.file_path.endswith("/a/repo-a")]
    assert a == ["100644 blob x\tpom.xml", "src/A.cs", "src/B.cs", "POM.XML"]
    assert [r.line for r in rows if r.file_name == "zipped.gz"] == ["pom.xml", "Z.cs"]


def test_match_files_lists_without_reading(spark, listings):
    got = TF.match_files(spark, f"{listings}/a/*").collect()
    assert {(r.file_name, r.size_bytes) for r in got} == {
        ("repo-a", os.path.getsize(f"{listings}/a/repo-a")),
        ("repo 100% b", os.path.getsize(f"{listings}/a/repo 100% b")),
    }


def test_build_system_index_job_writes_one_output_per_tag(spark, listings, scratch):
    out = os.path.join(scratch, "out", "index")
    outputs = FJ.build_system_index(spark, f"{listings}/*/*", out)
    assert set(outputs) == {"pom", "gradle"}
    assert sorted(_read_output(spark, f"{out}-pom.txt")) == ["repo-a", "zipped.gz"]
    assert sorted(_read_output(spark, f"{out}-gradle.txt")) == ["repo 100% b", "repo-a"]


def test_jobs_require_locations(spark, listings):
    with pytest.raises(ValueError):
        FJ.build_system_index(spark, f"{listings}/*/*", "")
    with pytest.raises(ValueError):
        FJ.rule_log_stats(spark, "", "t", "/x")


def test_composer_and_inverted_index_jobs(spark, listings, scratch):
    out = os.path.join(scratch, "out", "c")
    target = FJ.composer_repositories(spark, f"{listings}/*/*", out)
    assert target == f"{out}-composer.txt"
    assert _read_output(spark, target) == ["repo 100% b"]
    inv = FJ.marker_inverted_index(spark, f"{listings}/*/*", os.path.join(scratch, "out", "inv"))
    assert sorted(_read_output(spark, inv)) == ["POM.XML: [repo-a]", "pom.xml: [repo-a, zipped.gz]"]


def test_extension_histogram_job(spark, listings, scratch):
    out = FJ.extension_histogram(spark, f"{listings}/*/*", os.path.join(scratch, "h"), min_count=2)
    assert sorted(_read_output(spark, out)) == ["cs: 5", "gradle: 2", "xml: 2"]


def test_language_counts_drop_a_file_that_fails_mid_read(spark, listings, scratch):
    _write(f"{listings}/b/broken.gz", ["a.cs"] * 500 + ["b.cs"] * 500, gz=True, truncate=12)
    out = FJ.language_file_counts(spark, f"{listings}/*/*", os.path.join(scratch, "lang"))
    assert sorted(_read_output(spark, out)) == [
        "repo 100% b: 1",
        "repo-a: 1",
        "repo-a: 2",
        "zipped.gz: 1",
    ]


def test_tolerant_read_keeps_lines_before_the_error(spark, scratch):
    root = os.path.join(scratch, "partial")
    _write(f"{root}/good", ["pom.xml"])
    _write(f"{root}/broken.gz", ["pom.xml"] + [f"f{i}.txt" for i in range(5000)], gz=True, truncate=12)
    lines = TF.read_file_lines(spark, f"{root}/*")
    got = lines.groupBy("file_name").count().collect()
    counts = {r["file_name"]: r["count"] for r in got}
    assert counts["good"] == 1
    assert 1 <= counts["broken.gz"] < 5001


def test_small_files_are_read_whole_and_give_the_same_lines(spark, scratch):
    # Texts made up for the test, some of them not valid UTF-8.
    texts = [b"", b"\n", b"a", b"a\n\nb\r\rc\r\n", b"\r\n", b"\xef\xbb\xbfa\n", b"\xef\xbb\xbf\n\n", b" \xff\xe2\x82\n\xf0\x9f\x98\n"]
    draw = random.Random(4)
    texts += [bytes(draw.choices(b"a \n\r\xe2\x82\xac\xf0\x9f\x98\x80\xc3", k=300)) for _ in range(30)]
    for i, text in enumerate(texts):
        with open(f"{scratch}/{i:02d} +%.txt", "wb") as f:
            f.write(text)
    source = TF._with_file(TF._numbered(spark.read.text(f"{scratch}/*")))

    def rows(lines):
        return [(r.file_path, r.file_name, r.line) for r in lines.orderBy("file_path", "line_no").collect()]

    for tolerant in (True, False):
        read = TF.read_file_lines(spark, f"{scratch}/*", tolerant)
        assert read.schema["line_no"].dataType.typeName() == "long"
        assert "FileScan binaryFile" in read._jdf.queryExecution().toString()
        assert rows(read) == rows(source)
    lines = TF.read_lines(spark, f"{scratch}/*")
    assert "FileScan binaryFile" in lines._jdf.queryExecution().toString()
    assert bag(lines.collect()) == bag(source.select("line").collect())


@pytest.fixture(params=[50_000, 300_000, 1 << 27])
def split_bytes(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_many_small_files_share_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    for i in range(16 * cores):
        _write(f"{scratch}/logs/{i}.log", [f"{i} first", f"{i} last"])
        _write(f"{scratch}/logs/{i}.log.gz", [f"{i} packed", f"{i} end"], gz=True)
    # Each file becomes a partition of its own.
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        read = TF.read_file_lines(spark, f"{scratch}/logs")
        assert read.rdd.getNumPartitions() <= 8 * cores
        assert TF.read_lines(spark, f"{scratch}/logs").rdd.getNumPartitions() <= 8 * cores
        files = {}
        for row in read.orderBy("line_no").collect():
            files.setdefault(row.file_name, []).append(row.line)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = {f"{i}.log": [f"{i} first", f"{i} last"] for i in range(16 * cores)}
    assert files == expected | {f"{i}.log.gz": [f"{i} packed", f"{i} end"] for i in range(16 * cores)}


def test_nothing_behind_a_damage_is_read_whatever_the_splits(spark, scratch, split_bytes):
    draw = random.Random(5)
    lines = [f"{i} {draw.random()}" for i in range(60_000)]
    data = bytearray(bz2.compress("\n".join(lines).encode(), 1))
    with open(f"{scratch}/whole.log.bz2", "wb") as f:
        f.write(data)
    # Deliberately corrupted for the test, a third of the way in.
    for at in range(len(data) // 3, len(data) // 3 + 200):
        data[at] ^= 0x5A
    with open(f"{scratch}/damaged.log.bz2", "wb") as f:
        f.write(data)
    rows = TF.read_file_lines(spark, f"{scratch}/*").orderBy("file_name", "line_no").collect()
    damaged = [r.line for r in rows if r.file_name == "damaged.log.bz2"]
    assert [r.line for r in rows if r.file_name == "whole.log.bz2"] == lines
    # The compressed block that holds the damage, of 100 kB of text, may come out garbled.
    assert damaged[:16_000] == lines[:16_000]
    assert len(damaged) < 25_000 and not set(damaged) & set(lines[25_000:])


def test_large_plain_listings_are_counted_over_their_splits(spark, scratch, split_bytes):
    root = f"{scratch}/in"
    _write(f"{root}/large", [f"100644 blob {i:040d}\tsrc/F{i}.{'cs' if i % 3 else 'java'}" for i in range(9_000)])
    _write(f"{root}/packed.gz", ["a.cs", "b.cs", "c.java"], gz=True)
    _write(f"{root}/damaged.gz", [f"src/{i * 7919 % 10007}.cs" for i in range(5_000)], gz=True, truncate=2_000)
    if split_bytes == 50_000:
        assert TF.read_whole_files(spark, f"{root}/large").select(F.spark_partition_id()).distinct().count() > 5
    FJ.language_file_counts(spark, f"{root}/*", f"{scratch}/out")
    assert sorted(_read_output(spark, f"{scratch}/out")) == ["large: 6000", "packed.gz: 2"]


def test_rule_log_job_appends_and_a_second_session_appends_again(spark, scratch):
    logs = os.path.join(scratch, "logs")
    _write(f"{logs}/2026/p1.log", [f"{AT} S1, entrypoints: 3", "noise", f"{AT} S1, issues: 2", f"{AT} S1 done"])
    _write(f"{logs}/2026/p2.log.gz", [f"{AT} S2, entrypoints: 1", f"{AT} S2 done"], gz=True)
    location = os.path.join(scratch, "warehouse", "rule_stats")
    FJ.rule_log_stats(spark, f"{logs}/*/*", "rule_stats_a", location)
    expected = [("p1.log", "S1", 3, 2), ("p2.log.gz", "S2", 1, 0)]
    assert bag(spark.table("rule_stats_a").collect()) == bag(expected)
    spark.sql("DROP TABLE rule_stats_a")
    # A new catalog entry over the same location keeps the earlier files.
    FJ.rule_log_stats(spark, f"{logs}/*/*", "rule_stats_b", location)
    assert bag(spark.table("rule_stats_b").collect()) == bag(expected + expected)
    assert [f.name for f in spark.table("rule_stats_b").schema] == [
        "projectName", "ruleId", "entryPointCount", "issueCount"
    ]


def test_ordered_read_across_many_splits(spark, scratch):
    logs = os.path.join(scratch, "big")
    lines = []
    for i in range(3000):
        lines += [f"{AT} R{i}, entrypoints: {i}", f"pad {'x' * 40}", f"{AT} R{i}, issues: {i % 7}", f"{AT} R{i} done"]
    _write(f"{logs}/big.log", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        read = TF.read_file_lines(spark, f"{logs}/*")
        assert read.select(F.spark_partition_id()).distinct().count() > 10
        assert [row.line for row in read.orderBy("line_no").collect()] == lines
        assert read.select("line_no").distinct().count() == len(lines)
        got = GJ.rule_log_stats(read, chunk_lines=97).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert bag(got) == bag([("big.log", f"R{i}", i, i % 7) for i in range(3000)])


def test_snapshot_table_switches_atomically(spark, scratch):
    root = os.path.join(scratch, "snap")
    schema = sinks.RULE_TABLE_SCHEMA
    assert sinks.read_snapshot_table(spark, root, schema).count() == 0
    first = spark.createDataFrame([("p", "S1", 1, 0)], schema)
    sinks.replace_snapshot_table(spark, root, first)
    second = spark.createDataFrame([("p", "S1", 1, 0), ("q", "S2", 2, 1)], schema)
    sinks.replace_snapshot_table(spark, root, second)
    assert bag(sinks.read_snapshot_table(spark, root, schema).collect()) == bag(
        [("p", "S1", 1, 0), ("q", "S2", 2, 1)]
    )


def test_upsert_replaces_rerun_projects_and_is_repeatable(spark, scratch):
    root = os.path.join(scratch, "rule_table")
    earlier = spark.createDataFrame(
        [("p.log", "OLD", 1, 1), ("p.log", "OLD", 1, 1), ("q.log", "Q", 2, 2), ("gone.log", "G", 3, 3)],
        sinks.RULE_TABLE_SCHEMA,
    )
    sinks.replace_snapshot_table(spark, root, earlier)
    rows = [
        ("/x/p.log", "p.log", 1, f"{AT} S1, entrypoints: 5"),
        ("/x/p.log", "p.log", 2, f"{AT} S1 done"),
        ("/x/gone.log", "gone.log", 1, "no rule runs here"),
    ]
    logs = spark.createDataFrame(rows, "file_path string, file_name string, line_no bigint, line string")
    expected = bag([("q.log", "Q", 2, 2), ("p.log", "S1", 5, 0)])
    assert bag(FJ.upsert_rule_stats(spark, logs, root).collect()) == expected
    assert bag(FJ.upsert_rule_stats(spark, logs, root).collect()) == expected


def test_quarantine_job_writes_bad_files_and_loads_good_ones(spark, scratch):
    logs = os.path.join(scratch, "qlogs")
    _write(f"{logs}/d/good.log", [f"{AT} S1, entrypoints: 2", f"{AT} S1 done"])
    _write(f"{logs}/d/bad.log", [f"{AT} S1, entrypoints: ", f"{AT} S1 done"])
    out = os.path.join(scratch, "quarantine")
    location = os.path.join(scratch, "warehouse", "q_rule_stats")
    FJ.rule_log_stats_quarantined(spark, f"{logs}/*/*", "q_rule_stats", location, out)
    assert bag(spark.table("q_rule_stats").collect()) == bag([("good.log", "S1", 2, 0)])
    lines = _read_output(spark, out)
    assert len(lines) == 1 and lines[0].endswith("/d/bad.log: 1")


def test_marker_index_job_writes_a_folder_per_tag(spark, listings, scratch):
    markers = spark.createDataFrame(
        [("pom.xml", "pom"), ("build.gradle", "gradle"), ("composer.json", "composer")],
        "marker string, tag string",
    )
    out = os.path.join(scratch, "mi", "index")
    outputs = FJ.marker_index(spark, f"{listings}/*/*", markers, out)
    assert set(outputs) == {"pom", "gradle", "composer"}
    assert _read_output(spark, outputs["composer"]) == ["repo 100% b"]


def test_scale_settings_bounds():
    from repolens.session import scale_settings

    big = scale_settings(100 * 2**40, 8000)
    assert big["spark.sql.shuffle.partitions"] == "102400"
    small = scale_settings(50 * 2**20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_inverted_index_all_job_writes_one_line_per_spelling(spark, listings, scratch):
    markers = spark.createDataFrame(
        [("pom.xml", "pom"), ("build.gradle", "gradle")], "marker string, tag string"
    )
    out = FJ.marker_inverted_index_all(spark, f"{listings}/*/*", markers, os.path.join(scratch, "all"))
    assert sorted(_read_output(spark, out)) == [
        "POM.XML: [repo-a]",
        "build.gradle: [repo 100% b, repo-a]",
        "pom.xml: [repo-a, zipped.gz]",
    ]


def test_tagged_outputs_are_not_mixed_with_those_of_an_earlier_run(spark, scratch):
    rows = spark.createDataFrame([("pom", "a"), ("pom", "b")], "tag string, repository_id string")
    outputs = sinks.write_tagged_lines(rows, f"{scratch}/i", ["pom", "gradle"])
    assert {tag: spark.read.text(path).count() for tag, path in outputs.items()} == {"pom": 2, "gradle": 0}
    before = sorted(os.listdir(scratch))
    for tags in (["pom", "gradle"], []):
        with pytest.raises(FileExistsError):
            sinks.write_tagged_lines(rows, f"{scratch}/i", tags)
    assert sorted(os.listdir(scratch)) == before
    assert spark.read.text(outputs["pom"]).count() == 2
