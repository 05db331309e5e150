"""Writers that overlap: exactly one wins, and nothing is lost or loaded twice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from repolens.plans import incremental
from repolens.sources import sinks
from repolens.sources.commit_log import CommitLog
from tests.helpers import bag, log_frame

SCHEMA = sinks.RULE_TABLE_SCHEMA


def test_one_of_many_writers_adds_an_entry(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        for number in range(1, 6):
            won = list(pool.map(lambda i: CommitLog(spark, scratch, "_E-").add(number, f"writer {i}"), range(8)))
            assert won.count(True) == 1
            assert CommitLog(spark, scratch, "_E-").entries()[-1] == (number, f"writer {won.index(True)}")


def test_a_change_made_in_the_meantime_is_kept(spark, scratch):
    def adding(name, meanwhile=None):
        def update(rows):
            if meanwhile:
                meanwhile.pop()()
            return rows.union(spark.createDataFrame([(name, "S", 1, 0)], SCHEMA))

        return update

    others = [lambda: None, lambda: sinks.update_snapshot_table(spark, scratch, SCHEMA, adding("other"))]
    sinks.update_snapshot_table(spark, scratch, SCHEMA, adding("own", others))
    names = [row["projectName"] for row in sinks.read_snapshot_table(spark, scratch, SCHEMA).collect()]
    assert sorted(names) == ["other", "own"]

    def always_late(rows):
        sinks.update_snapshot_table(spark, scratch, SCHEMA, lambda current: current)
        return rows

    with pytest.raises(OSError, match="other writers"):
        sinks.update_snapshot_table(spark, scratch, SCHEMA, always_late, attempts=2)


@pytest.mark.parametrize("theirs", [["/l/a.log"], ["/l/b.log"], ["/l/a.log", "/l/b.log", "/l/c.log"]])
def test_overlapping_loads_never_load_a_file_twice(spark, scratch, monkeypatch, theirs):
    at = "[INFO] rule: {}, entrypoints: 1"
    logs = log_frame(spark, {f"/l/{x}.log": [at.format(x), f"[INFO] rule: {x} done"] for x in "abc"})
    files = logs.select("file_path", F.lit(0).alias("discovered_at")).distinct()
    write, begun = incremental._written_load, []

    def write_while_another_load_ends(*args):
        name = write(*args)
        if not begun:
            begun.append(True)
            incremental.run_load(spark, files.where(F.col("file_path").isin(theirs)), logs, scratch)
        return name

    monkeypatch.setattr(incremental, "_written_load", write_while_another_load_ends)
    incremental.run_load(spark, files.where("file_path <> '/l/b.log'"), logs, scratch)
    loaded = [row["file_path"] for row in incremental.loaded_paths(spark, scratch).collect()]
    assert sorted(loaded) == sorted({"/l/a.log", "/l/c.log", *theirs})
    rows = incremental.loaded_rows(spark, scratch).select("ruleId").collect()
    assert bag(rows) == bag([(path[3],) for path in loaded])
