"""Scheduled, restartable batch load of rule runs from new log files.

Each run picks the log files not yet loaded (oldest discovery first, at most
``max_files`` when given), computes their rule runs and writes, in a single
Spark write, both the new rows and the paths it loaded. The folder counts once
a numbered ledger has an entry for it, so rows and paths appear together or not
at all. A run that stopped midway leaves a folder that nobody reads; the next
run simply picks the same files again.

Runs may overlap. Only one of them can add the ledger's next entry. Another one
then looks at what has been loaded since it began: it goes on if none of its own
files are there, and else starts again without them. No file is loaded twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.plans import log_jobs as GJ
from repolens.sources.commit_log import CommitLog

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("projectName", T.StringType()),
        T.StructField("ruleId", T.StringType()),
        T.StructField("entryPointCount", T.LongType()),
        T.StructField("issueCount", T.LongType()),
    ]
)
ROW, PATH = "row", "path"
_LEDGER = "_LOAD-"


def _committed_loads(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """Number and folder of each load that counts, in order."""
    return [(number, f"{state_dir}/{name}") for number, name in CommitLog(spark, state_dir, _LEDGER).entries()]


def _paths_in(spark: SparkSession, loads: list[str]) -> DataFrame:
    rows = spark.read.schema(LOAD_SCHEMA).parquet(*loads)
    return rows.where(F.col("kind") == PATH).select("file_path")


def _loads(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = [path for _, path in _committed_loads(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], LOAD_SCHEMA)
    return spark.read.schema(LOAD_SCHEMA).parquet(*paths)


def loaded_paths(spark: SparkSession, state_dir: str) -> DataFrame:
    """Log file paths already loaded by committed runs."""
    return _loads(spark, state_dir).where(F.col("kind") == PATH).select("file_path")


def loaded_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rule-run rows appended by committed runs."""
    return (
        _loads(spark, state_dir)
        .where(F.col("kind") == ROW)
        .select("projectName", "ruleId", "entryPointCount", "issueCount")
    )


def rule_table(spark: SparkSession, state_dir: str, starting_rows: DataFrame) -> DataFrame:
    """The rule-run table: its starting rows plus every committed load."""
    return starting_rows.select(*GJ.RULE_TABLE_COLUMNS).unionByName(loaded_rows(spark, state_dir))


def _written_load(
    spark: SparkSession, log_files: DataFrame, logs: DataFrame, state_dir: str, done: DataFrame, max_files: int | None
) -> str:
    """Writes the runs of files that are not in ``done`` to a new folder; returns its name."""
    todo = log_files.select("file_path", "discovered_at").join(done, "file_path", "left_anti")
    if max_files is not None:
        todo = todo.orderBy("discovered_at", "file_path").limit(max_files)
    todo = todo.select("file_path")
    rows = GJ.rule_log_stats(logs.join(todo, "file_path", "left_semi"))
    batch = rows.select(
        F.lit(ROW).alias("kind"),
        F.lit(None).cast("string").alias("file_path"),
        *GJ.RULE_TABLE_COLUMNS,
    ).unionByName(
        todo.select(
            F.lit(PATH).alias("kind"),
            "file_path",
            F.lit(None).cast("string").alias("projectName"),
            F.lit(None).cast("string").alias("ruleId"),
            F.lit(None).cast("long").alias("entryPointCount"),
            F.lit(None).cast("long").alias("issueCount"),
        )
    )
    name = f"load-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(f"{state_dir}/{name}")
    return name


def run_load(
    spark: SparkSession,
    log_files: DataFrame,
    logs: DataFrame,
    state_dir: str,
    max_files: int | None = None,
) -> str:
    """Load the rule runs of log files not loaded yet; returns the run's folder.

    ``log_files`` has ``file_path`` and ``discovered_at`` (the inventory of
    log files); ``logs`` holds their lines. ``max_files`` bounds the files
    taken by one run, oldest discovery first.
    """
    log = CommitLog(spark, state_dir, _LEDGER)
    name, last = None, 0
    while True:
        loads = _committed_loads(spark, state_dir)
        since = [path for number, path in loads if number > last]
        last = loads[-1][0] if loads else 0
        if name and since:
            own = _paths_in(spark, [f"{state_dir}/{name}"])
            if not own.join(_paths_in(spark, since), "file_path", "left_semi").isEmpty():
                name = None
        if not name:
            paths = [path for _, path in loads]
            done = _paths_in(spark, paths) if paths else spark.createDataFrame([], "file_path string")
            name = _written_load(spark, log_files, logs, state_dir, done, max_files)
        if log.add(last + 1, name):
            return f"{state_dir}/{name}"


def pending_files(spark: SparkSession, log_files: DataFrame, state_dir: str) -> DataFrame:
    """Log files not loaded by any committed run."""
    return log_files.select("file_path").join(loaded_paths(spark, state_dir), "file_path", "left_anti")
