"""Session settings and the shared folder for checkpoints and staged state."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (skew splitting, partition
# coalescing, run-time broadcast of small sides), ANSI casts (a bad number
# fails the job instead of turning into null) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def scale_settings(
    input_bytes: int,
    cores: int,
    partition_bytes: int = 256 << 20,
    shuffle_fraction: float = 0.25,
) -> dict[str, str]:
    """Scan and shuffle sizing for an input of ``input_bytes`` on ``cores`` cores.

    Scan splits aim at ``partition_bytes``. The jobs shuffle a fraction of
    their input (rule lines only, partially aggregated keys), estimated by
    ``shuffle_fraction``; shuffle partitions aim at ``partition_bytes`` of
    that, and are at least 2 per core, so a reducer's share fits in memory. Adaptive execution then coalesces small
    partitions and splits skewed ones at run time. For 100 TB on 8,000 cores
    this gives 102,400 shuffle partitions.
    """
    wanted = -(-int(input_bytes * shuffle_fraction) // partition_bytes)
    partitions = max(2 * cores, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "repolens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, load ledgers and lineage cuts live under it, so
    they survive the loss of any executor. Where the setting is missing, a
    session on a single machine gets a new temporary folder; on a cluster that
    would not be shared, so it raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = f"file:{tempfile.mkdtemp(prefix='repolens-')}"
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return root.rstrip("/")
