"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every report relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions
# (one item sits on about a tenth of all order lines); timestamps carry no
# zone, so the session zone is pinned to keep date casts stable.
REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the report settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REPORT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(input_bytes: int, partition_bytes: int = 256 << 20) -> int:
    """About one shuffle partition per ``partition_bytes`` of input, at least 200."""
    return max(200, input_bytes // partition_bytes)


def size_for_input(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 << 20) -> int:
    """Size shuffles and scan splits for an input of ``input_bytes``.

    Sets the initial shuffle partition count to about one partition per
    ``partition_bytes`` of input (at least 200), and the scan split and the
    adaptive target partition size to ``partition_bytes``; adaptive execution
    then coalesces partitions that turn out small. Settings given when the
    application was launched win. Returns the shuffle partition count in use.
    """
    launched = spark.sparkContext.getConf()
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions_for(input_bytes, partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }
    for key, value in wanted.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the cluster's shared folder (``spark.checkpoint.dir``).

    Jobs keep their checkpoints, streaming state and written tables there, so
    that they survive the loss of an executor. When the setting is missing,
    a local session gets a fresh folder of its own; a cluster session must
    name one, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return "/".join([root.rstrip("/"), *parts])


def run_id() -> str:
    """Short unique id for one run of a job."""
    return uuid.uuid4().hex[:12]
