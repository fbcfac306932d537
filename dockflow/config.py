"""Session settings shared by the jobs."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  On a cluster that setting must name storage every executor can
    reach; the jobs refuse to guess.  A local-mode session without the setting
    gets a fresh private folder, so notebooks and tests work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def require_utc(spark: SparkSession) -> None:
    """Raise ValueError unless the session reads wall-clock times as UTC; any other zone shifts hours and days."""
    zone, java = spark.conf.get("spark.sql.session.timeZone"), spark.sparkContext._jvm.java.time
    if not java.ZoneId.of(zone).getRules().equals(java.ZoneOffset.UTC.getRules()):
        raise ValueError(f"set spark.sql.session.timeZone to UTC for ride times; it is {zone}")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "dockflow", job, uuid.uuid4().hex)


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files below ``paths``, from file system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in [paths] if isinstance(paths, str) else paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return int(total)


def shuffle_partitions_for(data_bytes: int, partition_bytes: int = 256 * 1024 * 1024, minimum: int = 200) -> int:
    """Starting shuffle partition count for a shuffle of about ``data_bytes``.

    Adaptive execution merges small partitions but never splits a large one
    (except on the join side it finds skewed), so the starting count must be
    high enough that the largest shuffle, rides by ride id, is cut into
    pieces of about ``partition_bytes``: 100 TB at 256 MB is 409,600.
    """
    return max(minimum, math.ceil(data_bytes / partition_bytes))


def recommended_settings(
    shuffle_partitions: int = 2000, partition_bytes: int = 256 * 1024 * 1024, data_bytes: int | None = None
) -> dict:
    """Session settings the jobs are designed for.

    Adaptive execution re-plans joins from measured sizes, splits a skewed
    join partition (one station can start a third of all rides) and merges
    small shuffle partitions; ``shuffle_partitions`` is the starting count
    it merges down from, sized for the largest shuffle (rides by ride id),
    and ``partition_bytes`` the target size of scan and shuffle partitions.
    Given ``data_bytes``, the size of the ride tables (see ``input_bytes``),
    the starting count is derived from it instead (``shuffle_partitions_for``).
    Times are wall-clock values read as UTC.
    """
    if data_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(data_bytes, partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
