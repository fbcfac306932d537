"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of its files, not a
    rerun of everything before them.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Tables with up to this many rows are sent to every executor.
BROADCAST_ROWS = 500_000


def small(table: DataFrame) -> DataFrame:
    """Mark ``table`` for a broadcast join if it has at most ``BROADCAST_ROWS`` rows; a larger one is joined by shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Queries that run inside pass at most ``rows`` rows at a time to Python.

    Executors buffer a few batches per task outside their heap; with Spark's
    usual 10,000 rows, whole documents would fill hundreds of megabytes there.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
