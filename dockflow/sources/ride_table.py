"""Ride tables: one kept at the latest delivery per ride, one laid out by month.

Deliveries are appended as batches, each under its own ``batch=<id>`` folder
and already reduced to its latest row per ride; readers resolve the latest
row across batches with one partial aggregate.  Appending costs only the size
of the batch, however large the table is, and writing a batch id again
replaces that batch, so a retried or repeated load changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.rides import latest_delivery


def batch_path(table_dir: str, batch_id) -> str:
    return os.path.join(table_dir, f"batch={batch_id}")


def append_deliveries(deliveries: DataFrame, table_dir: str, batch_id, key: str = "ride_id", order: str = "ingested_at") -> None:
    """Write one batch of typed deliveries, latest per ride within the batch."""
    latest_delivery(deliveries, key, order).write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_latest(spark: SparkSession, table_dir: str, columns, key: str = "ride_id", order: str = "ingested_at") -> DataFrame:
    """The table as one row per ride: the latest delivery over all batches."""
    stored = spark.read.parquet(table_dir).drop("batch")
    return latest_delivery(stored, key, order).select(*columns)


def publish_rides_by_month(rows: DataFrame, path: str, ts: str = "started_at", key: str = "ride_id", months: int = 12) -> DataFrame:
    """Write typed ride rows as one row per ``key``, partitioned by start month (``yyyyMM``); read them back.

    Repeats of a ride are copies, so they share their start month, and the
    repeats are collapsed within (month, ride).  The one shuffle this takes is
    keyed by the month and a slice of the ride-id hash, about
    ``shuffle partitions / months`` slices per month: every task then holds
    rides of one month (or a few), writes one file per month it holds, and a
    busy month is still spread over many tasks.  A shuffle by ride id alone
    would give every task rides of every month and so a file per task and
    month.  Rides without a start time land in the default partition.
    """
    spark = rows.sparkSession
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // max(1, months))
    staged = rows.withColumns(
        {"start_month": F.date_format(ts, "yyyyMM").cast("int"), "_slice": F.pmod(F.xxhash64(F.col(key)), F.lit(slices))}
    )
    # The collapse groups by the shuffle's keys and the ride, so it needs no second shuffle.
    laid = staged.repartition("start_month", "_slice").dropDuplicates(["start_month", "_slice", key]).drop("_slice")
    laid.write.partitionBy("start_month").parquet(path)
    return spark.read.schema(laid.schema).parquet(path)
