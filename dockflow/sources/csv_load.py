"""Loading landed trip CSV lines into the typed ride table and the quarantine.

Each load is one batch: typed rides go to ``rides/batch=<id>/month=<yyyyMM>``,
rejected lines to ``quarantine/batch=<id>``, header lines to
``headers/batch=<id>``, a per-file tally to ``files/batch=<id>`` and the
numbers of the loaded lines to ``loaded/batch=<id>``.  Lines are known by file
name and number, so a file may arrive in parts or again: a line that an earlier
batch loaded is skipped.  Writing a batch id again replaces that batch, so a
retried load neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.csv_lines import RIDE_OUTPUT, csv_quarantine, csv_rides, parse_csv_lines
from dockflow.sources.rides import latest_delivery

RIDES_SCHEMA = (
    "file_name string, line_number int, ride_id string, rideable_type string, started_at timestamp, "
    "ended_at timestamp, start_station_id string, start_station_name string, start_lat double, "
    "start_lng double, end_lat double, end_lng double, member_casual string, boro_name string, "
    "batch string, month string"
)
QUARANTINE_SCHEMA = "file_name string, line_number int, reason string, line string, batch string"
LINES_SCHEMA = "file_name string, line_number int, line string, landed_at timestamp, batch string"
LOADED_SCHEMA = "file_name string, first int, last int, batch string, bucket int"
LEDGER_SCHEMA = "file_name string, landed_at timestamp, good_lines bigint, rejected_lines bigint, batch string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "files")
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """Good and rejected lines of each file over all batches."""
    sums = [F.sum(c).alias(c) for c in ("good_lines", "rejected_lines")]
    return read_ledger(spark, out_dir).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"), *sums)


def read_loaded_rides(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed ride table: one row per good line of every loaded file."""
    return spark.read.schema(RIDES_SCHEMA).parquet(os.path.join(out_dir, "rides")).select(*RIDE_OUTPUT)


def read_latest_rides(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed ride table as one row per ride id, the latest landed file winning.

    A ride exported again in a later file (a re-issued month, a corrected
    export) replaces the earlier copy.  Files landed at the same time are
    ordered by name, and a ride repeated inside one file by line number, the
    later winning.  Rides without an id are not copies of one another and
    are all kept.  The files' landing times come from the ledger (one row
    per file) and the latest copy is one partial aggregate keyed by ride id.
    """
    rides = read_loaded_rides(spark, out_dir)
    landed = read_ledger(spark, out_dir).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    j = rides.join(landed, "file_name", "left")
    no_id = F.when(F.col("ride_id").isNull(), F.struct("file_name", "line_number"))
    keyed = j.withColumns(
        {"_key": F.struct(F.col("ride_id"), no_id.alias("_line")), "_order": F.struct("landed_at", "file_name", "line_number")}
    )
    latest = latest_delivery(keyed.drop("ride_id"), "_key", "_order")
    return latest.select(F.col("_key.ride_id").alias("ride_id"), *[c for c in RIDE_OUTPUT if c != "ride_id"], "landed_at")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rejected lines of every loaded file."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(out_dir, "quarantine")).drop("batch")


#: Parts that the indexes of headers and loaded lines are kept in, by file name.
BUCKETS = 256
#: Consecutive line numbers that are indexed together.
INDEXED_LINES = 1000


def _bucket() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _indexed(spark: SparkSession, out_dir: str, table: str, schema: str, batch: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows that other batches wrote to ``table``, read from the folders of ``buckets`` alone."""
    path = os.path.join(out_dir, table)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).where(F.col("batch") != F.lit(batch))
    return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))


def _line_ranges(lines: DataFrame) -> DataFrame:
    """The lines of each file as ranges of numbers: file_name, first, last.

    A stretch of ``INDEXED_LINES`` numbers without a gap is one row; of others
    each line is.  So the index stays small and no file is gathered in one task.
    """
    stretch = F.floor(F.col("line_number") / INDEXED_LINES)
    number = F.col("line_number")
    stretches = lines.groupBy("file_name", stretch.alias("stretch")).agg(
        F.min(number).alias("first"), F.max(number).alias("last"), F.array_sort(F.collect_set(number)).alias("numbers")
    )
    whole = F.size("numbers") == F.col("last") - F.col("first") + 1
    ranges = F.when(whole, F.array(F.struct("first", "last"))).otherwise(F.transform("numbers", lambda n: F.struct(n.alias("first"), n.alias("last"))))
    return stretches.select("file_name", F.explode(ranges).alias("range")).select("file_name", "range.first", "range.last")


def load_csv_batch(lines: DataFrame, out_dir: str, batch_id, complete: bool = True) -> DataFrame:
    """Load the lines that no earlier batch loaded; return the tally of their files.

    With ``complete=False`` more parts of a file may follow: lines whose header
    has not arrived yet wait in ``waiting/batch=<id>`` for a later batch.
    Otherwise they are rejected.

    What earlier batches loaded is looked up in ``loaded/batch=<id>/bucket=<k>``,
    ranges of line numbers, and only for the buckets that the files of this batch
    fall into; their rides are never read again.
    """
    spark = lines.sparkSession
    batch = str(batch_id)
    columns, key = ["file_name", "line_number", "line", "landed_at"], ["file_name", "line_number"]
    waiting = _indexed(spark, out_dir, "waiting", LINES_SCHEMA, batch).select(columns)
    arrived = lines.select(columns).union(waiting)
    buckets = [r["bucket"] for r in arrived.select(_bucket()).distinct().collect()]
    headers = _indexed(spark, out_dir, "headers", f"{LINES_SCHEMA}, bucket int", batch, buckets).select(columns)
    loaded = _indexed(spark, out_dir, "loaded", LOADED_SCHEMA, batch, buckets).select(F.col("file_name").alias("_file"), "first", "last")
    first = F.min(F.struct("landed_at", "line")).alias("first")
    fresh = arrived.groupBy(key).agg(first).select(*key, "first.line", "first.landed_at")
    known = (F.col("file_name") == F.col("_file")) & F.col("line_number").between(F.col("first"), F.col("last"))
    fresh = fresh.join(loaded, known, "left_anti")
    if not complete:
        begun = headers.union(fresh.where("line_number = 1")).select("file_name").distinct()
        held = fresh.join(begun, "file_name", "left_anti")
        held.write.mode("overwrite").parquet(os.path.join(out_dir, "waiting", f"batch={batch}"))
        fresh = fresh.join(begun, "file_name", "left_semi")
    fresh = fresh.persist()
    with_headers = fresh.union(headers.join(fresh.select("file_name").distinct(), "file_name", "left_semi").select(columns))
    parsed = parse_csv_lines(with_headers).persist()
    try:
        for name, rows in (("headers", fresh.where("line_number = 1")), ("loaded", _line_ranges(fresh))):
            # One task writes a bucket, so a batch adds at most one file to each.
            rows.select("*", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(out_dir, name, f"batch={batch}"))
        rides = csv_rides(with_headers, parsed)
        rides.write.mode("overwrite").partitionBy("month").parquet(os.path.join(out_dir, "rides", f"batch={batch}"))
        csv_quarantine(with_headers, parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch}"))
        files = fresh.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        tally = parsed.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        )
        ledger = files.join(tally, "file_name", "left").select(
            "file_name",
            "landed_at",
            F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
            F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        )
        ledger.write.mode("overwrite").parquet(os.path.join(out_dir, "files", f"batch={batch}"))
    finally:
        parsed.unpersist()
        fresh.unpersist()
    return spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(out_dir, "files")).where(F.col("batch") == F.lit(batch)).drop("batch")
