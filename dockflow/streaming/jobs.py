"""Streaming ingestion with exactly-once table updates.

Each job reads landed files as a stream with a declared schema and handles
every micro-batch in ``foreachBatch``.  Writes are keyed by the micro-batch
id: if the job stops after writing a batch but before committing it, the
restarted job runs that batch id again and replaces what was written, and the
stream's checkpoint guarantees no batch is skipped.  Late or corrected
deliveries are never dropped: there is no watermark, because the ride table
resolves the latest delivery of each ride when it is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import profile, spatial
from dockflow.plans.modelling import score_with_stored_model
from dockflow.sources.csv_load import load_csv_batch, read_tally
from dockflow.store import is_complete, list_children, mark_complete
from dockflow.sources.ride_table import append_deliveries, read_latest
from dockflow.sources.rides import type_current_deliveries

DELIVERY_SCHEMA = (
    "ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
    "start_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, ingested_at timestamp"
)
CSV_LINE_SCHEMA = "file_name string, line_number int, line string, landed_at timestamp"
CURRENT_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "ingested_at",
]
PROFILE_KEYS = ["start_station_id", "start_station_name", "boro_name"]


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _read(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None, bytes_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing_dir)


def ride_delivery_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Merge landed delivery files into the ride table; return the table, latest delivery per ride.

    Runs until every file landed so far is processed, then stops; running it
    again later continues from its checkpoint with the files landed since.
    """
    table = os.path.join(out_dir, "rides")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_deliveries(type_current_deliveries(batch), table, batch_id)

    _run(_read(spark, landing_dir, DELIVERY_SCHEMA, files_per_batch), handle, os.path.join(out_dir, "_checkpoint"))
    return read_latest(spark, table, CURRENT_COLUMNS)


def csv_file_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Load landed CSV line files into the typed ride table and the quarantine.

    Returns the per-file tally of good and rejected lines.  Each line is loaded
    once even if its file lands in parts, lands again or the job restarts in
    the middle; lines wait until the header of their file has landed.

    Every micro-batch takes some seconds however little it holds.  Where many
    small files land, bound it by ``bytes_per_batch`` (with ``files_per_batch``
    None), so that their number follows the amount of data.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_csv_batch(batch, out_dir, batch_id, complete=False)

    _run(_read(spark, landing_dir, CSV_LINE_SCHEMA, files_per_batch, bytes_per_batch), handle, os.path.join(out_dir, "_checkpoint"))
    return read_tally(spark, out_dir)


STATION_KEYS = ["start_station_id", "start_station_name"]


def _ride_changes(deliveries: DataFrame) -> DataFrame:
    """A stream of rides to add (``weight`` 1) and to take back (-1), from a stream of typed deliveries.

    The state store keeps what each delivery says of its ride's share in the
    profile, and when its micro-batch began.  So a batch looks up only the rides
    it delivers: the latest delivery replaces the latest of earlier batches.
    """
    measured = profile.enrich_for_profile(deliveries).withColumn("arrived", F.current_timestamp())
    shares = [*STATION_KEYS, "start_lat", "start_lng", "member_casual", "distance", "hour", "is_weekend"]
    delivery = F.struct("ingested_at", *shares, "arrived")
    rides = measured.groupBy("ride_id").agg(F.collect_list(delivery).alias("deliveries"))
    now = F.array_max(F.transform("deliveries", lambda d: d.arrived))
    rides = rides.withColumn("now", now).withColumn("earlier", F.filter("deliveries", lambda d: d.arrived < F.col("now")))
    versions = [F.struct(F.array_max(c).alias("ride"), F.lit(weight).alias("weight")) for c, weight in (("deliveries", 1), ("earlier", -1))]
    return rides.select(F.explode(F.array(*versions)).alias("change")).where("change.ride IS NOT NULL").select("change.ride.*", "change.weight")


def profile_with_zones(sums: DataFrame, polygons: DataFrame) -> DataFrame:
    """Profiles of stations by id, name and borough, from their sums; the borough is that of the id's mean start point."""
    measures = [f"{c}_{part}" for c in ("start_lat", "start_lng") for part in ("sum", "count")]
    by_id = sums.groupBy("start_station_id").agg(*[F.sum(c).alias(c) for c in measures])
    mean = {new: F.try_divide(F.col(f"{c}_sum").cast("double"), F.col(f"{c}_count")) for new, c in (("lng", "start_lng"), ("lat", "start_lat"))}
    zones = spatial.station_zones(by_id.withColumns(mean), polygons)
    zoned = spatial.rides_with_zone(profile.profile_of_sums(sums, STATION_KEYS), zones)
    return zoned.select(*PROFILE_KEYS, *profile.MEASURES)


def _follow_stations(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None, table: str, publish: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep sums per station up to date as deliveries land, and publish a table made of them after each micro-batch.

    Both are written as snapshots named by the batch; a batch that runs again
    starts from the snapshot before it.  Returns the newest table.
    """
    sums_dir, table_dir = os.path.join(out_dir, "sums"), os.path.join(out_dir, table)
    nothing = spark.createDataFrame([], DELIVERY_SCHEMA).transform(type_current_deliveries)
    no_sums = profile.station_sums(profile.enrich_for_profile(nothing).withColumn("weight", F.lit(1)), STATION_KEYS, "weight")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = profile.station_sums(batch, STATION_KEYS, "weight")
        before = _latest_snapshot(spark, sums_dir, before=batch_id)
        sums = _write_snapshot(profile.add_sums(no_sums if before is None else before, changes, STATION_KEYS), sums_dir, batch_id)
        _write_snapshot(publish(sums), table_dir, batch_id)

    changes = _ride_changes(type_current_deliveries(_read(spark, landing_dir, DELIVERY_SCHEMA, files_per_batch)))
    _run(changes, handle, os.path.join(out_dir, "_checkpoint"), "update")
    latest = _latest_snapshot(spark, table_dir)
    return publish(no_sums) if latest is None else latest


def current_profile_stream(
    spark: SparkSession, landing_dir: str, polygons: DataFrame, out_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep the current station profiles up to date as deliveries land.

    A corrected ride's old share is taken back from the sums of its station and
    the new one added, so a micro-batch costs as much as its own deliveries and
    one pass over the stations, however many rides came before.  The sums are
    exact: the result equals a profile computed in one go.  A station's borough
    follows its mean start point.  The state holds every ride, since a correction
    may come at any time; for many rides, choose the RocksDB state store.
    """
    return _follow_stations(spark, landing_dir, out_dir, files_per_batch, "profile", lambda sums: profile_with_zones(sums, polygons))


def live_demand_scores(
    spark: SparkSession, landing_dir: str, polygons: DataFrame, model_dir: str, out_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep the predicted demand of the current stations up to date as deliveries land.

    The stations are profiled as in ``current_profile_stream`` and scored with the
    model and the clusters in ``model_dir``, a folder of
    ``plans.modelling.fit_clustered_model``; neither is fitted again.
    """
    return _follow_stations(
        spark, landing_dir, out_dir, files_per_batch, "scores", lambda sums: score_with_stored_model(profile_with_zones(sums, polygons), model_dir)
    )


def _write_snapshot(table: DataFrame, folder: str, batch_id: int) -> DataFrame:
    path = os.path.join(folder, f"batch={batch_id}")
    table.write.mode("overwrite").parquet(path)
    mark_complete(table.sparkSession, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _latest_snapshot(spark: SparkSession, snapshots: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot, optionally older than batch ``before``."""
    ids = []
    for name in list_children(spark, snapshots):
        if name.startswith("batch=") and name[6:].isdigit():
            b = int(name[6:])
            if (before is None or b < before) and is_complete(spark, os.path.join(snapshots, name)):
                ids.append(b)
    if not ids:
        return None
    return spark.read.parquet(os.path.join(snapshots, f"batch={max(ids)}"))
