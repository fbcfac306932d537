"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.config import require_utc
from dockflow.operators.spatial import rides_with_zone, station_centroids, station_zones
from dockflow.sources.ride_table import publish_rides_by_month
from dockflow.sources.rides import RIDE_COLUMNS, current_rides, read_table, type_history_rows
from dockflow.sources.tariff import tariff_table
from dockflow.sources.zones import zone_polygons
from dockflow.store import kept_table

STATION_POINT = ("start_station_id", "start_lat", "start_lng")


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rides, typed, one row per ride.

    The first job to ask for them writes them as a table partitioned by start
    month; all others read that table, until the export changes.
    """
    require_utc(spark)
    rides = kept_table(spark, "history-rides", base_dir, "ride_history", type_history_rows, publish_rides_by_month)
    return rides.select(*RIDE_COLUMNS, "boro_name")


def load_current(spark: SparkSession, base_dir: str, columns=tuple(RIDE_COLUMNS)) -> DataFrame:
    """Current rides, typed, latest delivery per ride, with the given columns, the ride id and the delivery time.

    Like the history rides, they are merged once for all jobs.
    """
    require_utc(spark)
    rides = kept_table(spark, "current-rides", base_dir, "ride_current", current_rides, lambda rides, path: rides.write.parquet(path))
    return rides.select(*[c for c in RIDE_COLUMNS if c in columns or c == "ride_id"], "ingested_at")


def load_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borough polygons with bounding boxes."""
    return zone_polygons(read_table(spark, base_dir, "zone_shapes"))


def load_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table."""
    return tariff_table(read_table(spark, base_dir, "ride_tariff"))


def current_station_zones(spark: SparkSession, base_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Borough of each current station id by its mean start point."""
    current = load_current(spark, base_dir, STATION_POINT) if current is None else current
    return station_zones(station_centroids(current), load_zones(spark, base_dir))


def current_with_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rides with the borough of their station."""
    current = load_current(spark, base_dir)
    return rides_with_zone(current, current_station_zones(spark, base_dir, current))
