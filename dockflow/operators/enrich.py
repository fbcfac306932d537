"""Per-ride derived columns: distance, calendar and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import RIDE_EARTH_RADIUS_M, haversine_m
from dockflow.functions.times import minutes_between, ride_hour, ride_is_weekend, ride_weekday


def with_distance(rides: DataFrame, radius: float = RIDE_EARTH_RADIUS_M, name: str = "distance") -> DataFrame:
    """Add the great-circle metres from start to end point (NULL if any is missing)."""
    return rides.withColumn(name, haversine_m("start_lat", "start_lng", "end_lat", "end_lng", radius))


def with_calendar(rides: DataFrame, ts: str = "started_at") -> DataFrame:
    """Add ``hour``, ``weekday`` and ``is_weekend`` of the start time."""
    return rides.withColumns(
        {"hour": ride_hour(ts), "weekday": ride_weekday(ts), "is_weekend": ride_is_weekend(ts)}
    )


def with_duration(rides: DataFrame, name: str = "total_time") -> DataFrame:
    """Add the elapsed minutes from start to end; negative values are kept."""
    return rides.withColumn(name, minutes_between("started_at", "ended_at"))


def ride_distance(rides: DataFrame, radius: float = RIDE_EARTH_RADIUS_M) -> DataFrame:
    """``ride_id, distance`` for every ride."""
    return with_distance(rides, radius).select("ride_id", "distance")


def ride_calendar(rides: DataFrame) -> DataFrame:
    """``ride_id, hour, weekday, is_weekend`` for every ride."""
    return with_calendar(rides).select("ride_id", "hour", "weekday", "is_weekend")


def ride_duration(rides: DataFrame) -> DataFrame:
    """``ride_id, total_time`` in fractional minutes for every ride."""
    return with_duration(rides).select("ride_id", "total_time")


def rides_where(rides: DataFrame, column: str, value) -> DataFrame:
    """Rides whose ``column`` equals ``value`` exactly; NULL never matches.

    A literal comparison, so the filter reaches the Parquet scan when
    ``rides`` is read from a table.
    """
    return rides.where(F.col(column) == F.lit(value))
