"""Jobs over the current month: merging deliveries, zones, profiles and prices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockflow.config import job_dir
from dockflow.plans import sql
from dockflow.operators import enrich, profile, revenue, spatial, stations, validation
from dockflow.plans.inputs import (
    STATION_POINT,
    current_station_zones,
    current_with_zone,
    load_current,
    load_history,
    load_tariff,
    load_zones,
)
from dockflow.sources.rides import RIDE_COLUMNS, read_table, type_current_deliveries
from dockflow.sources.ride_table import append_deliveries, read_latest
from dockflow.store import kept_folder, mark_complete

CURRENT_COLUMNS = RIDE_COLUMNS + ["ingested_at"]
PROFILE_KEYS = ["start_station_id", "start_station_name", "boro_name"]


def current_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries merged into a ride table keyed by ride id, the latest delivery winning.

    The load is written as one batch of the ride table, which later runs on the
    same input read again and leave unchanged.
    """
    folder, complete = kept_folder(spark, "current-deliveries", base_dir, ["ride_current"], {})
    table = os.path.join(folder, "rides")
    if not complete:
        append_deliveries(type_current_deliveries(read_table(spark, base_dir, "ride_current")), table, "initial")
        mark_complete(spark, folder)
    return read_latest(spark, table, CURRENT_COLUMNS)


def zone_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borough boundaries as one row per polygon with a bounding box."""
    return load_zones(spark, base_dir)


def tariff_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table by rider and bike type."""
    return load_tariff(spark, base_dir)


def station_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean start point of each current station id."""
    return spatial.station_centroids(load_current(spark, base_dir, STATION_POINT)).select("start_station_id", "lng", "lat")


def station_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borough of each current station by the polygon holding its mean start point."""
    return current_station_zones(spark, base_dir)


def current_rides_with_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rides with their station's borough."""
    return current_with_zone(spark, base_dir).select("ride_id", "start_station_id", "start_station_name", "boro_name")


def current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile per current (station id, name, borough), not written.

    The borough depends on the station id alone, so it is joined onto the
    finished profile instead of onto every ride.
    """
    current = load_current(spark, base_dir)
    measured = profile.station_profile(current, ["start_station_id", "start_station_name"])
    zoned = spatial.rides_with_zone(measured, current_station_zones(spark, base_dir, current))
    return zoned.select(*PROFILE_KEYS, *profile.MEASURES)


def current_station_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile, published as a table for scoring."""
    out = os.path.join(job_dir(spark, "current_station_profile"), "profile")
    current_profile(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def station_hour_demand_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rides per station and start hour of day, with the station's borough.

    The demand of each station by time of day, next to its one count per
    month in the profile.  Rides are counted per (station id, name, hour)
    first; the borough, one per station id, is joined onto those at most 24
    rows per station instead of onto every ride.
    """
    current = load_current(spark, base_dir)
    hourly = profile.hourly_rides(current, ["start_station_id", "start_station_name"])
    zoned = spatial.rides_with_zone(hourly, current_station_zones(spark, base_dir, current))
    return zoned.select(*PROFILE_KEYS, "hour", "rides")


def named_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles without a blank or missing station name."""
    return stations.named(current_profile(spark, base_dir)).select(*PROFILE_KEYS, "total_rides")


def station_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report labels of the named current stations."""
    return revenue.station_labels(stations.named(current_profile(spark, base_dir)))


def neighbour_density(spark: SparkSession, base_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Per current station point: station points under ``radius_m``, itself included."""
    return spatial.neighbour_density(station_centroids(spark, base_dir), radius_m)


def station_pairs_within_radius(spark: SparkSession, base_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Ordered pairs of distinct current stations closer than ``radius_m``."""
    return spatial.pairs_within_radius(station_centroids(spark, base_dir), radius_m)


def ride_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elapsed minutes of every current ride."""
    return enrich.ride_duration(load_current(spark, base_dir))


def rides_with_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rides with the unlock fee and per-minute rate of their rider and bike type."""
    priced = revenue.rides_with_tariff(load_current(spark, base_dir), load_tariff(spark, base_dir))
    return priced.select("ride_id", "member_casual", "rideable_type", "bike_unlocks", "cost_per_min")


def ride_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rides with duration and price."""
    return revenue.ride_cost(load_current(spark, base_dir), load_tariff(spark, base_dir))


def ride_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of every current ride."""
    return ride_costs(spark, base_dir).select("ride_id", "start_station_id", "total_time", "cost")


def station_avg_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean known ride price per current station id."""
    return revenue.station_avg_cost(ride_costs(spark, base_dir))


def station_ride_mix(spark: SparkSession, base_dir: str, station_id: str = "QZ101") -> DataFrame:
    """One station's current rides by rider type and bike type."""
    rides = enrich.rides_where(load_current(spark, base_dir), "start_station_id", station_id)
    return stations.ride_mix(rides)


def zone_ride_mix(spark: SparkSession, base_dir: str, boro: str = "Manhattan") -> DataFrame:
    """Rides of a borough's average current station by rider type and bike type."""
    rides = enrich.rides_where(current_with_zone(spark, base_dir), "boro_name", boro)
    return stations.average_station_mix(rides)


def ride_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per fault in the history and current ride tables."""
    return validation.ride_validation({"history": load_history(spark, base_dir), "current": load_current(spark, base_dir)})


# ---------------------------------------------------------------- DuckDB SQL of the results

_C = f"WITH c AS ({sql.CURRENT_RIDES}) "

CURRENT_RIDES_SQL = sql.CURRENT_RIDES

ZONE_POLYGONS_SQL = sql.ZONE_POLYGONS

TARIFF_TABLE_SQL = "SELECT DISTINCT member_casual, rideable_type, bike_unlocks, cost_per_min FROM ride_tariff"

STATION_CENTROIDS_SQL = _C + "SELECT start_station_id, avg(start_lng) AS lng, avg(start_lat) AS lat FROM c GROUP BY start_station_id"

STATION_ZONES_SQL = sql.STATION_ZONES

CURRENT_RIDES_WITH_ZONE_SQL = (
    f"SELECT ride_id, start_station_id, start_station_name, boro_name FROM ({sql.CURRENT_WITH_ZONE})"
)

CURRENT_STATION_PROFILE_SQL = sql.CURRENT_PROFILE

STATION_HOUR_DEMAND_CURRENT_SQL = (
    f"WITH cz AS ({sql.CURRENT_WITH_ZONE}), e AS ({sql.ENRICH.format(src='cz')}) "
    "SELECT start_station_id, start_station_name, boro_name, hour, CAST(count(*) AS BIGINT) AS rides "
    "FROM e WHERE hour IS NOT NULL GROUP BY ALL"
)

NAMED_STATIONS_SQL = f"""
SELECT start_station_id, start_station_name, boro_name, total_rides FROM ({sql.CURRENT_PROFILE})
WHERE start_station_name IS NOT NULL AND start_station_name <> ''
"""

STATION_LABELS_SQL = f"""
WITH n AS (SELECT * FROM ({sql.CURRENT_PROFILE}) WHERE start_station_name IS NOT NULL AND start_station_name <> ''),
w AS (
  SELECT start_station_id, start_station_name, boro_name,
         list_filter(string_split_regex(trim(regexp_replace(start_station_name, '\\s+', ' ', 'g')), ' '), lambda x: x <> '') AS words
  FROM n)
SELECT start_station_id, start_station_name, boro_name,
       regexp_replace(start_station_name, 'Central', 'Cent.') || chr(10) || '(' || coalesce(boro_name, 'NA') || ')' AS label,
       CASE WHEN len(words) = 0 THEN ''
       ELSE list_reduce(words, lambda acc, x:
         CASE WHEN CASE WHEN strpos(reverse(acc), chr(10)) > 0 THEN strpos(reverse(acc), chr(10)) - 1 ELSE len(acc) END
                   + 1 + len(x) <= 15
              THEN acc || ' ' || x ELSE acc || chr(10) || x END) END AS wrapped
  FROM w
"""

RIDE_DURATION_SQL = _C + "SELECT ride_id, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS total_time FROM c"

RIDES_WITH_TARIFF_SQL = f"SELECT ride_id, member_casual, rideable_type, bike_unlocks, cost_per_min FROM ({sql.RIDE_COSTS})"

RIDE_COST_SQL = f"SELECT ride_id, start_station_id, total_time, cost FROM ({sql.RIDE_COSTS})"

STATION_AVG_COST_SQL = f"""
SELECT start_station_id, CAST(count(*) AS BIGINT) AS rides, CAST(count(cost) AS BIGINT) AS priced_rides, avg(cost) AS avg_cost
FROM ({sql.RIDE_COSTS}) GROUP BY start_station_id
"""

STATION_RIDE_MIX_SQL = (
    _C + "SELECT member_casual, rideable_type, CAST(count(*) AS BIGINT) AS rides FROM c WHERE start_station_id = 'QZ101' GROUP BY ALL"
)

ZONE_RIDE_MIX_SQL = f"""
SELECT member_casual, rideable_type, avg(n) AS avg_rides FROM (
  SELECT start_station_id, member_casual, rideable_type, count(*) AS n FROM ({sql.CURRENT_WITH_ZONE})
  WHERE boro_name = 'Manhattan' GROUP BY ALL)
GROUP BY ALL
"""

_FAULTS = """
SELECT '{src}' AS source, fault, CAST(count(*) AS BIGINT) AS rides FROM (
  SELECT unnest(list_filter([
    CASE WHEN started_at IS NULL THEN 'bad_start_time' END,
    CASE WHEN ended_at IS NULL THEN 'bad_end_time' END,
    CASE WHEN end_lat IS NULL OR end_lng IS NULL THEN 'no_end_point' END,
    CASE WHEN start_station_id = '' THEN 'blank_station' END,
    CASE WHEN member_casual IS NULL OR member_casual NOT IN ('member', 'casual') THEN 'unknown_rider' END,
    CASE WHEN started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at < started_at THEN 'negative_duration' END
  ], lambda x: x IS NOT NULL)) AS fault
  FROM ({rides}))
GROUP BY fault
"""

RIDE_VALIDATION_SQL = (
    _FAULTS.format(src="history", rides=sql.HISTORY_RIDES) + " UNION ALL " + _FAULTS.format(src="current", rides=sql.CURRENT_RIDES)
)
