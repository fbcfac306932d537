"""Jobs over the closed-year history rides: typing, profiles and exploration."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import job_dir
from dockflow.plans import sql
from dockflow.operators import enrich, profile, stations, stats, validation
from dockflow.plans.inputs import load_history


def history_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history rides, one per ride id, from the table partitioned by start month that all jobs share.

    Times that do not parse are NULL, not errors; how many rides have each
    such fault is published next to the rides.
    """
    out = job_dir(spark, "history_rides")
    rides = load_history(spark, base_dir)
    faults = validation.ride_faults(rides, "history").where(F.col("fault").isin("bad_start_time", "bad_end_time"))
    faults.write.parquet(os.path.join(out, "time_faults"))
    return rides


def history_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station profile of the history rides (not written)."""
    return profile.station_profile(load_history(spark, base_dir))


def history_station_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history profile, published as a table for the modelling jobs."""
    out = os.path.join(job_dir(spark, "history_station_profile"), "profile")
    history_profile(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def peak_hour_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest start hour of each station and its position among the station's hours."""
    return profile.peak_hour_index(load_history(spark, base_dir))


def station_hourly_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rides per station and start hour of day."""
    return profile.hourly_rides(load_history(spark, base_dir))


def distance_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's mean ride distance as a z-score across stations."""
    return stats.zscore(history_profile(spark, base_dir)).select("start_station_id", "avg_distance", "z_score")


def drop_outliers(spark: SparkSession, base_dir: str, limit: float = 3.0) -> DataFrame:
    """History profiles without stations whose mean distance is beyond ``limit`` deviations."""
    return stats.drop_outliers(history_profile(spark, base_dir), limit)


def mean_distance_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean known ride distance of each history station."""
    return stations.mean_distance(load_history(spark, base_dir), "start_station_id")


def mean_distance_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride count and mean known distance per stated borough."""
    return stations.mean_distance(load_history(spark, base_dir), "boro_name", with_rides=True).select(
        "boro_name", "rides", "avg_distance"
    )


def top_distance(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k stations with the longest mean ride."""
    return stations.top_distance(mean_distance_by_station(spark, base_dir), k)


def longest_ride_stations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Names and stated boroughs of the top-distance stations."""
    rides = load_history(spark, base_dir)
    top = stations.top_distance(stations.mean_distance(rides, "start_station_id"), k)
    return stations.longest_ride_stations(rides, top)


def distinct_station_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct history station ids."""
    return stations.distinct_station_count(load_history(spark, base_dir))


def stations_per_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct station-and-borough pairs per stated borough."""
    return stations.stations_per_group(load_history(spark, base_dir), "boro_name")


def hourly_density(spark: SparkSession, base_dir: str, points: int = 512) -> DataFrame:
    """Kernel density of start hour per stated borough, summed exactly."""
    rides = enrich.with_calendar(load_history(spark, base_dir))
    return stats.kernel_density(rides, "hour", "boro_name", points, "exact", x_name="hour")


def hourly_density_binned(spark: SparkSession, base_dir: str, points: int = 512) -> DataFrame:
    """Kernel density of start hour per stated borough from grid-binned counts."""
    rides = enrich.with_calendar(load_history(spark, base_dir))
    return stats.kernel_density(rides, "hour", "boro_name", points, "binned", x_name="hour")


def ride_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle metres of every history ride."""
    return enrich.ride_distance(load_history(spark, base_dir))


def ride_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start hour, weekday and weekend flag of every history ride."""
    return enrich.ride_calendar(load_history(spark, base_dir))


def rides_of_station(spark: SparkSession, base_dir: str, station_id: str = "QZ101") -> DataFrame:
    """History rides starting at one station id."""
    rides = enrich.rides_where(load_history(spark, base_dir), "start_station_id", station_id)
    return rides.select("ride_id", "start_station_id", "start_station_name", "started_at", "member_casual", "rideable_type", "boro_name")


def rides_of_borough(spark: SparkSession, base_dir: str, boro: str = "Manhattan") -> DataFrame:
    """History rides whose stated borough is ``boro``."""
    rides = enrich.rides_where(load_history(spark, base_dir), "boro_name", boro)
    return rides.select("ride_id", "start_station_id", "started_at", "member_casual", "rideable_type", "boro_name")


# ---------------------------------------------------------------- DuckDB SQL of the results

_H = f"WITH h AS ({sql.HISTORY_RIDES}), e AS ({sql.ENRICH.format(src='h')}) "

HISTORY_RIDES_SQL = sql.HISTORY_RIDES

HISTORY_STATION_PROFILE_SQL = sql.HISTORY_PROFILE

PEAK_HOUR_INDEX_SQL = f"""
WITH p AS ({sql.HISTORY_PROFILE}), h AS ({sql.HISTORY_RIDES}), e AS ({sql.ENRICH.format(src='h')}),
hrs AS (SELECT start_station_id, list_sort(list(DISTINCT hour) FILTER (WHERE hour IS NOT NULL)) AS hours
        FROM e GROUP BY start_station_id)
SELECT p.start_station_id, p.peak_hour,
       CAST(CASE WHEN p.peak_hour IS NOT NULL THEN list_position(hrs.hours, p.peak_hour) END AS INTEGER) AS peak_index
FROM p JOIN hrs USING (start_station_id)
"""

DISTANCE_ZSCORE_SQL = f"""
WITH p AS ({sql.HISTORY_PROFILE}), s AS (SELECT avg(avg_distance) AS m, stddev_samp(avg_distance) AS sd FROM p)
SELECT start_station_id, avg_distance,
       CASE WHEN avg_distance IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (avg_distance - m) / sd END AS z_score
FROM p, s
"""

DROP_OUTLIERS_SQL = f"""
WITH p AS ({sql.HISTORY_PROFILE}), s AS (SELECT avg(avg_distance) AS m, stddev_samp(avg_distance) AS sd FROM p),
z AS (SELECT p.*, CASE WHEN avg_distance IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 THEN 0.0
                       ELSE (avg_distance - m) / sd END AS z_score FROM p, s)
SELECT * FROM z WHERE abs(z_score) <= 3
"""

MEAN_DISTANCE_BY_STATION_SQL = _H + "SELECT start_station_id, avg(distance) AS avg_distance FROM e GROUP BY start_station_id"

MEAN_DISTANCE_BY_BOROUGH_SQL = (
    _H + "SELECT boro_name, CAST(count(*) AS BIGINT) AS rides, avg(distance) AS avg_distance FROM e GROUP BY boro_name"
)

TOP_DISTANCE_SQL = f"""
WITH m AS ({MEAN_DISTANCE_BY_STATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_distance DESC NULLS LAST, start_station_id) AS INTEGER) AS rank,
       start_station_id, avg_distance
FROM m ORDER BY rank LIMIT 5
"""

LONGEST_RIDE_STATIONS_SQL = f"""
WITH t AS ({TOP_DISTANCE_SQL}), h AS ({sql.HISTORY_RIDES})
SELECT DISTINCT h.start_station_id, h.start_station_name, h.boro_name, t.avg_distance
FROM h JOIN t ON h.start_station_id = t.start_station_id
"""

DISTINCT_STATION_COUNT_SQL = (
    f"WITH h AS ({sql.HISTORY_RIDES}) SELECT CAST(count(*) AS BIGINT) AS stations FROM (SELECT DISTINCT start_station_id FROM h)"
)

STATIONS_PER_BOROUGH_SQL = f"""
WITH h AS ({sql.HISTORY_RIDES})
SELECT boro_name, CAST(count(*) AS BIGINT) AS stations FROM (SELECT DISTINCT start_station_id, boro_name FROM h) GROUP BY boro_name
"""

_DENSITY_SQL = f"""
WITH h AS ({sql.HISTORY_RIDES}), e AS ({sql.ENRICH.format(src='h')}),
v AS (SELECT boro_name, CAST(hour AS DOUBLE) AS hour FROM e WHERE hour IS NOT NULL),
g AS (SELECT boro_name, count(*) AS n, stddev_samp(hour) AS sd,
             quantile_cont(hour, 0.75) - quantile_cont(hour, 0.25) AS iqr, min(hour) AS h1
      FROM v GROUP BY boro_name HAVING count(*) >= 2),
b AS (SELECT boro_name, n,
             0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                        WHEN sd > 0 THEN sd WHEN abs(h1) > 0 THEN abs(h1) ELSE 1.0 END * pow(n, -0.2) AS bw
      FROM g),
lim AS (SELECT min(hour) AS lo, max(hour) AS hi FROM v),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * (hi - lo) / 511.0 AS x FROM lim, range(1, 513) t(i)),
cnt AS (SELECT boro_name, hour, count(*) AS w FROM v GROUP BY ALL)
SELECT b.boro_name, grid.point, grid.x AS hour,
       sum(cnt.w * exp(-0.5 * pow((grid.x - cnt.hour) / b.bw, 2)) / sqrt(2 * pi())) / (b.n * b.bw) AS density
FROM b CROSS JOIN grid JOIN cnt ON b.boro_name IS NOT DISTINCT FROM cnt.boro_name
GROUP BY b.boro_name, grid.point, grid.x, b.n, b.bw
"""

HOURLY_DENSITY_SQL = _DENSITY_SQL

STATION_HOURLY_RIDES_SQL = (
    _H + "SELECT start_station_id, hour, CAST(count(*) AS BIGINT) AS rides FROM e WHERE hour IS NOT NULL GROUP BY ALL"
)

RIDE_DISTANCE_SQL = _H + "SELECT ride_id, distance FROM e"

RIDE_CALENDAR_SQL = (
    _H + "SELECT ride_id, hour, dayname(started_at) AS weekday, CASE WHEN started_at IS NOT NULL THEN is_weekend END AS is_weekend FROM e"
)

RIDES_OF_STATION_SQL = (
    f"WITH h AS ({sql.HISTORY_RIDES}) SELECT ride_id, start_station_id, start_station_name, started_at, member_casual, "
    "rideable_type, boro_name FROM h WHERE start_station_id = 'QZ101'"
)

RIDES_OF_BOROUGH_SQL = (
    f"WITH h AS ({sql.HISTORY_RIDES}) SELECT ride_id, start_station_id, started_at, member_casual, rideable_type, boro_name "
    "FROM h WHERE boro_name = 'Manhattan'"
)
