"""Station-level summaries of the rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.enrich import with_distance
from dockflow.operators.ranking import top_k


def distinct_station_count(rides: DataFrame, key: str = "start_station_id") -> DataFrame:
    """One row: the number of distinct station ids, a missing id counting as one."""
    return rides.select(key).distinct().agg(F.count(F.lit(1)).alias("stations"))


def stations_per_group(rides: DataFrame, group: str = "boro_name", key: str = "start_station_id") -> DataFrame:
    """Distinct (station, group) pairs counted per group; NULL is a group."""
    pairs = rides.select(key, group).distinct()
    return pairs.groupBy(group).agg(F.count(F.lit(1)).alias("stations"))


def mean_distance(rides: DataFrame, group: str, with_rides: bool = False) -> DataFrame:
    """Mean known ride distance per ``group``; optionally the ride count too."""
    enriched = with_distance(rides)
    aggs = [F.avg("distance").alias("avg_distance")]
    if with_rides:
        aggs = [F.count(F.lit(1)).alias("rides")] + aggs
    return enriched.groupBy(group).agg(*aggs)


def top_distance(station_means: DataFrame, k: int = 5, key: str = "start_station_id") -> DataFrame:
    """Stations with the longest mean ride, ranked 1..k."""
    return top_k(station_means, "avg_distance", [key], k, descending=True).select("rank", key, "avg_distance")


def longest_ride_stations(rides: DataFrame, top: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Distinct name and stated borough of the top stations' rides, with their distance.

    ``top`` holds at most k rows, so the semi-join broadcasts it.
    """
    top_small = F.broadcast(top.select(F.col(key).alias("_top"), "avg_distance"))
    same = F.col(key).eqNullSafe(F.col("_top"))
    names = rides.join(top_small.select("_top"), same, "left_semi").select(key, "start_station_name", "boro_name").distinct()
    return names.join(top_small, same).select(key, "start_station_name", "boro_name", "avg_distance")


def named(df: DataFrame, name: str = "start_station_name") -> DataFrame:
    """Rows whose station name is neither NULL nor empty; names of spaces are kept."""
    return df.where(F.col(name).isNotNull() & (F.col(name) != F.lit("")))


def ride_mix(rides: DataFrame) -> DataFrame:
    """Rides counted per (rider type, bike type); NULL values form groups."""
    return rides.groupBy("member_casual", "rideable_type").agg(F.count(F.lit(1)).alias("rides"))


def average_station_mix(rides: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Rides of the average station per (rider type, bike type).

    Counts per (station, rider, bike) first, then the mean over the stations
    that have such rides; a station without a pair does not count as 0.
    """
    per_station = rides.groupBy(key, "member_casual", "rideable_type").agg(F.count(F.lit(1)).alias("_n"))
    return per_station.groupBy("member_casual", "rideable_type").agg(F.avg("_n").alias("avg_rides"))
