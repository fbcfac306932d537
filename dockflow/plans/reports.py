"""Rebalancing and revenue jobs on model-scored stations, and the full report run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import job_dir
from dockflow.operators import enrich, profile, rebalance, revenue, spatial, stations, stats, transport
from dockflow.plans.current import ride_costs, station_hour_demand_current, station_ride_mix, zone_ride_mix
from dockflow.plans.inputs import load_current, load_history
from dockflow.plans.modelling import (
    demand_model_baseline_fit,
    demand_model_clustered_fit,
    demand_model_diagnostics,
    fit_both_models,
    scored_current_stations,
)

MODEL_TABLES = {
    "baseline_model_report": demand_model_baseline_fit,
    "model_report": demand_model_clustered_fit,
    "model_diagnostics": demand_model_diagnostics,
}


def _write(df: DataFrame, path: str, written: dict | None = None) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    if written is not None:
        written[os.path.basename(path)] = path
    return df.sparkSession.read.parquet(path)


def publish_exploration(rides: DataFrame, out: str, k: int = 5, written: dict | None = None) -> DataFrame:
    """Write the exploration tables of typed history rides; return the station profile.

    Profiles, station counts, mean distances, the longest-ride stations, the
    start-hour density per borough and rides per station and hour.  Every
    table is one aggregation over the rides (the longest-ride names join the
    k top stations back); none passes rides through the driver.
    """
    prof = _write(profile.station_profile(rides), os.path.join(out, "history_station_profile"), written)
    _write(stations.distinct_station_count(rides), os.path.join(out, "distinct_station_count"), written)
    _write(stations.stations_per_group(rides, "boro_name"), os.path.join(out, "stations_per_borough"), written)
    _write(
        stations.mean_distance(rides, "boro_name", with_rides=True).select("boro_name", "rides", "avg_distance"),
        os.path.join(out, "mean_distance_by_borough"),
        written,
    )
    top = stations.top_distance(stations.mean_distance(rides, "start_station_id"), k)
    _write(stations.longest_ride_stations(rides, top), os.path.join(out, "longest_ride_stations"), written)
    density = stats.kernel_density(enrich.with_calendar(rides), "hour", "boro_name", 512, "exact", x_name="hour")
    _write(density, os.path.join(out, "hourly_density"), written)
    _write(profile.hourly_rides(rides), os.path.join(out, "station_hourly_rides"), written)
    return prof


def publish_hotspots(deficit: DataFrame, centroids: DataFrame, out: str, k: int = 5, written: dict | None = None) -> DataFrame:
    """Write the mean points of the k highest-demand receivers and their neighbour counts."""
    points = _write(
        rebalance.hotspot_locations(rebalance.highest_demand(deficit, k), centroids), os.path.join(out, "hotspot_locations"), written
    )
    return _write(spatial.neighbour_density(points), os.path.join(out, "hotspot_density"), written)


def station_points(spark: SparkSession, scoring_dir: str) -> DataFrame:
    """Mean start point of each scored station row, from the profile the scoring job published."""
    profile_path = os.path.join(scoring_dir, "current_profile")
    return spark.read.parquet(profile_path).select(*rebalance.STATION_KEYS, "start_lat", "start_lng")


def with_points(scored: DataFrame, points: DataFrame) -> DataFrame:
    """``scored`` with each row's mean start point; both tables have one row per station keys."""
    keys = rebalance.STATION_KEYS
    p = points.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "start_lat", "start_lng")
    cond = scored[keys[0]].eqNullSafe(p[f"_p_{keys[0]}"])
    for k in keys[1:]:
        cond = cond & scored[k].eqNullSafe(p[f"_p_{k}"])
    return scored.join(p, cond, "left").drop(*[f"_p_{k}" for k in keys])


def publish_rebalancing(
    scored: DataFrame, out: str, k: int = 5, written: dict | None = None, points: DataFrame | None = None
) -> DataFrame:
    """Write the surplus and deficit tables, counts per borough, each side's top k, the transfers and their borough sums.

    With ``points`` (station keys, ``start_lat``, ``start_lng``) the transfers
    also carry the distance from donor to receiver.

    Returns the combined plan (one row per station off its cluster mean).
    """
    means = _write(rebalance.cluster_demand(scored), os.path.join(out, "cluster_demand"), written)
    surplus = _write(rebalance.surplus_stations(scored, means), os.path.join(out, "surplus"), written)
    deficit = _write(rebalance.deficit_stations(scored, means), os.path.join(out, "deficit"), written)
    _write(rebalance.imbalance_by_zone(surplus, deficit), os.path.join(out, "imbalance_by_zone"), written)
    _write(rebalance.lowest_demand(surplus, k), os.path.join(out, "lowest_demand"), written)
    _write(rebalance.highest_demand(deficit, k), os.path.join(out, "highest_demand"), written)
    plan = _write(rebalance.rebalancing_plan(scored, means=means), os.path.join(out, "plan"), written)
    located = scored if points is None else with_points(scored, points)
    moves = _write(rebalance.rebalancing_transfers(located), os.path.join(out, "transfers"), written)
    _write(rebalance.transfers_by_borough(moves), os.path.join(out, "transfers_by_borough"), written)
    return plan


def publish_revenue(
    scored: DataFrame, costs: DataFrame, out: str, months: int = 12, k: int = 5, written: dict | None = None
) -> DataFrame:
    """Write per-station revenue, borough means and the per-borough top-k report.

    Returns the per-station revenue table.
    """
    avg_cost = _write(revenue.station_avg_cost(costs), os.path.join(out, "station_avg_cost"), written)
    per_station = _write(revenue.station_revenue(scored, avg_cost, months), os.path.join(out, "station_revenue"), written)
    _write(revenue.zone_revenue(per_station), os.path.join(out, "zone_revenue"), written)
    _write(revenue.top_revenue(per_station, k), os.path.join(out, "top_revenue"), written)
    by_zone = _write(revenue.top_revenue_by_zone(per_station, k), os.path.join(out, "top_revenue_by_zone"), written)
    _write(revenue.revenue_report(by_zone), os.path.join(out, "revenue_report"), written)
    return per_station


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donor and receiver stations of the model-scored current month."""
    out = job_dir(spark, "rebalancing_plan")
    scoring = os.path.join(out, "scoring")
    scored = scored_current_stations(spark, base_dir, scoring)
    return publish_rebalancing(scored, os.path.join(out, "rebalancing"), points=station_points(spark, scoring))


def rebalancing_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes each donor station sends to each receiver of its cluster, and how far, from model-scored demand."""
    out = job_dir(spark, "rebalancing_transfers")
    scoring = os.path.join(out, "scoring")
    scored = with_points(scored_current_stations(spark, base_dir, scoring), station_points(spark, scoring))
    return _write(rebalance.rebalancing_transfers(scored), os.path.join(out, "transfers"))


def least_distance_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rebalancing plan as moves between stations, with the least distance travelled by bikes."""
    out = job_dir(spark, "least_distance_transfers")
    scoring = os.path.join(out, "scoring")
    plan = rebalance.rebalancing_plan(scored_current_stations(spark, base_dir, scoring))
    return _write(transport.least_distance_transfers(with_points(plan, station_points(spark, scoring))), os.path.join(out, "transfers"))


def revenue_projection(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """Projected revenue per scored station from predicted demand and mean ride price."""
    out = job_dir(spark, "revenue_projection")
    scored = scored_current_stations(spark, base_dir, os.path.join(out, "scoring"))
    return publish_revenue(scored, ride_costs(spark, base_dir), os.path.join(out, "revenue"), months=months)


def full_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole analysis in order: explore, fit and diagnose both models, score, rebalance, hotspots, price, ride mixes.

    Every table is published below one job folder.  The result lists each
    published table with its row count.
    """

    out = job_dir(spark, "full_report_run")
    written = {}
    publish_exploration(load_history(spark, base_dir), os.path.join(out, "exploration"), written=written)
    fit_both_models(spark, base_dir)
    for name, table in MODEL_TABLES.items():
        _write(table(spark, base_dir), os.path.join(out, "model", name), written)
    scored = scored_current_stations(spark, base_dir, os.path.join(out, "scoring"))
    written["scored"] = os.path.join(out, "scoring", "scored")
    _write(station_hour_demand_current(spark, base_dir), os.path.join(out, "current", "station_hour_demand_current"), written)
    points = station_points(spark, os.path.join(out, "scoring"))
    publish_rebalancing(scored, os.path.join(out, "rebalancing"), written=written, points=points)
    deficit = spark.read.parquet(written["deficit"])
    centroids = spatial.station_centroids(load_current(spark, base_dir))
    publish_hotspots(deficit, centroids, os.path.join(out, "hotspots"), written=written)
    publish_revenue(scored, ride_costs(spark, base_dir), os.path.join(out, "revenue"), written=written)
    _write(zone_ride_mix(spark, base_dir), os.path.join(out, "mix", "zone_ride_mix"), written)
    _write(station_ride_mix(spark, base_dir), os.path.join(out, "mix", "station_ride_mix"), written)
    rows = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table string, rows bigint")
