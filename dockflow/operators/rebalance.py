"""Rebalancing: stations predicted above or below their cluster's mean demand.

The cluster means are one row per cluster (k rows), computed with a partial
aggregate and broadcast back to the stations.  A window over the cluster
would put all stations into k partitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import NEIGHBOUR_EARTH_RADIUS_M, haversine_m
from dockflow.operators.ranking import top_k, with_running_sums

STATION_KEYS = ["start_station_id", "start_station_name", "boro_name"]


def cluster_demand(scored: DataFrame, prediction: str = "predicted_demand") -> DataFrame:
    """Per cluster: ``stations`` (rows) and ``cluster_avg`` (mean prediction); NULL cluster left out."""
    return (
        scored.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("stations"), F.avg(prediction).alias("cluster_avg"))
    )


def _with_cluster_avg(scored: DataFrame, means: DataFrame) -> DataFrame:
    # ``means`` has one row per cluster; k is small by construction.
    return scored.join(F.broadcast(means.select("cluster", "cluster_avg")), "cluster")


def surplus_stations(scored: DataFrame, means: DataFrame | None = None, keys=STATION_KEYS) -> DataFrame:
    """Rows strictly below their cluster mean, with ``bike_to_move = cluster_avg - predicted_demand``."""
    means = cluster_demand(scored) if means is None else means
    j = _with_cluster_avg(scored, means).where(F.col("predicted_demand") < F.col("cluster_avg"))
    return j.select(
        *keys, "cluster", "predicted_demand", "cluster_avg", (F.col("cluster_avg") - F.col("predicted_demand")).alias("bike_to_move")
    )


def deficit_stations(scored: DataFrame, means: DataFrame | None = None, keys=STATION_KEYS) -> DataFrame:
    """Rows strictly above their cluster mean, with ``bike_to_receive = predicted_demand - cluster_avg``."""
    means = cluster_demand(scored) if means is None else means
    j = _with_cluster_avg(scored, means).where(F.col("predicted_demand") > F.col("cluster_avg"))
    return j.select(
        *keys, "cluster", "predicted_demand", "cluster_avg", (F.col("predicted_demand") - F.col("cluster_avg")).alias("bike_to_receive")
    )


def rebalancing_plan(scored: DataFrame, keys=STATION_KEYS, carry=(), means: DataFrame | None = None) -> DataFrame:
    """Donors and receivers in one table: ``side`` and ``amount`` against the cluster mean.

    Rows exactly at the mean are in neither side.  Donors are not paired with
    receivers here (``rebalancing_transfers`` pairs them); per cluster the two
    sides' amounts sum to the same total.  ``carry`` names further columns of
    ``scored`` to keep; ``means`` is the result of ``cluster_demand`` if it is
    known already.
    """
    means = cluster_demand(scored) if means is None else means
    j = _with_cluster_avg(scored, means).where(F.col("predicted_demand") != F.col("cluster_avg"))
    side = F.when(F.col("predicted_demand") < F.col("cluster_avg"), F.lit("surplus")).otherwise(F.lit("deficit"))
    return j.select(
        *keys,
        "cluster",
        "predicted_demand",
        "cluster_avg",
        side.alias("side"),
        F.abs(F.col("predicted_demand") - F.col("cluster_avg")).alias("amount"),
        *carry,
    )


# Amounts are summed as decimals, which stay exact however large the sums get.
AMOUNT = "decimal(24,12)"
# Shares up to this many bikes come from rounding the amounts.
LEAST_SHARE = 1e-9


def _side_name(key: str, side: str) -> str:
    return f"{side}_{key.removeprefix('start_')}"


def rebalancing_transfers(scored: DataFrame, keys=STATION_KEYS, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Which donor sends how many bikes to which receiver, inside each cluster.

    Per cluster, donors (predicted below the cluster mean) and receivers
    (above it) are each laid end to end on a line of bikes, largest amount
    first, ties by the station keys.  A donor sends a receiver the length
    their two stretches share.  Largest donors so serve largest receivers,
    each donor's transfers add up to its surplus and each receiver's to its
    deficit, and a cluster has at most donors + receivers - 1 transfers.

    No pair comes from a join on the cluster alone, which would set every
    donor against every receiver of a cluster.  Stretch ends are running sums
    (``with_running_sums``, distributed even for a cluster holding most
    stations).  Two stretches share a length exactly when the later start of
    the two lies inside the other one, so it suffices to find, at every
    start on either side, the stretch of the other side it falls in: running
    counts of donor and receiver starts, taken over both sides' starts in one
    order, give those two indexes.  Each distinct index pair is then joined
    back to its donor and its receiver on (cluster, index).

    When the scored rows carry a mean start point (``lat``, ``lng``), each
    transfer also gets ``distance_m``, the great-circle distance the bikes
    travel from donor to receiver.
    """
    points = [c for c in (lat, lng) if c in scored.columns]
    points = points if len(points) == 2 else []
    plan = rebalancing_plan(scored, keys, points)
    order = [F.col("amount").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    lined = with_running_sums(plan, ["cluster", "side"], order, {"_end": F.col("amount").cast(AMOUNT), "_idx": F.lit(1)})
    lined = lined.withColumn("_start", F.col("_end") - F.col("amount").cast(AMOUNT))
    donor = (F.col("side") == F.lit("surplus")).cast("long")
    starts = lined.select("cluster", F.col("_start").alias("_pos"), donor.alias("_d"), (1 - donor).alias("_r"), "_idx")
    # At one position, donor starts come first: a receiver starting there
    # falls in the donor starting there, not in the one that just ended.
    counted = with_running_sums(
        starts, ["cluster"], [F.col("_pos").asc(), F.col("_d").desc(), F.col("_idx").asc()],
        {"_di": F.col("_d"), "_ri": F.col("_r")},
    )
    pairs = counted.where((F.col("_di") >= 1) & (F.col("_ri") >= 1)).select("cluster", "_di", "_ri").distinct()

    def side(name: str, label: str, index: str) -> DataFrame:
        rows = lined.where(F.col("side") == F.lit(name))
        return rows.select(
            "cluster",
            F.col("_idx").alias(index),
            *[F.col(k).alias(_side_name(k, label)) for k in keys],
            *[F.col(c).alias(f"_{label}_{c}") for c in points],
            F.col("_start").alias(f"_{label}_s"),
            F.col("_end").alias(f"_{label}_e"),
        )

    j = pairs.join(side("surplus", "from", "_di"), ["cluster", "_di"]).join(side("deficit", "to", "_ri"), ["cluster", "_ri"])
    share = F.least("_from_e", "_to_e") - F.greatest("_from_s", "_to_s")
    out = j.withColumn("bikes", share.cast("double")).where(F.col("bikes") > LEAST_SHARE)
    extra = []
    if points:
        extra = [
            haversine_m(f"_from_{lat}", f"_from_{lng}", f"_to_{lat}", f"_to_{lng}", NEIGHBOUR_EARTH_RADIUS_M).alias("distance_m")
        ]
    return out.select(
        "cluster", *[_side_name(k, "from") for k in keys], *[_side_name(k, "to") for k in keys], "bikes", *extra
    )


def transfers_by_borough(transfers: DataFrame) -> DataFrame:
    """Transfers summed per (donor borough, receiver borough): count, bikes and, if known, bike-metres.

    Moves that cross a borough line are the long truck runs of a plan.  One
    partial aggregate over the transfers; NULL boroughs are a group.
    """
    aggs = [F.count(F.lit(1)).alias("transfers"), F.sum("bikes").alias("bikes")]
    if "distance_m" in transfers.columns:
        aggs.append(F.sum(F.col("bikes") * F.col("distance_m")).alias("bike_metres"))
    return transfers.groupBy("from_boro_name", "to_boro_name").agg(*aggs)

def imbalance_by_zone(surplus: DataFrame, deficit: DataFrame, group: str = "boro_name") -> DataFrame:
    """Surplus and deficit rows counted per borough; NULL is a group, either count may be 0."""
    both = surplus.select(group, F.lit(1).alias("_s"), F.lit(0).alias("_d")).unionByName(
        deficit.select(group, F.lit(0).alias("_s"), F.lit(1).alias("_d"))
    )
    return both.groupBy(group).agg(F.sum("_s").cast("bigint").alias("surplus"), F.sum("_d").cast("bigint").alias("deficit"))


def lowest_demand(surplus: DataFrame, k: int = 5, keys=STATION_KEYS) -> DataFrame:
    """Surplus rows with the lowest prediction (not the largest gap), ranked 1..k."""
    return top_k(surplus, "predicted_demand", keys, k, descending=False).select(
        "rank", *keys, "predicted_demand", "bike_to_move"
    )


def highest_demand(deficit: DataFrame, k: int = 5, keys=STATION_KEYS) -> DataFrame:
    """Deficit rows with the highest prediction, ranked 1..k."""
    return top_k(deficit, "predicted_demand", keys, k, descending=True).select(
        "rank", *keys, "predicted_demand", "bike_to_receive"
    )


def hotspot_locations(top: DataFrame, centroids: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Mean start point of each distinct station in ``top`` (k rows, broadcast)."""
    ids = F.broadcast(top.select(F.col(key).alias("_top")).distinct())
    return centroids.join(ids, F.col(key).eqNullSafe(F.col("_top")), "left_semi").select(key, "lng", "lat")


def hotspot_raw_points(
    top: DataFrame, locations: DataFrame, rides: DataFrame, lat_tolerance: float = 1e-9, key: str = "start_station_id"
) -> DataFrame:
    """Distinct raw start points of the top stations lying at any top station's mean latitude.

    Both ``top`` and ``locations`` hold at most k rows and are broadcast; the
    latitude test is a range condition against those few values.
    """
    ids = F.broadcast(top.select(F.col(key).alias("_top")).distinct())
    lats = F.broadcast(locations.where(F.col("lat").isNotNull()).select(F.col("lat").alias("_mlat")))
    pts = rides.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).join(ids, F.col(key).eqNullSafe(F.col("_top")), "left_semi")
    near = pts.join(lats, F.abs(pts["start_lat"] - lats["_mlat"]) <= F.lit(lat_tolerance), "left_semi")
    return near.select(key, "start_lng", "start_lat").distinct()
