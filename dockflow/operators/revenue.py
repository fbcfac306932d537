"""Pricing rides and projecting station revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.text import dollar_text, short_label, wrap_words
from dockflow.operators.enrich import with_duration
from dockflow.operators.ranking import top_k, top_k_per_group
from dockflow.operators.stations import named

TARIFF_KEYS = ["member_casual", "rideable_type"]
STATION_KEYS = ["start_station_id", "start_station_name", "boro_name"]

# A tariff is one row per (rider type, bike type); beyond this many rows it is
# not broadcast and the join shuffles instead.
TARIFF_BROADCAST_ROWS = 10_000


def _small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it is proven to hold at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rides_with_tariff(rides: DataFrame, tariff: DataFrame) -> DataFrame:
    """Each ride with ``bike_unlocks`` and ``cost_per_min`` of its exact (rider, bike) pair.

    No match, including a NULL rider type or an unpriced bike, gives NULL
    prices; no ride is added or lost because the tariff has one row per pair.
    """
    prices = _small_side(tariff.select(*TARIFF_KEYS, "bike_unlocks", "cost_per_min"), TARIFF_BROADCAST_ROWS)
    return rides.join(prices, TARIFF_KEYS, "left")


def ride_cost(rides: DataFrame, tariff: DataFrame) -> DataFrame:
    """Rides with ``total_time`` and ``cost = bike_unlocks + cost_per_min * total_time``.

    No rounding, cap or free minutes; NULL in any input gives a NULL cost.
    """
    priced = with_duration(rides_with_tariff(rides, tariff))
    return priced.withColumn("cost", F.col("bike_unlocks") + F.col("cost_per_min") * F.col("total_time"))


def station_avg_cost(costs: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Per station id: ``rides``, ``priced_rides`` and the mean known cost ``avg_cost``."""
    return costs.groupBy(key).agg(
        F.count(F.lit(1)).alias("rides"), F.count("cost").alias("priced_rides"), F.avg("cost").alias("avg_cost")
    )


def station_revenue(scored: DataFrame, avg_cost: DataFrame, months: int = 12, key: str = "start_station_id") -> DataFrame:
    """``predicted_revenue = predicted_demand * avg_cost`` and its monthly share.

    All rows of a station id (such as a renamed station) share its average
    cost.  The cost table is one row per id and is joined NULL-safely.
    """
    costs = avg_cost.select(F.col(key).alias("_ckey"), "avg_cost")
    j = scored.join(costs, scored[key].eqNullSafe(costs["_ckey"]), "left").drop("_ckey")
    revenue = F.col("predicted_demand") * F.col("avg_cost")
    return j.select(
        *STATION_KEYS,
        "predicted_demand",
        "avg_cost",
        revenue.alias("predicted_revenue"),
        (revenue / F.lit(float(months))).alias("predicted_revenue_monthly"),
    )


def zone_revenue(revenue: DataFrame, group: str = "boro_name") -> DataFrame:
    """Mean known monthly revenue of named stations per borough; NULL is a group."""
    return named(revenue).groupBy(group).agg(
        F.count(F.lit(1)).alias("stations"), F.avg("predicted_revenue_monthly").alias("avg_monthly_revenue")
    )


def station_labels(stations: DataFrame, width: int = 15) -> DataFrame:
    """Report labels: ``label`` (shortened name and borough) and ``wrapped`` (name wrapped at ``width``)."""
    return stations.select(
        *STATION_KEYS,
        short_label("start_station_name", "boro_name").alias("label"),
        wrap_words("start_station_name", width).alias("wrapped"),
    )


def top_revenue(revenue: DataFrame, k: int = 5) -> DataFrame:
    """Named stations with the highest projected revenue, ranked 1..k, with labels."""
    top = top_k(named(revenue), "predicted_revenue", STATION_KEYS, k, descending=True)
    return top.select(
        "rank",
        *STATION_KEYS,
        "predicted_revenue",
        "predicted_revenue_monthly",
        short_label("start_station_name", "boro_name").alias("label"),
    )


def top_revenue_by_zone(revenue: DataFrame, k: int = 5, group: str = "boro_name") -> DataFrame:
    """Per borough, the named stations with the highest projected revenue, ranked 1..k."""
    keys = ["start_station_id", "start_station_name"]
    ranked = top_k_per_group(named(revenue), group, "predicted_revenue", keys, k, descending=True)
    return ranked.select(group, "rank", *keys, "predicted_revenue", "predicted_revenue_monthly")


def revenue_report(by_zone: DataFrame, digits: int = 2) -> DataFrame:
    """The per-borough table as report text with dollar amounts."""
    return by_zone.select(
        F.col("boro_name").alias("Borough"),
        "rank",
        F.col("start_station_name").alias("Station"),
        dollar_text("predicted_revenue_monthly", digits).alias("Monthly_Revenue_Dollars"),
    )
