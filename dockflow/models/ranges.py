"""Ranges that hold a station's rides of the coming day, hour by hour, nine times in ten.

A station's level is its rides a day this month, as far as they are known, drawn
a little towards its level in the history.  The history also tells how a day's
rides spread over the hours.  Given both, the rides of an hour follow a negative
binomial distribution: chance as in a Poisson distribution, wider where few
rides are known to tell the level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Days of this month that a station's level in the history weighs as much as.
PRIOR_DAYS = 1.0
#: Rides spread like the city's that are added to a station's own hours.
PRIOR_RIDES = 50.0
#: Shares of the hours that lie below the range, and in or below it.
LOW, HIGH = 0.05, 0.95
#: Standard normal quantile of ``HIGH``.
NORMAL_HIGH = 1.6448536269514722
#: Above this mean, a quantile is taken from the normal distribution.
LARGE_MEAN = 200.0


def known_rides(deliveries: DataFrame, first: Column) -> DataFrame:
    """Rides that were known at each midnight of a month: start_station_id, day, rides.

    ``deliveries`` has ride_id, ingested_at, start_station_id and started_at;
    ``first`` is the month's first day.  At the midnight that begins ``day``, a
    ride counts if it starts in the month before then by the latest of its
    deliveries before then.  Rows only for stations with such rides.

    Every delivery adds its ride from the next midnight on, until the ride's next
    delivery takes it back.  These changes are summed per station and day before
    they are carried on to later days.
    """
    # Copies of a delivery are one; each then ends where the ride's next one begins.
    once = deliveries.groupBy("ride_id", "ingested_at").agg(F.max(F.struct("started_at", "start_station_id")).alias("told"))
    versions = once.groupBy("ride_id").agg(F.array_sort(F.collect_list(F.struct("ingested_at", "told"))).alias("versions"))
    versions = versions.select("versions", F.posexplode("versions").alias("at", "version")).select(
        "version.told.*", "version.ingested_at", F.get("versions", F.col("at") + 1)["ingested_at"].alias("replaced_at")
    )
    started = F.to_date("started_at")

    def counts_from(moment: str) -> Column:
        return F.date_add(F.greatest(F.to_date(moment), started), 1)

    changes = F.explode(F.array(F.struct(counts_from("ingested_at").alias("since"), F.lit(1).alias("change")), F.struct(
        F.when(F.col("replaced_at").isNotNull(), counts_from("replaced_at")).alias("since"), F.lit(-1).alias("change"))))
    changes = versions.where(F.trunc(started, "month") == first).select("start_station_id", changes.alias("c")).select("start_station_id", "c.*")
    daily = changes.where(F.col("since") <= F.last_day(first)).groupBy("start_station_id", "since").agg(F.sum("change").alias("change"))
    carried = daily.select("start_station_id", "change", F.explode(F.sequence("since", F.last_day(first))).alias("day"))
    return carried.groupBy("start_station_id", "day").agg(F.sum("change").alias("rides")).where("rides > 0")


def hour_shares(rides: DataFrame, prior: float = PRIOR_RIDES) -> DataFrame:
    """How each station's rides spread over the hours of a day, from rides with a known ``started_at``.

    ``start_station_id``, ``station_rides`` and ``shares``, 48 numbers: a working
    day's hours, then a weekend day's, each as a part of an average day's rides.
    The last row, with ``city`` set, is that of all stations together.
    """
    weekend = F.dayofweek("started_at").isin(1, 7)
    parts = [F.count_if((weekend == late) & (F.hour("started_at") == h)) for late in (False, True) for h in range(24)]
    stations = rides.groupBy("start_station_id").agg(F.count("*").alias("station_rides"), F.array(*parts).alias("parts"))
    sums = [F.sum(F.col("parts")[i]) for i in range(48)]
    city = stations.agg(F.sum("station_rides").alias("city_rides"), F.array(*sums).alias("city_parts"))

    def spread(parts: Column) -> Column:
        # Five days a week are working days, two are not.
        return F.transform(parts, lambda share, i: share * F.when(i < 24, 7 / 5).otherwise(7 / 2))

    own = F.zip_with("parts", "city_parts", lambda part, all_: (part + prior * all_ / F.col("city_rides")) / (F.col("station_rides") + prior))
    whole = F.transform("city_parts", lambda part: part / F.col("city_rides"))
    known = stations.crossJoin(F.broadcast(city)).select("start_station_id", "station_rides", spread(own).alias("shares"), F.lit(False).alias("city"))
    return known.union(city.select(F.lit(None).cast("string"), "city_rides", spread(whole), F.lit(True)))


def count_quantile(mean: np.ndarray, shape: np.ndarray, level: float) -> np.ndarray:
    """Least count that a negative binomial variable reaches or stays below with probability ``level``.

    Its variance is ``mean + mean² / shape``.
    """
    normal = NORMAL_HIGH if level == HIGH else -NORMAL_HIGH
    large = np.maximum(np.round(mean + normal * np.sqrt(mean + mean**2 / shape)), 0)
    found, small = large.astype(np.int64), np.flatnonzero(mean <= LARGE_MEAN)
    mean, shape = mean[small], shape[small]
    chance = np.exp(-shape * np.log1p(mean / shape))
    below, count = chance.copy(), 0
    while len(small):
        reached = below >= level
        found[small[reached]] = count
        small, mean, shape, chance, below = (x[~reached] for x in (small, mean, shape, chance, below))
        chance = chance * (shape + count) / (count + 1) * mean / (mean + shape)
        below, count = below + chance, count + 1
    return found


def _quantile(level: float):
    @F.pandas_udf(LongType())
    def quantile(mean: pd.Series, shape: pd.Series) -> pd.Series:
        return pd.Series(count_quantile(mean.to_numpy(), shape.to_numpy(), level))

    return quantile


def demand_ranges(known: DataFrame, shares: DataFrame, first: Column) -> DataFrame:
    """Ranges of each station and hour of each day in ``known``: start_station_id, hour_start, low_rides, high_rides.

    A station unknown to the history spreads its rides like the city.
    """
    city = shares.where("city").select(F.col("station_rides").alias("city_before"), F.col("shares").alias("city_shares"))
    stations = shares.where("NOT city").select(F.col("start_station_id").alias("_id"), "station_rides", "shares")
    totals = known.groupBy("day").agg(F.sum("rides").alias("city_rides"))
    days = F.datediff("day", first)
    # The history's level, scaled by the city's growth since.
    prior = F.coalesce(F.col("station_rides") / F.col("city_before") * F.col("city_rides") / days * PRIOR_DAYS, F.lit(0.0))
    shape = F.col("rides") + prior
    levels = known.join(F.broadcast(totals), "day").join(stations, F.col("start_station_id").eqNullSafe(F.col("_id")), "left").join(F.broadcast(city), how="left")
    weight = days + F.when(F.col("station_rides").isNotNull(), PRIOR_DAYS).otherwise(0.0)
    even = F.array_repeat(F.lit(1 / 24), 48)
    levels = levels.select("start_station_id", "day", shape.alias("shape"), (shape / weight).alias("level"), F.coalesce("shares", "city_shares", even).alias("shares"))
    hours = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    part = F.col("hour") + F.when(F.dayofweek("day").isin(1, 7), 24).otherwise(0)
    hours = hours.withColumn("mean", F.col("level") * F.get("shares", part))
    return hours.select(
        "start_station_id",
        F.timestamp_seconds(F.unix_timestamp(F.col("day").cast("timestamp")) + F.col("hour") * 3600).alias("hour_start"),
        _quantile(LOW)("mean", "shape").alias("low_rides"),
        _quantile(HIGH)("mean", "shape").alias("high_rides"),
    )
