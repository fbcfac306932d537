"""Bikes leaving and reaching stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.text import text_or_null
from dockflow.functions.times import minutes_between
from dockflow.operators.ranking import with_running_sums
from dockflow.sources.rides import latest_delivery


def is_station(station: str) -> Column:
    return F.col(station).isNotNull() & (F.col(station) != "")


def with_end_station(rides: DataFrame, returns: DataFrame) -> DataFrame:
    """``rides`` that were returned, with the ``end_station_id`` of their latest row in ``returns``."""
    ends = returns.select("ride_id", text_or_null(F.col("end_station_id")).alias("end_station_id"), "ingested_at")
    return rides.join(latest_delivery(ends).drop("ingested_at"), "ride_id")


def station_moves(rides: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per departure and per arrival: station_id, moment, departures and arrivals (1 and 0, or 0 and 1).

    A ride leaves ``start_station_id`` at ``started_at`` and reaches, at
    ``ended_at``, the station that its latest row in ``returns`` (ride_id,
    end_station_id, ingested_at) names.  An unknown time or station drops only
    that departure or arrival.
    """
    docked = with_end_station(rides.select("ride_id", "ended_at"), returns)
    left = rides.select(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("moment"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals"))
    reached = docked.select(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))
    return left.union(reached).where(is_station("station_id") & F.col("moment").isNotNull())


def net_flow(moves: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and hour of day."""
    hourly = moves.groupBy("station_id", F.hour("moment").alias("hour"))
    counted = hourly.agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return counted.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def opening_bikes(moves: DataFrame) -> DataFrame:
    """Per station and day, the fewest bikes it must hold at midnight so that no ride finds it empty.

    That is the highest excess of departures over arrivals since midnight;
    arrivals come first within one moment.  ``needed_at`` is when it is first
    reached, NULL if no bike is needed.  Running sums are taken across
    partitions, so a busy station-day is never gathered in one task.
    """
    totals = [F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")]
    moments = moves.groupBy("station_id", F.to_date("moment").alias("day"), "moment").agg(*totals)
    missing = with_running_sums(moments, ["station_id", "day"], [F.col("moment")], {"missing": F.col("departures") - F.col("arrivals")})
    days = missing.groupBy("station_id", "day").agg(
        *totals,
        F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed"),
        F.max_by("moment", F.struct("missing", -F.unix_micros("moment"))).alias("peak"),
    )
    return days.select("station_id", "day", "departures", "arrivals", "bikes_needed", F.when(F.col("bikes_needed") > 0, F.col("peak")).alias("needed_at"))


def rides_between_stations(rides: DataFrame, returns: DataFrame) -> DataFrame:
    """Rides and their median minutes from each station to each other one, round trips included.

    Rides without a return, or without a station at either end, are left out.
    The median is over the known durations, NULL if there is none; Spark merges
    equal durations before the shuffle, so a busy pair costs one entry per
    distinct duration.
    """
    docked = with_end_station(rides.select("ride_id", "start_station_id", "started_at", "ended_at"), returns)
    docked = docked.where(is_station("start_station_id") & is_station("end_station_id"))
    pairs = docked.groupBy(F.col("start_station_id").alias("from_station_id"), F.col("end_station_id").alias("to_station_id"))
    return pairs.agg(F.count("*").alias("rides"), F.median(minutes_between("started_at", "ended_at")).alias("median_minutes"))
