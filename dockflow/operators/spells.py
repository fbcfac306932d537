"""Spells in a station's life: the names it carried, and the gaps in which no bike left it.

Both compare each ride with the one before it at the same station.  A busy
station may start a third of all rides, so rides are compared within each day
first, and only the edges of the days meet per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.flows import is_station


def _runs(changed: Column, window) -> Column:
    """Number of the unbroken run that each row of ``window`` belongs to."""
    return F.sum(F.when(changed, 1).otherwise(0)).over(window)


def name_history(rides: DataFrame) -> DataFrame:
    """The names each station carried: version, valid_from, valid_to (NULL for the last) and rides.

    ``rides`` has start_station_id, start_station_name and started_at.  Rides
    without a station id, a start time or a name are left out; spaces around a
    name don't count.  Rides at the same moment follow in the order of names.
    A name that comes back gets a new version.
    """
    named = rides.select(F.col("start_station_id").alias("station_id"), F.trim("start_station_name").alias("station_name"), "started_at")
    named = named.where(is_station("station_id") & F.col("started_at").isNotNull() & (F.col("station_name") != ""))
    moments = named.groupBy("station_id", "started_at", "station_name").agg(F.count("*").alias("rides"))

    def renamed(window) -> Column:
        return F.lag("station_name").over(window) != F.col("station_name")

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        runs = rows.groupBy("station_id", *keys, "station_name")
        return runs.agg(F.min("started_at").alias("started_at"), F.sum("rides").alias("rides"))

    in_day = Window.partitionBy("station_id", "day").orderBy("started_at", "station_name")
    days = moments.withColumn("day", F.to_date("started_at")).withColumn("changed", renamed(in_day)).withColumn("run", _runs(F.col("changed"), in_day))
    days = joined(days, "day", "run")
    # One row per day and change of name.
    in_station = Window.partitionBy("station_id").orderBy("day", "run")
    spells = days.withColumn("changed", renamed(in_station)).withColumn("version", (_runs(F.col("changed"), in_station) + 1).cast("int"))
    until = F.lead("started_at").over(Window.partitionBy("station_id").orderBy("version"))
    return joined(spells, "version").select("station_id", "version", "station_name", F.col("started_at").alias("valid_from"), until.alias("valid_to"), "rides")


def departure_gaps(departures: DataFrame) -> DataFrame:
    """Stretches between consecutive departures (station_id, moment): silent_from and silent_to."""
    moments = departures.select("station_id", "moment", F.to_date("moment").alias("day")).distinct()
    in_day = Window.partitionBy("station_id", "day").orderBy("moment")
    inside = moments.select("station_id", F.lag("moment").over(in_day).alias("silent_from"), F.col("moment").alias("silent_to"))
    days = moments.groupBy("station_id", "day").agg(F.min("moment").alias("first"), F.max("moment").alias("last"))
    in_station = Window.partitionBy("station_id").orderBy("day")
    across = days.select("station_id", F.lag("last").over(in_station), "first")
    return inside.union(across).where("silent_from IS NOT NULL")


def outages(moves: DataFrame, month: str, least_missed: float) -> DataFrame:
    """Gaps in which a station would usually have let ``least_missed`` bikes or more go.

    ``moves`` is the result of ``station_moves``; only departures in ``month``
    (``yyyy-MM``) count.  A station's usual rate in an hour of day is its
    departures in that hour per day of the month, and ``missed_rides`` adds the
    rates up over the gap, part hours by their share.  ``arrivals`` are the bikes
    that came in meanwhile: with none, the station was probably cut off.
    """
    first = F.to_date(F.lit(month + "-01"))
    departures = moves.where((F.col("departures") == 1) & (F.trunc("moment", "month") == first))
    by_hour = [F.count_if(F.hour("moment") == h) / F.dayofmonth(F.last_day(first)) for h in range(24)]
    usual = departures.groupBy("station_id").agg(F.array(*by_hour).alias("rates"))

    def usual_until(moment: str) -> Column:
        """Usual departures from the start of the month to ``moment``."""
        def total(hours) -> Column:
            return F.aggregate(hours, F.lit(0.0), lambda a, b: a + b)

        at = F.col(moment)
        part = (F.unix_micros(at) - F.unix_micros(F.date_trunc("hour", at))) / 3.6e9
        return F.datediff(at, first) * total(F.col("rates")) + total(F.slice("rates", 1, F.hour(at))) + F.get("rates", F.hour(at)) * part

    missed = (usual_until("silent_to") - usual_until("silent_from")).alias("missed_rides")
    gaps = departure_gaps(departures).join(usual, "station_id").select("station_id", "silent_from", "silent_to", missed)
    gaps = gaps.where(F.col("missed_rides") >= least_missed)

    # Gaps and arrivals meet by station and day, so no arrival is held against all gaps of its station.
    days = F.explode(F.sequence(F.to_date("silent_from"), F.to_date("silent_to"))).alias("day")
    arrived = moves.where("arrivals = 1").select("station_id", "moment", F.to_date("moment").alias("day"))
    during = gaps.select("station_id", "silent_from", "silent_to", days).join(arrived, ["station_id", "day"])
    during = during.where((F.col("moment") > F.col("silent_from")) & (F.col("moment") < F.col("silent_to")))
    counted = during.groupBy("station_id", "silent_from").agg(F.count("*").alias("arrivals"))
    return gaps.join(counted, ["station_id", "silent_from"], "left").select(
        "station_id", "silent_from", "silent_to", "missed_rides", F.coalesce("arrivals", F.lit(0)).alias("arrivals")
    )
