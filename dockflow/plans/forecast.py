"""The forecasting job: bikes that leave each station in every hour of a month."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import store
from dockflow.config import job_dir
from dockflow.models import hourly, ranges
from dockflow.operators.weather import hourly_weather
from dockflow.plans import sql
from dockflow.plans.inputs import load_current, load_history
from dockflow.sources.rides import read_table, type_current_deliveries


def fit_hourly_model(spark: SparkSession, base_dir: str) -> str:
    """Learn the city's rides per hour and each station's share of them from the history; returns the folder of both.

    Raises ValueError if no history ride has a known start.
    """
    out, complete = store.kept_folder(spark, "hourly-demand", base_dir, ["ride_history", "weather_observations"], {"prior": hourly.PRIOR_RIDES})
    if complete:
        return out
    rides = load_history(spark, base_dir).where("started_at IS NOT NULL")
    counts = rides.groupBy("start_station_id", F.hour("started_at").alias("hour_of_day")).agg(
        F.count("*").alias("rides")
    )
    days = rides.agg(F.min(F.to_date("started_at")).cast("string"), F.max(F.to_date("started_at")).cast("string"), F.count_distinct(F.to_date("started_at"))).first()
    if not days[2]:
        raise ValueError("no history ride has a known start to learn from")
    counts.withColumn("days", F.lit(days[2])).write.parquet(os.path.join(out, "counts"))
    hourly.station_shares(spark.read.parquet(os.path.join(out, "counts"))).write.parquet(os.path.join(out, "shares"))
    city = rides.groupBy(F.date_trunc("hour", "started_at").alias("hour")).agg(F.count("*").cast("double").alias("rides"))
    hours = hourly.clock_hours(spark, days[0], days[1]).join(city, "hour", "left").fillna(0.0, ["rides"])
    known = hourly.hour_features(hours, hourly_weather(read_table(spark, base_dir, "weather_observations")))
    hourly.fit_city_hours(known.persist()).write().save(os.path.join(out, "city_model"))
    known.unpersist()
    store.mark_complete(spark, out)
    return out


def hourly_demand_forecast(spark: SparkSession, base_dir: str, month: str = "2024-10") -> DataFrame:
    """Forecast, real and usual rides of each station in each clock hour of ``month``.

    The forecast knows the history, the calendar and the hour's weather, never
    the month's rides.  The usual rides are the station's history rides at that
    hour of day, per day.  A station without history is forecast as an average
    one.  A report of both errors, and whether the forecast beats the usual
    rides, is published beside the forecast.
    """
    out, model = job_dir(spark, "hourly_demand_forecast"), fit_hourly_model(spark, base_dir)
    first = F.to_date(F.lit(month + "-01"))
    begin, end = spark.range(1).select(first.cast("string"), F.last_day(first).cast("string")).first()
    weather = hourly_weather(read_table(spark, base_dir, "weather_observations"))
    city = PipelineModel.load(os.path.join(model, "city_model")).transform(hourly.hour_features(hourly.clock_hours(spark, begin, end), weather))
    city = city.select("hour", "city_rides", *hourly.WEATHER)

    rides = load_current(spark, base_dir, ("start_station_id", "started_at")).where(F.trunc("started_at", "month") == first)
    counted = rides.groupBy("start_station_id", F.date_trunc("hour", "started_at").alias("hour")).agg(F.count("*").alias("rides"))
    counted.write.parquet(os.path.join(out, "actual"))
    counted = spark.read.parquet(os.path.join(out, "actual"))
    # One row per station carries its measures for 24 hours of day and its rides by clock hour; the hours are unfolded last.
    stations = counted.groupBy("start_station_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "rides"))).alias("actual"))
    usual = spark.read.parquet(os.path.join(model, "counts")).groupBy(F.col("start_station_id").alias("_usual")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", F.col("rides") / F.col("days")))).alias("usual")
    )
    shares = spark.read.parquet(os.path.join(model, "shares")).withColumnRenamed("start_station_id", "_shares")
    average = shares.agg(F.array(*[F.avg(F.col("shares")[h]) for h in range(24)]).alias("average"))
    stations = stations.join(usual, F.col("start_station_id").eqNullSafe(F.col("_usual")), "left")
    stations = stations.join(shares, F.col("start_station_id").eqNullSafe(F.col("_shares")), "left").crossJoin(F.broadcast(average))
    unfolded = stations.select("*", F.explode(F.sequence(F.lit(begin).cast("timestamp"), F.lit(end).cast("timestamp") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    hour_of_day = F.hour("hour")
    forecast = unfolded.join(F.broadcast(city), "hour").select(
        "start_station_id",
        F.col("hour").alias("hour_start"),
        (F.col("city_rides") * F.coalesce("shares", "average")[hour_of_day]).alias("predicted_rides"),
        F.coalesce(F.col("actual")[F.col("hour")], F.lit(0)).alias("actual_rides"),
        F.coalesce(F.col("usual")[hour_of_day], F.lit(0.0)).alias("baseline_rides"),
        *hourly.WEATHER,
    )
    forecast.write.parquet(os.path.join(out, "forecast"))
    forecast = spark.read.parquet(os.path.join(out, "forecast"))
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_rides"), 2))).alias(f"{c}_rmse") for c in ("predicted_rides", "baseline_rides")]
    report = forecast.agg(*errors).withColumn("beats_baseline", F.col("predicted_rides_rmse") < F.col("baseline_rides_rmse"))
    report.write.parquet(os.path.join(out, "report"))
    return forecast


def next_day_demand_ranges(spark: SparkSession, base_dir: str, month: str = "2024-10", first_day: int = 8) -> DataFrame:
    """Each midnight of ``month`` from ``first_day`` on, the range of rides expected at each station in every hour of the day.

    A range holds the real rides nine times in ten while riding habits last.  It
    knows the history and what was delivered before that midnight, nothing later.
    """
    first = F.to_date(F.lit(month + "-01"))
    deliveries = type_current_deliveries(read_table(spark, base_dir, "ride_current"))
    known = ranges.known_rides(deliveries, first).where(F.dayofmonth("day") >= first_day)
    out = job_dir(spark, "next_day_demand_ranges")
    known.write.parquet(os.path.join(out, "known"))
    shares = ranges.hour_shares(load_history(spark, base_dir).where("started_at IS NOT NULL"))
    shares.write.parquet(os.path.join(out, "shares"))
    expected = ranges.demand_ranges(spark.read.parquet(os.path.join(out, "known")), spark.read.parquet(os.path.join(out, "shares")), first)

    rides = load_current(spark, base_dir, ("start_station_id", "started_at")).where(F.trunc("started_at", "month") == first)
    actual = rides.groupBy(F.col("start_station_id").alias("_id"), F.date_trunc("hour", "started_at").alias("_hour")).agg(F.count("*").alias("rides"))
    same = F.col("start_station_id").eqNullSafe(F.col("_id")) & (F.col("hour_start") == F.col("_hour"))
    return expected.join(actual, same, "left").select(
        "start_station_id", "hour_start", "low_rides", "high_rides", F.coalesce("rides", F.lit(0)).alias("actual_rides")
    )


# ---------------------------------------------------------------- DuckDB SQL of the results

#: All columns of the forecast for October 2024 but the predicted rides.
HOURLY_DEMAND_KNOWN_SQL = f"""
WITH h AS ({sql.HISTORY_RIDES}), c AS ({sql.CURRENT_RIDES}),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-10-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
a AS (SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS n FROM c
      WHERE started_at >= TIMESTAMP '2024-10-01' AND started_at < TIMESTAMP '2024-11-01' GROUP BY ALL),
b AS (SELECT start_station_id, hour(started_at) AS hod, count(*) AS n FROM h WHERE started_at IS NOT NULL GROUP BY ALL),
d AS (SELECT count(DISTINCT CAST(started_at AS DATE)) AS days FROM h),
w AS (SELECT date_trunc('hour', observed_at) AS hour_start,
             arg_max(temperature_c, (observed_at, obs_id)) FILTER (WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)) AS temperature_c,
             sum(precipitation_mm) FILTER (WHERE NOT isnan(precipitation_mm)) AS precipitation_mm
      FROM weather_observations GROUP BY ALL)
SELECT s.start_station_id, hours.hour_start, coalesce(a.n, 0) AS actual_rides, coalesce(b.n, 0) / d.days AS baseline_rides,
       w.temperature_c, w.precipitation_mm
FROM (SELECT DISTINCT start_station_id FROM a) s CROSS JOIN hours CROSS JOIN d
LEFT JOIN a ON a.start_station_id IS NOT DISTINCT FROM s.start_station_id AND a.hour_start = hours.hour_start
LEFT JOIN b ON b.start_station_id IS NOT DISTINCT FROM s.start_station_id AND b.hod = hour(hours.hour_start)
LEFT JOIN w ON w.hour_start = hours.hour_start
"""
