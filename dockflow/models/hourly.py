"""Rides per station and hour: a city-wide model of each hour, shared out among the stations.

The city model is a Poisson regression on calendar and weather.  It learns from
one row per clock hour, a few thousand a year however many rides there are.  A
station gets its share of the city's rides at that hour of day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEATHER = ["temperature_c", "precipitation_mm"]
#: City rides of an hour of day that a station's overall share weighs as much as.
PRIOR_RIDES = 200.0


def clock_hours(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Every clock hour of the days ``first`` to ``last`` (``yyyy-MM-dd``): hour."""
    days = F.sequence(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    return spark.range(1).select(F.explode(days).alias("hour"))


def hour_features(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """``hours`` with weather and the hour of the week part: 0-23 on working days, 24-47 at weekends."""
    weekend = F.dayofweek("hour").isin(1, 7).cast("int")
    known = hours.join(weather.select("hour", *WEATHER), "hour", "left")
    return known.withColumns({"part": (F.hour("hour") + 24 * weekend).cast("double"), "warmth_squared": F.pow("temperature_c", F.lit(2.0))})


def fit_city_hours(hours: DataFrame) -> PipelineModel:
    """Fit ``rides`` of each hour on its part of the week, temperature and precipitation; unknown weather counts as average."""
    measures = [*WEATHER, "warmth_squared"]
    filled = [f"_{c}" for c in measures]
    # An average is undefined if no hour knows a measure; such a measure is left out as zero.
    empty = [c for c, known in hours.agg(*[F.count(c).alias(c) for c in measures]).first().asDict().items() if not known]
    return Pipeline(
        stages=[
            Imputer(inputCols=measures, outputCols=filled),
            OneHotEncoder(inputCol="part", outputCol="_part", handleInvalid="keep"),
            VectorAssembler(inputCols=["_part", *filled], outputCol="_features"),
            GeneralizedLinearRegression(family="poisson", link="log", labelCol="rides", featuresCol="_features", regParam=1e-3, predictionCol="city_rides"),
        ]
    ).fit(hours.fillna(0.0, empty))


def station_shares(counts: DataFrame, prior: float = PRIOR_RIDES) -> DataFrame:
    """Share of each station in the city's rides by hour of day, from ``start_station_id, hour_of_day, rides``.

    One row per station: ``start_station_id`` and ``shares``, 24 numbers.  Few
    rides say little about one hour, so a station's share there is drawn towards
    its share in all rides, which counts like ``prior`` city rides.
    """
    by_hour = [F.sum(F.when(F.col("hour_of_day") == h, F.col("rides")).otherwise(0)) for h in range(24)]
    stations = counts.groupBy("start_station_id").agg(F.sum("rides").alias("all"), F.array(*by_hour).alias("by_hour"))
    city = counts.agg(F.sum("rides").alias("city"), F.array(*by_hour).alias("city_by_hour"))
    share = F.zip_with("by_hour", "city_by_hour", lambda own, total: (own + prior * F.col("all") / F.col("city")) / (total + prior))
    return stations.crossJoin(F.broadcast(city)).select("start_station_id", share.alias("shares"))
