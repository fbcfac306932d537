"""The ride price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dollars per unlock and per minute, by rider type and bike type.
DEFAULT_TARIFF = [
    ("casual", "electric_bike", 4.79, 0.36),
    ("casual", "classic_bike", 4.79, 0.0),
    ("member", "electric_bike", 0.0, 0.24),
    ("member", "classic_bike", 0.0, 0.0),
]

TARIFF_SCHEMA = "member_casual string, rideable_type string, bike_unlocks double, cost_per_min double"


def tariff_table(raw: DataFrame | None = None, spark: SparkSession | None = None) -> DataFrame:
    """One price row per (rider type, bike type).

    ``raw`` is a stored tariff; without one the published prices above are
    used.  Pairs that appear more than once are identical copies.
    """
    if raw is None:
        if spark is None:
            raise ValueError("pass a tariff table or a SparkSession")
        raw = spark.createDataFrame(DEFAULT_TARIFF, TARIFF_SCHEMA)
    return raw.select(
        F.col("member_casual").cast("string"),
        F.col("rideable_type").cast("string"),
        F.col("bike_unlocks").cast("double"),
        F.col("cost_per_min").cast("double"),
    ).dropDuplicates(["member_casual", "rideable_type"])
