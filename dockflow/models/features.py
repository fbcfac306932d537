"""Feature and label columns of the demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Station profile measures used as features.  casual_rides + member_rides
# nearly equals the label total_rides, so the model largely restates counts;
# this mirrors the analysis it reproduces and is kept as the default, while the
# list is an argument for callers who want a forecasting model.
DEMAND_FEATURES = ["avg_distance", "casual_rides", "member_rides", "peak_hour", "rides_weekend"]
LABEL = "total_rides"


def demand_features(profile: DataFrame, keys=("start_station_id",), features=DEMAND_FEATURES, with_cluster: bool = False) -> DataFrame:
    """Keys, features as doubles (NULL kept) and ``label`` as a double."""
    cols = list(features) + (["cluster"] if with_cluster else [])
    return profile.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols], F.col(LABEL).cast("double").alias("label"))
