"""k-means clustering of stations by their mean start point."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINT = ["start_lat", "start_lng"]
#: Degrees that a centre may still move when k-means ends.
TOLERANCE = 1e-10


def _points(df: DataFrame, keys, partitions: int) -> DataFrame:
    known = df.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    # Hashed and sorted by key, the rows reach the seeded k-means|| start in the
    # same places and order however the input was partitioned.
    known = known.repartition(partitions, *keys).sortWithinPartitions(*keys, *POINT)
    return VectorAssembler(inputCols=POINT, outputCol="_point").transform(known)


def fit_clusters(df: DataFrame, keys, k: int = 5, seed: int = 123, max_iter: int = 1000, partitions: int = 16) -> KMeansModel:
    """Fit k-means on unscaled (lat, lng) in degrees with squared Euclidean distance.

    Lloyd's iterations run until no centre moves by more than ``TOLERANCE``, so
    each centre is the mean of its members and every point is in its nearest
    centre's cluster.  Raises RuntimeError if that takes over ``max_iter`` of them.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, featuresCol="_point", predictionCol="_c")
    model = km.fit(_points(df, keys, partitions))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged after {max_iter} iterations")
    return model


def cluster_numbering(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Model cluster index to a number 1..k ordered by centre latitude, then longitude.

    The table has one row per centre (k rows).
    """
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    ordered = sorted(centres, key=lambda t: (t[1], t[2]))
    rows = [(i, n + 1, lat, lng) for n, (i, lat, lng) in enumerate(ordered)]
    return spark.createDataFrame(rows, "_c int, cluster int, centre_lat double, centre_lng double")


def nearest_cluster(model: KMeansModel, lat: Column, lng: Column) -> Column:
    """Number of the centre nearest to a point in squared degrees, the lowest of equally near ones; NULL without a point.

    Numbers are those of ``cluster_numbering``.  The k centres are part of the
    expression, so no join is needed.
    """
    centres = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    far = [F.struct((F.pow(lat - a, F.lit(2)) + F.pow(lng - b, F.lit(2))).alias("far"), F.lit(n).alias("cluster")) for n, (a, b) in enumerate(centres, 1)]
    return F.when(lat.isNotNull() & lng.isNotNull(), F.array_min(F.array(*far))["cluster"])


def assign_clusters(df: DataFrame, model: KMeansModel, keys, partitions: int = 16) -> DataFrame:
    """Rows with a known point get ``cluster`` 1..k and its centre; others are dropped."""
    spark = df.sparkSession
    numbering = F.broadcast(cluster_numbering(spark, model))
    pred = model.transform(_points(df, keys, partitions)).drop("_point")
    return pred.join(numbering, "_c").drop("_c")


def cluster_stations(df: DataFrame, keys=("start_station_id",), k: int = 5, seed: int = 123) -> DataFrame:
    """Per station with a known point: ``cluster`` 1..k with ``centre_lat`` and ``centre_lng``."""
    keys = list(keys)
    model = fit_clusters(df, keys, k, seed)
    return assign_clusters(df.select(*keys, *POINT), model, keys).select(*keys, "cluster", "centre_lat", "centre_lng")


def with_clusters(df: DataFrame, model: KMeansModel, keys) -> DataFrame:
    """All rows of ``df`` with ``cluster`` added; rows without a point get NULL."""
    keys = list(keys)
    assigned = assign_clusters(df.select(*keys, *POINT), model, keys).select(*[F.col(k).alias(f"_k_{k}") for k in keys], "cluster")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(assigned[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(assigned, cond, "left").drop(*[f"_k_{k}" for k in keys])
