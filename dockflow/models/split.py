"""Seeded train/test split of exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ranking import with_global_rank


def train_test_split(df: DataFrame, keys, fraction: float = 0.8, seed: int = 123, name: str = "in_train") -> DataFrame:
    """Flag exactly ``floor(fraction * n)`` rows as training rows.

    Rows are ordered by an MD5 hash of the seed and their keys, then by the
    keys, and the first ``floor(fraction * n)`` are chosen.  The choice
    depends only on the seed and the keys, never on row order or
    partitioning; ``randomSplit`` would give a size that varies.  The rank is
    the distributed global rank, so no single task sees all rows.
    """
    keys = list(keys)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]))
    hashed = df.withColumn("_h", h)
    ranked = with_global_rank(hashed, [F.col("_h").asc()] + [F.col(k).asc_nulls_last() for k in keys], "_r")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    take = F.floor(F.lit(float(fraction)) * F.col("_n"))
    out = ranked.crossJoin(F.broadcast(n)).withColumn(name, F.col("_r") <= take)
    return out.drop("_h", "_r", "_n")
