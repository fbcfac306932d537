"""Drift: how far two tables differ in the distribution of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ranking import with_running_sums

#: Factor of the two-sample Kolmogorov-Smirnov test at the 5 % level.
CRITICAL = 1.358


def feature_drift(trained: DataFrame, scored: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the greatest distance between its distribution functions in both tables.

    ``drift`` is 0 for equal distributions and 1 for ones that don't overlap;
    ``drifted`` tells whether chance would rarely give as much.  Unknown values
    are left out; both are NULL if a table knows no value.  Equal values are
    counted first, and their running sums are taken across partitions.
    """

    def values(rows: DataFrame, in_trained: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        known = rows.select(pairs.alias("pair")).select("pair.*").where("value IS NOT NULL AND NOT isnan(value)")
        return known.select("*", F.lit(in_trained).alias("trained"), F.lit(1 - in_trained).alias("scored"))

    sides = [F.sum("trained").alias("trained"), F.sum("scored").alias("scored")]
    counts = values(trained, 1).union(values(scored, 0)).groupBy("feature", "value").agg(*sides)
    running = with_running_sums(counts, ["feature"], [F.col("value")], {"trained_to": F.col("trained"), "scored_to": F.col("scored")})
    totals = running.groupBy("feature").agg(F.sum("trained").alias("trained_rows"), F.sum("scored").alias("scored_rows"))
    gap = F.abs(F.col("trained_to") / F.nullif("trained_rows", F.lit(0)) - F.col("scored_to") / F.nullif("scored_rows", F.lit(0)))
    drift = running.join(F.broadcast(totals), "feature").groupBy("feature", "trained_rows", "scored_rows").agg(F.max(gap).alias("drift"))

    listed = trained.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    limit = CRITICAL * F.sqrt((F.col("trained_rows") + F.col("scored_rows")) / (F.col("trained_rows") * F.col("scored_rows")))
    return listed.join(drift, "feature", "left").fillna(0, ["trained_rows", "scored_rows"]).select(
        "feature", "trained_rows", "scored_rows", "drift", F.when(F.col("drift").isNotNull(), F.col("drift") > limit).alias("drifted")
    )
