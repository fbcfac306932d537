"""Statistics over stations and rides: z-scores, kernel density, error and Q-Q data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.normal import normal_density, normal_quantile
from dockflow.operators.ranking import with_global_rank


def zscore(df: DataFrame, value: str = "avg_distance", name: str = "z_score") -> DataFrame:
    """Standardise ``value`` across all rows with the sample standard deviation.

    NULL values are skipped by the statistics and keep a NULL score.  When the
    deviation is 0 or undefined (fewer than two known values), every known
    value scores 0.  The statistics are one row, joined to every row by
    broadcast.
    """
    stats = df.agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
    z = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(
        F.col("_s").isNull() | (F.col("_s") == 0), F.lit(0.0)
    ).otherwise((F.col(value) - F.col("_m")) / F.col("_s"))
    return df.crossJoin(F.broadcast(stats)).withColumn(name, z).drop("_m", "_s")


def drop_outliers(df: DataFrame, limit: float = 3.0, value: str = "avg_distance") -> DataFrame:
    """Rows with ``abs(z) <= limit``, ends included; statistics are computed once."""
    scored = zscore(df, value)
    return scored.where(F.abs(F.col("z_score")) <= F.lit(limit))


# ------------------------------------------------------------ kernel density

#: Bins to a bandwidth in the binned density.
BINS_PER_BANDWIDTH = 32


def _bandwidth(n: Column, sd: Column, iqr: Column, first: Column) -> Column:
    """Silverman's rule: 0.9 * min(sd, IQR/1.34) * n^(-1/5), with fall-backs when it is 0."""
    lo = F.least(sd, iqr / F.lit(1.34))
    lo = F.when(lo > 0, lo).when(sd > 0, sd).when(F.abs(first) > 0, F.abs(first)).otherwise(F.lit(1.0))
    return F.lit(0.9) * lo * F.pow(n, F.lit(-0.2))


def _value_counts(df: DataFrame, value: str, group: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))


def _group_stats(counts: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: n, sample deviation, type-7 quartiles and one value, all from weighted counts.

    Deviations are taken from the group's mean before they are squared, so a
    group with a single value has a deviation of exactly 0 whatever its size.
    """
    v = F.col(value).cast("double")
    w = F.col("_w").cast("double")
    whole = Window.partitionBy(group)
    from_first = counts.withColumn("_first", F.min(v).over(whole))
    mean = F.col("_first") + F.sum(w * (v - F.col("_first"))).over(whole) / F.sum(w).over(whole)
    agg = from_first.withColumn("_mean", mean).groupBy(group).agg(
        F.sum("_w").alias("_n"),
        F.sum(w * F.pow(v - F.col("_mean"), 2)).alias("_squares"),
        F.percentile(v, F.lit(0.25), F.col("_w")).alias("_q1"),
        F.percentile(v, F.lit(0.75), F.col("_w")).alias("_q3"),
        F.min("_first").alias("_first"),
    )
    sd = F.sqrt(F.col("_squares") / (F.col("_n") - 1))
    return agg.where(F.col("_n") >= 2).select(
        group, "_n", _bandwidth(F.col("_n").cast("double"), sd, F.col("_q3") - F.col("_q1"), F.col("_first")).alias("_b")
    )


def _grid(counts: DataFrame, value: str, points: int) -> DataFrame:
    """``points`` equally spaced positions from the lowest to the highest value overall."""
    lo_hi = counts.agg(F.min(value).cast("double").alias("_lo"), F.max(value).cast("double").alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return lo_hi.select(F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "_lo", step.alias("_step")).select(
        F.col("point").cast("int"), (F.col("_lo") + (F.col("point") - 1) * F.col("_step")).alias("x")
    )


def kernel_density(
    df: DataFrame, value: str, group: str, points: int = 512, method: str = "exact", x_name: str = "x"
) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group`` on a common grid.

    Rows are first reduced to (group, value, count); ``count_density`` does
    the rest.  Groups with fewer than two values are dropped; NULL is a group.
    """
    return count_density(_value_counts(df, value, group), value, group, points, method, x_name)


def count_density(
    counts: DataFrame, value: str, group: str, points: int = 512, method: str = "exact", x_name: str = "x"
) -> DataFrame:
    """``kernel_density`` of values that occur ``_w`` times each.

    ``exact`` sums the kernel over every distinct value.  ``binned`` spreads
    each value linearly over the two nearest of the group's bins, which are
    ``BINS_PER_BANDWIDTH`` to a bandwidth, and sums the kernel over the bins:
    the error stays below a thousandth of the group's largest density at any
    number of rows, and many distinct values cost no more than the bins they
    fall in.
    """
    stats = _group_stats(counts, value, group)
    grid = _grid(counts, value, points)
    v = F.col(value).cast("double")
    if method == "exact":
        terms = counts.select(F.col(group).alias("_tg"), v.alias("_v"), "_w")
    elif method == "binned":
        widths = stats.select(F.col(group).alias("_tg"), (F.col("_b") / BINS_PER_BANDWIDTH).alias("_width"))
        place = v / F.col("_width")
        share = place - F.floor(place)
        bins = F.array(
            F.struct(F.floor(place).alias("bin"), (F.col("_w") * (1 - share)).alias("w")),
            F.struct((F.floor(place) + 1).alias("bin"), (F.col("_w") * share).alias("w")),
        )
        spread = counts.join(widths, counts[group].eqNullSafe(widths["_tg"])).select("_tg", "_width", F.inline(bins))
        binned = spread.groupBy("_tg", "_width", "bin").agg(F.sum("w").alias("_w"))
        terms = binned.select("_tg", (F.col("bin") * F.col("_width")).alias("_v"), "_w")
    else:
        raise ValueError(f"unknown method {method!r}")
    # Both sides are small: groups x distinct values (or bins), and groups x grid points.
    per_point = stats.crossJoin(F.broadcast(grid))
    joined = per_point.join(terms, per_point[group].eqNullSafe(terms["_tg"])).drop("_tg")
    kern = F.col("_w") * normal_density((F.col("x") - F.col("_v")) / F.col("_b"))
    dens = joined.groupBy(group, "point", "x", "_n", "_b").agg(F.sum(kern).alias("_k"))
    return dens.select(
        F.col(group), "point", F.col("x").alias(x_name), (F.col("_k") / (F.col("_n") * F.col("_b"))).alias("density")
    )


# ------------------------------------------------------------ model error


def rmse_report(scored: DataFrame, prediction: str = "predicted_demand", actual: str = "actual") -> DataFrame:
    """One row: ``rows`` with both values, ``rmse`` and the mean baseline (population deviation)."""
    known = scored.where(F.col(prediction).isNotNull() & F.col(actual).isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(actual), 2))).alias("rmse"),
        F.stddev_pop(actual).alias("baseline_rmse"),
    )


def residuals(scored: DataFrame, keys, prediction: str = "predicted_demand", actual: str = "actual") -> DataFrame:
    """Per row: actual, predicted and ``residual = actual - predicted``."""
    return scored.select(*keys, actual, prediction, (F.col(actual) - F.col(prediction)).alias("residual"))


def _ranked_quantile(value: str, share: float) -> Column:
    """Type-7 quantile of rows that carry their rank ``_i`` and their number ``_n``."""
    place = (F.col("_n") - 1) * F.lit(share) + 1
    low, high = (F.max(F.when(F.col("_i") == end(place), F.col(value))) for end in (F.floor, F.ceil))
    part = F.max(place - F.floor(place))
    return low + part * (high - low)


def residual_qq(res: DataFrame, keys, value: str = "residual") -> DataFrame:
    """Residuals against standard normal quantiles, with the line through the quartiles.

    Rank ``i`` of ``n`` gets the quantile of ``(i - a) / (n + 1 - 2a)``, with
    ``a = 3/8`` for ``n <= 10`` and ``1/2`` otherwise.  The line passes
    through the type-7 quartiles of the residuals.  The rank is computed with
    the distributed global rank, and the quartiles are read off the ranked rows.
    """
    known = res.where(F.col(value).isNotNull())
    order = [F.col(value).asc()] + [F.col(k).asc_nulls_last() for k in keys]
    ranked = with_global_rank(known.select(*keys, value), order, "_i")
    size = ranked.agg(F.count(F.lit(1)).alias("_n"))
    stats = ranked.crossJoin(F.broadcast(size)).groupBy("_n").agg(_ranked_quantile(value, 0.25).alias("_q1"), _ranked_quantile(value, 0.75).alias("_q3"))
    z1 = normal_quantile(F.lit(0.25))
    z3 = normal_quantile(F.lit(0.75))
    stats = stats.withColumn("slope", (F.col("_q3") - F.col("_q1")) / (z3 - z1)).withColumn(
        "intercept", F.col("_q1") - F.col("slope") * z1
    )
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = (F.col("_i") - a) / (F.col("_n") + F.lit(1) - F.lit(2) * a)
    out = ranked.crossJoin(F.broadcast(stats))
    return out.select(*keys, value, normal_quantile(p).alias("theoretical"), "slope", "intercept")
