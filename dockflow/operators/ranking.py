"""Ordering rules, top-k and a distributed global rank.

Orderings put NULL last in both directions and break ties by the station
keys, so results never depend on input order.  Ranks are ``row_number``:
no shared ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.config import checkpoint_root


def order_columns(value: str, keys, descending: bool) -> list:
    """Sort expressions: ``value`` with NULL last, then ``keys`` ascending with NULL last."""
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def _no_nan(df: DataFrame, value: str) -> DataFrame:
    # NaN would sort above every number; it is a missing value here.
    v = F.col(value)
    return df.withColumn(value, F.when(~F.isnan(v), v))


def top_k(df: DataFrame, value: str, keys, k: int = 5, descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``value`` with ``rank`` 1..k.

    Planned as ``TakeOrderedAndProject``: every task keeps only its own best k
    rows, so only k rows per task reach the final merge.
    """
    ordered = _no_nan(df, value).orderBy(*order_columns(value, keys, descending)).limit(k)
    w = Window.orderBy(*order_columns(value, keys, descending))
    # The window runs over at most k rows, after the limit.
    return ordered.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: str, value: str, keys, k: int = 5, descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``value`` within each ``group`` (NULL is a group), ranked 1..k.

    ``row_number() <= k`` over a window partitioned by the group lets Spark
    insert a ``WindowGroupLimit`` before the shuffle, so each task forwards at
    most k rows per group even when one group holds most of the rows.
    """
    w = Window.partitionBy(group).orderBy(*order_columns(value, keys, descending))
    ranked = _no_nan(df, value).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def with_global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based rank over the whole table in the given total order.

    A window without ``partitionBy`` would pull every row into one task.
    Instead the rows are range-partitioned and sorted by the full ordering
    (ties on the leading value are split by the later columns, so a hot value
    does not land in one task), numbered inside each partition, and shifted by
    the row counts of the partitions before them.  The offsets table has one
    row per partition and is broadcast.  ``order`` must be a total order (end
    it with a unique key) for the ranks to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    # The ids depend on how the sort placed rows; they are written once to the
    # shared checkpoint folder so the counts and the rows below agree even if
    # an executor is lost and work is recomputed.
    sorted_df = tagged.withColumns(
        {"_part": F.shiftright(F.col("_rid"), 33), "_local": F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("_rid").checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the unpartitioned window here is over partitions, not rows.
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_part", "_local", "_offset")


def with_running_sums(df: DataFrame, group, order: list, sums: dict) -> DataFrame:
    """Add inclusive running sums of ``sums`` (name -> column) within each ``group`` in ``order``.

    A window partitioned by the group would put a whole group into one task,
    however large it is.  Instead the rows are range-sorted by group and
    order (a large group spans several partitions), summed inside each
    partition, and shifted by the totals of the same group in the partitions
    before them: a table of at most one row per partition and group.  As in
    ``with_global_rank`` the sorted rows are written to the checkpoint folder
    once, so partition totals and rows agree after a lost executor.  ``order``
    must be a total order within a group for the sums to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    group = list(group)
    values = {f"_v{i}": c for i, c in enumerate(sums.values())}
    staged = df.withColumns(values)
    tagged = staged.orderBy(*[F.col(g).asc_nulls_last() for g in group], *order).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    sorted_df = tagged.withColumns(
        {"_part": F.shiftright(F.col("_rid"), 33), "_local": F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("_rid").checkpoint(eager=True)
    inside = Window.partitionBy("_part", *group).orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sorted_df.withColumns({f"_l{v}": F.sum(v).over(inside) for v in values})
    totals = sorted_df.groupBy("_part", *group).agg(*[F.sum(v).alias(f"_t{v}") for v in values])
    # Per group, one row per partition it spans: bounded by the partition count.
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group)],
        *[F.coalesce(F.sum(f"_t{v}").over(before), F.lit(0)).cast(local.schema[f"_l{v}"].dataType).alias(f"_o{v}") for v in values],
    )
    cond = local["_part"] == offsets["_opart"]
    for i, g in enumerate(group):
        cond = cond & local[g].eqNullSafe(offsets[f"_og{i}"])
    joined = local.join(offsets, cond)
    out = joined.withColumns({name: F.col(f"_o{v}") + F.col(f"_l{v}") for name, v in zip(sums, values)})
    helper = ["_part", "_local", "_opart"] + [f"_og{i}" for i in range(len(group))]
    helper += [h for v in values for h in (v, f"_l{v}", f"_o{v}")]
    return out.drop(*helper)
