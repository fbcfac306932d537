"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.tables import saved


def _positions(rows: DataFrame, groups: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Add ``_position`` (1-based rank) and ``_total`` (rows) within ``groups``, ordered by bucket and then ``order``.

    Ranks are counted inside small buckets and shifted by the number of rows in
    the buckets before, so no task ever holds a whole group.
    """
    sizes = rows.groupBy(*groups, bucket).agg(F.count("*").alias("_in_bucket"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *groups,
        bucket,
        F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_bucket").over(whole).alias("_total"),
    )
    within = F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(*order))
    return (
        rows.withColumn("_within", within)
        .join(sizes, [*groups, bucket])
        .withColumn("_position", F.col("_before") + F.col("_within"))
        .drop("_before", "_within")
    )


def interleaved_shards(rows: DataFrame, shards: int = 16, source: str = "source", seed: int = 17) -> DataFrame:
    """Give every row a ``shard`` (0 to ``shards`` - 1) and a ``slot`` in it, each shard mixing the sources alike.

    Rows are shuffled by a seeded hash and ranked within their source; sorting
    all rows by rank divided by source size interleaves the sources in
    proportion, and equal cuts of that order are the shards.  Row counts of
    shards differ by at most one, and slots run from 0 without gaps.

    A NULL source is a source of its own.  Equal rows are separate rows, and
    interchangeable.  Columns already named ``shard`` or ``slot`` are replaced.
    An empty input gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    buckets = 4 * math.isqrt(max(total, 1)) + 1
    shuffled = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]).alias("_hash"),
    ).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    ranked = _positions(shuffled, ["_source"], "_bucket", [F.col("_hash")])
    # Each source starts at a place of its own, or all rare sources would meet in the middle.
    start = (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    share = (F.col("_position") - start) / F.col("_total")
    ranked = saved(
        ranked.select("_row", "_source", "_hash", share.alias("_share")).withColumn(
            "_slice", F.floor(F.col("_share") * buckets)
        ),
        "interleaved_shards",
    )
    ordered = _positions(ranked.withColumn("_all", F.lit(0)), ["_all"], "_slice", [F.col("_share"), F.col("_hash"), F.col("_source")])
    return (
        ordered.withColumn("shard", F.expr(f"int((_position - 1) * {shards} div _total)"))
        .withColumn("slot", F.expr(f"_position - 1 - (shard * _total + {shards - 1}) div {shards}"))
        .select("_row.*", "shard", "slot")
    )
