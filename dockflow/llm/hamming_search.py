"""Exact nearest neighbours of binary codes by Hamming distance."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.tables import saved, small

BITS = 64


def binary_code(vector: Column, dimensions: int, seed: int = 0) -> Column:
    """The sides of 64 random planes that ``vector`` lies on, as a long; NULL if it isn't ``dimensions`` numbers."""
    planes = np.random.default_rng(seed).standard_normal((dimensions, BITS))

    @F.arrow_udf("long")
    def code(vectors: pa.Array) -> pa.Array:
        usable = np.equal(vectors.value_lengths().fill_null(-1).to_numpy(), dimensions)
        values = vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
        codes, known = np.zeros(len(vectors), np.int64), usable.copy()
        known[usable] = np.isfinite(values).all(axis=1)
        sides = np.packbits(np.nan_to_num(values) @ planes > 0, axis=1)
        codes[usable] = np.ascontiguousarray(sides).view(np.int64).reshape(-1)
        return pa.array(codes, mask=~known)

    return code(vector)


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of ``count`` segments that cover a code."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _part(code: str, low: int, width: int) -> Column:
    return F.shiftrightunsigned(code, low).bitwiseAND((1 << width) - 1 if width < BITS else -1)


def _flips(spark: SparkSession, segments: list[tuple[int, int]], radius: int, most: int) -> DataFrame | None:
    """Segment and bits to flip for every value at ``radius``; None if there are more than ``most``."""
    if sum(math.comb(width, radius) for _, width in segments) > most:
        return None
    # A segment is about as wide as the logarithm of the number of codes, so there are not many more values than codes.
    values = spark.range(1 << max(width for _, width in segments)).where(F.bit_count("id") == radius)
    fitting = F.filter(F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(1 << width).alias("end")) for i, (_, width) in enumerate(segments)]), lambda s: F.col("id") < s.end)
    return values.select(F.explode(fitting).alias("s"), F.col("id").alias("flip")).select("s.segment", "flip")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows nearest to each query: query_id, rank (from 1), id, distance; equal distances rank by id.

    ``rows`` has id and code, ``queries`` has query_id and code; NULL codes are
    left out, and fewer rows than ``k`` are all returned.

    Codes are cut into segments, about as wide as the number of codes asks for.
    Round r looks up, for each query, all segment values that differ from its
    own in r bits.  A code not seen by then differs in at least r + 1 bits in
    every segment, so a query is done when its k-th distance is smaller than
    their sum; until then only codes within that distance are kept.  Queries for which that takes more look-ups than there are
    codes are compared with all codes.  Equal codes are looked up once and
    stand for their k smallest ids, so copies never crowd a segment value.
    """
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    kept = saved(rows.dropna(subset=["code"]).select("id", "code").withColumn("place", first).where(F.col("place") <= k), "search_rows")
    codes = saved(kept.where("place = 1").select("code", F.col("id").alias("first_id")), "search_codes")
    asked = saved(queries.dropna(subset=["code"]).select(F.col("code").alias("query"), F.lit(BITS).alias("bound")).distinct(), "search_queries")
    total = codes.count()
    segments = _segments(max(1, BITS // max(1, math.ceil(math.log2(total + 1)))))
    index = codes.select("*", F.posexplode(F.array(*[_part("code", *s) for s in segments])).alias("segment", "value"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    near = distance <= F.col("bound")
    best = F.row_number().over(Window.partitionBy("query").orderBy("distance", "first_id"))
    found, done, radius = None, [], 0
    while total and asked.count():
        flips = _flips(rows.sparkSession, segments, radius, total)
        if flips is None:
            met = codes.join(small(asked), near)
        else:
            values = asked.select("*", F.posexplode(F.array(*[_part("query", *s) for s in segments])).alias("segment", "value"))
            values = values.join(small(flips), "segment").withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
            met = values.join(index, (values["segment"] == index["segment"]) & (values["value"] == index["value"]) & near)
        met = met.select("query", "code", "first_id", distance.alias("distance"))
        if found is not None and flips is not None:
            met = met.union(found)
        found = saved(met.distinct().withColumn("place", best).where(F.col("place") <= k).drop("place"), "search_found")
        full = F.count("*") == min(k, total)
        covered = F.lit(flips is None) | (full & (F.max("distance") < len(segments) * (radius + 1)))
        bound = F.when(full, F.max("distance")).otherwise(BITS)
        state = saved(found.groupBy("query").agg(covered.alias("covered"), bound.alias("bound")), "search_state")
        finished = state.where("covered").select("query")
        done.append(found.join(finished, "query", "left_semi"))
        asked = asked.join(finished, "query", "left_anti").drop("bound").join(state.select("query", "bound"), "query", "left")
        asked = saved(asked.fillna(BITS), "search_queries")
        found = found.join(asked, "query", "left_semi")
        radius += 1

    if not done:
        return queries.join(rows, F.lit(False)).select("query_id", F.lit(0).alias("rank"), "id", F.lit(0).alias("distance"))
    nearest = done[0]
    for more in done[1:]:
        nearest = nearest.union(more)
    ranked = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    nearest = nearest.select("query", "code", "distance").join(kept, "code").withColumn("rank", ranked).where(F.col("rank") <= k)
    return queries.select("query_id", F.col("code").alias("query")).join(nearest, "query").select("query_id", "rank", "id", "distance")
