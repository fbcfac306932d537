"""Borough boundaries to a polygon table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RINGS_TYPE = "array<array<array<double>>>"
MULTI_TYPE = "array<array<array<array<double>>>>"


def zone_polygons(zones: DataFrame) -> DataFrame:
    """One row per polygon: ``zone_id, boro_name, part, rings`` and a bounding box.

    ``coordinates`` holds GeoJSON text; a Polygon is a list of rings and a
    MultiPolygon a list of polygons, so each is parsed with its own type.
    Parts of a MultiPolygon are numbered from 1 in stored order.  Each vertex is
    ``[lng, lat]`` and the first ring is the outer one.
    """
    parts = F.when(
        F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", MULTI_TYPE)
    ).otherwise(F.array(F.from_json("coordinates", RINGS_TYPE)))
    exploded = zones.select("zone_id", "boro_name", F.posexplode(parts).alias("pos", "rings"))
    vertices = F.flatten(F.col("rings"))
    return exploded.select(
        F.col("zone_id").cast("bigint"),
        "boro_name",
        (F.col("pos") + 1).cast("int").alias("part"),
        "rings",
        F.array_min(F.transform(vertices, lambda v: v[0])).alias("min_lng"),
        F.array_min(F.transform(vertices, lambda v: v[1])).alias("min_lat"),
        F.array_max(F.transform(vertices, lambda v: v[0])).alias("max_lng"),
        F.array_max(F.transform(vertices, lambda v: v[1])).alias("max_lat"),
    )
