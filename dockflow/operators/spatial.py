"""Spatial joins: stations to borough polygons, and stations within a radius.

Spark has no geometry type, so both joins are written as equi-joins on a grid
key followed by an exact test.  Neither builds a Cartesian product: a point is
compared only with polygons whose bounding box shares its grid cell, and with
points in the 27 cubes around its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import NEIGHBOUR_EARTH_RADIUS_M, haversine_m


def station_centroids(rides: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Mean known start point per station: ``key, lng, lat``."""
    return rides.groupBy(key).agg(F.avg("start_lng").alias("lng"), F.avg("start_lat").alias("lat"))


def _crossings(rings: Column, x: Column, y: Column) -> Column:
    """Number of polygon edges a ray from (x, y) towards +x crosses, over all rings.

    An edge counts when its end points lie on opposite sides of the ray's
    height (half-open, so a vertex on the ray counts once) and it crosses to
    the right of the point.  An odd total means inside, which treats holes as
    outside.  Edges are consecutive vertices; rings repeat their first vertex.
    """

    def ring_count(ring):
        idx = F.sequence(F.lit(0), F.size(ring) - 2)

        def crosses(i):
            a = F.element_at(ring, i + 1)
            b = F.element_at(ring, i + 2)
            ax, ay, bx, by = a[0], a[1], b[0], b[1]
            straddles = (ay > y) != (by > y)
            x_at = ax + F.try_divide((y - ay) * (bx - ax), by - ay)
            return straddles & (x < x_at)

        return F.when(F.size(ring) >= 2, F.size(F.filter(idx, crosses))).otherwise(F.lit(0))

    return F.aggregate(F.transform(rings, ring_count), F.lit(0), lambda acc, n: acc + n)


def point_in_rings(rings: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies inside the polygon given by its rings (even-odd rule)."""
    return (_crossings(rings, x, y) % 2) == 1


BOX = ["min_lng", "min_lat", "max_lng", "max_lat"]


def _grid_cells(polygons: DataFrame, cell: float) -> DataFrame:
    """Each distinct bounding box once per grid cell it touches."""
    cx = F.sequence(F.floor(F.col("min_lng") / cell), F.floor(F.col("max_lng") / cell))
    cy = F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell))
    return (
        polygons.select(*BOX).distinct().select(*BOX, F.explode(cx).alias("_cx"), cy.alias("_cys"))
        .select("*", F.explode("_cys").alias("_cy"))
        .drop("_cys")
    )


def locate_points(points: DataFrame, polygons: DataFrame, x: str = "lng", y: str = "lat", cell: float = 0.01) -> DataFrame:
    """Left spatial join: each point with the ``boro_name`` of a polygon holding it.

    The join key is the grid cell of the point (``cell`` degrees); a polygon is
    listed under every cell its bounding box touches, so no containing polygon
    is missed.  Only boxes are copied into cells; a point in a box then meets the
    polygons of that box, where the ray-crossing test decides.  Where several polygons hold a point the lowest name wins; a point
    in none, or with a NULL coordinate, gets NULL.  No point is lost or
    repeated.  The polygon side is small per cell; Spark broadcasts it when its
    size, which it measures, is under the broadcast threshold.
    """
    cells = _grid_cells(polygons, cell)
    pts = points.withColumns(
        {"_cx": F.floor(F.col(x) / cell), "_cy": F.floor(F.col(y) / cell), "_pid": F.monotonically_increasing_id()}
    )
    px, py = pts[x], pts[y]
    cond = (
        (pts["_cx"] == cells["_cx"])
        & (pts["_cy"] == cells["_cy"])
        & (px >= cells["min_lng"])
        & (px <= cells["max_lng"])
        & (py >= cells["min_lat"])
        & (py <= cells["max_lat"])
    )
    boxed = pts.join(cells, cond, "left").select(*[pts[c] for c in points.columns], pts["_pid"], *[cells[c].alias(f"_{c}") for c in BOX])
    shapes = polygons.select(*[F.col(c).alias(f"_shape_{c}") for c in BOX], F.col("rings").alias("_rings"), F.col("boro_name").alias("_boro"))
    holds = [F.col(f"_{c}") == F.col(f"_shape_{c}") for c in BOX] + [point_in_rings(F.col("_rings"), F.col(x), F.col(y))]
    joined = boxed.join(shapes, holds, "left")
    return joined.groupBy("_pid", *points.columns).agg(F.min("_boro").alias("boro_name")).drop("_pid")


def station_zones(centroids: DataFrame, polygons: DataFrame, key: str = "start_station_id", cell: float = 0.01) -> DataFrame:
    """Borough of each station by the polygon holding its mean start point."""
    return locate_points(centroids.select(key, "lng", "lat"), polygons, cell=cell).select(key, "lng", "lat", "boro_name")


def rides_with_zone(rides: DataFrame, zones: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Each ride with its station's ``boro_name``; no ride added or lost.

    Stations are located once, not rides, and the per-station result is
    joined back by id (NULL-safe, so a missing id finds its own row).  The
    station table is one row per id; it is a hash join, broadcast by Spark
    only when its measured size allows.
    """
    z = zones.select(F.col(key).alias("_zkey"), "boro_name")
    out = rides.join(z, rides[key].eqNullSafe(z["_zkey"]), "left").drop("_zkey")
    return out


# ---------------------------------------------------------------- radius join


def _unit_xyz(lat: Column, lng: Column):
    phi = F.radians(lat)
    lmb = F.radians(lng)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def _cube_keys(points: DataFrame, key: str, lat: str, lng: str, side_m: float, earth_radius: float) -> DataFrame:
    x, y, z = _unit_xyz(F.col(lat), F.col(lng))
    scale = earth_radius / side_m
    return points.select(
        F.col(key),
        F.col(lat),
        F.col(lng),
        F.floor(x * scale).alias("_kx"),
        F.floor(y * scale).alias("_ky"),
        F.floor(z * scale).alias("_kz"),
    )


def pairs_within_radius(
    points: DataFrame,
    radius_m: float = 500.0,
    key: str = "start_station_id",
    lat: str = "lat",
    lng: str = "lng",
    earth_radius: float = NEIGHBOUR_EARTH_RADIUS_M,
    include_self: bool = False,
) -> DataFrame:
    """Ordered pairs of points closer than ``radius_m``: ``station_a, station_b, distance``.

    Points are placed on the sphere in 3-D and bucketed into cubes of side
    ``radius_m``.  A chord is never longer than its arc, so any pair under the
    radius lies in adjacent cubes: each point probes the 27 cubes around its
    own through an equi-join, and the exact great-circle distance decides.
    This holds at the poles and across the antimeridian.  Points with a NULL
    coordinate are left out.  With ``include_self`` a point pairs with itself.
    """
    known = points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    cubes = _cube_keys(known, key, lat, lng, radius_m, earth_radius)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = (
        cubes.select(
            F.col(key).alias("station_a"),
            F.col(lat).alias("_lat_a"),
            F.col(lng).alias("_lng_a"),
            F.explode(offsets).alias("_dx"),
            "_kx",
            "_ky",
            "_kz",
        )
        .select("*", F.explode(offsets).alias("_dy"))
        .select("*", F.explode(offsets).alias("_dz"))
        .select(
            "station_a",
            "_lat_a",
            "_lng_a",
            (F.col("_kx") + F.col("_dx")).alias("_kx"),
            (F.col("_ky") + F.col("_dy")).alias("_ky"),
            (F.col("_kz") + F.col("_dz")).alias("_kz"),
        )
    )
    targets = cubes.select(F.col(key).alias("station_b"), F.col(lat).alias("_lat_b"), F.col(lng).alias("_lng_b"), "_kx", "_ky", "_kz")
    joined = probes.join(targets, ["_kx", "_ky", "_kz"])
    dist = haversine_m("_lat_a", "_lng_a", "_lat_b", "_lng_b", earth_radius)
    out = joined.select("station_a", "station_b", dist.alias("distance")).where(F.col("distance") < radius_m)
    if not include_self:
        out = out.where(~F.col("station_a").eqNullSafe(F.col("station_b")))
    return out


def neighbour_density(
    points: DataFrame,
    radius_m: float = 500.0,
    key: str = "start_station_id",
    lat: str = "lat",
    lng: str = "lng",
    earth_radius: float = NEIGHBOUR_EARTH_RADIUS_M,
) -> DataFrame:
    """Per point with known coordinates: how many points lie under ``radius_m``, itself included."""
    known = points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull()).select(key, lng, lat)
    pairs = pairs_within_radius(known, radius_m, key, lat, lng, earth_radius, include_self=True)
    counts = pairs.groupBy("station_a").agg(F.count(F.lit(1)).alias("density"))
    return known.join(counts, F.col(key).eqNullSafe(F.col("station_a")), "left").select(key, lng, lat, F.coalesce("density", F.lit(0)).cast("bigint").alias("density"))

