"""Laws that hold for any input: distance, radius join, split, density."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.geo import NEIGHBOUR_EARTH_RADIUS_M, haversine_m
from dockflow.models.split import train_test_split
from dockflow.operators import spatial, stats

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
lat = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
lng = st.floats(min_value=-180, max_value=180, allow_nan=False)


def _hav(a, b, c, d, r=NEIGHBOUR_EARTH_RADIUS_M):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, x)))


@SETTINGS
@given(st.lists(st.tuples(lat, lng, lat, lng), min_size=1, max_size=20))
def test_distance_symmetric_and_zero(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    out = df.select(
        haversine_m("a", "b", "c", "d").alias("ab"), haversine_m("c", "d", "a", "b").alias("ba"), haversine_m("a", "b", "a", "b").alias("aa")
    ).collect()
    for r in out:
        assert math.isclose(r["ab"], r["ba"], rel_tol=1e-12, abs_tol=1e-6)
        assert r["aa"] == 0.0


def test_distance_null_stays_null(spark):
    df = spark.createDataFrame([(40.0, -73.0, None, None)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d")).first()[0] is None


# Clusters of points near a few places, including the poles and the antimeridian.
centres = st.sampled_from([(40.7, -73.9), (89.999, 10.0), (-89.999, -170.0), (0.0, 179.999), (0.0, -179.999), (51.5, 0.0)])
offset = st.floats(min_value=-0.01, max_value=0.01, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(centres, offset, offset), min_size=1, max_size=40), st.sampled_from([100.0, 500.0, 1500.0]))
def test_radius_join_equals_brute_force(spark, pts, radius):
    rows = [(f"p{i}", max(-90.0, min(90.0, c[0] + a)), ((c[1] + b + 180.0) % 360.0) - 180.0) for i, (c, a, b) in enumerate(pts)]
    rows.append(("nowhere", None, None))
    df = spark.createDataFrame(rows, "start_station_id string, lat double, lng double")
    got = {(r[0], r[1]) for r in spatial.pairs_within_radius(df, radius).collect()}
    known = [r for r in rows if r[1] is not None]
    want, boundary = set(), set()
    for a in known:
        for b in known:
            if a[0] != b[0]:
                d = _hav(a[1], a[2], b[1], b[2])
                if abs(d - radius) < 1e-6:
                    boundary.add((a[0], b[0]))
                elif d < radius:
                    want.add((a[0], b[0]))
    assert got - boundary == want
    dens = {r[0]: r[3] for r in spatial.neighbour_density(df, radius).collect()}
    assert "nowhere" not in dens
    for k, _, _ in known:
        assert dens[k] == 1 + sum(1 for a, b in got if a == k)


@SETTINGS
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=7), st.sampled_from([0.5, 0.8, 0.33]))
def test_split_exact_and_partition_independent(spark, n, parts, fraction):
    df = spark.createDataFrame([(f"st{i:03d}",) for i in range(n)], "start_station_id string")
    a = {r[0]: r[1] for r in train_test_split(df.repartition(parts), ["start_station_id"], fraction, 123).collect()}
    b = {r[0]: r[1] for r in train_test_split(df.coalesce(1), ["start_station_id"], fraction, 123).collect()}
    assert a == b
    assert len(a) == n
    assert sum(a.values()) == math.floor(fraction * n)


def test_split_depends_on_seed(spark):
    df = spark.createDataFrame([(f"st{i:03d}",) for i in range(200)], "start_station_id string")
    a = {r[0]: r[1] for r in train_test_split(df, ["start_station_id"], 0.8, 123).collect()}
    b = {r[0]: r[1] for r in train_test_split(df, ["start_station_id"], 0.8, 7).collect()}
    assert a != b


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=23), min_size=2, max_size=200))
def test_binned_density_close_to_exact(spark, hours):
    df = spark.createDataFrame([("g", h) for h in hours] + [("g", 0), ("g", 23)], "g string, hour int")
    exact = {r["point"]: r["density"] for r in stats.kernel_density(df, "hour", "g", 512, "exact").collect()}
    binned = {r["point"]: r["density"] for r in stats.kernel_density(df, "hour", "g", 512, "binned").collect()}
    peak = max(exact.values())
    assert set(exact) == set(binned) == set(range(1, 513))
    assert all(abs(exact[p] - binned[p]) <= 1e-3 * peak for p in exact)


def test_global_rank_with_hot_value(spark):
    from dockflow.operators.ranking import with_global_rank

    # A third of the rows share one value; ties are broken by the key.
    rows = [(f"k{i:04d}", 0.0 if i % 3 == 0 else float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    ranked = with_global_rank(df, [F.col("v").asc(), F.col("k").asc()], "r").collect()
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert {r["k"]: r["r"] for r in ranked} == expected
