"""Hand-sized rides with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from dockflow.operators import enrich, profile, rebalance, revenue, spatial, stations
from dockflow.sources import current_rides, tariff_table, zone_polygons
from tests.handmade import raw_current, tariff, zones


@pytest.fixture(scope="module")
def rides(spark):
    return current_rides(raw_current(spark)).persist()


def by_id(df, key="ride_id"):
    return {r[key]: r for r in df.collect()}


def test_distance_duration_cost(spark, rides):
    cost = by_id(revenue.ride_cost(enrich.with_distance(rides), tariff_table(tariff(spark))))
    expected = {
        "1": (1113.195, 10.5, 8.57),
        "2": (843.317, 20.0, 4.80),
        "3": (0.0, 45.0, 4.79),
        "4": (None, 10.0, 0.0),
        "5": (2226.390, 5.0, None),
        "6": (1102.063, 10.0, 2.40),
        "7": (1146.591, -5.0, 2.99),
        "8": (None, None, None),
        "9": (1113.195, 15.0, 3.60),
    }
    for rid, (dist, minutes, price) in expected.items():
        row = cost[rid]
        for got, want in ((row["distance"], dist), (row["total_time"], minutes), (row["cost"], price)):
            if want is None:
                assert got is None, (rid, row)
            else:
                assert got == pytest.approx(want, abs=1e-3), (rid, row)


def test_profile_and_zones(spark, rides):
    polys = zone_polygons(zones(spark))
    z = spatial.station_zones(spatial.station_centroids(rides), polys)
    with_zone = spatial.rides_with_zone(rides, z)
    prof = by_id(profile.station_profile(with_zone, ["start_station_id", "boro_name"]), "start_station_id")
    idx = by_id(profile.peak_hour_index(rides), "start_station_id")
    cost = revenue.station_avg_cost(revenue.ride_cost(rides, tariff_table(tariff(spark))))
    avg_cost = by_id(cost, "start_station_id")
    expected = {
        "5905.10": (5, 1045.726, 2, 3, 2, 8, 2, "Manhattan", 4.54),
        "6002.03": (2, 1124.327, 1, 1, 0, 23, 1, "Brooklyn", 2.695),
        "7001.01": (1, None, 1, 0, 0, None, None, None, None),
        "": (1, 1113.195, 0, 1, 1, 12, 1, "Queens", 3.60),
    }
    assert set(prof) == set(expected)
    for sid, (n, dist, cas, mem, wkd, peak, pidx, boro, acost) in expected.items():
        p = prof[sid]
        assert p["total_rides"] == n
        assert (p["avg_distance"] is None) if dist is None else p["avg_distance"] == pytest.approx(dist, abs=1e-3)
        assert (p["casual_rides"], p["member_rides"], p["rides_weekend"], p["peak_hour"]) == (cas, mem, wkd, peak)
        assert idx[sid]["peak_index"] == pidx
        assert p["boro_name"] == boro
        c = avg_cost[sid]["avg_cost"]
        assert (c is None) if acost is None else c == pytest.approx(acost, abs=1e-9)


def test_zone_polygons_parts(spark):
    polys = zone_polygons(zones(spark)).collect()
    parts = sorted((r["boro_name"], r["part"], len(r["rings"])) for r in polys)
    assert parts == [("Bronx", 1, 1), ("Brooklyn", 1, 1), ("Manhattan", 1, 2), ("Queens", 1, 1), ("Queens", 2, 1)]
    queens2 = [r for r in polys if r["boro_name"] == "Queens" and r["part"] == 2][0]
    assert (queens2["min_lng"], queens2["min_lat"], queens2["max_lng"], queens2["max_lat"]) == (-73.88, 40.60, -73.75, 40.64)


def test_hole_and_no_zone(spark):
    polys = zone_polygons(zones(spark))
    pts = spark.createDataFrame(
        [("hole", -73.96, 40.80), ("manhattan", -74.0, 40.85), ("none", -73.70, 40.70), ("null", None, None),
         ("concave_gap", -73.8231, 40.89), ("bronx", -73.85, 40.82)],
        "start_station_id string, lng double, lat double",
    )
    got = {r["start_station_id"]: r["boro_name"] for r in spatial.station_zones(pts, polys).collect()}
    assert got == {"hole": None, "manhattan": "Manhattan", "none": None, "null": None, "concave_gap": None, "bronx": "Bronx"}


def test_calendar_and_times(spark, rides):
    cal = by_id(enrich.ride_calendar(rides))
    assert (cal["1"]["hour"], cal["1"]["weekday"], cal["1"]["is_weekend"]) == (8, "Saturday", True)
    assert (cal["6"]["weekday"], cal["6"]["is_weekend"]) == ("Friday", False)
    assert (cal["8"]["hour"], cal["8"]["weekday"], cal["8"]["is_weekend"]) == (None, None, None)


def test_history_time_forms(spark):
    from dockflow.functions import parse_history_time

    df = spark.createDataFrame(
        [("1/5/2023 7:05",), ("12/25/2023 17:05:09",), ("7/4/23 9:15",), ("2/30/2023 1:00",), ("13/45/2023 25:61",),
         ("",), ("NA",), ("2023-07-04 10:00:00",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(F.date_format(parse_history_time("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2023-01-05 07:05:00", "2023-12-25 17:05:09"] + [None] * 7


def test_a_missing_station_id_is_a_station(spark):
    points = spark.createDataFrame([("a", -73.9, 40.7), (None, -73.9, 40.7), ("far", -73.0, 40.7)], "start_station_id string, lng double, lat double")
    density = {r["start_station_id"]: r["density"] for r in spatial.neighbour_density(points).collect()}
    assert density == {"a": 2, None: 2, "far": 1}
    assert {(r["station_a"], r["station_b"]) for r in spatial.pairs_within_radius(points).collect()} == {("a", None), (None, "a")}
    top = spark.createDataFrame([(None, 9.0), ("far", 8.0)], "start_station_id string, avg_distance double")
    assert {r["start_station_id"] for r in rebalance.hotspot_locations(top, points).collect()} == {None, "far"}
    rides = spark.createDataFrame([(None, "Pier", "X"), ("a", "Lake", "X")], "start_station_id string, start_station_name string, boro_name string")
    assert [tuple(r) for r in stations.longest_ride_stations(rides, top).collect()] == [(None, "Pier", "X", 9.0)]
