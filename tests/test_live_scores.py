"""Station sums that follow corrections, and demand scores kept up to date by a stream."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockflow.models import clustering, demand, features
from dockflow.operators import profile
from dockflow.plans import current, modelling
from dockflow.plans.inputs import load_zones
from dockflow.sources.rides import read_table
from dockflow.streaming import jobs
from tests.conftest import data_dir
from tests.handmade import zones

POINTS = {"A": (40.65, -73.95), "B": (40.75, -73.95), "C": (40.75, -73.80), None: (None, None)}


def delivery(ride, station, day, start="2024-10-05 08:00:00", rider="member"):
    lat, lng = POINTS[station]
    return (ride, "classic_bike", start, "2024-10-05 08:10:00", station, station, lat, lng, lat, lng, rider, datetime(2024, 10, day))


def land(spark, folder, rows):
    spark.createDataFrame(rows, jobs.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_a_correction_takes_back_the_old_share(spark, tmp_path):
    """Made-up deliveries: corrections move rides to other stations, repeat them, or come too late to count."""
    from dockflow.sources.zones import zone_polygons

    polygons = zone_polygons(zones(spark))
    waves = [
        [delivery("1", "A", 6), delivery("2", "A", 6, "2024-10-07 09:00:00"), delivery("3", "B", 6), delivery("4", None, 6)],
        [delivery("1", "B", 7, rider="casual"), delivery("2", "A", 6, "2024-10-07 09:00:00"), delivery("1", "C", 5)],
        [delivery("3", "C", 9), delivery("3", "B", 8), delivery("5", "C", 8)],
        [delivery("2", "B", 9)],
    ]
    for wave in waves:
        land(spark, tmp_path / "in", wave)
        found = jobs.current_profile_stream(spark, str(tmp_path / "in"), polygons, str(tmp_path / "out"))
    rows = {r["start_station_id"]: r for r in found.collect()}
    assert set(rows) == {"B", "C", None}  # A has lost both of its rides
    assert [(rows[s]["boro_name"], rows[s]["total_rides"], rows[s]["casual_rides"], rows[s]["rides_weekend"]) for s in ("B", "C", None)] == [
        ("Manhattan", 2, 1, 2), ("Queens", 2, 0, 2), (None, 1, 0, 1)
    ]
    assert (rows["B"]["start_lat"], rows["B"]["avg_distance"], rows[None]["start_lat"], rows[None]["avg_distance"]) == (40.75, 0.0, None, None)


def test_sums_return_to_what_they_were(spark):
    """Floating-point sums would keep a remainder."""
    rides = spark.range(200).selectExpr("'s' AS station", "id * 0.1 + 0.7 AS start_lat", "id / 3 AS start_lng", "sqrt(id) AS distance", "'member' AS member_casual", "8 AS hour", "true AS is_weekend", "1 AS weight")
    first, rest = rides.where("distance < 5"), rides.where("distance >= 5")
    keys = ["station"]
    before = profile.station_sums(first, keys, "weight")
    after = profile.add_sums(before, profile.station_sums(rest, keys, "weight"), keys)
    back = profile.add_sums(after, profile.station_sums(rest.withColumn("weight", F.lit(-1)), keys, "weight"), keys)
    assert after.first()["total_rides"] == 200
    assert back.collect() == before.collect() and back.schema == before.schema


def test_nearest_cluster_takes_the_lowest_number_on_a_tie(spark):
    stations = spark.createDataFrame([("a", 1.0, 0.0), ("b", 3.0, 0.0), ("c", 1.0, 4.0)], "start_station_id string, start_lat double, start_lng double")
    model = clustering.fit_clusters(stations, ["start_station_id"], k=3)
    points = [(1.0, 0.1, 1), (1.0, 3.0, 2), (9.0, 0.0, 3), (2.0, 0.0, 1), (1.0, 2.0, 1), (None, 0.0, None), (1.0, None, None)]
    table = spark.createDataFrame(points, "lat double, lng double, expected int")
    found = table.select("expected", clustering.nearest_cluster(model, F.col("lat"), F.col("lng")).alias("cluster")).collect()
    assert [r["cluster"] for r in found] == [r["expected"] for r in found]


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    """A folder with clusters and a demand model of three rounds."""
    folder = str(tmp_path_factory.mktemp("model"))
    stations = current.current_profile(spark, data_dir("sf0.001")).persist()
    clusters = clustering.fit_clusters(stations, modelling.PROFILE_KEYS)
    clusters.write().save(f"{folder}/cluster_model")
    clustered = stations.withColumn("cluster", clustering.nearest_cluster(clusters, F.col("start_lat"), F.col("start_lng")))
    train = features.demand_features(clustered, modelling.PROFILE_KEYS, with_cluster=True)
    demand.fit_demand_model(train, modelling.CLUSTERED_FEATURES, rounds=3).write().save(f"{folder}/demand_model")
    return folder


def test_live_scores_equal_scores_of_the_whole_month(spark, tmp_path, small_model):
    base = data_dir("sf0.001")
    raw, polygons = read_table(spark, base, "ride_current"), load_zones(spark, base)
    for days in ("day(ingested_at) < 12", "day(ingested_at) >= 12"):  # the job stops in between
        raw.where(days).coalesce(2).write.mode("append").parquet(str(tmp_path / "in"))
        live = jobs.live_demand_scores(spark, str(tmp_path / "in"), polygons, small_model, str(tmp_path / "out"))
    whole = modelling.score_with_stored_model(current.current_profile(spark, base), small_model)
    assert live.columns == ["start_station_id", "start_station_name", "boro_name", "total_rides", "cluster", "predicted_demand"]
    assert live.count() == whole.count() and live.exceptAll(whole).count() == 0
    assert live.where("cluster IS NOT NULL AND (predicted_demand IS NULL OR isnan(predicted_demand))").count() == 0


def test_no_deliveries_have_no_scores(spark, tmp_path, small_model):
    land(spark, tmp_path / "in", [])
    polygons = load_zones(spark, data_dir("sf0.001"))
    assert jobs.live_demand_scores(spark, str(tmp_path / "in"), polygons, small_model, str(tmp_path / "out")).count() == 0
