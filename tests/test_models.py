"""Model laws: cluster membership and numbering, fit quality, scoring keeps rows."""

import math
import threading

import pytest
from pyspark.sql import functions as F

from dockflow.models import clustering, hourly
from dockflow.plans import history, modelling
from tests.conftest import data_dir


def test_clusters_nearest_centre_and_mean(spark):
    rows = [(f"s{i}", 40.6 + (i % 7) * 0.03 + (i % 3) * 0.001, -74.0 + (i % 5) * 0.05) for i in range(60)]
    rows.append(("nopoint", None, -73.9))
    df = spark.createDataFrame(rows, "start_station_id string, start_lat double, start_lng double")
    out = clustering.cluster_stations(df).collect()
    assert len(out) == 60
    centres = sorted({(r["cluster"], r["centre_lat"], r["centre_lng"]) for r in out})
    assert [c[0] for c in centres] == [1, 2, 3, 4, 5]
    assert [(c[1], c[2]) for c in centres] == sorted((c[1], c[2]) for c in centres)
    pts = {r[0]: (r[1], r[2]) for r in rows}
    for r in out:
        lat, lng = pts[r["start_station_id"]]
        d = [(lat - c[1]) ** 2 + (lng - c[2]) ** 2 for c in centres]
        assert d[r["cluster"] - 1] <= min(d) + 1e-12
    for c in centres:
        members = [pts[r["start_station_id"]] for r in out if r["cluster"] == c[0]]
        assert abs(sum(m[0] for m in members) / len(members) - c[1]) < 1e-6
        assert abs(sum(m[1] for m in members) / len(members) - c[2]) < 1e-6
    again = sorted((r["start_station_id"], r["cluster"]) for r in clustering.cluster_stations(df.repartition(3)).collect())
    assert again == sorted((r["start_station_id"], r["cluster"]) for r in out)


@pytest.mark.slow
def test_fits_beat_the_mean_and_scoring_keeps_rows(spark):
    base = data_dir("sf0.01")
    for job in (modelling.demand_model_baseline_fit, modelling.demand_model_clustered_fit):
        r = job(spark, base).first()
        assert math.isfinite(r["test_rmse"]) and r["test_rmse"] < r["baseline_rmse"]
        assert r["train_rows"] == math.floor(0.8 * (r["train_rows"] + r["test_rows"]))
    scored = modelling.score_current_stations(spark, base)
    profile = modelling.current_profile(spark, base)
    assert scored.count() == profile.count()
    keys = ["start_station_id", "start_station_name", "boro_name"]
    assert scored.select(*keys).distinct().count() == profile.count()
    bad = scored.where(F.col("cluster").isNotNull() & (F.col("predicted_demand").isNull() | F.isnan("predicted_demand")))
    assert bad.count() == 0
    nulls = profile.where(F.col("start_lat").isNull() | F.col("start_lng").isNull()).count()
    assert scored.where(F.col("cluster").isNull()).count() == nulls


@pytest.mark.slow
def test_rebalancing_plan_balances(spark):
    from dockflow.plans import reports

    plan = reports.rebalancing_plan(spark, data_dir("sf0.01"))
    sums = plan.groupBy("cluster", "side").agg(F.sum("amount").alias("a")).collect()
    by = {}
    for r in sums:
        by.setdefault(r["cluster"], {})[r["side"]] = r["a"]
    for c, sides in by.items():
        assert math.isclose(sides.get("surplus", 0.0), sides.get("deficit", 0.0), rel_tol=1e-9, abs_tol=1e-9)


def test_demand_features_shape(spark):
    feats = modelling.demand_features(spark, data_dir("sf0.001"))
    prof = history.history_profile(spark, data_dir("sf0.001"))
    assert feats.count() == prof.count()
    assert dict(feats.dtypes)["label"] == "double"


@pytest.mark.slow
def test_model_scored_transfers_give_each_donor_its_surplus(spark):
    from dockflow.operators import rebalance
    from dockflow.plans import reports

    base = data_dir("sf0.01")
    moves = reports.rebalancing_transfers(spark, base)
    assert "distance_m" in moves.columns
    assert moves.where(F.col("distance_m").isNotNull() & (F.col("distance_m") < 0)).count() == 0
    scored = modelling.scored_current_stations(spark, base)
    plan = rebalance.rebalancing_plan(scored)
    sent = {
        (r["from_station_id"], r["from_station_name"], r["from_boro_name"]): r["b"]
        for r in moves.groupBy("from_station_id", "from_station_name", "from_boro_name").agg(F.sum("bikes").alias("b")).collect()
    }
    donors = plan.where(F.col("side") == "surplus").collect()
    assert donors
    for d in donors:
        key = (d["start_station_id"], d["start_station_name"], d["boro_name"])
        assert math.isclose(sent.get(key, 0.0), d["amount"], rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.slow
def test_full_report_run_publishes_every_table(spark):
    from dockflow.plans import reports

    out = {r["table"]: r["rows"] for r in reports.full_report_run(spark, data_dir("sf0.01")).collect()}
    expected = {
        "history_station_profile", "distinct_station_count", "stations_per_borough",
        "mean_distance_by_borough", "longest_ride_stations", "hourly_density", "station_hourly_rides", "model_report",
        "baseline_model_report", "model_diagnostics", "station_ride_mix", "zone_ride_mix",
        "scored", "station_hour_demand_current", "cluster_demand", "surplus", "deficit", "imbalance_by_zone",
        "lowest_demand", "highest_demand", "plan", "transfers", "transfers_by_borough", "hotspot_locations", "hotspot_density",
        "station_avg_cost", "station_revenue", "zone_revenue", "top_revenue", "top_revenue_by_zone", "revenue_report",
    }
    assert set(out) == expected
    assert out["history_station_profile"] == history.history_profile(spark, data_dir("sf0.01")).count()
    assert out["model_report"] == 1 and out["distinct_station_count"] == 1
    assert out["plan"] == out["surplus"] + out["deficit"]
    assert out["transfers"] <= out["plan"]


def test_clusters_do_not_depend_on_partitions(spark):
    points = spark.range(20_000).selectExpr("CAST(id AS string) AS start_station_id", "40.6 + 0.3 * rand(1) AS start_lat", "-74 + 0.3 * rand(2) AS start_lng")
    rows = [tuple(r) for r in points.collect()]
    df = spark.createDataFrame(rows, points.schema)
    found = [{r[0]: r[1:] for r in clustering.cluster_stations(df.repartition(n)).collect()} for n in (1, 3, 7)]
    for other in found[1:]:
        assert all(found[0][k][0] == v[0] and found[0][k][1:] == pytest.approx(v[1:], abs=1e-9) for k, v in other.items())


@pytest.mark.slow
def test_diagnostics_hold_the_errors_of_the_reports(spark):
    base = data_dir("sf0.001")
    found = modelling.demand_model_diagnostics(spark, base).groupBy("model").agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(F.pow("residual", F.lit(2)))).alias("rmse"), F.collect_set("start_station_id").alias("ids")
    )
    found = {r["model"]: r for r in found.collect()}
    for name, fit in (("baseline", modelling.demand_model_baseline_fit), ("clustered", modelling.demand_model_clustered_fit)):
        report = fit(spark, base).first()
        assert found[name]["rows"] == report["test_rows"]
        assert math.isclose(found[name]["rmse"], report["test_rmse"], rel_tol=1e-9)
    held_out = modelling.train_test_split(spark, base).where("NOT in_train").collect()
    assert set(found["baseline"]["ids"]) == {r["start_station_id"] for r in held_out}


def test_hourly_shares_add_up_and_lean_on_the_whole_day(spark):
    counts = [("a", 8, 300), ("b", 8, 100), ("b", 17, 200), (None, 17, 400)]
    shares = hourly.station_shares(spark.createDataFrame(counts, "start_station_id string, hour_of_day int, rides long"), prior=100.0)
    found = {r["start_station_id"]: r["shares"] for r in shares.collect()}
    assert all(math.isclose(sum(s[h] for s in found.values()), 1.0) for h in range(24))
    assert math.isclose(found["a"][8], (300 + 100 * 0.3) / 500)
    assert math.isclose(found["a"][17], 100 * 0.3 / 700)
    assert math.isclose(found[None][0], 0.4)


def test_both_models_are_fitted_side_by_side(monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def fit(folder):
        return lambda spark, base_dir: together.wait() >= 0 and folder

    monkeypatch.setattr(modelling, "training_profile", lambda spark, base_dir: None)
    monkeypatch.setattr(modelling, "fit_baseline_model", fit("first"))
    monkeypatch.setattr(modelling, "fit_clustered_model", fit("clustered"))
    assert modelling.fit_both_models(None, "rides") == ("first", "clustered")
