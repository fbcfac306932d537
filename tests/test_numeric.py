"""Small numeric cases for the statistics and rebalancing operators."""

import statistics

import pytest
from pyspark.sql import functions as F

from dockflow.functions import dollar_text, normal_quantile, short_label, wrap_words
from dockflow.operators import rebalance, stats


def test_zscore_and_outliers(spark):
    rows = [(f"s{i}", 1.0) for i in range(11)] + [("big", 13.0), ("none", None)]
    df = spark.createDataFrame(rows, "start_station_id string, avg_distance double")
    z = {r[0]: r[1] for r in stats.zscore(df).select("start_station_id", "z_score").collect()}
    assert z["s0"] == pytest.approx(-0.288675, abs=1e-6)
    assert z["big"] == pytest.approx(3.175426, abs=1e-6)
    assert z["none"] is None
    kept = {r[0] for r in stats.drop_outliers(df).collect()}
    assert kept == {f"s{i}" for i in range(11)}


def test_zscore_constant_values(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", None)], "start_station_id string, avg_distance double")
    z = {r[0]: r[1] for r in stats.zscore(df).select("start_station_id", "z_score").collect()}
    assert z == {"a": 0.0, "b": 0.0, "c": None}


@pytest.mark.parametrize("method,tol", [("exact", 1e-6), ("binned", 1e-3)])
def test_kernel_density(spark, method, tol):
    df = spark.createDataFrame([("x", h) for h in (3, 8, 8, 17, 17)], "g string, hour int")
    dens = stats.kernel_density(df, "hour", "g", points=15, method=method)
    got = {round(r["x"], 9): r["density"] for r in dens.collect()}
    # With 15 grid points from 3 to 17 the grid holds every integer hour.
    assert got[8.0] == pytest.approx(0.052001, abs=tol)
    assert got[17.0] == pytest.approx(0.042871, abs=tol)


def test_density_drops_small_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 3), (None, 2), (None, 4)], "g string, hour int")
    groups = {r[0] for r in stats.kernel_density(df, "hour", "g", points=5).select("g").distinct().collect()}
    assert groups == {"a", None}


def test_rmse_and_residuals(spark):
    df = spark.createDataFrame(
        [(str(i), float(a), float(p)) for i, (a, p) in enumerate([(10, 12), (20, 19), (30, 30), (40, 36)])],
        "k string, actual double, predicted_demand double",
    )
    r = stats.rmse_report(df).first()
    assert (r["rows"], r["rmse"], r["baseline_rmse"]) == (4, pytest.approx(2.291288, abs=1e-6), pytest.approx(11.180340, abs=1e-6))
    res = sorted(x[0] for x in stats.residuals(df, ["k"]).select("residual").collect())
    assert res == [-2.0, 0.0, 1.0, 4.0]


def test_residual_qq(spark):
    df = spark.createDataFrame([("a", -2.0), ("b", 1.0), ("c", 0.0), ("d", 4.0)], "k string, residual double")
    out = {r["k"]: r for r in stats.residual_qq(df, ["k"]).collect()}
    assert out["a"]["theoretical"] == pytest.approx(-1.049131, abs=1e-6)
    assert out["c"]["theoretical"] == pytest.approx(-0.299307, abs=1e-6)
    assert out["d"]["theoretical"] == pytest.approx(1.049131, abs=1e-6)
    assert out["a"]["slope"] == pytest.approx(1.667927, abs=1e-6)
    assert out["a"]["intercept"] == pytest.approx(0.625, abs=1e-9)


def test_residual_qq_large_uses_half(spark):
    n = 37
    df = spark.createDataFrame([(f"k{i:02d}", float((i * 7) % 11)) for i in range(n)], "k string, residual double")
    out = sorted(stats.residual_qq(df, ["k"]).collect(), key=lambda r: (r["residual"], r["k"]))
    nd = statistics.NormalDist()
    for i, r in enumerate(out, start=1):
        assert r["theoretical"] == pytest.approx(nd.inv_cdf((i - 0.5) / n), abs=1e-12)


def test_normal_quantile_against_stdlib(spark):
    ps = [1e-300, 1e-20, 1e-5, 0.02425, 0.1, 0.425, 0.5, 0.575, 0.9, 0.97575, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile("p")).collect()]
    nd = statistics.NormalDist()
    for p, q in zip(ps, got):
        assert q == pytest.approx(nd.inv_cdf(p), rel=1e-12, abs=1e-12)
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double").select(normal_quantile("p")).collect()
    assert [r[0] for r in edge] == [None, None, None]


def test_rebalancing(spark):
    rows = [(f"s{i}", "n", "b", 1, float(p)) for i, p in enumerate([10, 20, 30, 60])]
    scored = spark.createDataFrame(rows, "start_station_id string, start_station_name string, boro_name string, cluster int, predicted_demand double")
    sur = {r["start_station_id"]: r["bike_to_move"] for r in rebalance.surplus_stations(scored).collect()}
    dfc = {r["start_station_id"]: r["bike_to_receive"] for r in rebalance.deficit_stations(scored).collect()}
    assert sur == {"s0": 20.0, "s1": 10.0}
    assert dfc == {"s3": 30.0}
    plan = rebalance.rebalancing_plan(scored).collect()
    assert sorted((r["start_station_id"], r["side"], r["amount"]) for r in plan) == [
        ("s0", "surplus", 20.0), ("s1", "surplus", 10.0), ("s3", "deficit", 30.0)]


def test_text_columns(spark):
    df = spark.createDataFrame(
        [("Central Ave & Central Plaza", "Manhattan", 1234.5), ("Averyveryverylongword x y", None, -3.2), ("  a   b ", "Q", 0.0),
         ("x", "Q", 0.004), ("y", "Q", 1234567.891), ("z", "Q", None)],
        "name string, boro string, amount double",
    )
    got = df.select(short_label("name", "boro").alias("l"), wrap_words("name").alias("w"), dollar_text("amount").alias("d")).collect()
    assert got[0]["l"] == "Cent. Ave & Central Plaza\n(Manhattan)"
    assert got[0]["w"] == "Central Ave &\nCentral Plaza"
    assert got[1]["l"] == "Averyveryverylongword x y\n(NA)"
    assert got[1]["w"] == "Averyveryverylongword\nx y"
    assert got[2]["w"] == "a b"
    assert [r["d"] for r in got] == ["$1,234.50", "-$3.20", "$0.00", "$0.00", "$1,234,567.89", None]


def test_shuffle_partitions_follow_data_size(spark, tmp_path):
    from dockflow.config import input_bytes, recommended_settings, shuffle_partitions_for

    assert shuffle_partitions_for(100 * 1024**4) == 409_600
    assert shuffle_partitions_for(10) == 200
    settings = recommended_settings(data_bytes=10 * 1024**4)
    assert settings["spark.sql.shuffle.partitions"] == "40960"
    (tmp_path / "a").write_bytes(b"x" * 1000)
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "c").write_bytes(b"y" * 24)
    assert input_bytes(spark, str(tmp_path)) == 1024


@pytest.mark.parametrize("rides", [10**5, 10**7, 10**9])
def test_binned_density_keeps_its_bound_at_any_size(spark, rides):
    shares = [1, 1, 1, 1, 2, 4, 9, 18, 24, 15, 12, 13, 15, 16, 17, 20, 26, 32, 27, 19, 13, 9, 6, 3]
    rows = [("day", hour, rides * share // sum(shares)) for hour, share in enumerate(shares)] + [("one hour", 7, rides)]
    counts = spark.createDataFrame(rows, "g string, hour int, _w long")
    exact, binned = (
        {(r["g"], r["point"]): r["density"] for r in stats.count_density(counts, "hour", "g", method=method).collect()}
        for method in ("exact", "binned")
    )
    assert exact.keys() == binned.keys()
    for group in ("day", "one hour"):
        peak = max(d for (g, _), d in exact.items() if g == group)
        assert max(abs(d - binned[key]) for key, d in exact.items() if key[0] == group) <= 1e-3 * peak
    # All rides in one hour: no deviation, so the bandwidth follows from the hour itself.
    at_peak = 1 / (0.9 * 7 * rides**-0.2 * (2 * 3.141592653589793) ** 0.5)
    assert max(d for (g, _), d in exact.items() if g == "one hour") == pytest.approx(at_peak, rel=0.2)
