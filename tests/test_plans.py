"""Physical plans: no Python UDF, no Cartesian product, no unpartitioned window over rows, filters pushed down."""

import pytest

from dockflow.plans import current, history
from tests.conftest import data_dir

JOBS = {
    "history_profile": history.history_profile,
    "peak_hour_index": history.peak_hour_index,
    "distance_zscore": history.distance_zscore,
    "hourly_density": history.hourly_density,
    "top_distance": history.top_distance,
    "current_profile": current.current_profile,
    "station_zones": current.station_zones,
    "neighbour_density": current.neighbour_density,
    "station_pairs_within_radius": current.station_pairs_within_radius,
    "station_avg_cost": current.station_avg_cost,
    "zone_ride_mix": current.zone_ride_mix,
    "ride_validation": current.ride_validation,
    "station_hour_demand_current": current.station_hour_demand_current,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_slow_operators(spark, name):
    plan = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark):
    plan = plan_text(history.rides_of_station(spark, data_dir("sf0.001"), "QZ101"))
    assert "EqualTo(start_station_id,QZ101)" in plan


def test_profile_reads_only_needed_columns(spark):
    plan = plan_text(history.history_profile(spark, data_dir("sf0.001")))
    assert "boro_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_transfers_plan_never_gathers_rows(spark):
    from dockflow.operators import rebalance

    # Invented scored stations, one cluster holding most of them.
    rows = [(f"s{i}", f"S{i}", "X", float(i % 17), 1 if i % 4 else 2) for i in range(200)]
    scored = spark.createDataFrame(rows, "start_station_id string, start_station_name string, boro_name string, predicted_demand double, cluster int")
    out = rebalance.rebalancing_transfers(scored)
    out.collect()
    plan = plan_text(out)
    for slow in ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan


def test_rides_by_month_collapse_copies_and_keep_months_apart(spark, tmp_path):
    import glob
    from datetime import datetime

    from dockflow.sources.ride_table import publish_rides_by_month

    # Invented rides: each exported three times, over two months, one without a start time.
    rides = [(f"r{i}", datetime(2023, 1 + i % 2, 1 + i % 28, 8, 0) if i != 5 else None) for i in range(40)]
    rows = spark.createDataFrame(rides * 3, "ride_id string, started_at timestamp").repartition(6)
    out = publish_rides_by_month(rows, str(tmp_path / "rides"), months=2)
    assert out.count() == 40 and out.select("ride_id").distinct().count() == 40
    months = {r["start_month"] for r in out.select("start_month").distinct().collect()}
    assert months == {202301, 202302, None}
    for folder in glob.glob(str(tmp_path / "rides" / "start_month=*")):
        month = folder.rsplit("=", 1)[1]
        got = spark.read.parquet(folder).collect()
        assert all((r["started_at"] is None) == (month == "__HIVE_DEFAULT_PARTITION__") for r in got)


@pytest.mark.parametrize("job", [history.drop_outliers, current.station_centroids, current.station_avg_cost])
def test_rides_are_merged_once_for_all_jobs(spark, job):
    assert "hashpartitioning(ride_id" not in plan_text(job(spark, data_dir("sf0.001")))
