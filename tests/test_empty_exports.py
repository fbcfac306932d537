"""Exports without a ride: every job returns an empty or a defined result."""

import pytest

from dockflow.plans import current, csv, history
from dockflow.sources.rides import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("ride_history", "ride_current", "ride_csv_lines"):
        read_table(spark, data_dir("sf0.001"), table).limit(0).write.parquet(str(folder / f"{table}.parquet"))
    for table in ("zone_shapes", "ride_tariff"):
        read_table(spark, data_dir("sf0.001"), table).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    history.history_rides, history.history_station_profile, history.peak_hour_index, history.station_hourly_rides, history.distance_zscore,
    history.drop_outliers, history.top_distance, history.longest_ride_stations, history.hourly_density, history.hourly_density_binned,
    history.stations_per_borough, history.mean_distance_by_station, history.mean_distance_by_borough, history.ride_distance,
    history.ride_calendar, history.rides_of_station, history.rides_of_borough,
    current.current_rides, current.current_station_profile, current.station_zones, current.station_labels, current.neighbour_density,
    current.station_avg_cost, current.ride_validation, csv.csv_rides, csv.csv_rides_dedup, csv.csv_quarantine,
])
def test_no_rides_give_no_rows(spark, empty_dir, job):
    found, usual = job(spark, empty_dir), job(spark, data_dir("sf0.001"))
    assert found.count() == 0
    assert found.dtypes == usual.dtypes


def test_no_rides_have_no_stations(spark, empty_dir):
    assert [tuple(r) for r in history.distinct_station_count(spark, empty_dir).collect()] == [(0,)]
