"""Each job's result equals the DuckDB SQL that states it, at the sf0.01 scale."""

import pytest

from dockflow.plans import csv, current, forecast, history, modelling, network, trends
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "history_rides": (history.history_rides, history.HISTORY_RIDES_SQL),
    "history_station_profile": (history.history_station_profile, history.HISTORY_STATION_PROFILE_SQL),
    "peak_hour_index": (history.peak_hour_index, history.PEAK_HOUR_INDEX_SQL),
    "station_hourly_rides": (history.station_hourly_rides, history.STATION_HOURLY_RIDES_SQL),
    "distance_zscore": (history.distance_zscore, history.DISTANCE_ZSCORE_SQL),
    "drop_outliers": (history.drop_outliers, history.DROP_OUTLIERS_SQL),
    "mean_distance_by_station": (history.mean_distance_by_station, history.MEAN_DISTANCE_BY_STATION_SQL),
    "mean_distance_by_borough": (history.mean_distance_by_borough, history.MEAN_DISTANCE_BY_BOROUGH_SQL),
    "top_distance": (history.top_distance, history.TOP_DISTANCE_SQL),
    "longest_ride_stations": (history.longest_ride_stations, history.LONGEST_RIDE_STATIONS_SQL),
    "distinct_station_count": (history.distinct_station_count, history.DISTINCT_STATION_COUNT_SQL),
    "stations_per_borough": (history.stations_per_borough, history.STATIONS_PER_BOROUGH_SQL),
    "hourly_density": (history.hourly_density, history.HOURLY_DENSITY_SQL),
    "ride_distance": (history.ride_distance, history.RIDE_DISTANCE_SQL),
    "ride_calendar": (history.ride_calendar, history.RIDE_CALENDAR_SQL),
    "rides_of_station": (history.rides_of_station, history.RIDES_OF_STATION_SQL),
    "rides_of_borough": (history.rides_of_borough, history.RIDES_OF_BOROUGH_SQL),
    "demand_features": (modelling.demand_features, modelling.DEMAND_FEATURES_SQL),
    "demand_feature_drift": (modelling.demand_feature_drift, modelling.DEMAND_FEATURE_DRIFT_SQL),
    "station_name_history": (network.station_name_history, network.STATION_NAME_HISTORY_SQL),
    "station_to_station_rides": (network.station_to_station_rides, network.STATION_TO_STATION_RIDES_SQL),
    "station_outages": (network.station_outages, network.STATION_OUTAGES_SQL),
    "current_rides": (current.current_rides, current.CURRENT_RIDES_SQL),
    "zone_polygons": (current.zone_polygons, current.ZONE_POLYGONS_SQL),
    "tariff_table": (current.tariff_table, current.TARIFF_TABLE_SQL),
    "station_centroids": (current.station_centroids, current.STATION_CENTROIDS_SQL),
    "station_zones": (current.station_zones, current.STATION_ZONES_SQL),
    "current_rides_with_zone": (current.current_rides_with_zone, current.CURRENT_RIDES_WITH_ZONE_SQL),
    "current_station_profile": (current.current_station_profile, current.CURRENT_STATION_PROFILE_SQL),
    "station_hour_demand_current": (current.station_hour_demand_current, current.STATION_HOUR_DEMAND_CURRENT_SQL),
    "named_stations": (current.named_stations, current.NAMED_STATIONS_SQL),
    "station_labels": (current.station_labels, current.STATION_LABELS_SQL),
    "ride_duration": (current.ride_duration, current.RIDE_DURATION_SQL),
    "rides_with_tariff": (current.rides_with_tariff, current.RIDES_WITH_TARIFF_SQL),
    "ride_cost": (current.ride_cost, current.RIDE_COST_SQL),
    "station_avg_cost": (current.station_avg_cost, current.STATION_AVG_COST_SQL),
    "station_ride_mix": (current.station_ride_mix, current.STATION_RIDE_MIX_SQL),
    "zone_ride_mix": (current.zone_ride_mix, current.ZONE_RIDE_MIX_SQL),
    "ride_validation": (current.ride_validation, current.RIDE_VALIDATION_SQL),
    "csv_rides": (csv.csv_rides, csv.CSV_RIDES_SQL),
    "csv_quarantine": (csv.csv_quarantine, csv.CSV_QUARANTINE_SQL),
    "csv_rides_dedup": (csv.csv_rides_dedup, csv.CSV_RIDES_DEDUP_SQL),
    "station_net_flow": (trends.station_net_flow, trends.STATION_NET_FLOW_SQL),
    "opening_bikes_needed": (trends.opening_bikes_needed, trends.OPENING_BIKES_NEEDED_SQL),
    "station_year_over_year": (trends.station_year_over_year, trends.STATION_YEAR_OVER_YEAR_SQL),
    "hourly_demand_forecast": (lambda *at: forecast.hourly_demand_forecast(*at).drop("predicted_rides"), forecast.HOURLY_DEMAND_KNOWN_SQL),
    "rides_by_weather": (trends.rides_by_weather, trends.RIDES_BY_WEATHER_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    assert_same_rows(job(spark, base), base, sql)
