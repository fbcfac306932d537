"""Measured flows and the checks of model-based plans, on invented rows."""

from datetime import datetime

from dockflow.operators import flows
from dockflow.plans import trends

PLAN = "start_station_id string, start_station_name string, boro_name string, side string, amount double"


def test_opening_bikes_of_one_morning(spark):
    def at(text):
        return datetime.fromisoformat(f"2024-10-01 {text}:00")

    moves = [("A", at(t), 1, 0) for t in ("08:00", "08:10", "08:20")] + [("A", at("08:05"), 0, 1), ("B", at("09:00"), 1, 0), ("B", at("09:00"), 0, 1)]
    moves = spark.createDataFrame(moves, "station_id string, moment timestamp, departures int, arrivals int")
    found = {r["station_id"]: (r["departures"], r["arrivals"], r["bikes_needed"], r["needed_at"]) for r in flows.opening_bikes(moves).collect()}
    assert found == {"A": (3, 1, 2, at("08:20")), "B": (1, 1, 0, None)}


def test_plan_against_flow(spark):
    plan = [("A", "a", "X", "surplus", 2.0), ("A", "a old", "X", "deficit", 1.0), ("B", "b", None, "deficit", 3.0), ("", "", None, "surplus", 1.0), (None, None, None, "deficit", 1.0)]
    flow = spark.createDataFrame([("A", 8, 5), ("A", 9, -2)], "station_id string, hour int, net_flow long")
    found = trends.check_plan(spark.createDataFrame(plan, PLAN), flow).collect()
    assert {(r["start_station_id"], r["start_station_name"]): (r["net_flow"], r["agrees"]) for r in found} == {
        ("A", "a"): (3, True),
        ("A", "a old"): (3, False),
        ("B", "b"): (0, False),
        ("", ""): (None, None),
        (None, None): (None, None),
    }


def test_revenue_against_prices(spark):
    keys = "start_station_id string, start_station_name string, boro_name string, "
    projection = spark.createDataFrame([("A", "a", None, 12.0, 1.0), ("B", "b", "X", 24.0, 2.0)], keys + "predicted_revenue double, predicted_revenue_monthly double")
    costs = spark.createDataFrame([("A", "a", None, 3.0), ("A", "a", None, -1.0), ("A", "a", None, None), ("A", "a", "X", 9.0), ("B", "b", "X", None)], keys + "cost double")
    found = {r["start_station_id"]: (r["priced_rides"], r["actual_revenue"]) for r in trends.check_revenue(projection, costs).collect()}
    assert found == {"A": (2, 2.0), "B": (0, None)}


def test_an_hour_is_wet_if_any_amount_is(spark):
    """Made-up reports, one with a faulty negative amount."""
    from datetime import datetime

    from dockflow.operators.weather import hourly_weather

    reports = [(1, 8, 0.5), (2, 8, -1.0), (3, 9, 0.0), (4, 9, None), (5, 10, None), (6, 10, float("nan"))]
    rows = [(i, datetime(2024, 10, 1, hour), 10.0, rain) for i, hour, rain in reports]
    table = spark.createDataFrame(rows, "obs_id long, observed_at timestamp, temperature_c double, precipitation_mm double")
    assert {r["hour"].hour: r["wet"] for r in hourly_weather(table).collect()} == {8: True, 9: False, 10: None}
