"""Names, outages, drift and demand ranges, on invented rows."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.models import ranges
from dockflow.operators import drift, flows, spells
from dockflow.plans import forecast
from tests.conftest import data_dir


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-10-{text}:00")


def test_name_that_comes_back_is_a_new_version(spark):
    names = [("01 08:00", "A"), ("01 09:00", "A "), ("02 09:00", "B"), ("02 10:00", "A"), ("03 10:00", "A"), ("03 11:00", "  "), ("03 12:00", None)]
    rides = [("S", name, at(t)) for t, name in names] + [("", "A", at("01 08:00")), (None, "A", at("01 08:00")), ("S", "C", None)]
    found = spells.name_history(spark.createDataFrame(rides, "start_station_id string, start_station_name string, started_at timestamp"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("S", 1, "A", at("01 08:00"), at("02 09:00"), 2),
        ("S", 2, "B", at("02 09:00"), at("02 10:00"), 1),
        ("S", 3, "A", at("02 10:00"), None, 2),
    ]


def test_outage_adds_usual_rates_by_part_hours(spark):
    """One departure in every hour of every day, but for a gap from 8:30 to 16:00."""
    moves = [("S", datetime(2024, 10, day, hour, 30), 1, 0) for day in range(1, 32) for hour in range(24) if not (day == 5 and 8 < hour < 17)]
    moves += [("S", at("05 16:00"), 1, 0)] + [("S", at(t), 0, 1) for t in ("05 08:30", "05 12:00", "05 16:00", "06 12:00")]
    found = spells.outages(spark.createDataFrame(moves, "station_id string, moment timestamp, departures int, arrivals int"), "2024-10", 6.0).collect()
    assert [(r["silent_from"], r["silent_to"], r["arrivals"]) for r in found] == [(at("05 08:30"), at("05 16:00"), 1)]
    # Hours 9 to 15 miss one departure of 31; hour 16 keeps 31.
    assert found[0]["missed_rides"] == pytest.approx(0.5 + 7 * 30 / 31)


def test_rides_between_stations_take_the_last_return(spark):
    rides = [("1", "A", at("01 08:00"), at("01 08:10")), ("2", "A", at("01 08:00"), at("01 08:20")), ("3", "A", None, at("01 08:20")), ("4", "", None, None), ("5", "B", None, None)]
    returns = [("1", "C", 1), ("1", "B", 2), ("1", "B", 2), ("2", "B", 1), ("3", "B", 1), ("4", "B", 1), ("5", "B", 1), ("6", "B", 1)]
    rides = spark.createDataFrame(rides, "ride_id string, start_station_id string, started_at timestamp, ended_at timestamp")
    found = flows.rides_between_stations(rides, spark.createDataFrame(returns, "ride_id string, end_station_id string, ingested_at int"))
    assert {tuple(r) for r in found.collect()} == {("A", "B", 3, 15.0), ("B", "B", 1, None)}


def test_drift_of_overlapping_values(spark):
    trained = spark.createDataFrame([(1, 1.0), (2, None), (3, None), (4, None)], "a int, b double")
    scored = spark.createDataFrame([(3, None), (4, None), (5, None), (6, float("nan"))], "a int, b double")
    for one, other in ((trained, scored), (scored, trained)):
        found = {r["feature"]: (r["drift"], r["drifted"]) for r in drift.feature_drift(one, other, ["a", "b"]).collect()}
        assert found == {"a": (0.5, False), "b": (None, None)}


def test_known_rides_change_with_later_deliveries(spark):
    deliveries = [
        ("1", at("01 20:00"), "A", at("01 08:00")),
        ("1", at("01 20:00"), "A", at("01 08:00")),
        ("1", at("03 10:00"), "B", at("01 08:00")),  # corrected later
        ("2", at("04 00:00"), "A", at("02 08:00")),  # too late for the fourth
        ("3", at("01 20:00"), None, datetime(2024, 9, 30, 8)),
        ("4", at("05 20:00"), None, at("05 08:00")),
    ]
    rows = spark.createDataFrame(deliveries, "ride_id string, ingested_at timestamp, start_station_id string, started_at timestamp")
    known = ranges.known_rides(rows, F.to_date(F.lit("2024-10-01"))).where("day <= '2024-10-06'").collect()
    assert {(r["start_station_id"], r["day"].day, r["rides"]) for r in known} == {
        ("A", 2, 1), ("A", 3, 1), ("B", 4, 1), ("B", 5, 1), ("B", 6, 1), ("A", 5, 1), ("A", 6, 1), (None, 6, 1),
    }
    assert all(isinstance(r["day"], date) for r in known)


@pytest.mark.parametrize("level", [ranges.LOW, ranges.HIGH])
def test_count_quantile_adds_up_chances(level):
    for mean, shape in ((0.01, 3.0), (0.7, 1.5), (9.0, 800.0), (150.0, 40.0)):
        def chance(k, r=shape, m=mean):
            return math.exp(math.lgamma(r + k) - math.lgamma(r) - math.lgamma(k + 1) + r * math.log(r / (r + m)) + k * math.log(m / (r + m)))

        total, k = chance(0), 0
        while total < level:
            k += 1
            total += chance(k)
        assert ranges.count_quantile(np.array([mean]), np.array([shape]), level)[0] == k


def test_ranges_hold_nine_times_in_ten(spark):
    found = forecast.next_day_demand_ranges(spark, data_dir("sf0.01"))
    for rows in (found, found.where("start_station_id = 'QZ101'")):
        held = [F.avg(F.expr(e).cast("int")) for e in ("actual_rides <= high_rides", "actual_rides < high_rides", "actual_rides >= low_rides", "actual_rides > low_rides")]
        high, above, low, below = rows.agg(*held).first()
        assert high >= 0.92 and above <= 0.98 and low >= 0.92 and below <= 0.98
    assert found.where("low_rides < 0 OR low_rides > high_rides").count() == 0
