"""Moves of least distance, on invented stations."""

from itertools import permutations
from time import process_time

import numpy as np
import pytest

from dockflow.operators.transport import least_cost_flow, least_distance_transfers

PLAN = "start_station_id string, start_station_name string, boro_name string, cluster int, side string, amount double, start_lat double, start_lng double"


def test_moves_on_a_line():
    places = np.array([0.0, 3.0]), np.array([1.0, 4.0])
    cost = np.abs(places[0][:, None] - places[1][None, :])
    flow = least_cost_flow(np.array([2.0, 1.0]), np.array([1.0, 2.0]), cost)
    assert (flow * cost).sum() == pytest.approx(6.0)


@pytest.mark.parametrize("seed", range(20))
def test_equals_the_best_pairing_of_equal_amounts(seed):
    """With one bike each, the least cost is that of the best of all pairings."""
    cost = np.random.default_rng(seed).integers(0, 9, (6, 6)).astype(float)
    best = min(sum(cost[i, j] for i, j in enumerate(p)) for p in permutations(range(6)))
    flow = least_cost_flow(np.ones(6), np.ones(6), cost)
    assert (flow * cost).sum() == pytest.approx(best)


def test_no_cycle_of_moves_is_cheaper():
    """Fractional amounts: sides add up, and swapping the ends of any two moves never saves distance."""
    rng = np.random.default_rng(1)
    supply, need, points = rng.random(60), rng.random(80), rng.random((140, 2))
    need *= supply.sum() / need.sum()
    cost = np.linalg.norm(points[:60, None] - points[None, 60:], axis=2)
    flow = least_cost_flow(supply, need, cost)
    assert np.allclose(flow.sum(1), supply, atol=1e-9) and np.allclose(flow.sum(0), need, atol=1e-9)
    i, j = np.nonzero(flow > 1e-9)
    assert (cost[i, j][:, None] + cost[i, j][None, :] <= cost[i][:, j] + cost[i][:, j].T + 1e-9).all()


def test_large_cluster_is_solved_in_seconds():
    """Between points on a line, the least cost is the difference of the running sums of both sides, summed along the line."""
    rng = np.random.default_rng(2)
    supply, need, places = rng.random(900), rng.random(900), rng.random(1800)
    need *= supply.sum() / need.sum()
    cost = np.abs(places[:900, None] - places[None, 900:])
    begin = process_time()
    flow = least_cost_flow(supply, need, cost)
    assert process_time() - begin < 60
    order = np.argsort(places)
    surplus = np.cumsum(np.concatenate([supply, -need])[order])
    assert (flow * cost).sum() == pytest.approx((np.abs(surplus[:-1]) * np.diff(places[order])).sum())


def test_transfers_stay_in_their_cluster(spark):
    rows = [
        ("a", "A", "X", 1, "surplus", 2.0, 40.0, -74.0),
        ("b", "B", None, 1, "deficit", 1.5, 40.1, -74.0),
        (None, None, None, 1, "deficit", 0.5, None, None),
        ("c", "C", "X", 2, "surplus", 1.0, 40.0, -74.0),
        ("c", "C2", "X", 2, "deficit", 1.0, 40.0, -74.0),
        ("d", "D", "X", 3, "surplus", 0.5, 40.0, -74.0),
    ]
    found = least_distance_transfers(spark.createDataFrame(rows, PLAN)).collect()
    moves = {(r["cluster"], r["from_station_id"], r["to_station_id"], r["to_station_name"]): (r["bikes"], r["distance"]) for r in found}
    assert moves == {
        (1, "a", "b", "B"): (1.5, pytest.approx(11131.9, abs=0.1)),
        (1, "a", None, None): (0.5, None),
        (2, "c", "c", "C2"): (1.0, 0.0),
    }
    assert least_distance_transfers(spark.createDataFrame([], PLAN)).count() == 0
