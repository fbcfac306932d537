"""Running sums and donor-to-receiver transfers against plain Python versions."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from dockflow.operators import rebalance
from dockflow.operators.ranking import with_running_sums

SCORED_SCHEMA = "start_station_id string, start_station_name string, boro_name string, predicted_demand double, cluster int"


def _key(v):
    # Ascending with NULL last, as the library orders station keys.
    return (v is None, v if v is not None else "")


def _greedy(rows):
    """Pair donors with receivers per cluster by walking both sorted lists."""
    by_cluster = defaultdict(list)
    for r in rows:
        if r[4] is not None and r[3] is not None:
            by_cluster[r[4]].append(r)
    out = {}
    for c, rs in by_cluster.items():
        mean = sum(r[3] for r in rs) / len(rs)
        donors = [[mean - r[3], r] for r in rs if r[3] < mean]
        receivers = [[r[3] - mean, r] for r in rs if r[3] > mean]
        order = lambda x: (-x[0], _key(x[1][0]), _key(x[1][1]), _key(x[1][2]))
        donors.sort(key=order)
        receivers.sort(key=order)
        i = j = 0
        while i < len(donors) and j < len(receivers):
            move = min(donors[i][0], receivers[j][0])
            if move > 1e-9:
                k = (c, donors[i][1][:3], receivers[j][1][:3])
                out[k] = out.get(k, 0.0) + move
            donors[i][0] -= move
            receivers[j][0] -= move
            if donors[i][0] <= 1e-9:
                i += 1
            if receivers[j][0] <= 1e-9:
                j += 1
    return out


def _transfers(df):
    got = {}
    for r in rebalance.rebalancing_transfers(df).collect():
        k = (r["cluster"], (r["from_station_id"], r["from_station_name"], r["from_boro_name"]),
             (r["to_station_id"], r["to_station_name"], r["to_boro_name"]))
        assert k not in got
        got[k] = r["bikes"]
    return got


def _assert_same(got, want):
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9)


def test_transfers_hand_sized(spark):
    # Invented stations: ties in demand, a NULL name, a NULL borough, a NULL
    # prediction, a NULL cluster and a cluster where every station is at the mean.
    rows = [
        ("a", "A", "X", 1.0, 1), ("b", "B", "X", 5.0, 1), ("c", "C", None, 3.0, 1), ("d", None, "Y", 3.0, 1),
        ("e", "E", "Y", 8.0, 1), ("f", "F", "X", 2.0, 2), ("g", "G", "X", 2.0, 2), ("i", "I", "X", None, 2),
        ("j", "J", "Z", 7.0, None),
    ]
    got = _transfers(spark.createDataFrame(rows, SCORED_SCHEMA))
    assert got == {
        (1, ("a", "A", "X"), ("e", "E", "Y")): 3.0,
        (1, ("c", "C", None), ("e", "E", "Y")): 1.0,
        (1, ("d", None, "Y"), ("b", "B", "X")): 1.0,
    }


def test_transfers_match_greedy_walk(spark):
    rng = random.Random(7)
    rows = []
    for n in range(600):
        # One cluster holds most stations, as a hot cluster would.
        cluster = 1 if n % 3 else rng.choice([2, 3, 4, None])
        demand = float(rng.choice([rng.randint(0, 40), rng.randint(0, 400)])) if n % 50 else None
        name = None if n % 97 == 0 else f"S{n % 250}"
        rows.append((f"id{n}", name, rng.choice(["X", "Y", None]), demand, cluster))
    got = _transfers(spark.createDataFrame(rows, SCORED_SCHEMA).repartition(7))
    _assert_same(got, _greedy(rows))
    # Every donor gives away its whole surplus; transfers per cluster stay linear.
    per_cluster = defaultdict(int)
    for (c, _, _) in got:
        per_cluster[c] += 1
    for c, n in per_cluster.items():
        stations = sum(1 for r in rows if r[4] == c and r[3] is not None)
        assert n <= stations - 1


def test_running_sums_match_cumulative_sums(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["g1", "g1", "g1", "g2", None]), i, rng.randint(-5, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    out = with_running_sums(df, ["g"], [F.col("i").asc()], {"run": F.col("v"), "n": F.lit(1)})
    assert out.columns == ["g", "i", "v", "run", "n"]
    got = {(r["g"], r["i"]): (r["run"], r["n"]) for r in out.collect()}
    assert len(got) == len(rows)
    totals = defaultdict(lambda: [0, 0])
    for g, i, v in sorted(rows, key=lambda r: (_key(r[0]), r[1])):
        totals[g][0] += v
        totals[g][1] += 1
        assert got[(g, i)] == tuple(totals[g])


def test_transfers_carry_distance_between_mean_points(spark):
    from dockflow.functions.geo import NEIGHBOUR_EARTH_RADIUS_M

    # Invented stations on one meridian, 0.01 degree of latitude apart.
    rows = [("a", "A", "X", 1.0, 1, 40.70, -73.95), ("b", "B", "X", 3.0, 1, 40.71, -73.95), ("c", "C", "X", 2.0, 1, None, -73.95)]
    df = spark.createDataFrame(rows, SCORED_SCHEMA + ", start_lat double, start_lng double")
    got = rebalance.rebalancing_transfers(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["from_station_id"], r["to_station_id"], r["bikes"]) == ("a", "b", 1.0)
    assert math.isclose(r["distance_m"], math.radians(0.01) * NEIGHBOUR_EARTH_RADIUS_M, rel_tol=1e-9)
    assert "distance_m" not in rebalance.rebalancing_transfers(df.drop("start_lat")).columns


def test_transfers_with_mixed_magnitudes_match_greedy_walk(spark):
    # Fractional demands from thousandths to millions, uneven clusters and partitions.
    for seed in range(3):
        rng = random.Random(seed)
        rows = []
        for n in range(rng.randint(1, 400)):
            cluster = rng.choice([1, 1, 1, 2, 3, None])
            demand = rng.choice([rng.random() * 1000, rng.random() * 1e-3, float(rng.randint(0, 5)), 1e6 * rng.random()])
            rows.append((f"id{n}", rng.choice([None, "A", "B"]), rng.choice(["X", None]), demand if rng.random() > 0.05 else None, cluster))
        got = _transfers(spark.createDataFrame(rows, SCORED_SCHEMA).repartition(rng.randint(1, 9)))
        _assert_same(got, _greedy(rows))


def test_transfers_of_no_imbalance_are_empty(spark):
    # Invented stations all at their cluster mean, and a table with no rows at all.
    level = spark.createDataFrame([("a", "A", "X", 2.0, 1), ("b", "B", "X", 2.0, 1)], SCORED_SCHEMA)
    assert rebalance.rebalancing_transfers(level).count() == 0
    assert rebalance.rebalancing_transfers(spark.createDataFrame([], SCORED_SCHEMA)).count() == 0


def test_transfers_summed_per_borough_pair(spark):
    # Invented stations: two donors in X and a receiver in Y, 0.01 degree of latitude apart, one without a borough.
    rows = [("a", "A", "X", 0.0, 1, 40.70, -73.95), ("b", "B", "X", 1.0, 1, 40.70, -73.95),
            ("c", "C", "Y", 5.0, 1, 40.71, -73.95), ("d", "D", None, 2.0, 1, 40.70, -73.95)]
    df = spark.createDataFrame(rows, SCORED_SCHEMA + ", start_lat double, start_lng double")
    got = {(r["from_boro_name"], r["to_boro_name"]): r for r in rebalance.transfers_by_borough(rebalance.rebalancing_transfers(df)).collect()}
    assert set(got) == {("X", "Y")}
    r = got[("X", "Y")]
    assert (r["transfers"], r["bikes"]) == (2, 3.0)
    assert math.isclose(r["bike_metres"], 3.0 * math.radians(0.01) * 6371010.0, rel_tol=1e-9)


def test_small_donors_beside_a_huge_one(spark):
    """Every donor gives its whole surplus, even where the running total is billions of times larger."""
    rows = [("huge", 0.0), *((f"small{i}", 5e9 - 2.0) for i in range(10)), ("taker", 10e9 + 20.0), *((f"mean{i}", 5e9) for i in range(10))]
    scored = spark.createDataFrame([(n, n, "B", 0, p) for n, p in rows], "start_station_id string, start_station_name string, boro_name string, cluster int, predicted_demand double")
    given = {r["from_station_id"]: r["bikes"] for r in rebalance.rebalancing_transfers(scored).collect()}
    assert given == {"huge": 5e9, **{f"small{i}": 2.0 for i in range(10)}}
