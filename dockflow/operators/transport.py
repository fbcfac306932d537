"""Moves of least total distance between stations with too many and too few bikes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import RIDE_EARTH_RADIUS_M
from dockflow.operators.rebalance import STATION_KEYS

#: Amounts below this share of a cluster's bikes come from rounding.
ROUNDING = 1e-12
#: Tasks that the clusters are dealt to; a fixed number, as so few rows would be merged into one task.
CLUSTER_TASKS = 64
#: Pairs whose saving is looked up at a time.
PAIRS_TOGETHER = 1 << 16


def least_cost_moves(supply: np.ndarray, need: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which giver sends which receiver how much so that all is delivered at the least total ``cost``: three equally long arrays.

    ``supply`` and ``need`` have equal sums; ``cost[i, j]`` is the cost of one
    unit from giver i to receiver j, 0 or more.

    This is the network simplex method.  The pairs in use form a tree, which
    prices every station.  As long as a pair outside the tree costs less than its
    prices say, it takes over what it can from the ring of pairs that it closes.
    """
    givers, receivers = cost.shape
    root = givers + receivers
    dearest = float(cost.max(initial=0.0)) or 1.0
    gain = 1e-11 * dearest
    # At first all bikes go by way of the root, which costs more than any pair.
    parent, depth = [root] * root + [-1], [1] * root + [0]
    children = [set() for _ in range(root)] + [set(range(root))]
    amount, from_parent = [*supply.tolist(), *need.tolist(), 0.0], [False] * givers + [True] * receivers + [False]
    price = np.concatenate([np.full(givers, -dearest), np.full(receivers, dearest), [0.0]])

    def exchange(i: int, j: int, saving: float) -> None:
        """Take the pair of giver ``i`` and receiver ``j`` into the tree and the pair that it empties out of it."""
        giver_side, receiver_side, a, b = [], [], i, j
        while a != b:
            if depth[a] >= depth[b]:
                giver_side.append(a)
                a = parent[a]
            else:
                receiver_side.append(b)
                b = parent[b]
        # Of equally small amounts the last one around the ring leaves, so that exchanges of nothing never repeat.
        moved, emptied, by_giver = np.inf, -1, True
        for node in giver_side:
            if not from_parent[node] and amount[node] < moved:
                moved, emptied = amount[node], node
        for node in receiver_side:
            if from_parent[node] and amount[node] <= moved:
                moved, emptied, by_giver = amount[node], node, False
        for node in giver_side:
            amount[node] += moved if from_parent[node] else -moved
        for node in receiver_side:
            amount[node] -= moved if from_parent[node] else -moved

        # The part of the tree that is cut off hangs from the new pair.
        top, above = (i, j) if by_giver else (j, i)
        node, carried, downwards = top, moved, not by_giver
        while True:
            before = parent[node], amount[node], from_parent[node]
            children[before[0]].discard(node)
            children[above].add(node)
            parent[node], amount[node], from_parent[node] = above, carried, downwards
            if node == emptied:
                break
            above, node, carried, downwards = node, before[0], before[1], not before[2]
        part = [top]
        for node in part:
            depth[node] = depth[parent[node]] + 1
            part.extend(children[node])
        price[part] += saving if by_giver else -saving

    rows, low, settled = max(1, PAIRS_TOGETHER // max(receivers, 1)), 0, 0
    while settled < givers:
        high = min(low + rows, givers)
        savings = price[givers:root] - price[low:high, None] - cost[low:high]
        best = savings.argmax(1)
        most = savings[np.arange(high - low), best]
        open_rows = np.flatnonzero(most > gain)
        settled = 0 if len(open_rows) else settled + high - low
        for row in open_rows[np.argsort(-most[open_rows], kind="stable")].tolist():
            i, j = low + row, givers + int(best[row])
            saving = float(price[j] - price[i] - cost[i, j - givers])
            if saving > gain:
                exchange(i, j, saving)
        low = high % givers

    used = [node for node in range(root) if parent[node] != root and amount[node] > 0]
    ends = [(parent[node], node) if from_parent[node] else (node, parent[node]) for node in used]
    i, j = np.array(ends, int).reshape(-1, 2).T
    return i, j - givers, np.array([amount[node] for node in used], float)


def least_cost_flow(supply: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The result of ``least_cost_moves`` as a table of givers by receivers."""
    flow = np.zeros(cost.shape)
    i, j, amount = least_cost_moves(supply, need, cost)
    flow[i, j] = amount
    return flow


def _distances(givers: pd.DataFrame, receivers: pd.DataFrame) -> np.ndarray:
    """Great-circle metres from each giver to each receiver; NaN where a point is unknown."""
    lat1, lng1 = (np.radians(givers[c].to_numpy(float))[:, None] for c in ("start_lat", "start_lng"))
    lat2, lng2 = (np.radians(receivers[c].to_numpy(float))[None, :] for c in ("start_lat", "start_lng"))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    return 2 * RIDE_EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _cluster_moves(keys: list[str], columns: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def solve(plan: pd.DataFrame) -> pd.DataFrame:
        plan = plan.sort_values([*keys, "amount"], na_position="last")
        givers, receivers = (plan[plan["side"] == side].reset_index(drop=True) for side in ("surplus", "deficit"))
        if givers.empty or receivers.empty:
            return pd.DataFrame(columns=columns)
        distance = _distances(givers, receivers)
        supply, need = givers["amount"].to_numpy(float), receivers["amount"].to_numpy(float)
        i, j, bikes = least_cost_moves(supply, need * (supply.sum() / need.sum()), np.nan_to_num(distance))
        i, j, bikes = (part[bikes > ROUNDING * supply.sum()] for part in (i, j, bikes))
        sides = [side[keys].iloc[at].reset_index(drop=True) for side, at in ((givers, i), (receivers, j))]
        moves = pd.concat([*sides, pd.DataFrame({"bikes": bikes, "distance": distance[i, j]})], axis=1)
        moves.insert(0, "cluster", plan["cluster"].iloc[0])
        return moves.set_axis(columns, axis=1)

    return solve


def least_distance_transfers(plan: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Which giver sends how many bikes to which receiver of its cluster, with the least bike-metres in total.

    ``plan`` is a rebalancing plan (station keys, cluster, side, amount) with
    each row's mean start point as ``start_lat`` and ``start_lng``.  In each
    cluster every surplus is given away and every deficit filled.  Distances are
    in metres; to or from a station without a known point they are NULL and
    count as 0.

    Clusters are solved side by side, each in one task.  That is one row per
    station, whatever the number of rides; 1,000 givers and 1,000 receivers take
    about two seconds, 4,000 and 4,000 about a minute.
    """
    keys = list(keys)
    names = [f"{end}_{key.removeprefix('start_')}" for end in ("from", "to") for key in keys]
    columns = ["cluster", *names, "bikes", "distance"]
    schema = ", ".join(["cluster int", *[f"{name} string" for name in names], "bikes double", "distance double"])
    rows = plan.select(*keys, F.col("cluster").cast("int").alias("cluster"), "side", "amount", "start_lat", "start_lng")
    moves = rows.repartition(CLUSTER_TASKS, "cluster").groupBy("cluster").applyInPandas(_cluster_moves(keys, columns), schema)
    return moves.withColumn("distance", F.when(~F.isnan("distance"), F.col("distance")))
