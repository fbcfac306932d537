"""Exact products and hard negatives, against plain integer arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import hard_negatives as mining
from dockflow.llm.residue_products import exact_products


@pytest.mark.parametrize("size, dimension", [(1, 1), (300, 64), (5_000, 70), (3_000_000, 200), (2**27, 2)])
def test_products_are_exact(size, dimension):
    random = np.random.default_rng(size)
    left, right = (random.integers(-size, size + 1, (rows, dimension)) for rows in (13, 17))
    left[0], right[0], right[1] = size, size, -size
    assert exact_products(left, right).tolist() == (left.astype(object) @ right.T.astype(object)).tolist()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        exact_products(np.full((1, 64), 2**31), np.full((1, 64), 2**31))


def plain_negatives(rows, anchors, positives=5, negatives=3) -> list:
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    matrix, result = np.array([r[2] for r in rows]), []
    for anchor in anchors:
        at = int(np.flatnonzero(ids == anchor)[0])
        scores = matrix @ matrix[at]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[at] and j != at][:positives]:
            near = [j for j in order if labels[j] != labels[at] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            result += [(anchor, int(ids[p]), k, int(ids[j]), int(scores[p]), int(scores[j])) for k, j in enumerate(near[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("shuffled", [False, True])
def test_negatives_equal_plain_search(spark, monkeypatch, shuffled):
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(mining, "VECTOR_ROWS", 11)
    monkeypatch.setattr(mining, "BLOCKS_TOGETHER", 2)
    if shuffled:
        monkeypatch.setattr(mining, "BROADCAST_NUMBERS", 0)
    random = np.random.default_rng(3)
    # Small numbers give many ties; half of the rows share a label, and many are the same vector.
    rows = [(i, int(random.choice([1, 1, 2, 3])), random.integers(-3, 4, 4).tolist()) for i in range(150)]
    rows += [(i, 1 + i % 2, [1, 2, 3, 1]) for i in range(150, 250)]
    odd = [(300, None, [1, 1, 1, 1]), (305, 1, None), (310, 1, [1, None, 1, 1]), (315, 1, [1, 1]), (None, 1, [1, 1, 1, 1])]
    table = spark.createDataFrame(rows + rows[:40] + odd, "id long, label int, vector array<int>").withColumn("score", F.lit(1))
    found = mining.hard_negatives(table, F.col("id") % 5 == 0, dimension=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, range(0, 250, 5))


def test_no_vectors_have_no_negatives(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<int>")
    assert mining.hard_negatives(table, F.col("id") % 5 == 0, dimension=4).count() == 0
