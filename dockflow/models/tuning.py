"""Cross-validation of the demand model over fixed folds."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.models import demand
from dockflow.operators.ranking import with_global_rank


class Setting(NamedTuple):
    """Settings of the boosted trees; ordered as ties are resolved."""

    max_depth: int
    rounds: int
    learning_rate: float


def with_folds(df: DataFrame, keys, folds: int, seed: int, name: str = "fold") -> DataFrame:
    """Deal the rows into ``folds`` folds, numbered from 0, whose sizes differ by one at most.

    The fold depends on the seed and the keys alone, not on row order.
    """
    hashed = df.withColumn("_h", F.md5(F.concat_ws(":", F.lit(f"fold {seed}"), *[F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys])))
    ranked = with_global_rank(hashed, [F.col("_h").asc()] + [F.col(k).asc_nulls_last() for k in keys], "_r")
    return ranked.withColumn(name, (F.col("_r") % folds).cast("int")).drop("_h", "_r")


def errors_by_round(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Mean squared error on ``rows`` after each round of boosting."""
    *prepare, trees = model.stages
    for stage in prepare:
        rows = stage.transform(rows)
    return trees.evaluateEachIteration(rows, "squared")


def cross_validate(rows: DataFrame, features, settings: Sequence[Setting], folds: int, seed: int = 123, parallelism: int = 8) -> dict[Setting, float]:
    """Root mean squared error of each setting over all rows, each predicted by a model that has not seen its fold.

    ``rows`` has the features, ``label`` and ``fold``; folds without rows are
    skipped.  A model of many rounds begins with the models of fewer, so settings
    that differ in rounds alone share their fits.  ``parallelism`` fits run side by
    side: each is a long chain of small jobs that leaves most of a cluster idle.
    """
    longest: dict[tuple[int, float], int] = defaultdict(int)
    for s in settings:
        longest[s.max_depth, s.learning_rate] = max(s.rounds, longest[s.max_depth, s.learning_rate])
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    if len(sizes) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")

    def squares(fit: tuple[int, float, int]) -> list[float]:
        """Sum of squared errors on the held-out fold after each round."""
        depth, rate, fold = fit
        model = demand.fit_demand_model(
            rows.where(F.col("fold") != fold), features, rounds=longest[depth, rate], max_depth=depth, step_size=demand.step_size(rate), seed=seed
        )
        return [error * sizes[fold] for error in errors_by_round(model, rows.where(F.col("fold") == fold))]

    fits = [(depth, rate, fold) for depth, rate in longest for fold in sorted(sizes)]
    with ThreadPoolExecutor(parallelism) as pool:
        held_out = dict(zip(fits, pool.map(squares, fits)))
    total = sum(sizes.values())
    return {s: math.sqrt(sum(held_out[s.max_depth, s.learning_rate, fold][s.rounds - 1] for fold in sizes) / total) for s in settings}


def best_setting(errors: dict[Setting, float]) -> Setting:
    """The setting with the lowest error; of equal ones that with the lowest depth, then rounds, then learning rate."""
    return min(errors, key=lambda s: (errors[s], s))
