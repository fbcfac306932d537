"""Cross-validation of the demand model."""

import math
import threading

import pytest
from pyspark.sql import functions as F

from dockflow.models import demand, tuning
from dockflow.models.tuning import Setting


@pytest.fixture(scope="module")
def stations(spark):
    rows = spark.range(61).selectExpr("CAST(id AS string) AS station", "CAST(id % 7 AS double) AS a", "CAST(pow(id % 5, 2) AS double) AS b", "CAST(id % 7 + pow(id % 5, 2) + id % 3 AS double) AS label")
    return rows.persist()


def test_folds_are_even_and_independent_of_partitions(spark, stations):
    found = [{r["station"]: r["fold"] for r in tuning.with_folds(stations.repartition(n), ["station"], 3, seed=1).collect()} for n in (1, 5)]
    assert found[0] == found[1] and len(found[0]) == 61
    assert sorted(list(found[0].values()).count(k) for k in range(3)) == [20, 20, 21]


def test_errors_equal_those_of_separate_fits(spark, stations):
    rows = tuning.with_folds(stations, ["station"], 3, seed=1).coalesce(1).sortWithinPartitions("station").persist()
    settings = [Setting(2, 4, 0.3), Setting(2, 2, 0.3), Setting(3, 2, 0.1)]
    errors = tuning.cross_validate(rows, ["a", "b"], settings, folds=3)
    for s in settings:
        squares = 0.0
        for fold in range(3):
            model = demand.fit_demand_model(rows.where(F.col("fold") != fold), ["a", "b"], rounds=s.rounds, max_depth=s.max_depth, step_size=s.learning_rate / 2)
            held_out = demand.predict_demand(model, rows.where(F.col("fold") == fold))
            squares += held_out.agg(F.sum(F.pow(F.col("predicted_demand") - F.col("label"), F.lit(2)))).first()[0]
        assert math.isclose(errors[s], math.sqrt(squares / 61), rel_tol=1e-9)


def test_one_fold_is_refused(spark, stations):
    with pytest.raises(ValueError):
        tuning.cross_validate(stations.withColumn("fold", F.lit(0)), ["a"], [Setting(2, 2, 0.3)], folds=1)


def test_ties_go_to_the_smaller_model():
    errors = {Setting(6, 30, 0.3): 1.0, Setting(3, 100, 0.1): 1.0, Setting(3, 30, 0.3): 1.0, Setting(3, 30, 0.1): 1.0, Setting(2, 5, 0.1): 1.5}
    assert tuning.best_setting(errors) == Setting(3, 30, 0.1)
    assert tuning.best_setting({Setting(2, 5, 0.1): 1.5, Setting(6, 100, 0.3): 1.4}) == Setting(6, 100, 0.3)


def test_all_folds_and_depths_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(6, timeout=60)
    monkeypatch.setattr(demand, "fit_demand_model", lambda *given, **settings: together.wait())
    monkeypatch.setattr(tuning, "errors_by_round", lambda model, rows: [4.0])
    rows = spark.createDataFrame([(1.0, 1.0, fold) for fold in range(3)], "x double, label double, fold int")
    settings = [Setting(depth, 1, 0.3) for depth in (3, 6)]
    assert tuning.cross_validate(rows, ["x"], settings, 3) == dict.fromkeys(settings, 2.0)
