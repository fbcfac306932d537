"""The boosted-tree demand model."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Boosting settings of the demand model: depth 6, 100 rounds, learning rate 0.3.
# MLlib's squared-error trees are fitted to twice the residual, so a step size
# of 0.15 moves each round 0.3 of the residual, as a learning rate of 0.3 does.
MAX_DEPTH = 6
ROUNDS = 100
LEARNING_RATE = 0.3


def step_size(learning_rate: float) -> float:
    """MLlib's step size for a learning rate."""
    return learning_rate / 2.0


STEP_SIZE = step_size(LEARNING_RATE)


def demand_pipeline(features, rounds: int = ROUNDS, max_depth: int = MAX_DEPTH, step_size: float = STEP_SIZE, seed: int = 123) -> Pipeline:
    """Imputer (means of the training rows) -> assembler -> GBT regressor on ``label``."""
    features = list(features)
    filled = [f"_f_{c}" for c in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=features, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_features"),
            GBTRegressor(
                featuresCol="_features",
                labelCol="label",
                predictionCol="prediction",
                maxDepth=max_depth,
                maxIter=rounds,
                stepSize=step_size,
                maxBins=256,
                lossType="squared",
                seed=seed,
            ),
        ]
    )


# Rows of (five or six doubles) per training partition.  Boosting runs a
# Spark job per tree level, so for station-sized inputs task overhead, not
# data, dominates; fewer, fuller partitions are faster.
ROWS_PER_PARTITION = 500_000


def fit_demand_model(train: DataFrame, features, **params) -> PipelineModel:
    """Fit the demand pipeline on training rows (features and ``label``).

    The training rows are station profiles: thousands of rows even for a
    year of rides.  They are counted, coalesced to one partition per
    ``ROWS_PER_PARTITION`` rows and cached for the fit, because boosting scans
    them once per tree level.
    """
    staged = train.select(*features, "label").persist()
    rows = staged.count()
    # The count above built the cache with full parallelism; only the cached
    # rows are coalesced, never the upstream aggregation.
    cached = staged.coalesce(max(1, math.ceil(rows / ROWS_PER_PARTITION))).persist()
    cached.count()
    staged.unpersist()
    try:
        return demand_pipeline(features, **params).fit(cached)
    finally:
        cached.unpersist()


def predict_demand(model: PipelineModel, df: DataFrame, name: str = "predicted_demand") -> DataFrame:
    """``df`` with the model's prediction added; helper columns dropped."""
    out = model.transform(df)
    helper = [c for c in out.columns if c.startswith("_f_") or c == "_features"]
    return out.drop(*helper).withColumnRenamed("prediction", name)


def fit_report(model: PipelineModel, split: DataFrame, all_labels: DataFrame) -> DataFrame:
    """One row: ``train_rows, test_rows, test_rmse, baseline_rmse``.

    The baseline is the error of always predicting the overall mean of
    ``all_labels``, i.e. its population standard deviation.
    """
    test = predict_demand(model, split.where(~F.col("in_train")), "_pred")
    counts = split.agg(
        F.count_if(F.col("in_train")).alias("train_rows"), F.count_if(~F.col("in_train")).alias("test_rows")
    )
    err = test.agg(F.sqrt(F.avg(F.pow(F.col("_pred") - F.col("label"), 2))).alias("test_rmse"))
    base = all_labels.agg(F.stddev_pop("label").alias("baseline_rmse"))
    return counts.crossJoin(err).crossJoin(base).select(
        F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"), "test_rmse", "baseline_rmse"
    )
