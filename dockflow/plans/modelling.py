"""The modelling jobs: split, features, clusters, demand model and scoring.

The history profile trains the model; the current month's profile is scored
with it, after its stations are clustered afresh.  Scored stations feed the
rebalancing and revenue jobs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import job_dir
from dockflow import store
from dockflow.models import clustering, demand, features, split, tuning
from dockflow.models.tuning import Setting
from dockflow.operators import drift, stats
from dockflow.plans import sql
from dockflow.plans.current import current_profile
from dockflow.plans.history import DROP_OUTLIERS_SQL, history_profile

STATION_KEY = ["start_station_id"]
PROFILE_KEYS = ["start_station_id", "start_station_name", "boro_name"]
CLUSTERED_FEATURES = features.DEMAND_FEATURES + ["cluster"]


def train_test_split(spark: SparkSession, base_dir: str, fraction: float = 0.8, seed: int = 123) -> DataFrame:
    """Seeded split of the history stations into exactly floor(fraction * n) training stations."""
    return split.train_test_split(history_profile(spark, base_dir), STATION_KEY, fraction, seed).select(
        "start_station_id", "in_train"
    )


def demand_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features and label of the demand model per history station."""
    return features.demand_features(history_profile(spark, base_dir))


def demand_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the current stations still look like those the demand model was trained on, feature by feature."""
    trained = stats.drop_outliers(history_profile(spark, base_dir))
    return drift.feature_drift(trained, current_profile(spark, base_dir), features.DEMAND_FEATURES)


def cluster_stations(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 123) -> DataFrame:
    """k-means clusters of the outlier-free history stations by mean start point."""
    clean = stats.drop_outliers(history_profile(spark, base_dir))
    return clustering.cluster_stations(clean, STATION_KEY, k, seed)


def training_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history profile as all models read it: aggregated once from the rides and kept until the export changes."""
    return store.kept_table(
        spark,
        "history-profile",
        base_dir,
        "ride_history",
        lambda _: history_profile(spark, base_dir),
        lambda stations, path: stations.orderBy(*STATION_KEY).write.parquet(path),
    )


def _fit(data: DataFrame, feats, all_labels: DataFrame, seed: int, out: str) -> None:
    """Fit the demand model on a split of ``data``; write the model, its report and its scored test stations below ``out``."""
    data = data.persist()
    parts = split.train_test_split(data, STATION_KEY, 0.8, seed).persist()
    try:
        model = demand.fit_demand_model(parts.where("in_train"), feats, seed=seed)
        model.write().save(os.path.join(out, "demand_model"))
        demand.fit_report(model, parts, all_labels).write.parquet(os.path.join(out, "report"))
        tested = demand.predict_demand(model, parts.where("NOT in_train"), "predicted").withColumnRenamed("label", "actual")
        tested.select(*STATION_KEY, "actual", "predicted").write.parquet(os.path.join(out, "test_stations"))
    finally:
        parts.unpersist()
        data.unpersist()


def _settings(**more) -> dict:
    return {"rounds": demand.ROUNDS, "depth": demand.MAX_DEPTH, "step": demand.STEP_SIZE, **more}


def fit_baseline_model(spark: SparkSession, base_dir: str, seed: int = 123, reuse: bool = True) -> str:
    """Fit the first demand model, on all history stations; returns the folder that holds it.

    A model fitted before on the same inputs with the same settings is used
    again if ``reuse`` is set.
    """
    out, complete = store.kept_folder(spark, "baseline-demand", base_dir, ["ride_history"], _settings(seed=seed), reuse)
    if not complete:
        data = features.demand_features(training_profile(spark, base_dir))
        _fit(data, features.DEMAND_FEATURES, data, seed, out)
        store.mark_complete(spark, out)
    return out


def clustered_stations(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 123, reuse: bool = True) -> str:
    """Drop outliers of the history profile and cluster the rest; returns the folder with the profile and the cluster model."""
    out, complete = store.kept_folder(spark, "clustered-stations", base_dir, ["ride_history"], {"k": k, "seed": seed}, reuse)
    if not complete:
        clean = stats.drop_outliers(training_profile(spark, base_dir))
        km = clustering.fit_clusters(clean, STATION_KEY, k, seed)
        km.write().save(os.path.join(out, "cluster_model"))
        clustered = clustering.with_clusters(clean, km, STATION_KEY).where(F.col("cluster").isNotNull())
        clustered.write.parquet(os.path.join(out, "clean_profile"))
        store.mark_complete(spark, out)
    return out


def fit_clustered_model(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 123, reuse: bool = True) -> str:
    """Drop outliers, cluster the rest and refit with ``cluster`` as a feature; returns the folder that holds it all.

    The folder has the cleaned, clustered profile, the cluster model, the demand
    model, its report and its scored test stations.  ``reuse`` works as in
    ``fit_baseline_model``.
    """
    out, complete = store.kept_folder(spark, "clustered-demand", base_dir, ["ride_history"], _settings(k=k, seed=seed), reuse)
    if complete:
        return out
    stations = clustered_stations(spark, base_dir, k, seed, reuse)
    KMeansModel.load(os.path.join(stations, "cluster_model")).write().save(os.path.join(out, "cluster_model"))
    spark.read.parquet(os.path.join(stations, "clean_profile")).write.parquet(os.path.join(out, "clean_profile"))
    clustered = features.demand_features(spark.read.parquet(os.path.join(out, "clean_profile")), with_cluster=True)
    _fit(clustered, CLUSTERED_FEATURES, features.demand_features(training_profile(spark, base_dir)), seed, out)
    store.mark_complete(spark, out)
    return out


def fit_both_models(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Folders of the first and of the clustered demand model, fitted side by side.

    Each fit is a long chain of small jobs that leaves most of a cluster idle.
    """
    training_profile(spark, base_dir)  # kept before both ask for it
    with ThreadPoolExecutor(2) as pool:
        baseline, clustered = [pool.submit(fit, spark, base_dir) for fit in (fit_baseline_model, fit_clustered_model)]
        return baseline.result(), clustered.result()


def demand_model_baseline_fit(spark: SparkSession, base_dir: str, seed: int = 123, reuse: bool = True) -> DataFrame:
    """Report of the first demand model: split sizes, test error and the mean baseline."""
    return spark.read.parquet(os.path.join(fit_baseline_model(spark, base_dir, seed, reuse), "report"))


def demand_model_clustered_fit(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 123, reuse: bool = True) -> DataFrame:
    """Report of the clustered demand model: split sizes, test error and the mean baseline."""
    return spark.read.parquet(os.path.join(fit_clustered_model(spark, base_dir, k, seed, reuse), "report"))


def demand_model_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both demand models on their test stations: residuals, their normal quantiles and the line through the quartiles."""

    def diagnosed(name: str, folder: str) -> DataFrame:
        tested = spark.read.parquet(os.path.join(folder, "test_stations"))
        residuals = stats.residuals(tested, STATION_KEY, "predicted")
        quantiles = stats.residual_qq(residuals, STATION_KEY).drop("residual").withColumnRenamed("start_station_id", "_id")
        same = residuals["start_station_id"].eqNullSafe(quantiles["_id"])
        return residuals.join(quantiles, same).drop("_id").select(F.lit(name).alias("model"), "*")

    baseline, clustered = fit_both_models(spark, base_dir)
    return diagnosed("baseline", baseline).union(diagnosed("clustered", clustered))


def store_rows(stations: DataFrame, path: str) -> DataFrame:
    """Write station rows in order of their key and read them back: the same rows in the same order give the same trees."""
    stations.orderBy(*STATION_KEY).write.parquet(path)
    return stations.sparkSession.read.parquet(path)


#: Settings that tuning compares; the first are those of ``fit_clustered_model``.
TUNING_SETTINGS = (
    Setting(demand.MAX_DEPTH, demand.ROUNDS, demand.LEARNING_RATE),
    Setting(demand.MAX_DEPTH, 30, demand.LEARNING_RATE),
    Setting(3, demand.ROUNDS, demand.LEARNING_RATE),
    Setting(3, 30, demand.LEARNING_RATE),
)


def tune_clustered_model(spark: SparkSession, base_dir: str, folds: int = 3, settings=TUNING_SETTINGS, seed: int = 123, reuse: bool = True) -> str:
    """Compare settings of the clustered demand model on its training stations and refit with the best.

    Returns the folder that holds the refitted model and the comparison.  The
    stations, features and split are those of ``fit_clustered_model``; its test
    stations only measure the refitted model.  The model of ``fit_clustered_model``
    is fitted while the settings are compared.
    """
    chosen = _settings(folds=folds, seed=seed, compared=sorted(settings))
    out, complete = store.kept_folder(spark, "tuned-demand", base_dir, ["ride_history"], chosen, reuse)
    if complete:
        return out
    clustered = spark.read.parquet(os.path.join(clustered_stations(spark, base_dir, seed=seed), "clean_profile"))
    parts = split.train_test_split(features.demand_features(clustered, with_cluster=True), STATION_KEY, 0.8, seed)
    parts = store_rows(parts, os.path.join(out, "stations"))
    train = store_rows(tuning.with_folds(parts.where("in_train"), STATION_KEY, folds, seed), os.path.join(out, "folds")).persist()
    try:
        with ThreadPoolExecutor(1) as pool:
            usual = pool.submit(fit_clustered_model, spark, base_dir, seed=seed)
            errors = tuning.cross_validate(train, CLUSTERED_FEATURES, settings, folds, seed)
            usual.result()
        best = tuning.best_setting(errors)
        model = demand.fit_demand_model(
            train, CLUSTERED_FEATURES, rounds=best.rounds, max_depth=best.max_depth, step_size=demand.step_size(best.learning_rate), seed=seed
        )
    finally:
        train.unpersist()
    model.write().save(os.path.join(out, "demand_model"))
    tested = demand.predict_demand(model, parts.where("NOT in_train"), "predicted")
    test_rmse = tested.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("label"), F.lit(2))))).first()[0]
    compared = [(s.max_depth, float(s.learning_rate), s.rounds, error, s == best, test_rmse if s == best else None) for s, error in errors.items()]
    schema = "max_depth int, learning_rate double, rounds int, cv_rmse double, chosen boolean, test_rmse double"
    spark.createDataFrame(compared, schema).coalesce(1).write.parquet(os.path.join(out, "comparison"))
    store.mark_complete(spark, out)
    return out


def demand_model_tuning(spark: SparkSession, base_dir: str, folds: int = 3, settings=TUNING_SETTINGS, seed: int = 123, reuse: bool = True) -> DataFrame:
    """Held-out error of each setting of the demand model; for the best, also the error of a refit on the test stations."""
    return spark.read.parquet(os.path.join(tune_clustered_model(spark, base_dir, folds, settings, seed, reuse), "comparison"))


def score_stations(profile: DataFrame, model: PipelineModel, k: int = 5, seed: int = 123, clusters: KMeansModel | None = None) -> DataFrame:
    """Cluster the profile rows, afresh or by the fitted ``clusters``, and add the model's ``predicted_demand``.

    Rows without a start point get a NULL cluster; their missing feature is
    imputed like any other, so every row is scored.
    """
    km = clusters or clustering.fit_clusters(profile, PROFILE_KEYS, k, seed)
    clustered = clustering.with_clusters(profile, km, PROFILE_KEYS)
    feats = features.demand_features(clustered, PROFILE_KEYS, with_cluster=True)
    scored = demand.predict_demand(model, feats)
    return scored.select(
        *PROFILE_KEYS,
        F.col("label").cast("bigint").alias("total_rides"),
        F.col("cluster").cast("int"),
        "predicted_demand",
    )


def score_with_stored_model(profile: DataFrame, model_dir: str) -> DataFrame:
    """``profile`` scored by a folder of ``fit_clustered_model``: its clusters and its demand model, neither fitted again.

    Every row is returned.  Without a start point ``cluster`` is NULL and the
    model fills it like any missing feature.
    """
    clusters = KMeansModel.load(os.path.join(model_dir, "cluster_model"))
    model = PipelineModel.load(os.path.join(model_dir, "demand_model"))
    clustered = profile.withColumn("cluster", clustering.nearest_cluster(clusters, F.col("start_lat"), F.col("start_lng")))
    scored = demand.predict_demand(model, features.demand_features(clustered, PROFILE_KEYS, with_cluster=True))
    return scored.select(*PROFILE_KEYS, F.col("label").cast("bigint").alias("total_rides"), F.col("cluster").cast("int"), "predicted_demand")


def scored_current_stations(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Fit the clustered model, score the current profile and publish the scored table."""
    out = job_dir(spark, "score_current_stations") if out is None else out
    model = PipelineModel.load(os.path.join(fit_clustered_model(spark, base_dir), "demand_model"))
    profile_path = os.path.join(out, "current_profile")
    current_profile(spark, base_dir).write.mode("overwrite").parquet(profile_path)
    scored = score_stations(spark.read.parquet(profile_path), model)
    path = os.path.join(out, "scored")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_current_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current station profile row with its cluster and predicted demand."""
    return scored_current_stations(spark, base_dir)


# ---------------------------------------------------------------- DuckDB SQL of the results

DEMAND_FEATURES_SQL = (
    f"WITH p AS ({sql.HISTORY_PROFILE}) SELECT start_station_id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features.DEMAND_FEATURES)
    + f", CAST({features.LABEL} AS DOUBLE) AS label FROM p"
)

_FEATURES = "(avg_distance, 'avg_distance'), (casual_rides, 'casual_rides'), (member_rides, 'member_rides'), (peak_hour, 'peak_hour'), (rides_weekend, 'rides_weekend')"

DEMAND_FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT feature, value FROM ({DROP_OUTLIERS_SQL}), LATERAL (VALUES {_FEATURES}) v(value, feature) WHERE value IS NOT NULL),
s AS (SELECT feature, value FROM ({sql.CURRENT_PROFILE}), LATERAL (VALUES {_FEATURES}) v(value, feature) WHERE value IS NOT NULL),
n AS (SELECT feature, (SELECT count(*) FROM t WHERE t.feature = f.feature) AS n, (SELECT count(*) FROM s WHERE s.feature = f.feature) AS m
      FROM (VALUES ('avg_distance'), ('casual_rides'), ('member_rides'), ('peak_hour'), ('rides_weekend')) f(feature)),
x AS (SELECT * FROM t UNION SELECT * FROM s),
p AS (SELECT feature, (SELECT count(*) FROM t WHERE t.feature = x.feature AND t.value <= x.value) AS i,
             (SELECT count(*) FROM s WHERE s.feature = x.feature AND s.value <= x.value) AS j FROM x),
d AS (SELECT feature, n, m, max(abs(i / nullif(n, 0) - j / nullif(m, 0))) AS drift FROM n LEFT JOIN p USING (feature) GROUP BY ALL)
SELECT feature, n AS trained_rows, m AS scored_rows, drift, CASE WHEN drift IS NOT NULL THEN drift > 1.358 * sqrt((n + m) / (n * m)) END AS drifted FROM d
"""
