"""Learned jobs on catchment attributes.

* Which attributes drive the flow magnitude signature (``sig_mag_Q_mean``):
  random forest and gradient-boosted trees, their importances and holdout
  scores.
* Predicting the baseflow index (``sig_mag_BFI``) from dam distance,
  impoundment and settlement: gradient-boosted trees and a small network.

Sites are the deduplicated site table.  Missing values are filled with
column medians taken over all sites before the split, so the held-out rows
inform the medians; the procedure is defined that way and kept, and the
holdout scores should be read with that small leak in mind.  The split holds
out exactly ceil(0.2 n) sites chosen by the seed and the IDs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import learn, network
from hydrolake.plans.sites import sites_first
from hydrolake.session import shared_dir

SIGNATURE = "sig_mag_Q_mean"
BFI = "sig_mag_BFI"


def signature_data(spark: SparkSession, data_dir: str, target: str = SIGNATURE, seed: int = 42):
    """Sites with a target, medians filled, and the holdout flag, stored for fit, test and count."""
    s = sites_first(spark, data_dir)
    predictors = learn.numeric_columns(s, exclude=[target])
    s = s.filter(F.col(target).isNotNull()).select("station_id", *predictors, target)
    s = learn.impute_median(s, predictors)
    split = learn.holdout_split(s.select("station_id"), seed=seed)
    shared_dir(spark)
    return s.join(split, "station_id").checkpoint(), predictors


def _signature_model(spark, data_dir, kind):
    data, predictors = signature_data(spark, data_dir)
    train = data.filter(~F.col("is_test"))
    if kind == "rf":
        va, model = learn.fit_trees(train, predictors, SIGNATURE, "rf", trees=100, seed=42)
    else:
        va, model = learn.fit_trees(
            train, predictors, SIGNATURE, "gbt", trees=100, seed=42, max_depth=6, learning_rate=0.3
        )
    return data, predictors, va, model


def _importances(spark, data_dir, kind) -> DataFrame:
    data, predictors, va, model = _signature_model(spark, data_dir, kind)
    scores = learn.importance_frame(spark, predictors, model.featureImportances)
    return learn.top_features(scores, 10)


def _holdout(spark, data_dir, kind) -> DataFrame:
    data, predictors, va, model = _signature_model(spark, data_dir, kind)
    test = data.filter(F.col("is_test"))
    pred = learn.predict(va, model, test, ["station_id"], SIGNATURE)
    n_train = data.filter(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    m = learn.regression_metrics(pred)
    return n_train.crossJoin(m).select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"), "rmse", "r2"
    )


def rf_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important attributes for the flow signature, random forest.

    Columns: rank INT, feature STRING, importance DOUBLE.
    """
    return _importances(spark, data_dir, "rf")


def rf_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R^2 of the random forest on the flow signature.

    Columns: n_train BIGINT, n_test BIGINT, rmse DOUBLE, r2 DOUBLE.
    """
    return _holdout(spark, data_dir, "rf")


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important attributes for the flow signature, boosted trees.

    Columns: rank INT, feature STRING, importance DOUBLE.
    """
    return _importances(spark, data_dir, "gbt")


def gbt_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R^2 of the boosted trees on the flow signature.

    Columns: n_train BIGINT, n_test BIGINT, rmse DOUBLE, r2 DOUBLE.
    """
    return _holdout(spark, data_dir, "gbt")


def bfi_data(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sites with dam features and BFI, all median-filled, with the holdout flag, stored likewise."""
    s = sites_first(spark, data_dir).select("station_id", *learn.DAM_FEATURES, BFI)
    s = learn.impute_median(s, [*learn.DAM_FEATURES, BFI])
    split = learn.holdout_split(s.select("station_id"), seed=seed)
    shared_dir(spark)
    return s.join(split, "station_id").checkpoint()


def _bfi_gbt(spark, data_dir):
    data = bfi_data(spark, data_dir)
    train = data.filter(~F.col("is_test"))
    va, model = learn.fit_trees(
        train, learn.DAM_FEATURES, BFI, "gbt", trees=100, seed=42, max_depth=4, learning_rate=0.05
    )
    pred = learn.predict(va, model, data.filter(F.col("is_test")), ["station_id"], BFI)
    return data, model, pred


def bfi_gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sites' BFI against the boosted-trees prediction.

    Columns: station_id STRING, actual DOUBLE, predicted DOUBLE.
    """
    return _bfi_gbt(spark, data_dir)[2]


def bfi_gbt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the three dam features with the holdout RMSE and R^2.

    Columns: feature STRING, importance DOUBLE, n_test BIGINT, rmse DOUBLE, r2 DOUBLE.
    """
    data, model, pred = _bfi_gbt(spark, data_dir)
    imp = learn.importance_frame(spark, learn.DAM_FEATURES, model.featureImportances)
    return imp.crossJoin(learn.regression_metrics(pred)).select(
        "feature", "importance", F.col("n_test").cast("long"), "rmse", "r2"
    )


def _bfi_network(spark, data_dir):
    data = bfi_data(spark, data_dir)
    train = data.filter(~F.col("is_test"))
    scaled = learn.standardize(data, learn.DAM_FEATURES, fit_on=train)
    params, losses = network.train_network(
        scaled.filter(~F.col("is_test")), learn.DAM_FEATURES, BFI, hidden=(32, 16), epochs=100, batch=32, lr=0.001
    )
    test = scaled.filter(F.col("is_test")).withColumnRenamed(BFI, "actual")
    pred = network.predict_network(test, params, learn.DAM_FEATURES, ["station_id", "actual"])
    return data, losses, pred


def bfi_network_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sites' BFI against the network's prediction.

    Columns: station_id STRING, actual DOUBLE, predicted DOUBLE.
    """
    return _bfi_network(spark, data_dir)[2]


def bfi_network_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per epoch (row-weighted mean of batch losses).

    Columns: epoch INT, loss DOUBLE.
    """
    _, losses, _ = _bfi_network(spark, data_dir)
    rows = [(i + 1, float(v)) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "epoch int, loss double")


def bfi_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and R^2 of the network.

    Columns: n_train BIGINT, n_test BIGINT, rmse DOUBLE, r2 DOUBLE.
    """
    data, _, pred = _bfi_network(spark, data_dir)
    n_train = data.filter(~F.col("is_test")).agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(learn.regression_metrics(pred)).select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"), "rmse", "r2"
    )
