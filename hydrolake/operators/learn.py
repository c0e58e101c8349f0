"""Preparation, splitting, scaling and scoring for the learned attribute jobs.

Column statistics (medians, means, deviations) are single global aggregates:
one row, so joining it back is a broadcast of a proven size.  Boosted trees
come from Spark MLlib, which trains on the executors and only brings split
statistics and fitted parameters to the driver; forests are grown by
``operators.forest``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.forest import fit_forest
from hydrolake.operators.ordering import global_row_number
from hydrolake.operators.stats import exact_quantiles

# Numeric site attributes (every double of the site table but the coordinates).
ATTRIBUTE_COLUMNS = [
    "catchment_area",
    "elev_mean",
    "slope_mean",
    "forest_fac",
    "distupdamw",
    "impound_fac",
    "settlement_fac",
    "p_mean",
    "pet_mean",
    "runoff_ratio",
    "sig_mag_Q_mean",
    "sig_mag_BFI",
]
COORDINATES = ["lat_outlet", "long_outlet"]
DAM_FEATURES = ["distupdamw", "impound_fac", "settlement_fac"]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in table order, minus ``exclude``."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the exact median of each column (mean of the middle two for even counts).

    The columns are unpivoted into ``(column, value)`` rows and ranked like
    any grouped quantile, so no single task has to hold a whole column.
    """
    cols = list(cols)
    pairs = [F.struct(F.lit(c).alias("_k"), F.col(c).cast("double").alias("_x")) for c in cols]
    long = df.select(F.explode(F.array(*pairs)).alias("_e")).select("_e._k", "_e._x")
    med = exact_quantiles(long, ["_k"], "_x", {"_m": 0.5}, method="linear")
    row = med.groupBy().pivot("_k", cols).agg(F.first("_m"))
    return row.select(*[F.col(c).alias(f"_med_{c}") for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in ``cols`` by the column's exact median over all rows.

    The median interpolates between the two middle values for even counts.
    A column with no value at all stays null.
    """
    cols = list(cols)
    med = column_medians(df, cols)
    out = df.crossJoin(F.broadcast(med))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
    return out.drop(*[f"_med_{c}" for c in cols])


def holdout_split(ids: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "station_id") -> DataFrame:
    """Flag exactly ``ceil(test_size * n)`` of the distinct keys as test rows.

    The chosen keys depend only on the seed and the keys themselves: they are
    the smallest by the hash order, whatever the row order or partitioning.
    """
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    h = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(key)))
    ranked = global_row_number(ids.select(key).withColumn("_h", h), [F.col("_h"), F.col(key)], "_rank")
    n = ids.agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.crossJoin(F.broadcast(n))
    k = F.ceil(F.lit(float(test_size)) * F.col("_n") - F.lit(1e-9))
    return out.select(key, (F.col("_rank") <= k).alias("is_test"))


def standardize_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    return df.agg(*aggs)


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores by population deviation; a constant column becomes x - mean (0).

    ``fit_on`` takes the moments from other rows (e.g. the training rows).
    """
    cols = list(cols)
    st = standardize_stats(fit_on if fit_on is not None else df, cols)
    out = df.crossJoin(F.broadcast(st))
    z = {}
    for c in cols:
        sd = F.col(f"_sd_{c}")
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        z[c] = (F.col(c) - F.col(f"_mu_{c}")) / scale
    out = out.withColumns(z)
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """RMSE and R^2 = 1 - SSE/SST (SST about the mean of the actual values)."""
    e = F.col(actual) - F.col(predicted)
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(actual))).alias("r2"),
    )


def top_features(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest importances, ranked 1..k, ties by feature name."""
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", "importance")
    )


def importance_frame(spark, features: Sequence[str], importances) -> DataFrame:
    """A small DataFrame of ``feature, importance`` from a fitted tree model."""
    arr = importances.toArray()
    rows = [(f, float(arr[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")


def fit_trees(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    kind: str,
    trees: int = 100,
    seed: int = 42,
    max_depth: int | None = None,
    learning_rate: float | None = None,
    rows_per_partition: int | None = None,
):
    """Fit a random forest, or gradient-boosted trees with MLlib.

    ``kind="rf"``: ``trees`` trees, every feature a split candidate, without a
    depth limit unless given one.
    ``kind="gbt"``: ``trees`` boosting rounds at ``learning_rate``.  MLlib's
    squared loss has gradient 2 x residual, so passing half the rate gives
    the usual "rate x residual" update of other boosting libraries.

    The rows are dealt by value into sorted parts of about
    ``rows_per_partition`` (50,000; for a forest 2,000, as every tree draws from
    each part), so the fit uses more tasks as the table grows, and the same rows
    always give the same bootstrap samples and model.
    """
    va = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    rows_per_partition = rows_per_partition or (2_000 if kind == "rf" else 50_000)
    partitions = max(2, -(-train.count() // rows_per_partition))
    rows = train.repartition(partitions, target, *features).sortWithinPartitions(target, *features)
    data = va.transform(rows).select("_features", F.col(target).alias("_label")).persist()
    if kind == "rf":
        fitted = fit_forest(data, trees, seed, max_depth)
    elif kind == "gbt":
        fitted = GBTRegressor(
            featuresCol="_features",
            labelCol="_label",
            maxIter=trees,
            maxDepth=max_depth or 6,
            stepSize=(learning_rate if learning_rate is not None else 0.3) / 2.0,
            maxBins=64,
            seed=seed,
        ).fit(data)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    data.unpersist()
    return va, fitted


def predict(va, model, df: DataFrame, keep: Sequence[str], target: str) -> DataFrame:
    """Apply a fitted model: ``keep`` columns, ``actual`` and ``predicted``."""
    scored = model.transform(va.transform(df))
    return scored.select(*keep, F.col(target).alias("actual"), F.col("prediction").alias("predicted"))
