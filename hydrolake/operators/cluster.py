"""Clustering and projection of catchments by soil features.

* PCA and k-means use MLlib: the covariance (a d x d Gramian) and the k
  centroids are the only things brought to the driver.
* Average linkage is quadratic, so it runs on executors one group at a time
  in a grouped pandas function, for groups up to ``exact_limit`` rows.  A
  larger group is first reduced by distributed k-means to at most
  ``reduced_clusters`` size-weighted centroids, which are then linked; its
  rows are marked ``exact = false``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.functions.columns import feature_label
from hydrolake.operators.linkage import leaf_order, upgma
from hydrolake.operators.ordering import global_row_number
from hydrolake.operators.partitioning import spread_by_key
from hydrolake.session import ship_package


def check_k(k: int) -> None:
    if not 2 <= int(k) <= 10:
        raise ValueError(f"k must lie in 2-10, got {k}")


def pca_scores(z: DataFrame, cols: Sequence[str], k: int = 2) -> DataFrame:
    """Scores on the ``k`` leading principal components of centred columns.

    Each component's sign makes its largest-magnitude loading positive, so the
    result does not depend on the eigen-solver's arbitrary signs.  Adds
    ``pc1..pck`` to ``z``.
    """
    cols = list(cols)
    va = VectorAssembler(inputCols=cols, outputCol="_vec")
    vec = va.transform(z)
    model = PCA(k=k, inputCol="_vec", outputCol="_pcs").fit(vec)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        i = int(np.argmax(np.abs(pc[:, j])))
        signs.append(1.0 if pc[i, j] >= 0 else -1.0)
    arr = vector_to_array(F.col("_pcs"))
    out = model.transform(vec).withColumns({f"pc{j + 1}": arr[j] * F.lit(signs[j]) for j in range(k)})
    return out.drop("_vec", "_pcs")


def kmeans_assign(
    z: DataFrame, cols: Sequence[str], k: int = 10, seed: int = 42, max_iter: int = 10_000, must_settle: bool = True
) -> DataFrame:
    """K-means on the given (scaled) columns; adds ``cluster`` (0..k-1).

    Lloyd iterations run until no centre moves (beyond rounding), i.e. to a
    fixed point where each row is nearest its own cluster's mean.  Centres
    that still move after ``max_iter`` iterations are an error, or with
    ``must_settle`` off are taken as they are.
    """
    va = VectorAssembler(inputCols=list(cols), outputCol="_vec")
    vec = va.transform(z).persist()
    km = KMeans(k=int(k), seed=int(seed), maxIter=max_iter, tol=1e-12, featuresCol="_vec", predictionCol="cluster")
    model = km.fit(vec)
    # The fit's iterations read the cached vectors; the assignment below is
    # a map-only transform and recomputes them on demand.
    vec.unpersist()
    if must_settle and model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means centres still move after {max_iter} iterations")
    return model.transform(vec).withColumn("cluster", F.col("cluster").cast("int")).drop("_vec")


def cluster_profiles(assigned: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Centroid of each cluster in the given units, size and name.

    The name labels the feature whose centroid most exceeds the plain mean of
    all centroids (first in feature order on ties).
    """
    from hydrolake.functions.columns import SOIL_FEATURES

    cols = list(cols or SOIL_FEATURES)
    prof = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_sites"), *[F.avg(c).alias(c) for c in cols]
    )
    long = prof.select("cluster", *cols).unpivot(["cluster"], cols, "_feature", "_centroid")
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    long = long.withColumn("_pos", order[F.col("_feature")])
    long = long.withColumn("_diff", F.col("_centroid") - F.avg("_centroid").over(Window.partitionBy("_feature")))
    w = Window.partitionBy("cluster").orderBy(F.col("_diff").desc(), F.col("_pos"))
    best = long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    best = best.select("cluster", feature_label("_feature").alias("cluster_name"))
    return prof.join(best, "cluster").withColumn("n_sites", F.col("n_sites").cast("long"))


def standardize_within(df: DataFrame, grp: str, cols: Sequence[str]) -> DataFrame:
    """Z-scores within each group (population deviation; constant gives 0)."""
    cols = list(cols)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    st = df.groupBy(grp).agg(*aggs)
    out = df.join(st, grp)
    z = {}
    for c in cols:
        sd = F.col(f"_sd_{c}")
        z[c] = (F.col(c) - F.col(f"_mu_{c}")) / F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return out.withColumns(z).drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


LINK_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("left", T.LongType()),
        T.StructField("right", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("leaf", T.LongType()),
        T.StructField("leaf_pos", T.LongType()),
        T.StructField("exact", T.BooleanType()),
    ]
)


def _link_frames(grp, ids, x, weights, exact) -> pd.DataFrame:
    n = len(x)
    merges = upgma(x, weights)
    order = leaf_order(merges, n)
    pos = np.empty(n, dtype=np.int64)
    pos[order] = np.arange(n)
    k = len(merges)
    none_m, none_l = [None] * k, [None] * n
    return pd.DataFrame(
        {
            "grp": [grp] * (k + n),
            "kind": ["merge"] * k + ["leaf"] * n,
            "step": pd.array(list(range(k)) + none_l, dtype="Int32"),
            "left": pd.array(merges[:, 0].astype(np.int64).tolist() + none_l, dtype="Int64"),
            "right": pd.array(merges[:, 1].astype(np.int64).tolist() + none_l, dtype="Int64"),
            "distance": pd.array(merges[:, 2].tolist() + none_l, dtype="Float64"),
            "size": pd.array(merges[:, 3].astype(np.int64).tolist() + none_l, dtype="Int64"),
            "station_id": none_m + list(ids),
            "leaf": pd.array(none_m + list(range(n)), dtype="Int64"),
            "leaf_pos": pd.array(none_m + pos.tolist(), dtype="Int64"),
            "exact": [bool(exact)] * (k + n),
        }
    )


def _exact_group(cols):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("station_id", kind="mergesort")
        x = pdf[cols].to_numpy(dtype=float)
        return _link_frames(pdf["grp"].iloc[0], pdf["station_id"].to_numpy(), x, None, True)

    return run


def _reduced_group(cols):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("centroid", kind="mergesort")
        x = pdf[cols].to_numpy(dtype=float)
        ids = pdf["centroid"].astype(str).to_numpy()
        return _link_frames(pdf["grp"].iloc[0], ids, x, pdf["weight"].to_numpy(dtype=float), False)

    return run


def average_linkage(
    z: DataFrame,
    grp: str,
    cols: Sequence[str],
    exact_limit: int = 5000,
    reduced_clusters: int = 1000,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Average linkage per group; returns ``(merges, leaves)``.

    merges: ``grp, step, left, right, distance, size, exact``.
    leaves: ``grp, station_id, leaf, leaf_pos`` with leaves numbered by
    ascending ``station_id``.
    """
    cols = list(cols)
    ship_package(z.sparkSession)
    data = z.select(F.col(grp).alias("grp"), "station_id", *cols)
    sizes = data.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    small = data.join(sizes.filter(F.col("_n") <= exact_limit).select("grp"), "grp")
    spread = spread_by_key(small, "grp")
    parts = [spread.groupBy("grp").applyInPandas(_exact_group(cols), LINK_SCHEMA)]
    # Large groups: one distributed k-means per group (the driver only
    # receives the list of large groups and the centroids).
    large = [r["grp"] for r in sizes.filter(F.col("_n") > exact_limit).select("grp").collect()]
    reduced_leaves = []
    for g in large:
        rows = data.filter(F.col("grp") == F.lit(g))
        # Any compact groups will do here, so centres need not come to rest.
        assigned = kmeans_assign(
            rows, cols, k=reduced_clusters, seed=seed, max_iter=50, must_settle=False
        ).withColumnRenamed("cluster", "centroid")
        cents = assigned.groupBy("grp", "centroid").agg(
            F.count(F.lit(1)).alias("weight"), *[F.avg(c).alias(c) for c in cols]
        )
        linked = cents.groupBy("grp").applyInPandas(_reduced_group(cols), LINK_SCHEMA)
        parts.append(linked.filter(F.col("kind") == "merge"))
        cpos = linked.filter(F.col("kind") == "leaf").select(
            F.col("station_id").cast("int").alias("centroid"), F.col("leaf_pos").alias("_cpos")
        )
        reduced_leaves.append(assigned.select("grp", "station_id", "centroid").join(cpos, "centroid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    merges = out.filter(F.col("kind") == "merge").select("grp", "step", "left", "right", "distance", "size", "exact")
    leaves = out.filter(F.col("kind") == "leaf").select("grp", "station_id", "leaf", "leaf_pos")
    if reduced_leaves:
        big = reduced_leaves[0]
        for p in reduced_leaves[1:]:
            big = big.unionByName(p)
        leaves = leaves.unionByName(_reduced_leaf_positions(big))
    return merges, leaves


def _reduced_leaf_positions(big: DataFrame) -> DataFrame:
    """Leaf ids and positions of rows in reduced groups, without one-task windows.

    Rows are ordered by (group, centroid position, station) for positions and
    by (group, station) for leaf ids using distributed global numbering, then
    shifted by the number of rows in earlier groups.
    """
    counts = big.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("grp", "_off")
    by_pos = global_row_number(big, [F.col("grp"), F.col("_cpos"), F.col("station_id")], "_p")
    by_id = global_row_number(big.select("grp", "station_id"), [F.col("grp"), F.col("station_id")], "_l")
    j = by_pos.join(by_id, ["grp", "station_id"]).join(F.broadcast(offsets), "grp")
    return j.select(
        "grp",
        "station_id",
        (F.col("_l") - F.col("_off") - 1).cast("long").alias("leaf"),
        (F.col("_p") - F.col("_off") - 1).cast("long").alias("leaf_pos"),
    )
