"""Random regression forests without a depth limit, grown on the executors.

Every tree draws its own bootstrap sample.  Nodes that hold many of its rows
are split level by level from sums per feature and threshold, for all trees
in in one aggregation.  Once a node's rows fit a task, the whole subtree below
it is grown there from their exact values.  The subtrees stay a distributed
table, and rows to predict are sent to them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.partitioning import spread_by_key
from hydrolake.session import shared_dir

NODE = ["_tree", "_node"]
SUBTREE_ARRAYS = {"feature": "int", "threshold": "double", "left": "int", "value": "double", "gain": "double"}
SUBTREE_SCHEMA = "_tree int, _node long, " + ", ".join(f"{n} array<{t}>" for n, t in SUBTREE_ARRAYS.items())

# Chances of drawing a row at most 0, 1, 2, ... times: Poisson with mean 1.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]).tolist()


def feature_matrix(rows) -> np.ndarray:
    """One line per feature array; NaN counts as larger than any number, as in Spark."""
    x = np.vstack(rows)
    return np.where(np.isnan(x), np.inf, x)


def grow_subtree(x: np.ndarray, y: np.ndarray, w: np.ndarray, max_depth: float = math.inf) -> dict[str, np.ndarray]:
    """Split rows of weight ``w`` until no split lowers the squared error of ``y``.

    All nodes of a level are split at once: ``order`` holds, per feature, the
    rows sorted by node and value, so running sums give every split's gain.
    The result has one entry per node; ``feature`` is -1 in leaves, and a
    node's right child follows its ``left`` one.
    """
    order = np.argsort(x, axis=0, kind="stable").T
    node = np.zeros(len(y), dtype=np.int64)
    apart = np.zeros(len(y))
    levels, nodes = [], 1
    while order.shape[1]:
        rows = order[0]
        at = node[rows]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        total_w = np.add.reduceat(w[rows], starts)
        mean = np.add.reduceat(w[rows] * y[rows], starts) / total_w
        # Measured from the node's mean, labels of any size keep their digits in the running sums.
        apart[rows] = w[rows] * (y[rows] - mean[at])
        values, weights, sums = np.take_along_axis(x.T, order, 1), w[order], apart[order]
        left_w, left_s = np.cumsum(weights, axis=1), np.cumsum(sums, axis=1)
        left_w -= (left_w[:, starts] - weights[:, starts])[:, at]
        left_s -= (left_s[:, starts] - sums[:, starts])[:, at]
        right_w, right_s = total_w[at] - left_w, np.add.reduceat(sums[0], starts)[at] - left_s

        gain = np.zeros(order.shape)
        f, i = np.nonzero((values[:, :-1] < values[:, 1:]) & (at[:-1] == at[1:]))
        wl, wr = left_w[f, i], right_w[f, i]
        gain[f, i] = wl * wr / (wl + wr) * (left_s[f, i] / wl - right_s[f, i] / wr) ** 2
        best = np.maximum.reduceat(gain, starts, axis=1)
        # Features that part the rows alike differ by rounding only: the first of them counts.
        feature = (best >= best.max(axis=0) * (1 - 1e-9)).argmax(axis=0)
        top = best[feature, np.arange(len(starts))]
        mixed = np.minimum.reduceat(y[rows], starts) < np.maximum.reduceat(y[rows], starts)
        split = mixed & (top > 0) & (len(levels) < max_depth)

        here = np.arange(len(at))
        cut = np.minimum.reduceat(np.where(gain[feature[at], here] == top[at], here, len(at)), starts)
        low, high = values[feature, cut], values[feature, np.minimum(cut + 1, len(at) - 1)]
        middle = low / 2 + high / 2
        threshold = np.where((low <= middle) & (middle < high), middle, low)
        child = 2 * (np.cumsum(split) - 1)
        levels.append(
            {
                "feature": np.where(split, feature, -1),
                "threshold": threshold,
                "left": np.where(split, nodes + child, -1),
                "value": mean,
                "gain": np.where(split, top, 0.0),
            }
        )
        nodes += 2 * int(split.sum())

        going = split[at]
        rows, parent = rows[going], at[going]
        node[rows] = child[parent] + (x[rows, feature[parent]] > threshold[parent])
        order = order[:, going]
        key = node[order].astype(np.min_scalar_type(2 * len(starts)))
        order = np.take_along_axis(order, np.argsort(key, axis=1, kind="stable"), 1)
    return {name: np.concatenate([level[name] for level in levels]) for name in SUBTREE_ARRAYS}


def subtree_values(subtree, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each line of ``x`` falls into."""
    feature, threshold, left, value = (np.asarray(subtree[n]) for n in ("feature", "threshold", "left", "value"))
    at = np.zeros(len(x), dtype=np.int64)
    while (inner := np.flatnonzero(feature[at] >= 0)).size:
        node = at[inner]
        at[inner] = left[node] + (x[inner, feature[node]] > threshold[node])
    return value[at]


def send_down(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Move rows (``_tree, _node, _x``) from the nodes in ``splits`` to their children, 2 and 2 + 1 times the node."""
    right = (F.get("_x", F.col("_feature")) > F.col("_threshold")).cast("long")
    child = F.when(F.col("_feature").isNull(), F.col("_node")).otherwise(2 * F.col("_node") + right)
    found = rows.join(F.broadcast(splits.drop("_gain")), NODE, "left")
    return found.withColumn("_node", child).drop("_feature", "_threshold")


def candidate_thresholds(data: DataFrame, bins: int, sample_rows: int = 10_000) -> list[list[float]]:
    """Per feature, up to ``bins - 1`` thresholds at even quantiles of about ``sample_rows`` rows."""
    every = max(1, data.count() // sample_rows)
    some = data.filter(F.pmod(F.xxhash64("_row"), F.lit(every)) == 0).select(F.posexplode("_x").alias("_feature", "_v"))
    some = some.filter((F.col("_v") < math.inf) & (F.col("_v") > -math.inf))
    found = some.groupBy("_feature").agg(F.percentile("_v", [i / bins for i in range(1, bins)]).alias("_t"))
    by_feature = {r["_feature"]: sorted(set(r["_t"])) for r in found.collect()}
    return [[*by_feature.get(i, []), math.inf] for i in range(max(by_feature, default=-1) + 1)]


def best_splits(rows: DataFrame, rows_per_subtree: int) -> DataFrame:
    """The split that lowers the squared error most, for each node of more than ``rows_per_subtree`` rows.

    ``_bins`` holds, per feature, the smallest candidate threshold a row does not exceed.
    """
    sums = (
        rows.select(*NODE, "_w", (F.col("_w") * F.col("_y")).alias("_s"), F.posexplode("_bins").alias("_feature", "_threshold"))
        .groupBy(*NODE, "_feature", "_threshold")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_w"), F.sum("_s").alias("_s"))
    )
    whole = Window.partitionBy(*NODE, "_feature")
    upto = whole.orderBy("_threshold").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select(
        *NODE,
        "_feature",
        "_threshold",
        F.sum("_n").over(whole).alias("_n"),
        F.sum("_w").over(upto).alias("_wl"),
        F.sum("_s").over(upto).alias("_sl"),
        F.sum("_w").over(whole).alias("_w"),
        F.sum("_s").over(whole).alias("_s"),
    )
    sums = sums.filter((F.col("_n") > rows_per_subtree) & (F.col("_wl") < F.col("_w")))
    wl, wr = F.col("_wl"), F.col("_w") - F.col("_wl")
    gain = wl * wr / F.col("_w") * F.pow(F.col("_sl") / wl - (F.col("_s") - F.col("_sl")) / wr, 2)
    # Single precision: sums added up in another order still give the same split.
    turn = F.xxhash64("_tree", "_feature")
    ranked = F.struct(gain.cast("float").alias("g"), turn, F.col("_feature").alias("f"), F.col("_threshold").alias("t"))
    best = sums.groupBy(*NODE).agg(F.max(ranked).alias("_b")).filter("_b.g > 0")
    return best.select(
        *NODE,
        F.col("_b.f").alias("_feature"),
        F.col("_b.t").alias("_threshold"),
        F.col("_b.g").cast("double").alias("_gain"),
    )


class Tree:
    """One tree on the driver: the splits of its large nodes and the subtrees below them."""

    def __init__(self, splits: dict, subtrees: dict) -> None:
        self.splits, self.subtrees = splits, subtrees

    @property
    def trees(self) -> list[Tree]:
        return [self]

    def predict(self, features) -> float:
        x, node = feature_matrix([features.toArray()]), 1
        while node in self.splits:
            feature, threshold = self.splits[node]
            node = 2 * node + int(x[0, feature] > threshold)
        return float(subtree_values(self.subtrees[node], x)[0])


class Forest:
    """A fitted forest: ``splits`` of large nodes by level, and the table of ``subtrees`` below them."""

    def __init__(self, splits: list[DataFrame], subtrees: DataFrame, trees: int, features: int, rows: int) -> None:
        self.splits, self.subtrees = splits, subtrees
        self.trees, self.features, self.rows = trees, features, rows

    @cached_property
    def parts(self) -> list[Tree]:
        """The trees, each a forest of its own.  They are brought to the driver: for a look at small forests."""
        splits, subtrees = defaultdict(dict), defaultdict(dict)
        for level in self.splits:
            for r in level.collect():
                splits[r["_tree"]][r["_node"]] = (r["_feature"], r["_threshold"])
        for r in self.subtrees.collect():
            subtrees[r["_tree"]][r["_node"]] = r
        return [Tree(splits[t], subtrees[t]) for t in sorted(subtrees)]

    @cached_property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the error a tree removes, averaged over the trees."""
        gains = self.subtrees.select("_tree", F.explode(F.arrays_zip("feature", "gain")).alias("g"))
        gains = gains.select("_tree", F.col("g.feature").alias("_feature"), F.col("g.gain").alias("_gain"))
        for level in self.splits:
            gains = gains.unionByName(level.select("_tree", "_feature", "_gain"))
        found = gains.filter("_feature >= 0").groupBy("_tree", "_feature").agg(F.sum("_gain").alias("_gain"))
        total = np.zeros((self.trees, self.features))
        for r in found.collect():
            total[r["_tree"], r["_feature"]] = r["_gain"]
        shares = (total / np.maximum(total.sum(axis=1, keepdims=True), np.finfo(float).tiny)).sum(axis=0)
        return Vectors.dense(shares / (shares.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the trees' mean ``prediction`` for the vectors in ``_features``."""
        df = df.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
        # Tables larger than the training rows meet each subtree in several groups.
        groups = -(-df.count() // self.rows) or 1
        rows = df.select(
            "_id",
            vector_to_array("_features").alias("_x"),
            F.pmod(F.xxhash64("_id"), F.lit(groups)).cast("int").alias("_group"),
            F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))).alias("_tree"),
            F.lit(1).cast("long").alias("_node"),
        )
        for level in self.splits:
            rows = send_down(rows, level)
        subtrees = self.subtrees.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

        def score(part: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            if part.empty or subtree.empty:
                return pd.DataFrame({"_id": [], "_p": []})
            return pd.DataFrame({"_id": part["_id"], "_p": subtree_values(subtree.iloc[0], feature_matrix(part["_x"]))})

        key = [*NODE, "_group"]
        met = spread_by_key(rows, *key).groupBy(*key).cogroup(spread_by_key(subtrees, *key).groupBy(*key))
        scored = met.applyInPandas(score, "_id long, _p double").groupBy("_id").agg(F.avg("_p").alias("prediction"))
        return df.join(scored, "_id", "left").drop("_id")


def fit_forest(
    data: DataFrame, trees: int, seed: int, max_depth: int | None = None, rows_per_subtree: int = 10_000, bins: int = 64
) -> Forest:
    """Fit ``trees`` regression trees to ``_features`` and ``_label``, every feature a candidate for each split.

    Nodes of more than ``rows_per_subtree`` rows are split at one of ``bins - 1``
    quantiles per feature, smaller ones between any two values.  Samples follow
    from ``seed`` and the place of a row in ``data``.
    """
    shared_dir(data.sparkSession)
    depth = math.inf if max_depth is None else max_depth
    data = data.select(
        F.monotonically_increasing_id().alias("_row"), vector_to_array("_features").alias("_x"), F.col("_label").alias("_y")
    ).persist()
    n = data.count()
    first = data.select(F.size("_x").alias("p")).first()
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_tree", "_row"), 11) * F.lit(2.0**-53)
    times = sum(((chance >= p).cast("int") for p in DRAWN_AT_MOST), F.lit(0))

    def drawn(rows: DataFrame) -> DataFrame:
        each = rows.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        return each.withColumn("_w", times).filter("_w > 0").withColumn("_node", F.lit(1).cast("long"))

    splits: list[DataFrame] = []
    if n > rows_per_subtree:
        cuts = F.lit(candidate_thresholds(data, bins))

        def bin_of(value, feature):
            reached = F.filter(F.get(cuts, feature), lambda cut: cut >= value)
            return F.coalesce(F.array_min(reached), F.lit(math.inf))

        binned = data.withColumn("_bins", F.transform("_x", bin_of)).persist()
        rows = drawn(binned)
        while len(splits) < depth:
            level = best_splits(rows.filter(F.col("_node") >= 2 ** len(splits)), rows_per_subtree).checkpoint()
            if level.isEmpty():
                break
            splits.append(level)
            rows = send_down(rows, level)
        binned.unpersist()

    rows = drawn(data)
    for level in splits:
        rows = send_down(rows, level)

    def grow(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row")
        below = depth - (int(key[1]).bit_length() - 1)
        x = feature_matrix(part["_x"])
        # Each tree has its own order of features, so that none wins every tie.
        turns = np.random.default_rng([abs(seed), key[0]]).permutation(x.shape[1])
        found = grow_subtree(x[:, turns], part["_y"].to_numpy(), part["_w"].to_numpy(float), below)
        found["feature"] = np.where(found["feature"] < 0, -1, turns[found["feature"]])
        return pd.DataFrame({"_tree": [key[0]], "_node": [key[1]], **{name: [a] for name, a in found.items()}})

    subtrees = spread_by_key(rows, *NODE).groupBy(*NODE).applyInPandas(grow, SUBTREE_SCHEMA).checkpoint()
    data.unpersist()
    return Forest(splits, subtrees, trees, first["p"] if first else 0, max(n, 1))
