"""A small fully connected regression network trained data-parallel on Spark.

Training alternates between executors and driver.  The current weights and
Adam moments are broadcast; every partition runs some epochs of shuffled
mini-batch Adam over its own rows starting from them and returns its updated
weights, moments, row count and summed losses as one row.  The driver averages
the partitions' states weighted by their rows (parameter averaging, Zinkevich
et al. 2010).  Only one row of parameters per partition ever reaches the
driver; the training rows stay on the executors.  The numbers of partitions
and of epochs between averages are fixed, not derived from the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.session import ship_package

Params = list[np.ndarray]


def init_params(layers: Sequence[int], seed: int) -> Params:
    """Weights and biases uniform in +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    out: Params = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        bound = 1.0 / math.sqrt(fan_in)
        out.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        out.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return out


def forward(params: Params, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Prediction (n,) and the layer inputs kept for the backward pass."""
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h[:, 0], acts


def loss_and_grad(params: Params, x: np.ndarray, y: np.ndarray) -> tuple[float, Params]:
    """Mean squared error of a batch and its gradient by backpropagation."""
    pred, acts = forward(params, x)
    n = len(y)
    err = pred - y
    loss = float(np.mean(err * err))
    grads: Params = [np.zeros_like(p) for p in params]
    delta = (2.0 / n) * err[:, None]
    n_layers = len(params) // 2
    for i in reversed(range(n_layers)):
        inp = acts[i]
        grads[2 * i] = inp.T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return loss, grads


def adam_epoch(
    params: Params,
    m: Params,
    v: Params,
    t: int,
    x: np.ndarray,
    y: np.ndarray,
    rng: np.random.Generator,
    batch: int,
    lr: float,
    betas: tuple[float, float] = (0.9, 0.999),
    eps: float = 1e-8,
) -> tuple[Params, Params, Params, int, float]:
    """One reshuffled pass of mini-batch Adam; returns state and summed loss."""
    b1, b2 = betas
    params = [p.copy() for p in params]
    m = [a.copy() for a in m]
    v = [a.copy() for a in v]
    order = rng.permutation(len(y))
    loss_sum = 0.0
    for start in range(0, len(y), batch):
        idx = order[start : start + batch]
        loss, grads = loss_and_grad(params, x[idx], y[idx])
        loss_sum += loss * len(idx)
        t += 1
        for i, g in enumerate(grads):
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            mh = m[i] / (1 - b1**t)
            vh = v[i] / (1 - b2**t)
            params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
    return params, m, v, t, loss_sum


def _pack(arrs: Params) -> list[float]:
    return np.concatenate([a.ravel() for a in arrs]).tolist()


def _unpack(flat: Sequence[float], like: Params) -> Params:
    out, pos = [], 0
    flat = np.asarray(flat, dtype=float)
    for a in like:
        out.append(flat[pos : pos + a.size].reshape(a.shape))
        pos += a.size
    return out


STATE_SCHEMA = T.StructType(
    [
        T.StructField("params", T.ArrayType(T.DoubleType())),
        T.StructField("m", T.ArrayType(T.DoubleType())),
        T.StructField("v", T.ArrayType(T.DoubleType())),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("loss_sums", T.ArrayType(T.DoubleType())),
    ]
)


def train_network(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    hidden: Sequence[int] = (32, 16),
    epochs: int = 100,
    batch: int = 32,
    lr: float = 0.001,
    seed: int = 42,
    shards: int = 4,
    epochs_between_averages: int = 10,
    key: str = "station_id",
) -> tuple[Params, list[float]]:
    """Train on ``train`` (features already scaled); returns weights and epoch losses.

    Rows are dealt to ``shards`` by a hash of ``key``, whatever their number,
    so the method and its result do not depend on the size of the cluster.
    """
    spark = train.sparkSession
    ship_package(spark)
    features = list(features)
    layers = [len(features), *hidden, 1]
    data = (
        train.select(key, *[F.col(c).cast("double") for c in features], F.col(target).cast("double").alias("_y"))
        .repartition(shards, key)
        .sortWithinPartitions(key)
        .persist()
    )
    params = init_params(layers, seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    t = 0
    losses: list[float] = []
    sc = spark.sparkContext
    for first in range(1, epochs + 1, epochs_between_averages):
        span = range(first, min(first + epochs_between_averages, epochs + 1))
        state = sc.broadcast((_pack(params), _pack(m), _pack(v), t))
        like = params

        def run(batches, state=state, like=like, span=span):
            frames = list(batches)
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            if pdf.empty:
                return
            *packed, t = state.value
            p, m, v = (_unpack(a, like) for a in packed)
            pid = TaskContext.get().partitionId()
            x = pdf[features].to_numpy(dtype=float)
            y = pdf["_y"].to_numpy(dtype=float)
            loss_sums = []
            for epoch in span:
                rng = np.random.default_rng([seed, epoch, pid])
                p, m, v, t, loss_sum = adam_epoch(p, m, v, t, x, y, rng, batch, lr)
                loss_sums.append(loss_sum)
            yield pd.DataFrame(
                {
                    "params": [_pack(p)],
                    "m": [_pack(m)],
                    "v": [_pack(v)],
                    "t": [t],
                    "n": [len(y)],
                    "loss_sums": [loss_sums],
                }
            )

        rows = data.mapInPandas(run, STATE_SCHEMA).collect()
        state.unpersist()
        total = sum(r["n"] for r in rows)
        if total == 0:
            raise ValueError("no training rows")

        def wsum(name, rows=rows, total=total):
            return sum(np.asarray(r[name]) * r["n"] for r in rows) / total

        params = _unpack(wsum("params"), params)
        m = _unpack(wsum("m"), params)
        v = _unpack(wsum("v"), params)
        t = int(round(sum(r["t"] * r["n"] for r in rows) / total))
        losses += [sum(of_epoch) / total for of_epoch in zip(*(r["loss_sums"] for r in rows))]
    data.unpersist()
    return params, losses


def predict_network(df: DataFrame, params: Params, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Predictions of a trained network, computed batch-wise on the executors."""
    spark = df.sparkSession
    ship_package(spark)
    features = list(features)
    keep = list(keep)
    b = spark.sparkContext.broadcast(_pack(params))
    like = params
    out_schema = T.StructType([*[df.schema[c] for c in keep], T.StructField("predicted", T.DoubleType())])

    def run(batches):
        p = _unpack(b.value, like)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            pred, _ = forward(p, x)
            out = pdf[keep].copy()
            out["predicted"] = pred
            yield out

    return df.select(*dict.fromkeys(keep + features)).mapInPandas(run, out_schema)
