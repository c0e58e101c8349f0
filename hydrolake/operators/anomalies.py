"""Isolation-forest anomaly detection per station (Liu, Ting and Zhou 2008).

A station's monthly series holds at most 1,320 months, so each forest is
fitted on executors in a grouped pandas function over one station's months:
100 trees, each grown on ``min(256, n)`` months drawn without replacement, to
depth ``ceil(log2 psi)``, splitting a random feature among those that vary
uniformly between its sample minimum and maximum.  The score is ``2^(-E[h] / c(psi))``; months
strictly above the station's 95th score percentile are flagged ``-1``.
The random stream is seeded from the seed and the station ID, so results do
not depend on partitioning or row order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hydrolake.operators.partitioning import spread_by_key

EULER = 0.5772156649


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree."""
    if n > 2:
        return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n
    if n == 2:
        return 1.0
    return 0.0


def _grow(x, sample, everyone, depth, limit, rng, path):
    """Grow one node on ``sample`` and route ``everyone`` (indices into x)."""
    # A dry river's flow is constant; only features that vary can isolate a month.
    varying = np.flatnonzero(np.ptp(x[sample], axis=0)) if len(sample) > 1 else []
    if depth >= limit or len(varying) == 0:
        path[everyone] += depth + c_factor(len(sample))
        return
    f = rng.choice(varying)
    col = x[sample, f]
    split = rng.uniform(col.min(), col.max())
    left_s = sample[col < split]
    right_s = sample[col >= split]
    all_col = x[everyone, f]
    _grow(x, left_s, everyone[all_col < split], depth + 1, limit, rng, path)
    _grow(x, right_s, everyone[all_col >= split], depth + 1, limit, rng, path)


def isolation_scores(x: np.ndarray, trees: int = 100, max_samples: int = 256, seed: int = 0) -> np.ndarray:
    """Anomaly score of every row of ``x`` under a seeded isolation forest."""
    n = len(x)
    if n == 0:
        return np.zeros(0)
    psi = min(max_samples, n)
    limit = math.ceil(math.log2(psi)) if psi > 1 else 0
    rng = np.random.default_rng(seed)
    path = np.zeros(n)
    everyone = np.arange(n)
    for _ in range(trees):
        sample = rng.choice(n, size=psi, replace=False)
        _grow(x, sample, everyone, 0, limit, rng, path)
    mean_h = path / trees
    c = c_factor(psi)
    if c == 0:
        return np.full(n, 0.5)
    return np.power(2.0, -mean_h / c)


def station_seed(seed: int, station_id: str) -> int:
    """A stable seed from the base seed and the station ID."""
    return zlib.crc32(f"{int(seed)}:{station_id}".encode()) & 0xFFFFFFFF


def isolation_anomalies(
    monthly: DataFrame,
    cols: Sequence[str],
    contamination: float = 0.05,
    seed: int = 42,
    trees: int = 100,
) -> DataFrame:
    """Score and flag each station's months; adds ``score`` and ``anomaly``."""
    cols = list(cols)
    schema = T.StructType(
        [*monthly.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("anomaly", T.IntegerType())]
    )
    q = 100.0 * (1.0 - contamination)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end", kind="mergesort").reset_index(drop=True)
        x = pdf[cols].to_numpy(dtype=float)
        sc = isolation_scores(x, trees=trees, seed=station_seed(seed, pdf["station_id"].iloc[0]))
        cut = np.percentile(sc, q)
        pdf["score"] = sc
        pdf["anomaly"] = np.where(sc > cut, -1, 1).astype(np.int32)
        return pdf

    return spread_by_key(monthly, "station_id").groupBy("station_id").applyInPandas(run, schema)
