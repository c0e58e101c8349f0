"""Maximum-temperature, flow-signature and baseflow jobs."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import series, stats
from hydrolake.operators.partitioning import spread_by_key
from hydrolake.sources.tables import read_table


def _valid_flow(spark: SparkSession, data_dir: str, stations: list[str] | None) -> DataFrame:
    flow = read_table(spark, data_dir, "flow_daily", stations=stations)
    return series.current_flow(flow).filter(F.col("streamflow").isNotNull())


def tmax_monthly_dense(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Monthly mean maximum temperature per station on the gap-keeping calendar.

    Every month from the first to the last row of the station's record
    appears once; months without a valid value have a null mean and 0 days.

    Columns: station_id STRING, month_end DATE, tmax DOUBLE, n_days BIGINT.
    """
    days = series.distinct_days(read_table(spark, data_dir, "tmax_daily", stations=stations), "tmax")
    out = series.monthly_dense(days, "tmax", span_from_valid=False, count_name="n_days")
    return out.select("station_id", "month_end", "tmax", "n_days")


def flow_signatures(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Flow signatures of each station computed from its current daily flow.

    Mean daily flow, the fraction of valid days with zero flow, and the flows
    exceeded 95% and 5% of the time (the 0.05 and 0.95 linear quantiles of
    valid days): the low- and high-flow signatures a site table summarises.

    Columns: station_id STRING, n_days BIGINT, mean_flow DOUBLE, zero_flow_fraction DOUBLE, q95_flow
        DOUBLE, q5_flow DOUBLE.
    """
    cur = _valid_flow(spark, data_dir, stations)
    base = cur.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("streamflow").alias("mean_flow"),
        F.avg((F.col("streamflow") == 0).cast("double")).alias("zero_flow_fraction"),
    )
    q = stats.series_quantiles(cur, ["station_id"], "streamflow", {"q95_flow": 0.05, "q5_flow": 0.95})
    return base.join(q.drop("n"), "station_id").select(
        "station_id", "n_days", "mean_flow", "zero_flow_fraction", "q95_flow", "q5_flow"
    )


def flow_duration_curve(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Flow exceeded at each percent of time, 1 to 99, per station.

    From the current valid daily flow: the flow exceeded ``pct`` percent of
    the time is the linear ``1 - pct/100`` quantile of the station's days.
    One row per station and percent.

    Columns: station_id STRING, exceedance_pct INT, flow DOUBLE.
    """
    cur = _valid_flow(spark, data_dir, stations)
    levels = {str(pct): round(1.0 - pct / 100.0, 2) for pct in range(1, 100)}
    q = stats.series_quantile_levels(cur, ["station_id"], "streamflow", levels)
    return q.select("station_id", F.col("level").cast("int").alias("exceedance_pct"), F.col("quantile").alias("flow"))


FILTER_BLOCK = 256  # days of the recursive filter computed at once
BFI_SCHEMA = "station_id string, n_days bigint, n_segments bigint, baseflow_index double"


@lru_cache(maxsize=4)
def _decay(alpha: float) -> tuple[np.ndarray, np.ndarray]:
    # What each day of a block adds to the days after it, and what the block before leaves to each day.
    lag = np.subtract.outer(np.arange(FILTER_BLOCK), np.arange(FILTER_BLOCK))
    return np.where(lag >= 0, alpha ** np.maximum(lag, 0), 0.0), alpha ** np.arange(1, FILTER_BLOCK + 1)


def decaying_sum(x: np.ndarray, alpha: float) -> np.ndarray:
    """``f[t] = alpha f[t-1] + x[t]`` from zero, a block of days at a time."""
    within, carried = _decay(alpha)
    blocks = np.zeros((-(-len(x) // FILTER_BLOCK), FILTER_BLOCK))
    blocks.flat[: len(x)] = x
    sums = blocks @ within.T
    for n in range(1, len(sums)):
        sums[n] += sums[n - 1, -1] * carried
    return sums.ravel()[: len(x)]


def lyne_hollick_baseflow(q: np.ndarray, alpha: float = 0.925, passes: int = 3) -> np.ndarray:
    """Baseflow of one contiguous daily series by the Lyne-Hollick digital filter.

    Alternating forward and backward passes of the quickflow filter
    ``f[t] = alpha f[t-1] + (1 + alpha) / 2 (x[t] - x[t-1])``; each pass's
    baseflow ``x - f`` is kept between 0 and the pass's input.
    """
    x = np.asarray(q, dtype=float)
    for k in range(passes):
        src = x if k % 2 == 0 else x[::-1]
        quick = decaying_sum((1.0 + alpha) / 2.0 * np.diff(src, prepend=src[:1]), alpha)
        b = np.clip(src - np.maximum(quick, 0.0), 0.0, src)
        x = b if k % 2 == 0 else b[::-1]
    return x


def _bfi_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="mergesort")
    days = pdf["date"].map(lambda d: d.toordinal()).to_numpy()
    q = pdf["streamflow"].to_numpy(dtype=float)
    # Split at missing days: the filter runs over each contiguous stretch.
    breaks = np.flatnonzero(np.diff(days) != 1) + 1
    base_total, flow_total = 0.0, 0.0
    for seg in np.split(np.arange(len(q)), breaks):
        if len(seg) == 0:
            continue
        base_total += float(lyne_hollick_baseflow(q[seg]).sum())
        flow_total += float(q[seg].sum())
    bfi = base_total / flow_total if flow_total > 0 else np.nan
    return pd.DataFrame(
        {
            "station_id": [pdf["station_id"].iloc[0]],
            "n_days": [len(q)],
            "n_segments": [len(breaks) + 1],
            "baseflow_index": [bfi],
        }
    )


def baseflow_index(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Baseflow index of each station from its current daily flow.

    The Lyne-Hollick filter (alpha 0.925, three passes) separates baseflow
    over each run of consecutive valid days; the index is total baseflow over
    total flow (null when the station's flow sums to zero).  One station's
    series (at most one value per day) is filtered in one grouped pandas call.

    Columns: station_id STRING, n_days BIGINT, n_segments BIGINT, baseflow_index DOUBLE.
    """
    cur = _valid_flow(spark, data_dir, stations)
    cur = cur.select("station_id", "date", F.greatest(F.col("streamflow"), F.lit(0.0)).alias("streamflow"))
    return spread_by_key(cur, "station_id").groupBy("station_id").applyInPandas(_bfi_group, BFI_SCHEMA)
