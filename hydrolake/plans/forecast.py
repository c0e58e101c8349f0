"""ARIMA jobs: seasonal flow forecasts and in-sample rain predictions.

Each station is fitted independently in a grouped pandas function on its
monthly series (bounded by the calendar), so stations spread over the
cluster and a station that cannot be fitted gets a status instead of
failing the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.operators import arima, series
from hydrolake.operators.partitioning import spread_by_key
from hydrolake.plans.flow import flow_monthly_series, read_flow
from hydrolake.plans.rain import rain_days
from hydrolake.session import run_dir
from hydrolake.sources.tables import write_table

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _forecaster(steps: int, order: arima.Order):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end", kind="mergesort")
        y = pdf["x"].to_numpy(dtype=float)
        obs = ~np.isnan(y)
        sid = pdf["station_id"].iloc[0]
        try:
            mean, se, status = arima.forecast(np.nan_to_num(y), obs, order, steps=steps)
        except Exception as exc:
            mean, se, status = None, None, f"fit failed: {type(exc).__name__}"
        if mean is None:
            mean = np.full(steps, np.nan)
            se = np.full(steps, np.nan)
        return pd.DataFrame(
            {
                "station_id": sid,
                "step": np.arange(1, steps + 1, dtype=np.int32),
                "forecast": mean,
                "lower": mean - arima.Z95 * se,
                "upper": mean + arima.Z95 * se,
                "status": status,
            }
        )

    return run


def sarima_forecast(monthly: DataFrame, value: str = "streamflow", steps: int = 12) -> DataFrame:
    """Per-station SARIMA(1,1,1)(1,1,1,12) forecast of ``steps`` month ends.

    ``monthly`` holds the months to treat as consecutive time steps; a null
    value is a missing observation.
    """
    if int(steps) < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    src = monthly.select("station_id", "month_end", F.col(value).alias("x"))
    fit = _forecaster(int(steps), arima.Order())
    fc = spread_by_key(src, "station_id").groupBy("station_id").applyInPandas(fit, FORECAST_SCHEMA)
    last = monthly.filter(F.col(value).isNotNull()).groupBy("station_id").agg(F.max("month_end").alias("_last"))
    out = fc.join(last, "station_id").withColumn(
        "month_end", F.last_day(F.add_months(F.trunc("_last", "month"), F.col("step")))
    )
    return out.select("station_id", "step", "month_end", "forecast", "lower", "upper", "status")


def flow_forecast(
    spark: SparkSession, data_dir: str, steps: int = 12, stations: list[str] | None = None
) -> DataFrame:
    """Twelve-month SARIMA forecast of each station's monthly flow, 95% bounds.

    Columns: station_id STRING, step INT, month_end DATE, forecast DOUBLE, lower DOUBLE, upper DOUBLE,
        status STRING.
    """
    return sarima_forecast(flow_monthly_series(spark, data_dir, stations=stations), steps=steps)


def flow_forecast_gap_aware(
    spark: SparkSession, data_dir: str, steps: int = 12, stations: list[str] | None = None
) -> DataFrame:
    """SARIMA forecast on the gap-keeping calendar (missing months skipped).

    Columns: station_id STRING, step INT, month_end DATE, forecast DOUBLE, lower DOUBLE, upper DOUBLE,
        status STRING.
    """
    flow = read_flow(spark, data_dir, stations=stations).select("station_id", "date", "streamflow")
    dense = series.monthly_dense(flow, "streamflow", span_from_valid=True)
    return sarima_forecast(dense, steps=steps)


def backtest(monthly: DataFrame, value: str = "streamflow", steps: int = 12) -> DataFrame:
    """Forecast each station's last ``steps`` months from the months before them.

    ``naive`` is the value twelve positions earlier.  Stations without an
    earlier month are left out.
    """
    record = Window.partitionBy("station_id")
    by_date = record.orderBy("month_end")
    months = monthly.select(
        "station_id",
        "month_end",
        F.col(value).alias("observed"),
        F.lag(value, 12).over(by_date).alias("naive"),
        (F.row_number().over(by_date) - F.count(F.lit(1)).over(record) + steps).cast("int").alias("step"),
        (F.count(F.lit(1)).over(record) > steps).alias("_long"),
    ).filter("_long")
    forecast = sarima_forecast(months.filter("step <= 0"), "observed", steps).drop("month_end")
    return months.filter("step > 0").join(forecast, ["station_id", "step"], "left").select(
        "station_id", "step", "month_end", "observed", "naive", "forecast", "lower", "upper", "status"
    )


def flow_forecast_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stations: list[str] | None = None
) -> DataFrame:
    """Test the twelve-month forecast on each station's last year, beside the values of the year before.

    Writes ``backtest`` (these rows), ``station_errors`` (root mean square
    error of forecast and naive values) and ``coverage`` (the share of months
    inside the bounds) under ``out_dir``.

    Columns: station_id STRING, step INT, month_end DATE, observed DOUBLE, naive DOUBLE, forecast DOUBLE,
        lower DOUBLE, upper DOUBLE, status STRING.
    """
    out = out_dir or run_dir(spark, "flow_forecast_backtest")
    write_table(backtest(flow_monthly_series(spark, data_dir, stations=stations)), f"{out}/backtest")
    tested = spark.read.parquet(f"{out}/backtest")
    errors = {
        f"rmse_{c}": F.sqrt(F.avg(F.pow(F.col(c) - F.col("observed"), F.lit(2.0)))) for c in ("forecast", "naive")
    }
    write_table(tested.groupBy("station_id").agg(*[e.alias(n) for n, e in errors.items()]), f"{out}/station_errors")
    inside = F.col("observed").between(F.col("lower"), F.col("upper"))
    coverage = tested.agg(F.count(inside).alias("n_months"), F.avg(inside.cast("double")).alias("share_inside"))
    write_table(coverage, f"{out}/coverage")
    return tested


FITTED_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("fitted", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _fitter(order: arima.Order):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end", kind="mergesort").reset_index(drop=True)
        y = pdf["observed"].to_numpy(dtype=float)
        obs = ~np.isnan(y)
        try:
            pred, status = arima.fitted_values(np.nan_to_num(y), obs, order)
        except Exception as exc:
            pred, status = None, f"fit failed: {type(exc).__name__}"
        return pd.DataFrame(
            {
                "station_id": pdf["station_id"],
                "month_end": pdf["month_end"],
                "observed": pdf["observed"],
                "fitted": pred if pred is not None else np.full(len(pdf), np.nan),
                "status": status,
            }
        )

    return run


def arima_fitted(monthly: DataFrame, value: str, from_year: int = 1950) -> DataFrame:
    """One-step ARIMA(1,1,1) predictions per station, reported from ``from_year``."""
    src = monthly.select("station_id", "month_end", F.col(value).alias("observed"))
    fit = _fitter(arima.Order(1, 1, 1, 0, 0, 0))
    out = spread_by_key(src, "station_id").groupBy("station_id").applyInPandas(fit, FITTED_SCHEMA)
    return out.filter(F.col("month_end") >= F.lit(f"{int(from_year)}-01-01").cast("date"))


def rain_arima_fitted(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """One-step ARIMA(1,1,1) predictions of monthly mean rain, from 1950.

    Columns: station_id STRING, month_end DATE, observed DOUBLE, fitted DOUBLE, status STRING.
    """
    days = rain_days(spark, data_dir, start_year, end_year, stations)
    monthly = series.monthly_dense(days, "precipitation", span_from_valid=False)
    return arima_fitted(monthly, "precipitation")
