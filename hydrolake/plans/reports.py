"""Whole-view jobs: each computes the tables behind one dashboard view for
every station, writes them under ``out_dir``, and returns a per-station
summary read back from the written tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import series, stats, trend
from hydrolake.operators.sites import label_stations
from hydrolake.plans import rain as rain_jobs
from hydrolake.plans.flow import flow_monthly_series, history_window
from hydrolake.plans.forecast import sarima_forecast
from hydrolake.plans.sites import sites_first
from hydrolake.plans.soil import soil_clustered_heatmap
from hydrolake.session import run_dir
from hydrolake.sources.tables import read_table, write_table


def flow_forecast_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 12,
    stations: list[str] | None = None,
) -> DataFrame:
    """History window, forecast and trend test of every station, plus a summary.

    Writes ``history``, ``forecast`` (with 95% bounds) and ``trend_test``
    (with its sentence) under ``out_dir``.

    Columns: station_id STRING, n_months BIGINT, last_month DATE, history_rows BIGINT, forecast_rows
        BIGINT, trend STRING, status STRING.
    """
    out = out_dir or run_dir(spark, "flow_forecast_report")
    monthly = flow_monthly_series(spark, data_dir, stations).persist()
    write_table(history_window(monthly).select("station_id", "month_end", "streamflow"), f"{out}/history")
    write_table(sarima_forecast(monthly, steps=steps), f"{out}/forecast")
    write_table(trend.seasonal_mann_kendall(monthly), f"{out}/trend_test")
    hist = spark.read.parquet(f"{out}/history").groupBy("station_id").agg(F.count(F.lit(1)).alias("history_rows"))
    fc = (
        spark.read.parquet(f"{out}/forecast")
        .groupBy("station_id")
        .agg(
            F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("long").alias("forecast_rows"),
            F.first("status").alias("status"),
        )
    )
    tt = spark.read.parquet(f"{out}/trend_test").select("station_id", "trend")
    base = monthly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.max("month_end").alias("last_month")
    )
    summary = base.join(hist, "station_id", "left").join(fc, "station_id", "left").join(tt, "station_id", "left")
    result = summary.select(
        "station_id",
        F.col("n_months").cast("long"),
        "last_month",
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("long").alias("history_rows"),
        F.coalesce(F.col("forecast_rows"), F.lit(0)).cast("long").alias("forecast_rows"),
        "trend",
        "status",
    )
    write_table(result, f"{out}/summary")
    monthly.unpersist()
    return spark.read.parquet(f"{out}/summary")


def chosen_stations(sites: DataFrame, stations: Sequence[str], state: str | None) -> DataFrame:
    """``station_id`` of the listed stations and of all sites in ``state``, each once.

    A listed station needs no site row; a state without any site is an error.
    """
    listed = sites.sparkSession.createDataFrame([(s,) for s in stations], "station_id string")
    if state is None:
        return listed.distinct()
    inside = sites.filter(F.col("state_outlet") == state).select("station_id")
    if inside.isEmpty():
        raise ValueError(f"no site lies in state {state!r}")
    return listed.union(inside).distinct()


def chosen_stations_report(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = ("008810A", "000000Z"),
    state: str | None = "NSW",
    out_dir: str | None = None,
) -> DataFrame:
    """Flow and soil analyses of chosen stations and of a whole state, with a summary of each station.

    Writes ``trend_line``, ``decomposition``, ``forecast`` (with 95% bounds)
    and, for the state, ``soil_heatmap`` under ``out_dir``.  Models are fitted
    for the chosen stations only.

    Columns: station_id STRING, has_data BOOLEAN, n_months BIGINT, last_month DATE, mean_flow DOUBLE, slope
        DOUBLE, trend STRING.
    """
    out = out_dir or run_dir(spark, "chosen_stations_report")
    chosen = chosen_stations(sites_first(spark, data_dir), list(stations), state)
    flow = read_table(spark, data_dir, "flow_daily").join(chosen, "station_id", "left_semi")
    write_table(series.monthly_mean(flow, "streamflow"), f"{out}/monthly")
    monthly = spark.read.parquet(f"{out}/monthly")
    write_table(trend.linear_trend(monthly), f"{out}/trend_line")
    write_table(trend.decompose(monthly), f"{out}/decomposition")
    write_table(sarima_forecast(monthly), f"{out}/forecast")
    if state is not None:
        write_table(soil_clustered_heatmap(spark, data_dir, states=[state]), f"{out}/soil_heatmap")
    held = (
        spark.read.parquet(f"{out}/trend_line")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.max("month_end").alias("last_month"),
            F.avg("streamflow").alias("mean_flow"),
            F.any_value("slope").alias("slope"),
        )
    )
    tests = trend.seasonal_mann_kendall(monthly).select("station_id", "trend")
    summary = chosen.join(held, "station_id", "left").join(tests, "station_id", "left")
    return summary.select(
        "station_id",
        F.col("n_months").isNotNull().alias("has_data"),
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
        "last_month",
        "mean_flow",
        "slope",
        "trend",
    )


def _title(prefix: str, sep: str) -> F.Column:
    """``prefix + ID + sep + name + ' (' + state + ')'``; null when name or state is."""
    parts = [F.lit(prefix), F.col("station_id"), F.lit(sep), F.col("station_name")]
    return F.concat(*parts, F.lit(" ("), F.col("state_outlet"), F.lit(")"))


def rain_extremes_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    q: float = 0.95,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """Threshold, exceedances and seasonal maxima of every station, with a summary.

    Writes ``exceedances`` and ``seasonal_maxima`` under ``out_dir``.

    Columns: station_id STRING, threshold DOUBLE, n_exceed BIGINT, n_season_max BIGINT, start_year INT,
        end_year INT, title STRING.
    """
    series.check_quantile(q)
    series.check_year(start_year, "start_year")
    series.check_year(end_year, "end_year")
    out = out_dir or run_dir(spark, "rain_extremes_report")
    valid = rain_jobs.valid_rain(spark, data_dir, start_year, end_year, stations).persist()
    v = valid.select("station_id", "date", "precipitation")
    thr = stats.series_quantiles(v, ["station_id"], "precipitation", {"threshold": q})
    thr = thr.select("station_id", "threshold").persist()
    write_table(rain_jobs.exceedances(v, thr), f"{out}/exceedances")
    write_table(rain_jobs.seasonal_maxima(v), f"{out}/seasonal_maxima")
    ex = spark.read.parquet(f"{out}/exceedances").groupBy("station_id").agg(F.count(F.lit(1)).alias("n_exceed"))
    sm = spark.read.parquet(f"{out}/seasonal_maxima").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_season_max")
    )
    span = rain_jobs.period_span(v, start_year, end_year)
    summary = thr.join(ex, "station_id", "left").join(sm, "station_id", "left").join(span, "station_id")
    summary = label_stations(summary, sites_first(spark, data_dir), fallback=True)
    result = summary.select(
        "station_id",
        "threshold",
        F.coalesce(F.col("n_exceed"), F.lit(0)).cast("long").alias("n_exceed"),
        F.coalesce(F.col("n_season_max"), F.lit(0)).cast("long").alias("n_season_max"),
        "start_year",
        "end_year",
        _title("Extreme Analysis: ", " – ").alias("title"),
    )
    write_table(result, f"{out}/summary")
    valid.unpersist()
    thr.unpersist()
    return spark.read.parquet(f"{out}/summary")


def rain_timeseries_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stations: list[str] | None = None
) -> DataFrame:
    """Ordered daily rain, gap-keeping monthly means and monthly boxes, with a summary.

    Writes ``daily``, ``monthly`` and ``month_box`` under ``out_dir``; the
    monthly tables are computed from the written days.

    Columns: station_id STRING, first_date DATE, last_date DATE, n_days BIGINT, n_valid BIGINT, n_months
        BIGINT, title STRING.
    """
    out = out_dir or run_dir(spark, "rain_timeseries_report")
    write_table(rain_jobs.rain_daily_series(spark, data_dir, stations), f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    write_table(rain_jobs.monthly_means(daily), f"{out}/monthly")
    write_table(rain_jobs.month_box(daily), f"{out}/month_box")
    d = daily.groupBy("station_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count("precipitation").alias("n_valid"),
    )
    m = spark.read.parquet(f"{out}/monthly").groupBy("station_id").agg(F.count(F.lit(1)).alias("n_months"))
    summary = label_stations(d.join(m, "station_id", "left"), sites_first(spark, data_dir), fallback=True)
    result = summary.select(
        "station_id",
        "first_date",
        "last_date",
        F.col("n_days").cast("long"),
        F.col("n_valid").cast("long"),
        F.coalesce(F.col("n_months"), F.lit(0)).cast("long").alias("n_months"),
        _title("Daily Precipitation: ", " - ").alias("title"),
    )
    write_table(result, f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
