"""Jobs joining the three daily series: alignment, monthly climate, coverage
of sites by series, and isolation-forest anomalies of monthly climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid
from hydrolake.operators import anomalies, series
from hydrolake.sources.tables import read_table


def _series(spark, data_dir, stations=None):
    return [read_table(spark, data_dir, name, stations=stations) for name in ("flow_daily", "rain_daily", "tmax_daily")]


def aligned_daily_series(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Station-days with valid flow, rain and tmax all present.

    Columns: station_id STRING, date DATE, streamflow DOUBLE, precipitation DOUBLE, tmax DOUBLE.
    """
    return series.aligned_days(*_series(spark, data_dir, stations))


def monthly_hydroclimate(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Monthly mean flow, total rain and mean tmax over aligned days.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, precipitation DOUBLE, tmax DOUBLE,
        n_days BIGINT.
    """
    return series.monthly_hydroclimate(series.aligned_days(*_series(spark, data_dir, stations)))


def stations_missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites lacking valid flow, rain or tmax data.

    Columns: station_id STRING, has_flow BOOLEAN, has_rain BOOLEAN, has_tmax BOOLEAN.
    """
    sites = read_table(spark, data_dir, "gauge_sites", ["station_id"]).select("station_id").distinct()
    flow, rain, tmax = _series(spark, data_dir)

    def have(df, value, flag):
        return df.filter(is_valid(value)).select("station_id").distinct().withColumn(flag, F.lit(True))

    j = (
        sites.join(have(flow, "streamflow", "has_flow"), "station_id", "left")
        .join(have(rain, "precipitation", "has_rain"), "station_id", "left")
        .join(have(tmax, "tmax", "has_tmax"), "station_id", "left")
    )
    j = j.fillna(False, subset=["has_flow", "has_rain", "has_tmax"])
    return j.filter(~(F.col("has_flow") & F.col("has_rain") & F.col("has_tmax"))).select(
        "station_id", "has_flow", "has_rain", "has_tmax"
    )


def series_without_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station IDs found in a daily series but not in the site table.

    Columns: station_id STRING, in_flow BOOLEAN, in_rain BOOLEAN, in_tmax BOOLEAN, station_name STRING,
        state_outlet STRING.
    """
    sites = read_table(spark, data_dir, "gauge_sites", ["station_id"]).select("station_id")
    flow, rain, tmax = _series(spark, data_dir)
    ids = (
        flow.select("station_id", F.lit(1).alias("f"), F.lit(0).alias("r"), F.lit(0).alias("t"))
        .unionByName(rain.select("station_id", F.lit(0).alias("f"), F.lit(1).alias("r"), F.lit(0).alias("t")))
        .unionByName(tmax.select("station_id", F.lit(0).alias("f"), F.lit(0).alias("r"), F.lit(1).alias("t")))
        .groupBy("station_id")
        .agg(F.max("f").alias("f"), F.max("r").alias("r"), F.max("t").alias("t"))
    )
    orphan = ids.join(sites, "station_id", "left_anti")
    return orphan.select(
        "station_id",
        (F.col("f") == 1).alias("in_flow"),
        (F.col("r") == 1).alias("in_rain"),
        (F.col("t") == 1).alias("in_tmax"),
        F.col("station_id").alias("station_name"),
        F.lit("Unknown").alias("state_outlet"),
    )


def flow_climate_anomalies(
    spark: SparkSession, data_dir: str, contamination: float = 0.05, stations: list[str] | None = None
) -> DataFrame:
    """Isolation-forest anomaly flags of each station's monthly climate.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, precipitation DOUBLE, tmax DOUBLE,
        score DOUBLE, anomaly INT.
    """
    monthly = series.monthly_hydroclimate(series.aligned_days(*_series(spark, data_dir, stations)))
    return anomalies.isolation_anomalies(
        monthly.drop("n_days"), ["streamflow", "precipitation", "tmax"], contamination=contamination, seed=42
    )
