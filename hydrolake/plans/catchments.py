"""Catchment jobs that bring the daily series, sites and soils together:
yearly water balance, one profile row per catchment, and floods with their rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.operators import series, stats
from hydrolake.plans.rain import valid_rain
from hydrolake.plans.sites import sites_first
from hydrolake.session import run_dir
from hydrolake.sources.snapshots import newest_snapshot, write_snapshot
from hydrolake.sources.tables import read_table


def valid_flow(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """``station_id, date, streamflow``: the current delivery of each station-day, where valid."""
    current = series.current_flow(read_table(spark, data_dir, "flow_daily", stations=stations))
    return current.select("station_id", "date", "streamflow").dropna(subset=["streamflow"])


def water_balance(flow: DataFrame, rain: DataFrame, areas: DataFrame) -> DataFrame:
    """Yearly rain and runoff depth over the days that have both, per station.

    1 ML over 1 km² is 1 mm.  Without a positive ``catchment_area`` the depth
    is unknown, and the year still counts its days and rain.
    """
    yearly = (
        flow.join(rain, ["station_id", "date"])
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("precipitation").alias("rain_mm"),
            F.sum("streamflow").alias("_ml"),
        )
    )
    area = F.col("catchment_area")
    known = areas.select("station_id", area).filter((area > 0) & ~F.isnan(area))
    depth = yearly.join(known, "station_id", "left").withColumn("flow_mm", F.col("_ml") / area)
    ratio = F.when(F.col("rain_mm") != 0, F.col("flow_mm") / F.col("rain_mm"))
    return depth.select("station_id", "year", "n_days", "rain_mm", "flow_mm", ratio.alias("runoff_ratio"))


def annual_water_balance(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Yearly rain, runoff depth and the share of rain that runs off, per catchment.

    Columns: station_id STRING, year INT, n_days BIGINT, rain_mm DOUBLE, flow_mm DOUBLE, runoff_ratio
        DOUBLE.
    """
    flow, rain = valid_flow(spark, data_dir, stations), valid_rain(spark, data_dir, stations=stations)
    return water_balance(flow, rain, sites_first(spark, data_dir))


def catchment_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per catchment: attributes, climate, soils and what its daily records hold; written as a table.

    Columns: station_id STRING, station_name STRING, state_outlet STRING, catchment_area DOUBLE,
        sig_mag_BFI DOUBLE, aridity DOUBLE, p_seasonality DOUBLE, geol_prim STRING, claya DOUBLE, sanda
        DOUBLE, ksat DOUBLE, flow_days BIGINT, mean_flow DOUBLE, rain_days BIGINT, mean_rain DOUBLE,
        tmax_days BIGINT, mean_tmax DOUBLE.
    """
    profile = sites_first(spark, data_dir).select(
        "station_id", "station_name", "state_outlet", "catchment_area", "sig_mag_BFI"
    )
    indices = read_table(spark, data_dir, "climate_indices").withColumnRenamed("ID", "station_id")
    soils = read_table(spark, data_dir, "soil_geology")
    profile = profile.join(indices.select("station_id", "aridity", "p_seasonality"), "station_id", "left")
    profile = profile.join(soils.select("station_id", "geol_prim", "claya", "sanda", "ksat"), "station_id", "left")
    records = {
        "flow": (valid_flow(spark, data_dir), "streamflow"),
        "rain": (valid_rain(spark, data_dir), "precipitation"),
        "tmax": (series.distinct_days(read_table(spark, data_dir, "tmax_daily"), "tmax"), "tmax"),
    }
    for name, (days, value) in records.items():
        held = days.groupBy("station_id").agg(
            F.count(value).alias(f"{name}_days"), F.avg(value).alias(f"mean_{name}")
        )
        profile = profile.join(held, "station_id", "left").fillna(0, [f"{name}_days"])
    out = out_dir or run_dir(spark, "catchment_profile")
    write_snapshot(profile, out)
    return spark.read.parquet(newest_snapshot(spark, out))


def floods(flow: DataFrame, q: float = 0.95) -> DataFrame:
    """Unbroken runs of days above the station's ``q``-quantile of valid flow.

    A day that is missing or not above the threshold ends a flood.
    """
    threshold = stats.series_quantiles(flow, ["station_id"], "streamflow", {"_threshold": q}).drop("n")
    high = flow.join(threshold, "station_id").filter(F.col("streamflow") > F.col("_threshold"))
    # Consecutive days share the difference between their day number and their place in order.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    largest = F.max(F.struct("streamflow", (-F.unix_date("date")).alias("_day")))
    return (
        high.withColumn("_run", F.unix_date("date") - place)
        .groupBy("station_id", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            largest.alias("_peak"),
            F.sum("streamflow").alias("volume_ml"),
        )
        .select(
            "station_id",
            "start_date",
            "end_date",
            F.date_from_unix_date(-F.col("_peak._day")).alias("peak_date"),
            F.col("_peak.streamflow").alias("peak_flow"),
            "volume_ml",
        )
    )


def with_storm_rain(events: DataFrame, rain: DataFrame, lead_days: int = 3) -> DataFrame:
    """Add the rain from ``lead_days`` before each flood to its peak, and its number of valid days."""
    # A row for each day of the storm makes this a join on equal keys instead of on date ranges.
    storm = F.explode(F.sequence(F.date_sub("start_date", lead_days), F.col("peak_date")))
    kept = [c for c in events.columns if c not in ("station_id", "start_date")]
    return (
        events.withColumn("date", storm)
        .join(rain, ["station_id", "date"], "left")
        .groupBy("station_id", "start_date")
        .agg(
            *[F.any_value(c).alias(c) for c in kept],
            F.sum("precipitation").alias("rain_mm"),
            F.count("precipitation").alias("n_rain_days"),
        )
    )


def flood_catalogue(
    spark: SparkSession, data_dir: str, q: float = 0.95, stations: list[str] | None = None
) -> DataFrame:
    """Every flood at every gauge with its peak, its volume and the rain that led up to it.

    Columns: station_id STRING, start_date DATE, end_date DATE, peak_date DATE, peak_flow DOUBLE,
        volume_ml DOUBLE, rain_mm DOUBLE, n_rain_days BIGINT.
    """
    series.check_quantile(q)
    events = floods(valid_flow(spark, data_dir, stations), q)
    return with_storm_rain(events, valid_rain(spark, data_dir, stations=stations))
