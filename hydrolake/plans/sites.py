"""Site and catchment-attribute jobs: catalogue, states, map points, density,
attribute preparation for the learned jobs, and the data set overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid
from hydrolake.operators import learn, spatial, stats
from hydrolake.operators.ordering import global_row_number
from hydrolake.operators.series import distinct_days
from hydrolake.operators.sites import first_site_rows
from hydrolake.session import run_dir
from hydrolake.sources.snapshots import newest_snapshot, write_snapshot
from hydrolake.sources.tables import read_table, write_records

SITE_REQUIRED = ["station_id", "station_name", "state_outlet", "lat_outlet", "long_outlet", "catchment_area"]


def read_sites(spark: SparkSession, data_dir: str, required: list[str] | None = None) -> DataFrame:
    """The raw site table; only ``station_id`` is required unless stated."""
    return read_table(spark, data_dir, "gauge_sites", required or ["station_id"])


def sites_first(spark: SparkSession, data_dir: str, required: list[str] | None = None) -> DataFrame:
    """One row per site: the first row of a repeated ``station_id``."""
    return first_site_rows(read_sites(spark, data_dir, required))


def site_dimension(sites: DataFrame) -> DataFrame:
    """Deduplicated site table, every column of the kept row unchanged."""
    return first_site_rows(sites)


def ingest_site_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the site table with typed columns, keep one row per site, write it.

    Columns: station_id STRING, station_name STRING, state_outlet STRING, drainage_division STRING,
        lat_outlet DOUBLE, long_outlet DOUBLE, catchment_area DOUBLE, elev_mean DOUBLE, slope_mean
        DOUBLE, forest_fac DOUBLE, distupdamw DOUBLE, impound_fac DOUBLE, settlement_fac DOUBLE, p_mean
        DOUBLE, pet_mean DOUBLE, runoff_ratio DOUBLE, sig_mag_Q_mean DOUBLE, sig_mag_BFI DOUBLE.
    """
    dim = site_dimension(read_sites(spark, data_dir, SITE_REQUIRED))
    out = out_dir or run_dir(spark, "site_attributes")
    write_snapshot(dim, out)
    return spark.read.parquet(newest_snapshot(spark, out))


def station_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every site once with name and state, numbered by name; written as JSON.

    Columns: seq INT, station_id STRING, station_name STRING, state_outlet STRING.
    """
    s = sites_first(spark, data_dir).select("station_id", "station_name", "state_outlet")
    numbered = global_row_number(s, [F.col("station_name").asc_nulls_last(), F.col("station_id")])
    cat = numbered.select("seq", "station_id", "station_name", "state_outlet")
    out = out_dir or run_dir(spark, "station_catalog")
    write_records(cat, out)
    return cat


def state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null outlet states exactly as stored, in code-point order.

    Columns: state_outlet STRING.
    """
    s = read_sites(spark, data_dir).select("state_outlet")
    return s.filter(F.col("state_outlet").isNotNull()).distinct().orderBy("state_outlet")


def outlet_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of outlets, weighted by catchment area.

    Columns: station_id STRING, station_name STRING, state_outlet STRING, lat_outlet DOUBLE, long_outlet
        DOUBLE, weight DOUBLE.
    """
    s = sites_first(
        spark, data_dir, ["station_id", "lat_outlet", "long_outlet", "state_outlet", "catchment_area"]
    )
    return s.filter(F.col("lat_outlet").isNotNull() & F.col("long_outlet").isNotNull()).select(
        "station_id",
        "station_name",
        "state_outlet",
        "lat_outlet",
        "long_outlet",
        F.col("catchment_area").alias("weight"),
    )


def stations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sites per outlet state (as stored); null states excluded.

    Columns: state_outlet STRING, n_sites BIGINT.
    """
    s = sites_first(spark, data_dir).filter(F.col("state_outlet").isNotNull())
    return s.groupBy("state_outlet").agg(F.count(F.lit(1)).alias("n_sites"))


def area_by_division_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazen box statistics of catchment area per drainage division.

    Columns: drainage_division STRING, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE, max
        DOUBLE, whisker_lo DOUBLE, whisker_hi DOUBLE.
    """
    s = sites_first(spark, data_dir).filter(
        F.col("drainage_division").isNotNull() & F.col("catchment_area").isNotNull()
    )
    return stats.box_stats(s, ["drainage_division"], "catchment_area", method="hazen")


def station_density_grid(spark: SparkSession, data_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Sites and total catchment area per grid cell.

    Columns: cell_lat INT, cell_lon INT, n BIGINT, area DOUBLE.
    """
    return spatial.density_grid(sites_first(spark, data_dir), cell_deg=cell_deg, radius_cells=0)


def station_density_smoothed(
    spark: SparkSession, data_dir: str, cell_deg: float = 1.0, radius_cells: int = 1
) -> DataFrame:
    """Area-weighted density spread to neighbouring cells, falling linearly.

    Columns: cell_lat INT, cell_lon INT, n BIGINT, area DOUBLE.
    """
    return spatial.density_grid(sites_first(spark, data_dir), cell_deg=cell_deg, radius_cells=radius_cells)


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: catchments, area, states, mean flow, rain total, years.

    Columns: n_catchments BIGINT, total_area DOUBLE, mean_area DOUBLE, n_states BIGINT, mean_flow
        DOUBLE, total_precipitation DOUBLE, first_year INT, last_year INT.
    """
    s = sites_first(spark, data_dir)
    site_part = s.agg(
        F.count(F.lit(1)).alias("n_catchments"),
        F.sum("catchment_area").alias("total_area"),
        F.avg("catchment_area").alias("mean_area"),
        F.count_distinct("state_outlet").alias("n_states"),
    )
    flow = read_table(spark, data_dir, "flow_daily").select("date", "streamflow").filter(is_valid("streamflow"))
    flow_part = flow.agg(
        F.avg("streamflow").alias("mean_flow"),
        F.min(F.year("date")).alias("first_year"),
        F.max(F.year("date")).alias("last_year"),
    )
    rain = distinct_days(read_table(spark, data_dir, "rain_daily"), "precipitation")
    rain_part = rain.agg(F.sum("precipitation").alias("total_precipitation"))
    # Each part is a global aggregate of exactly one row.
    return site_part.crossJoin(flow_part).crossJoin(rain_part).select(
        F.col("n_catchments").cast("long"),
        "total_area",
        "mean_area",
        F.col("n_states").cast("long"),
        "mean_flow",
        "total_precipitation",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


def attributes_median_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site attributes with missing numeric values replaced by column medians.

    Columns: station_id STRING, catchment_area DOUBLE, elev_mean DOUBLE, slope_mean DOUBLE, forest_fac
        DOUBLE, distupdamw DOUBLE, impound_fac DOUBLE, settlement_fac DOUBLE, p_mean DOUBLE, pet_mean
        DOUBLE, runoff_ratio DOUBLE, sig_mag_Q_mean DOUBLE, sig_mag_BFI DOUBLE.
    """
    s = sites_first(spark, data_dir)
    cols = learn.ATTRIBUTE_COLUMNS
    return learn.impute_median(s.select("station_id", *cols), cols)


def attribute_holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split of sites: exactly ceil(test_size * n) test rows.

    Columns: station_id STRING, is_test BOOLEAN.
    """
    ids = read_sites(spark, data_dir).select("station_id").distinct()
    return learn.holdout_split(ids, test_size=test_size, seed=seed)
