"""Ingest jobs: read raw tables with declared schemas, clean, and write them.

Daily series are written as long tables partitioned by ``year`` so that
year-bounded analyses prune partitions.  Each job returns the table read back
from where it was written.  Running a job again with the same ``out_dir`` adds
a snapshot, and readers take the newest.  Written to
``<folder>/<table name>.parquet``, a table serves the analysis jobs of that
folder in place of the raw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.functions.columns import SOIL_FEATURES, masked
from hydrolake.operators.series import distinct_days
from hydrolake.session import run_dir
from hydrolake.sources.snapshots import newest_snapshot, write_snapshot
from hydrolake.sources.tables import read_table, write_table
from hydrolake.streaming.merge import content_name, merge_deliveries, read_current


def ingest_flow_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivery row, streamflow masked, as a long table by year.

    Columns: station_id STRING, date DATE, streamflow DOUBLE, loaded_at TIMESTAMP, year INT.
    """
    flow = read_table(spark, data_dir, "flow_daily")
    clean = flow.select(
        "station_id", "date", masked("streamflow").alias("streamflow"), "loaded_at", F.year("date").alias("year")
    )
    out = out_dir or run_dir(spark, "flow_deliveries")
    write_snapshot(clean.repartitionByRange("year", "station_id", "date"), out, ["year"])
    back = spark.read.parquet(newest_snapshot(spark, out))
    return back.select("station_id", "date", "streamflow", "loaded_at", F.col("year").cast("int"))


def _ingest_daily(spark, data_dir, name, value, out_dir) -> DataFrame:
    days = distinct_days(read_table(spark, data_dir, name), value)
    clean = days.select("station_id", "date", value, F.year("date").alias("year"))
    out = out_dir or run_dir(spark, name)
    write_snapshot(clean.repartitionByRange("year", "station_id", "date"), out, ["year"])
    back = spark.read.parquet(newest_snapshot(spark, out))
    return back.select("station_id", "date", value, F.col("year").cast("int"))


def ingest_rain_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per station-day of rain, masked, as a long table by year.

    Columns: station_id STRING, date DATE, precipitation DOUBLE, year INT.
    """
    return _ingest_daily(spark, data_dir, "rain_daily", "precipitation", out_dir)


def ingest_tmax_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per station-day of maximum temperature, masked, by year.

    Columns: station_id STRING, date DATE, tmax DOUBLE, year INT.
    """
    return _ingest_daily(spark, data_dir, "tmax_daily", "tmax", out_dir)


def ingest_climate_indices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Climate indices keyed by ``station_id`` (renamed from ``ID``).

    Columns: station_id STRING, aridity DOUBLE, p_mean DOUBLE, pet_mean DOUBLE, p_seasonality DOUBLE,
        frac_snow DOUBLE, high_prec_freq DOUBLE, low_prec_dur DOUBLE.
    """
    idx = read_table(spark, data_dir, "climate_indices", ["ID", "aridity"]).withColumnRenamed("ID", "station_id")
    out = out_dir or run_dir(spark, "climate_indices")
    write_snapshot(idx, out)
    return spark.read.parquet(newest_snapshot(spark, out))


def ingest_soil_geology(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The geology and soils table, typed and checked, keyed by station.

    Columns: station_id STRING, geol_prim STRING, unconsoldted DOUBLE, igneous DOUBLE, silicsed DOUBLE,
        carbnatesed DOUBLE, othersed DOUBLE, metamorph DOUBLE, sedvolc DOUBLE, oldrock DOUBLE, claya
        DOUBLE, sanda DOUBLE, ksat DOUBLE, solum_thickness DOUBLE.
    """
    soils = read_table(spark, data_dir, "soil_geology", ["station_id", "geol_prim", *SOIL_FEATURES])
    out = out_dir or run_dir(spark, "soil_geology")
    write_snapshot(soils, out)
    return spark.read.parquet(newest_snapshot(spark, out))


def merge_flow_revisions(
    spark: SparkSession, data_dir: str, table: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Upsert all flow deliveries into the current table (latest delivery wins).

    Without a ``batch_id`` the delivery is named by its content, so a repeat
    is recognised and a different delivery is merged.

    Columns: station_id STRING, date DATE, streamflow DOUBLE, loaded_at TIMESTAMP, versions BIGINT.
    """
    table = table or run_dir(spark, "current_flow")
    deliveries = read_table(spark, data_dir, "flow_daily")
    merge_deliveries(spark, deliveries, table, batch_id or content_name(deliveries))
    return read_current(spark, table)


def delivery_ledger(deliveries: DataFrame) -> DataFrame:
    """What each day's deliveries brought: station-days that are new, changed or the same as before.

    A delivery is known by its load day and rows, not by a batch name, and
    equal rows count once, so sending one again changes nothing.
    """
    # The UTC day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    rows = deliveries.select("station_id", "date", "streamflow", "loaded_at").distinct()
    # A null value ranks lowest.
    latest = F.max(F.struct("loaded_at", masked("streamflow").alias("value")))
    brought = rows.groupBy(day.alias("delivery"), "station_id", "date").agg(
        F.count(F.lit(1)).alias("_rows"), latest.alias("_latest")
    )
    value = F.col("_latest.value")
    earlier = F.lag(F.struct(value.alias("value"))).over(Window.partitionBy("station_id", "date").orderBy("delivery"))
    known = brought.withColumn("_earlier", earlier)
    is_new, same = F.col("_earlier").isNull(), F.col("_earlier.value").eqNullSafe(value)
    return known.groupBy("delivery").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(~is_new & ~same).alias("n_changed"),
        F.count_if(~is_new & same).alias("n_same"),
    )


def flow_delivery_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account for every streamflow delivery, written as a table.

    Columns: delivery DATE, n_rows BIGINT, n_days BIGINT, n_new BIGINT, n_changed BIGINT, n_same BIGINT.
    """
    out = out_dir or run_dir(spark, "delivery_ledger")
    write_table(delivery_ledger(read_table(spark, data_dir, "flow_daily")), out)
    return spark.read.parquet(out)
