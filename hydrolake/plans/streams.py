"""Streaming jobs over the flow deliveries, run to completion on what is present.

Each call starts a stream over the delivery files, processes every file
available now, and returns the written table.  Running it again with the same
``out_dir`` resumes from the checkpoint and applies only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolake.session import run_dir
from hydrolake.streaming.flow import current_flow_table, monthly_flow_table, start_flow_upsert, start_monthly_flow


def delivery_files(data_dir: str, name: str = "flow_daily") -> str:
    """Glob of the delivery files of a table: ``<name>*.parquet`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_flow_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Current streamflow per station-day, kept up to date from a delivery stream.

    Columns: station_id STRING, date DATE, streamflow DOUBLE, loaded_at TIMESTAMP.
    """
    out = out_dir or run_dir(spark, "stream_flow_upsert")
    src = source or delivery_files(data_dir)
    start_flow_upsert(spark, src, f"{out}/table", f"{out}/checkpoint")
    return current_flow_table(spark, f"{out}/table")


def stream_monthly_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Monthly mean streamflow per station, maintained from a delivery stream.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, n_values BIGINT.
    """
    out = out_dir or run_dir(spark, "stream_monthly_flow")
    src = source or delivery_files(data_dir)
    start_monthly_flow(spark, src, f"{out}/table", f"{out}/checkpoint")
    return monthly_flow_table(spark, f"{out}/table")
