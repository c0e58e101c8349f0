"""Streaming jobs over flow deliveries.

Deliveries arrive as files.  Each job reads them with Structured Streaming,
keeps its progress in a checkpoint folder, and applies every micro-batch to a
written table through an idempotent merge, so a stop and restart neither
loses nor double-applies rows.  No watermark is set: rows may arrive years
after their date and must still update old days and months.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid
from hydrolake.sources.tables import FLOW_SCHEMA
from hydrolake.streaming.merge import merge_deliveries, read_current, read_values, replace_rows


def read_deliveries(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of flow delivery files (Parquet) under ``source``."""
    r = spark.readStream.schema(FLOW_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(source)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity Spark gave the stream when its checkpoint was made.

    It survives restarts, and a fresh checkpoint has another one, so its
    batches are not taken for those of an earlier stream.
    """
    lines = [r.value for r in spark.read.text(f"{checkpoint}/metadata").collect()]
    return next(json.loads(line)["id"] for line in lines if line.startswith("{"))


def _run(writer, checkpoint: str, available_now: bool, name: str):
    w = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def start_flow_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str = "flow_upsert",
):
    """Keep the current flow table at ``table`` up to date from ``source``.

    Each micro-batch is merged as its own batch, named by the checkpoint's
    identity and batch number, so a replayed batch is recognised.
    With ``available_now`` the call processes everything present and returns.
    """
    stream = read_deliveries(spark, source, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch.sparkSession, batch, table, f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}")

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, name)


def current_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """``station_id, date, streamflow, loaded_at`` of the current table."""
    return read_current(spark, table).select("station_id", "date", "streamflow", "loaded_at")


def start_monthly_flow(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str = "monthly_flow",
):
    """Maintain monthly mean flow per station from a stream of deliveries.

    A streaming aggregation keeps each station-month's running sum and count
    in the state store (bounded by stations x months, not by deliveries).  In
    update mode each micro-batch emits the new totals of the months it
    touched, which are added to the written table and hold from then on.
    """
    stream = read_deliveries(spark, source, max_files_per_trigger)
    totals = (
        stream.filter(is_valid("streamflow"))
        .groupBy("station_id", F.last_day("date").alias("month_end"))
        .agg(F.sum("streamflow").alias("_sum"), F.count(F.lit(1)).alias("n_values"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "station_id",
            "month_end",
            (F.col("_sum") / F.col("n_values")).alias("streamflow"),
            F.col("n_values").cast("long").alias("n_values"),
        )
        replace_rows(batch.sparkSession, rows, table, f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}")

    return _run(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now, name)


def monthly_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """``station_id, month_end, streamflow, n_values`` of the monthly table."""
    return read_values(spark, table, ["station_id", "month_end"])
