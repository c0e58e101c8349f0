"""Merges and streams reach the same current tables as one batch job."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from conftest import duck
from pyspark.sql import functions as F

from hydrolake.plans import sql
from hydrolake.sources.tables import read_table
from hydrolake.streaming.flow import monthly_flow_table, start_monthly_flow
from hydrolake.streaming.merge import merge_deliveries, read_current


def load_period(flow):
    """Deliveries grouped into periods of 20 delivery years, as separate batches."""
    return flow.withColumn("_period", F.floor((F.year("loaded_at") - 1900) / 20).cast("int"))


def periods(flow):
    return sorted(r["_period"] for r in load_period(flow).select("_period").distinct().collect())


def batch_of(flow, period):
    return load_period(flow).filter(F.col("_period") == period).drop("_period")


def test_merge_in_batches_any_order_and_rerun(spark, small_dir, tmp_path):
    flow = read_table(spark, small_dir, "flow_daily")
    ps = periods(flow)
    table = str(tmp_path / "current")
    order = ps[::-1][: len(ps) // 2] + ps[: len(ps) - len(ps) // 2]
    for p in order:
        merge_deliveries(spark, batch_of(flow, p), table, f"load-{p}")
    merge_deliveries(spark, batch_of(flow, ps[0]), table, f"load-{ps[0]}")
    got = read_current(spark, table).toPandas()
    want = duck(small_dir).execute(sql.load("merge_flow_revisions")).fetchdf()
    assert_same_rows(got, want)
    assert got["versions"].sum() == flow.count()


def test_monthly_stream_counts_every_row_once(spark, small_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    flow = read_table(spark, small_dir, "flow_daily")
    ps = periods(flow)[::-1]
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, p in enumerate(ps):
        batch_of(flow, p).coalesce(1).write.parquet(str(src / f"part_{i:03d}"))
        if i == len(ps) // 2:
            start_monthly_flow(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    start_monthly_flow(spark, f"{src}/*", table, ckpt, max_files_per_trigger=2)
    got = monthly_flow_table(spark, table).toPandas()
    want = duck(small_dir).execute(sql.load("stream_monthly_flow")).fetchdf()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["flow_daily", "rain_daily"])
def test_missing_column_is_an_error(spark, tmp_path, small_dir, name):
    df = spark.read.parquet(f"{small_dir}/{name}.parquet").drop("date")
    df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path), name)


def test_stopped_merge_leaves_an_ignored_partial_version(spark, small_dir, tmp_path):
    from hydrolake.streaming import merge

    flow = read_table(spark, small_dir, "flow_daily")
    ps = periods(flow)
    table = str(tmp_path / "current")
    merge_deliveries(spark, batch_of(flow, ps[0]), table, "first")
    # A version folder without Spark's commit marker, as a job stopped while
    # writing the second batch would leave it (its rows are made up).
    partial = tmp_path / "current" / "batch=000000001-second-stopped" / "year=2000"
    partial.mkdir(parents=True)
    spark.createDataFrame([("X", 1.0)], "station_id string, streamflow double").write.parquet(str(partial / "rows"))
    assert len(merge.committed_versions(spark, table)) == 1
    merge_deliveries(spark, batch_of(flow, ps[1]), table, "second")
    merge_deliveries(spark, batch_of(flow, ps[1]), table, "second")
    for p in ps[2:]:
        merge_deliveries(spark, batch_of(flow, p), table, f"load-{p}")
    got = read_current(spark, table).toPandas()
    want = duck(small_dir).execute(sql.load("merge_flow_revisions")).fetchdf()
    assert_same_rows(got, want)
