"""Choosing stations, states and years, on raw and on ingested tables."""

from __future__ import annotations

import pytest

from hydrolake.plans import flow, forecast, ingest, rain, soil


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forecast.flow_forecast, flow.monthly_flow_dense, rain.rain_monthly_dense])
def test_one_station_gives_its_rows_of_the_full_run(spark, small_dir, job):
    full = job(spark, small_dir).collect()
    chosen = full[0].station_id
    one = job(spark, small_dir, stations=[chosen])
    assert sorted(one.collect()) == sorted(r for r in full if r.station_id == chosen)
    assert "station_id" in plan_text(one).split("PushedFilters: [")[1].split("]")[0]


def test_one_state_gives_its_leaves_of_the_full_run(spark, small_dir):
    full = soil.soil_linkage_leaf_order(spark, small_dir).collect()
    one = soil.soil_linkage_leaf_order(spark, small_dir, states=[full[0].grp]).collect()
    assert sorted(one) == sorted(r for r in full if r.grp == full[0].grp)


def test_ingesting_twice_leaves_the_same_table_for_the_jobs(spark, small_dir, tmp_path):
    table = str(tmp_path / "rain_daily.parquet")
    first = sorted(ingest.ingest_rain_series(spark, small_dir, out_dir=table).collect())
    assert sorted(ingest.ingest_rain_series(spark, small_dir, out_dir=table).collect()) == first
    found = rain.rain_threshold(spark, str(tmp_path), start_year=1990, end_year=2000)
    assert sorted(found.collect()) == sorted(rain.rain_threshold(spark, small_dir, 0.95, 1990, 2000).collect())
    days = rain.rain_days(spark, str(tmp_path), 1990, 2000)
    partitions = plan_text(days).split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in partitions and "1990" in partitions and "2000" in partitions


def test_gap_keeping_months_scan_the_days_once(spark, small_dir):
    assert plan_text(flow.monthly_flow_dense(spark, small_dir)).count("FileScan") == 1
