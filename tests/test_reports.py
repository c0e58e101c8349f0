"""The whole-view jobs write their tables and summarise them consistently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hydrolake.plans import flow, reports
from hydrolake.plans.sites import sites_first


def test_flow_forecast_report_tables_and_summary(spark, small_dir, tmp_path):
    out = str(tmp_path / "flow_report")
    summary = reports.flow_forecast_report(spark, small_dir, out_dir=out).toPandas()
    history = spark.read.parquet(f"{out}/history").groupBy("station_id").count().toPandas()
    forecast = spark.read.parquet(f"{out}/forecast").toPandas()
    trend = spark.read.parquet(f"{out}/trend_test").toPandas()
    assert set(summary["station_id"]) == set(history["station_id"]) == set(trend["station_id"])
    merged = summary.merge(history, on="station_id")
    assert (merged["history_rows"] == merged["count"]).all()
    assert set(summary["forecast_rows"]) <= {0, 12}
    ok = forecast[forecast["status"] == "ok"]
    assert (ok["lower"] <= ok["forecast"]).all() and (ok["forecast"] <= ok["upper"]).all()
    assert trend["interpretation"].str.startswith("The Mann–Kendall test indicates a ").all()
    with pytest.raises(Exception):
        reports.flow_forecast_report(spark, small_dir, out_dir=out)


def test_rain_extremes_report_counts_and_titles(spark, small_dir, tmp_path):
    out = str(tmp_path / "extremes")
    summary = reports.rain_extremes_report(spark, small_dir, out_dir=out, q=0.9).toPandas()
    ex = spark.read.parquet(f"{out}/exceedances").groupBy("station_id").count().toPandas()
    merged = summary.merge(ex, on="station_id", how="left").fillna({"count": 0})
    assert (merged["n_exceed"] == merged["count"]).all()
    titled = summary.dropna(subset=["title"])
    assert titled["title"].str.startswith("Extreme Analysis: ").all()
    with pytest.raises(ValueError):
        reports.rain_extremes_report(spark, small_dir, out_dir=str(tmp_path / "bad"), q=0.3)


def test_rain_timeseries_report_months(spark, small_dir, tmp_path):
    out = str(tmp_path / "timeseries")
    summary = reports.rain_timeseries_report(spark, small_dir, out_dir=out).toPandas()
    monthly = spark.read.parquet(f"{out}/monthly").groupBy("station_id").agg(F.count(F.lit(1)).alias("m"))
    merged = summary.merge(monthly.toPandas(), on="station_id")
    assert (merged["n_months"] == merged["m"]).all()
    assert (summary["n_valid"] <= summary["n_days"]).all()
    assert spark.read.parquet(f"{out}/month_box").count() > 0


def test_chosen_stations_report_agrees_with_the_jobs_over_all_stations(spark, small_dir, tmp_path):
    out = str(tmp_path / "chosen")
    state = sites_first(spark, small_dir).groupBy("state_outlet").count().dropna().orderBy(F.desc("count")).first()[0]
    got = reports.chosen_stations_report(spark, small_dir, ["008810A", "no such station"], state, out).collect()
    inside = {r.station_id for r in sites_first(spark, small_dir).where(F.col("state_outlet") == state).collect()}
    assert sorted(r.station_id for r in got) == sorted(inside | {"008810A", "no such station"})
    lines = {r.station_id: r.slope for r in flow.flow_trend_line(spark, small_dir).collect()}
    tests = {r.station_id: r.trend for r in flow.flow_trend_test(spark, small_dir).collect()}
    for r in got:
        assert r.has_data == (r.station_id in lines) == (r.n_months > 0)
        assert r.trend == tests.get(r.station_id)
        assert r.slope == (pytest.approx(lines[r.station_id]) if r.has_data else None)
    with_data = {r.station_id for r in got if r.has_data}
    for table in ("trend_line", "decomposition", "forecast"):
        assert {r.station_id for r in spark.read.parquet(f"{out}/{table}").select("station_id").collect()} == with_data
    heatmap = spark.read.parquet(f"{out}/soil_heatmap")
    assert {r.station_id for r in heatmap.select("station_id").distinct().collect()} <= inside
    with pytest.raises(ValueError):
        reports.chosen_stations_report(spark, small_dir, [], "Atlantis")
