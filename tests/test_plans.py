"""Physical-plan checks: filters reach the scan, no row-at-a-time Python,
no window that gathers a daily table into one partition."""

from __future__ import annotations

import pytest

from hydrolake.plans import climate, flow, hydro, rain, sites


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partitions(text: str) -> list[str]:
    """The partition spec (second bracket group) of every Window node."""
    specs = []
    for line in text.split("\n"):
        i = line.find("Window [")
        if i < 0:
            continue
        groups, depth, start = [], 0, None
        for j, ch in enumerate(line[i + len("Window "):]):
            if ch == "[":
                if depth == 0:
                    start = j
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(line[i + len("Window ") + start + 1 : i + len("Window ") + j])
        specs.append(groups[1] if len(groups) > 1 else "")
    return specs


DAILY_JOBS = {
    "monthly_flow": flow.monthly_flow,
    "monthly_flow_dense": flow.monthly_flow_dense,
    "flow_trend_line": flow.flow_trend_line,
    "flow_decomposition": flow.flow_decomposition,
    "flow_coverage_report": flow.flow_coverage_report,
    "aligned_daily_series": hydro.aligned_daily_series,
    "monthly_hydroclimate": hydro.monthly_hydroclimate,
    "rain_daily_series": rain.rain_daily_series,
    "rain_month_box": rain.rain_month_box,
    "rain_exceedances": rain.rain_exceedances,
    "rain_seasonal_maxima": rain.rain_seasonal_maxima,
    "overview_metrics": sites.overview_metrics,
    "tmax_monthly_dense": climate.tmax_monthly_dense,
    "flow_signatures": climate.flow_signatures,
}


@pytest.mark.parametrize("name", sorted(DAILY_JOBS))
def test_daily_jobs_stay_in_the_jvm_and_partitioned(spark, small_dir, name):
    text = plan_text(DAILY_JOBS[name](spark, small_dir))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text
    # Every window over daily data is partitioned by the station.
    for spec in window_partitions(text):
        assert "station_id" in spec, spec


def test_window_partition_parser(spark, small_dir):
    specs = window_partitions(plan_text(flow.flow_trend_line(spark, small_dir)))
    assert specs and all(s.startswith("station_id") for s in specs)


def test_validity_filter_and_columns_reach_the_flow_scan(spark, small_dir):
    df = flow.monthly_flow(spark, small_dir)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(streamflow), Not(EqualTo(streamflow,-99.99))]" in formatted
    assert "ReadSchema: struct<station_id:string,date:date,streamflow:double>" in formatted


def test_year_bounds_reach_the_rain_scan(spark, small_dir):
    df = rain.rain_seasonal_maxima(spark, small_dir, start_year=2000, end_year=2005)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(date,2000-01-01)" in formatted
    assert "LessThanOrEqual(date,2005-12-31)" in formatted


@pytest.mark.parametrize("name", ["monthly_flow", "flow_coverage_report", "aligned_daily_series", "overview_metrics"])
def test_flow_reductions_aggregate_before_the_shuffle(spark, small_dir, name):
    # A gauge holding a large share of the deliveries is reduced on each map
    # task (partial aggregation) before any exchange moves its rows.
    text = plan_text(DAILY_JOBS[name](spark, small_dir))
    assert "partial_" in text
    first_exchange = text.find("Exchange")
    assert first_exchange > 0
    below = text[first_exchange:]
    assert "partial_" in below


def test_merge_winners_aggregate_partially(spark, small_dir):
    from hydrolake.sources.tables import read_table
    from hydrolake.streaming.merge import delivery_winners

    text = plan_text(delivery_winners(read_table(spark, small_dir, "flow_daily")))
    assert "partial_max" in text and "partial_count" in text
