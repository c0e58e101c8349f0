"""Deliveries, dates and merges that must not get lost."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest

from hydrolake.operators.linkage import upgma
from hydrolake.plans import flow, ingest
from hydrolake.sources.wide import wide_to_long
from hydrolake.streaming.flow import start_flow_upsert
from hydrolake.streaming.merge import (
    committed_versions, fold_current, fold_values, merge_deliveries, read_current, read_values, replace_rows,
)

SCHEMA = "station_id string, date date, streamflow double, loaded_at timestamp"


def delivery(spark, day, value=1.0):
    """One made-up delivery row."""
    return spark.createDataFrame([("000001A", dt.date(2020, 1, day), value, dt.datetime(2020, 2, day))], SCHEMA)


def test_different_deliveries_merge_without_names(spark, tmp_path):
    table = str(tmp_path / "current")
    for day in (1, 2, 2):
        folder = tmp_path / f"in{day}"
        delivery(spark, day).write.mode("overwrite").parquet(str(folder / "flow_daily.parquet"))
        ingest.merge_flow_revisions(spark, str(folder), table)
    rows = read_current(spark, table).collect()
    assert {(r.date.day, r.versions) for r in rows} == {(1, 1), (2, 1)}


def test_similar_batch_names_stay_apart(spark, tmp_path):
    table = str(tmp_path / "current")
    for day, name in enumerate(["load-1", "load/1", "load_1"], 1):
        merge_deliveries(spark, delivery(spark, day), table, name)
    assert read_current(spark, table).count() == 3


def test_a_fresh_checkpoint_adds_to_an_old_table(spark, tmp_path):
    for day in (1, 2):
        delivery(spark, day).write.parquet(str(tmp_path / f"in{day}"))
        start_flow_upsert(spark, str(tmp_path / f"in{day}"), str(tmp_path / "table"), str(tmp_path / f"check{day}"))
    assert read_current(spark, str(tmp_path / "table")).count() == 2


def test_an_impossible_date_without_values_is_an_error(spark):
    schema = "year int, month int, day int, `000001A` double"
    with pytest.raises(Exception, match="no such date: 2020-2-30"):
        wide_to_long(spark.createDataFrame([(2020, 2, 30, None), (2020, 2, 28, 1.0)], schema)).collect()


def test_sentinels_are_zero_for_a_station_of_nulls(spark, tmp_path):
    delivery(spark, 1, None).write.parquet(str(tmp_path / "flow_daily.parquet"))
    assert flow.flow_coverage_report(spark, str(tmp_path)).first().n_sentinel == 0


def test_coverage_counts_days_without_a_row_for_each(spark, tmp_path):
    days = ["2020-01-01", "2020-01-31", "2020-01-31", "2020-03-01", "2020-03-02"]
    rows = spark.createDataFrame([("a", d, 1.0) for d in days], "station_id string, d string, streamflow double")
    rows = rows.selectExpr("station_id", "cast(d AS date) AS date", "streamflow", "cast(d AS timestamp) AS loaded_at")
    rows.write.parquet(str(tmp_path / "flow_daily.parquet"))
    report = flow.flow_coverage_report(spark, str(tmp_path))
    row = report.first()
    assert (row.n_rows, row.n_days, row.n_months, row.gap_months) == (5, 4, 2, 1)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [station_id#" in plan
    assert not re.search(r"Aggregate \[station_id#\d+, date#\d+\]", plan)


def test_equal_distances_keep_merges_in_order():
    merges = upgma(np.eye(40))
    size = dict.fromkeys(range(40), 1)
    for m, (a, b, _, leaves) in enumerate(merges):
        size[40 + m] = size[int(a)] + size[int(b)]
        assert leaves == size[40 + m]


def test_a_late_row_adds_one_row_and_folding_keeps_the_table(spark, tmp_path):
    table = str(tmp_path / "current")
    history = delivery(spark, 1).unionByName(delivery(spark, 2)).unionByName(delivery(spark, 3))
    merge_deliveries(spark, history, table, "history")
    merge_deliveries(spark, delivery(spark, 2, 9.0), table, "late")
    assert spark.read.parquet(committed_versions(spark, table)[-1][2]).count() == 1
    before = sorted(read_current(spark, table).collect())
    assert [(r.streamflow, r.versions) for r in before] == [(1.0, 1), (9.0, 2), (1.0, 1)]
    fold_current(spark, table)
    assert sorted(read_current(spark, table).collect()) == before
    merge_deliveries(spark, delivery(spark, 2, 9.0), table, "late")
    merge_deliveries(spark, delivery(spark, 4), table, "next")
    assert read_current(spark, table).agg({"versions": "sum"}).first()[0] == 5


def test_the_newest_value_of_a_key_holds(spark, tmp_path):
    table = str(tmp_path / "values")
    for batch, value in enumerate([5.0, 2.0, None, 3.0]):
        replace_rows(spark, spark.createDataFrame([("a", value)], "k string, v double"), table, f"b{batch}")
        assert read_values(spark, table, ["k"]).collect() == [("a", value)]
        if batch == 1:
            fold_values(spark, table, ["k"])
