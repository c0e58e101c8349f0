"""Droughts, design storms, the delivery ledger and donor catchments on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hydrolake.operators import neighbours
from hydrolake.plans.flow import drought_events
from hydrolake.plans.ingest import delivery_ledger
from hydrolake.plans.rain import duration_maxima
from hydrolake.sources.tables import SCHEMAS, read_table


def test_drought_ends_at_an_absent_month(spark):
    """Four years of equal months; the last one is dry from January on, without a row for April."""
    ends = [dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for y in range(2001, 2005) for m in range(1, 13)]
    rows = [("a", end, 1.0 if end.year == 2004 and end.month < 7 else 5.0) for end in ends]
    rows = [r for r in rows if r[1] != dt.date(2004, 4, 30)]
    events = drought_events(spark.createDataFrame(rows, "station_id string, month_end date, streamflow double"))
    got = sorted((e.start_month, e.end_month, e.n_months, round(e.deficit_ml, 6)) for e in events.collect())
    # The lower quartile of 1, 5, 5, 5 is 4.
    assert got == [
        (dt.date(2004, 1, 31), dt.date(2004, 3, 31), 3, 3.0 * (31 + 29 + 31)),
        (dt.date(2004, 5, 31), dt.date(2004, 6, 30), 2, 3.0 * (31 + 30)),
    ]


def test_a_missing_day_removes_every_total_it_touches(spark):
    days = [dt.date(2000, 12, 28) + dt.timedelta(days=n) for n in range(8) if n != 5]
    rain = spark.createDataFrame([("a", d, float(d.day)) for d in days], "station_id string, date date, precipitation double")
    got = {(r.year, r.duration_days): r.most for r in duration_maxima(rain, (1, 2, 5)).collect()}
    assert got == {(2000, 1): 31.0, (2000, 2): 61.0, (2001, 1): 4.0, (2001, 2): 32.0, (2001, 5): 28 + 29 + 30 + 31 + 1.0}


def test_ledger_is_unchanged_by_repeated_deliveries(spark, odd_dir):
    flow = read_table(spark, odd_dir, "flow_daily")
    ledger = delivery_ledger(flow).collect()
    again = flow.union(flow.where("month(loaded_at) = 3"))
    assert sorted(delivery_ledger(again).collect()) == sorted(ledger)
    assert all(r.n_new + r.n_changed + r.n_same == r.n_days for r in ledger)
    assert sum(r.n_new for r in ledger) == flow.select("station_id", "date").distinct().count()


def test_ledger_compares_with_the_latest_earlier_delivery(spark):
    """Deliveries before and after 1970, with missing values that equal each other."""
    utc = dt.timezone.utc
    loads = [(1969, 7.0), (1970, -99.99), (1971, None), (1972, 7.0), (1973, 7.0)]
    rows = [("a", dt.date(1960, 1, 1), v, dt.datetime(y, 1, 1, 23, 59, tzinfo=utc)) for y, v in loads]
    got = sorted(delivery_ledger(spark.createDataFrame(rows, SCHEMAS["flow_daily"])).collect())
    assert [(r.delivery, r.n_new, r.n_changed, r.n_same) for r in got] == [
        (dt.date(1969, 1, 1), 1, 0, 0),
        (dt.date(1970, 1, 1), 0, 1, 0),
        (dt.date(1971, 1, 1), 0, 0, 1),
        (dt.date(1972, 1, 1), 0, 1, 0),
        (dt.date(1973, 1, 1), 0, 0, 1),
    ]


@pytest.mark.parametrize("size", [3, 1000])
def test_nearest_rows_over_many_blocks(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", size)
    monkeypatch.setattr(neighbours, "PART_ROWS", size)
    points = np.random.default_rng(2).integers(0, 4, (40, 2)).astype(float)
    rows = spark.createDataFrame([(f"{n:02d}", *p.tolist()) for n, p in enumerate(points)], "id string, x double, y double")
    got = neighbours.nearest_rows(rows.where("id < '15'"), rows.where("id >= '15'"), "id", ["x", "y"], 5).collect()
    want = [
        (f"{a:02d}", rank, donor, distance)
        for a in range(15)
        for rank, (distance, donor) in enumerate(
            sorted((float(np.hypot(*(points[a] - points[b]))), f"{b:02d}") for b in range(15, 40))[:5], 1
        )
    ]
    assert [(r.id, r["rank"], r.donor) for r in sorted(got)] == [w[:3] for w in want]
    assert np.allclose([r.distance for r in sorted(got)], [w[3] for w in want])
    few = neighbours.nearest_rows(rows, rows.where("id < '02'"), "id", ["x", "y"], 5)
    assert few.count() == 80 and neighbours.nearest_rows(rows, rows.limit(0), "id", ["x", "y"], 5).count() == 0
