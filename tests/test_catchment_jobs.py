"""Water balance, floods, restated months, season shifts and the forecast test on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolake.plans.catchments import floods, water_balance, with_storm_rain
from hydrolake.plans.flow import restatements
from hydrolake.plans.forecast import backtest, flow_forecast_backtest
from hydrolake.plans.rain import rain_season_shift, season_shift
from hydrolake.sources.tables import SCHEMAS

FLOW = "station_id string, date date, streamflow double"
RAIN = "station_id string, date date, precipitation double"


def day(n: int) -> dt.date:
    return dt.date(2001, 1, 1) + dt.timedelta(days=n)


def test_water_balance_without_area_keeps_the_year(spark):
    flow = spark.createDataFrame([(s, day(n), 10.0) for s in "abc" for n in range(3)], FLOW)
    rain = spark.createDataFrame([(s, day(n), 0.0 if s == "b" else 4.0) for s in "abc" for n in range(1, 5)], RAIN)
    areas = [("a", 5.0), ("b", 5.0), ("c", float("nan"))]
    got = water_balance(flow, rain, spark.createDataFrame(areas, "station_id string, catchment_area double"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 2001, 2, 8.0, 4.0, 0.5),
        ("b", 2001, 2, 0.0, 4.0, None),
        ("c", 2001, 2, 8.0, None, None),
    ]


def test_a_missing_day_ends_a_flood(spark):
    """Two hundred low days; the high ones are 50, 51 and 53, with a day without flow between them."""
    high = {50: 7.0, 51: 7.0, 53: 9.0}
    flow = spark.createDataFrame([("a", day(n), high.get(n, 1.0)) for n in range(200) if n != 52], FLOW)
    rain = spark.createDataFrame([("a", day(n), 2.0) for n in (46, 47, 49, 50, 51)], RAIN)
    got = with_storm_rain(floods(flow), rain).orderBy("start_date").collect()
    assert list(map(tuple, got)) == [
        ("a", day(50), day(51), day(50), 7.0, 14.0, 6.0, 3),
        ("a", day(53), day(53), day(53), 9.0, 9.0, 4.0, 2),
    ]
    dry = with_storm_rain(floods(flow), rain.limit(0)).collect()
    assert [(r.rain_mm, r.n_rain_days) for r in dry] == [(None, 0)] * 2


def test_restated_months(spark):
    """January: one day revised, one late, one withdrawn.  February was first published later."""
    before, after = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2010, 2021))
    rows = [
        ("a", day(0), 1.0, before),
        ("a", day(0), 3.0, after),
        ("a", day(1), 5.0, after),
        ("a", day(2), 2.0, before),
        ("a", day(2), -99.99, after),
        ("a", day(40), 5.0, after),
    ]
    deliveries = spark.createDataFrame(rows, SCHEMAS["flow_daily"])
    got = restatements(deliveries.union(deliveries), "2020-07-01 00:00:00+00:00").collect()
    assert list(map(tuple, got)) == [("a", dt.date(2001, 1, 31), 1.5, 4.0, 1, 1, 1)]
    assert restatements(deliveries, "2022-01-01 00:00:00+00:00").count() == 0


def test_season_shift_with_overlapping_ranges(spark):
    rows = [("a", dt.date(y, 12, 1), float(y - 2000), y) for y in range(2001, 2006)]
    days = spark.createDataFrame(rows, RAIN + ", year int")
    got = season_shift(days, (2001, 2003), (2003, 2004)).collect()
    assert list(map(tuple, got)) == [("a", "DJF", 3, 2.0, 2, 3.5, 1.5)]


@pytest.mark.parametrize("late", [(2011, 2101), (2020, 2011)])
def test_season_shift_rejects_impossible_ranges(spark, small_dir, late):
    with pytest.raises(ValueError):
        rain_season_shift(spark, small_dir, late=late)


def test_backtest_never_sees_the_held_back_months(spark):
    ends = [dt.date(2000 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 73)]
    schema = "station_id string, month_end date, streamflow double"
    series = [("long", e, 10.0 + e.month + (n * 7 % 5)) for n, e in enumerate(ends)]
    series += [("short", e, 1.0) for e in ends[:12]] + [("brief", e, float(n)) for n, e in enumerate(ends[:14])]
    changed = [(s, e, v + 100.0 if e > ends[-13] else v) for s, e, v in series]
    first, second = (
        {(r.station_id, r.step): r for r in backtest(spark.createDataFrame(rows, schema)).collect()}
        for rows in (series, changed)
    )
    assert len(first) == 24 and {s for s, _ in first} == {"long", "brief"}
    assert [first["long", n].month_end for n in range(1, 13)] == ends[-12:]
    assert [first["long", n].naive for n in range(1, 13)] == [v for s, _, v in series if s == "long"][-24:-12]
    for key, row in first.items():
        assert (row.forecast, row.lower, row.upper) == (second[key].forecast, second[key].lower, second[key].upper)
    assert all(first["long", n].status == "ok" and first["long", n].lower <= first["long", n].upper for n in range(1, 13))
    assert [first["brief", n].naive for n in range(1, 13)] == [None] * 10 + [0.0, 1.0]
    assert first["brief", 1].forecast is None and first["brief", 1].status != "ok"


def test_backtest_writes_errors_and_coverage(spark, small_dir, tmp_path):
    rows = flow_forecast_backtest(spark, small_dir, str(tmp_path / "out"), stations=["008810A"])
    errors = spark.read.parquet(str(tmp_path / "out/station_errors")).collect()
    coverage = spark.read.parquet(str(tmp_path / "out/coverage")).first()
    assert rows.count() == 12 and len(errors) == 1 and errors[0].rmse_forecast > 0
    assert coverage.n_months == 12 and 0 <= coverage.share_inside <= 1
