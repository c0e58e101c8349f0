"""Per-station model jobs on whole tables against what their results promise."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from hydrolake.plans import flow, hydro, soil


def by_station(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.station_id].append(row)
    return found


def test_about_one_month_in_twenty_is_anomalous(spark, small_dir):
    months = by_station(hydro.flow_climate_anomalies(spark, small_dir).collect())
    assert months
    for rows in months.values():
        flagged = [r.score for r in rows if r.anomaly == -1]
        assert len(flagged) <= 0.05 * len(rows) + 1
        assert not flagged or min(flagged) > max(r.score for r in rows if r.anomaly == 1)


@pytest.mark.parametrize("job", [flow.flow_trend_test, flow.flow_trend_test_calendar])
def test_trend_follows_the_sign_of_the_statistic(spark, small_dir, job):
    tests = job(spark, small_dir).collect()
    stations = {r.station_id for r in flow.monthly_flow(spark, small_dir).collect()}
    assert {r.station_id for r in tests} == stations and len(tests) == len(stations)
    for r in tests:
        if r.p_value is not None:
            rising = "increasing" if r.test_statistic > 0 else "decreasing"
            assert r.trend == (rising if r.p_value < 0.05 else "no trend")


def test_linkage_sizes_add_up(spark, small_dir):
    merges = defaultdict(list)
    for row in soil.soil_linkage_by_state(spark, small_dir).collect():
        merges[row.grp].append(row)
    assert merges
    for rows in merges.values():
        rows.sort(key=lambda r: r.step)
        sizes = [1] * (len(rows) + 1)
        for r in rows:
            sizes.append(sizes[r.left] + sizes[r.right])
            assert r["size"] == sizes[-1]
        assert np.all(np.diff([r.distance for r in rows]) >= 0) and sizes[-1] == len(rows) + 1
