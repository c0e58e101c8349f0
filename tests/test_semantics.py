"""Small hand-built cases with values worked out from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.functions.columns import feature_label, fixed_decimals, season_of
from hydrolake.operators import cluster, learn, series, stats
from hydrolake.operators.linkage import leaf_order, upgma
from hydrolake.operators.ordering import global_row_number
from hydrolake.operators.sites import first_site_rows, label_stations
from hydrolake.plans.flow import forecast_calendar, history_window
from hydrolake.sources.wide import wide_to_long

D = dt.date


def daily(spark, rows, value="streamflow"):
    return spark.createDataFrame(rows, f"station_id string, date date, {value} double")


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_numbers_are_written_as_python_writes_them(spark, decimals):
    numbers = [0.15, 14.25, 0.25, 0.05, 0.165, 0.035, 9.95, 99.995, 2.5, 3.5, -2.5, -0.04, -0.0, 0.0, 1e-300, 123456789.125]
    numbers += [n / 200 for n in range(0, 4000, 7)]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double")
    got = rows.select("x", fixed_decimals("x", decimals).alias("text")).collect()
    assert all(r.text == f"{r.x:.{decimals}f}" for r in got)
    odd = spark.createDataFrame([(None,), (float("nan"),)], "x double").select(fixed_decimals("x", decimals))
    assert [r[0] for r in odd.collect()] == [None, None]


def test_monthly_mean_drops_invalid_and_empty_months(spark):
    rows = [
        ("004517A", D(2020, 1, 5), 1.0),
        ("004517A", D(2020, 1, 6), 3.0),
        ("004517A", D(2020, 1, 7), -99.99),
        ("004517A", D(2020, 1, 8), float("nan")),
        ("004517A", D(2020, 1, 9), None),
        ("004517A", D(2020, 2, 1), -99.99),
        ("004517A", D(2020, 3, 1), 5.0),
    ]
    out = series.monthly_mean(daily(spark, rows), "streamflow").collect()
    got = {r["month_end"]: (r["streamflow"], r["n_days"]) for r in out}
    assert got == {D(2020, 1, 31): (2.0, 2), D(2020, 3, 31): (5.0, 1)}


def test_monthly_dense_keeps_empty_months(spark):
    rows = [("A", D(2020, 1, 5), 1.0), ("A", D(2020, 2, 1), -99.99), ("A", D(2020, 3, 1), 5.0)]
    got = sorted(series.monthly_dense(daily(spark, rows), "streamflow", count_name="n").collect())
    assert [(r["month_end"], r["streamflow"], r["n"]) for r in got] == [
        (D(2020, 1, 31), 1.0, 1),
        (D(2020, 2, 29), None, 0),
        (D(2020, 3, 31), 5.0, 1),
    ]


def test_box_stats_hazen_and_linear(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 10, 20]], "k string, v double")
    h = stats.box_stats(df, ["k"], "v", method="hazen").collect()[0]
    assert (h["q1"], h["median"], h["q3"]) == (2.0, 3.5, 10.0)
    assert (h["whisker_lo"], h["whisker_hi"]) == (1.0, 20.0)
    lin = stats.box_stats(df, ["k"], "v", method="linear", with_outlier_count=True).collect()[0]
    assert (lin["q1"], lin["median"], lin["q3"]) == (2.25, 3.5, 8.5)
    assert (lin["whisker_lo"], lin["whisker_hi"], lin["n_outliers"]) == (1.0, 10.0, 1)


def test_exact_quantile_threshold_and_exceedances(spark):
    from hydrolake.plans.rain import exceedances

    rows = [("A", D(2000, 1, i), float(i)) for i in range(1, 21)] + [("C", D(2000, 1, i), 7.0) for i in range(1, 6)]
    v = daily(spark, rows, "precipitation")
    t = stats.exact_quantiles(v, ["station_id"], "precipitation", {"threshold": 0.95}, method="linear")
    got = {r["station_id"]: r["threshold"] for r in t.collect()}
    assert got["A"] == pytest.approx(19.05)
    assert got["C"] == 7.0
    ex = exceedances(v, t).collect()
    assert [(r["station_id"], r["precipitation"]) for r in ex] == [("A", 20.0)]


def test_exact_quantiles_with_ties_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 5, size=200).astype(float)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "k string, v double")
    q = stats.exact_quantiles(df, ["k"], "v", {"a": 0.1, "b": 0.5, "c": 0.93}, method="linear").collect()[0]
    for name, p in [("a", 0.1), ("b", 0.5), ("c", 0.93)]:
        assert q[name] == pytest.approx(float(np.quantile(vals, p)))


def test_seasonal_maxima_december_rule(spark):
    from hydrolake.plans.rain import seasonal_maxima

    rows = [("A", D(2000, 1, 15), 5.0), ("A", D(2000, 12, 15), 9.0), ("A", D(2001, 1, 15), 7.0)]
    v = daily(spark, rows, "precipitation")
    own = {(r["year"], r["season"]): r["seasonal_max"] for r in seasonal_maxima(v).collect()}
    assert own == {(2000, "DJF"): 9.0, (2001, "DJF"): 7.0}
    shifted = {(r["year"], r["season"]): r["seasonal_max"] for r in seasonal_maxima(v, True).collect()}
    assert shifted == {(2000, "DJF"): 5.0, (2001, "DJF"): 9.0}


def _months(start_year, n):
    out = []
    y, m = start_year, 1
    for _ in range(n):
        nxt = D(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def test_history_window_and_forecast_calendar(spark):
    months = [d for d in _months(2000, 242)]
    rows = [("A", d, 1.0) for d in months]
    m = spark.createDataFrame(rows, "station_id string, month_end date, streamflow double")
    assert months[-1] == D(2020, 2, 29)
    assert history_window(m).count() == 121
    cal = sorted(forecast_calendar(m).collect(), key=lambda r: r["step"])
    assert [r["month_end"] for r in cal[:2]] == [D(2020, 3, 31), D(2020, 4, 30)]
    assert len(cal) == 12
    with pytest.raises(ValueError):
        forecast_calendar(m, steps=0)


def test_median_imputation_and_standardize(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("b", 2.0, 3.0), ("c", 3.0, 3.0), ("d", 4.0, 3.0), ("e", None, 3.0)],
                               "station_id string, x double, c double")
    filled = {r["station_id"]: r["x"] for r in learn.impute_median(df, ["x"]).collect()}
    assert filled["e"] == 2.5
    z = learn.standardize(df.filter(F.col("x").isNotNull()), ["x", "c"]).collect()
    xs = sorted(r["x"] for r in z)
    assert xs[0] == pytest.approx((1 - 2.5) / 1.118034, rel=1e-6)
    assert all(r["c"] == 0.0 for r in z)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "actual double, predicted double")
    r = learn.regression_metrics(df).collect()[0]
    assert r["rmse"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(-0.5)


def test_cluster_names_from_centroids(spark):
    rows = [(0, 40.0, 10.0), (1, 10.0, 200.0)]
    assigned = spark.createDataFrame(rows, "cluster int, claya double, ksat double")
    prof = {r["cluster"]: r["cluster_name"] for r in cluster.cluster_profiles(assigned, ["claya", "ksat"]).collect()}
    assert prof == {0: "Clay‑Rich", 1: "High‑Ksat"}


def test_linkage_heights_and_leaf_order():
    merges = upgma(np.array([[0.0], [1.0], [5.0], [12.0]]))
    assert merges[:, 2].tolist() == pytest.approx([1.0, 4.5, 10.0])
    assert leaf_order(merges, 4).tolist() == [3, 2, 0, 1]


def test_linkage_matches_naive_average_linkage():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(30, 3))
    fast = upgma(x)
    # Naive O(n^3) average linkage on the same points.
    clusters = {i: [i] for i in range(30)}
    heights = []
    nxt = 30
    while len(clusters) > 1:
        keys = list(clusters)
        best = None
        for a in range(len(keys)):
            for b in range(a + 1, len(keys)):
                pa, pb = clusters[keys[a]], clusters[keys[b]]
                d = np.mean([np.linalg.norm(x[i] - x[j]) for i in pa for j in pb])
                if best is None or d < best[0]:
                    best = (d, keys[a], keys[b])
        d, ka, kb = best
        heights.append(d)
        clusters[nxt] = clusters.pop(ka) + clusters.pop(kb)
        nxt += 1
    assert fast[:, 2] == pytest.approx(sorted(heights))
    order = leaf_order(fast, 30)
    assert sorted(order.tolist()) == list(range(30))


def test_station_lookup_fallback_and_first_row(spark):
    # Site IDs and names are made up for the test.
    sites = spark.createDataFrame(
        [("001A", "Zeta Creek", "NSW", 2.0), ("001A", "Alpha Creek", "VIC", 1.0), ("002B", None, "QLD", 3.0)],
        "station_id string, station_name string, state_outlet string, catchment_area double",
    )
    first = {r["station_id"]: r for r in first_site_rows(sites).collect()}
    assert first["001A"]["station_name"] == "Alpha Creek"
    facts = spark.createDataFrame([("001A",), ("002B",), ("X",)], "station_id string")
    out = label_stations(facts, first_site_rows(sites)).collect()
    got = {r["station_id"]: (r["station_name"], r["state_outlet"]) for r in out}
    assert got == {"001A": ("Alpha Creek", "VIC"), "002B": (None, "QLD"), "X": ("X", "Unknown")}


def test_wide_to_long_keeps_ids_and_rejects_bad_dates(spark):
    schema = "year int, month int, day int, `004517A` double, `912101A` double"
    wide = spark.createDataFrame([(2020, 1, 1, 1.5, -99.99)], schema)
    got = wide_to_long(wide, "streamflow").collect()
    assert [(r["station_id"], r["date"], r["streamflow"]) for r in got] == [("004517A", D(2020, 1, 1), 1.5)]
    bad = spark.createDataFrame([(2020, 2, 30, 1.0)], "year int, month int, day int, `004517A` double")
    with pytest.raises(Exception):
        wide_to_long(bad, "streamflow").collect()


def test_global_row_number_is_a_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).cast("string").alias("k"))
    got = global_row_number(df, [F.col("k")]).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, 501))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_holdout_split_exact_and_order_independent(spark):
    ids = spark.createDataFrame([(f"{i:06d}A",) for i in range(37)], "station_id string")
    a = {r["station_id"]: r["is_test"] for r in learn.holdout_split(ids).collect()}
    shuffled = ids.orderBy(F.desc("station_id")).repartition(5)
    b = {r["station_id"]: r["is_test"] for r in learn.holdout_split(shuffled).collect()}
    assert a == b
    assert sum(a.values()) == math.ceil(0.2 * 37)
    c = {r["station_id"]: r["is_test"] for r in learn.holdout_split(ids, seed=7).collect()}
    assert c != a


def test_parameter_ranges():
    with pytest.raises(ValueError):
        series.check_quantile(0.995)
    with pytest.raises(ValueError):
        series.check_year(1850, "start_year")
    with pytest.raises(ValueError):
        cluster.check_k(11)


def test_labels_and_seasons(spark):
    df = spark.createDataFrame([("sanda", 12), ("mean_slope", 3)], "f string, m int")
    got = df.select(feature_label("f").alias("l"), season_of(F.col("m")).alias("s")).collect()
    assert [(r["l"], r["s"]) for r in got] == [("Sand‑Rich", "DJF"), ("Mean Slope", "MAM")]


def test_range_partitioned_boxes_match_sorted_arrays(spark):
    rng = np.random.default_rng(21)
    rows = [("hot", float(v)) for v in rng.integers(0, 300, size=3000)]
    rows += [(f"g{i}", float(v)) for i in range(20) for v in rng.normal(size=15).round(2)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = stats.box_stats(df, ["k"], "v", method="hazen").toPandas().sort_values("k").reset_index(drop=True)
    b = stats.series_box(df, ["k"], "v", method="hazen").toPandas()
    b = b.sort_values("k").reset_index(drop=True)
    assert a.equals(b)
    hot = np.sort([v for k, v in rows if k == "hot"])
    got = a[a["k"] == "hot"].iloc[0]
    assert got["median"] == pytest.approx(float(np.quantile(hot, 0.5)))


def test_column_medians_exact(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (3.0, None), (10.0, 7.0)], "a double, b double")
    row = learn.column_medians(df, ["a", "b"]).collect()[0]
    assert (row["_med_a"], row["_med_b"]) == (2.5, 6.0)


def test_many_level_quantiles_match_numpy(spark):
    rng = np.random.default_rng(31)
    rows = [(g, float(v)) for g in ("a", "b") for v in rng.integers(0, 40, size=57 if g == "a" else 8)]
    df = spark.createDataFrame(rows, "k string, v double")
    levels = {str(i): i / 20 for i in range(21)}
    got = stats.series_quantile_levels(df, ["k"], "v", levels).toPandas()
    for g in ("a", "b"):
        x = np.array([v for k, v in rows if k == g])
        for name, p in levels.items():
            q = got[(got["k"] == g) & (got["level"] == name)]["quantile"].iloc[0]
            assert q == pytest.approx(float(np.quantile(x, p)))


def test_small_helpers(spark):
    from hydrolake.functions.columns import date_parts

    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 4.0, 10.0, 20.0)], "k string, v double")
    lin_out = stats.box_outliers(df, ["k"], "v", method="linear").collect()
    assert [r["v"] for r in lin_out] == [20.0]
    assert stats.box_outliers(df, ["k"], "v", method="hazen").count() == 0
    ext = stats.axis_extent(df, ["v"]).collect()[0]
    assert (ext["v_lo"], ext["v_hi"]) == (0.0, pytest.approx(21.0))
    both = spark.createDataFrame([("A", 1.0, None), ("B", None, 2.0)], "s string, a double, b double")
    assert series.filter_key(both, "s", "A").count() == 1
    assert series.filter_key(both, "s", "").count() == 2
    assert series.filter_key(both, "s", ["A", "B"]).count() == 2
    assert series.drop_missing(both, ["a"]).count() == 1
    assert series.fill_constant(both, ["a", "b"]).filter("a IS NULL OR b IS NULL").count() == 0
    masked = series.mask_sentinel(
        spark.createDataFrame([(-99.99,), (float("nan"),), (-1.0,)], "x double"), ["x"]
    ).collect()
    assert [r["x"] for r in masked] == [None, None, -1.0]
    parts = spark.createDataFrame([(D(2020, 1, 31),)], "d date").select(
        *[c.alias(k) for k, c in date_parts("d").items()]
    ).collect()[0]
    assert (parts["year"], parts["month"], parts["month_end"], parts["ordinal"]) == (2020, 1, D(2020, 1, 31), 737455)
