"""Properties of the fitted models: planted signals, invariants, brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.operators import anomalies, arima, cluster, learn, network
from hydrolake.plans import learned
from hydrolake.plans.forecast import arima_fitted, sarima_forecast


def simulate_sarima(n, rng, phi=0.5, theta=-0.3, sphi=0.3, stheta=-0.5):
    e = rng.normal(size=n + 100)
    w = np.zeros(n + 100)
    for t in range(14, n + 100):
        w[t] = (phi * w[t - 1] + sphi * w[t - 12] - phi * sphi * w[t - 13] + e[t] + theta * e[t - 1]
                + stheta * e[t - 12] + theta * stheta * e[t - 13])
    w = w[100:]
    y = np.zeros(n)
    for t in range(n):
        y[t] = w[t] + (y[t - 1] if t >= 1 else 0) + (y[t - 12] if t >= 12 else 0) - (y[t - 13] if t >= 13 else 0)
    return y + 100.0


def test_forecast_intervals_ordered_widening_and_cover():
    rng = np.random.default_rng(5)
    inside = 0
    trials = 20
    for _ in range(trials):
        y = simulate_sarima(181, rng)
        mean, se, status = arima.forecast(y[:-1], np.ones(180, bool), arima.Order(), steps=12)
        assert status == "ok"
        assert np.all(np.diff(se) >= -1e-12)
        lo, hi = mean - arima.Z95 * se, mean + arima.Z95 * se
        assert np.all(lo <= mean) and np.all(mean <= hi)
        inside += lo[0] <= y[-1] <= hi[0]
    assert inside >= 0.75 * trials


def _monthly_frame(spark, series_by_station, start=dt.date(1990, 1, 31)):
    rows = []
    for sid, ys in series_by_station.items():
        y, m = start.year, start.month
        for v in ys:
            nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
            rows.append((sid, nxt - dt.timedelta(days=1), None if v is None else float(v)))
            y, m = nxt.year, nxt.month
    return spark.createDataFrame(rows, "station_id string, month_end date, streamflow double")


def test_sarima_job_reports_status_per_station(spark):
    rng = np.random.default_rng(1)
    good = simulate_sarima(120, rng)
    frame = _monthly_frame(spark, {"good": good, "short": good[:10]})
    out = {(r["station_id"], r["step"]): r for r in sarima_forecast(frame).collect()}
    assert len(out) == 24
    assert out[("good", 1)]["status"] == "ok"
    assert out[("good", 1)]["month_end"] == dt.date(2000, 1, 31)
    assert out[("short", 1)]["status"] != "ok" and out[("short", 1)]["forecast"] is None


def test_gap_aware_forecast_skips_missing_months(spark):
    rng = np.random.default_rng(2)
    y = list(simulate_sarima(150, rng))
    for i in range(60, 66):
        y[i] = None
    out = sarima_forecast(_monthly_frame(spark, {"gap": y})).collect()
    assert len(out) == 12 and all(r["status"] == "ok" for r in out)
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in out)


def test_arima_fitted_first_prediction_and_null_months(spark):
    rng = np.random.default_rng(3)
    y = list(np.cumsum(rng.normal(size=96)) + 50)
    y[40] = None
    frame = _monthly_frame(spark, {"r": y}, start=dt.date(1949, 1, 31)).withColumnRenamed("streamflow", "precipitation")
    out = sorted(arima_fitted(frame, "precipitation", from_year=1900).collect(), key=lambda r: r["month_end"])
    assert out[0]["fitted"] == 0.0
    assert out[40]["observed"] is None and out[40]["fitted"] is not None
    assert all(r["status"] == "ok" for r in out)
    later = arima_fitted(frame, "precipitation").collect()
    assert min(r["month_end"] for r in later) >= dt.date(1950, 1, 1)


def test_isolation_forest_ignores_constant_features():
    rng = np.random.default_rng(6)
    months = np.column_stack([np.zeros(200), np.zeros(200), rng.normal(size=200)])
    months[17, 2] = 12.0
    scores = anomalies.isolation_scores(months, seed=3)
    assert scores.argmax() == 17 and scores[17] > 0.7


def test_isolation_forest_flags_planted_extremes(spark):
    rng = np.random.default_rng(4)
    rows = []
    base = dt.date(2000, 1, 31)
    for i in range(240):
        f, p, t = rng.normal(10, 1), rng.normal(50, 5), rng.normal(25, 1)
        if i in (30, 120, 200):
            f, p, t = f * 8, p * 6, t + 15
        rows.append(("S1", base + dt.timedelta(days=30 * i), float(f), float(p), float(t)))
    schema = "station_id string, month_end date, streamflow double, precipitation double, tmax double"
    df = spark.createDataFrame(rows, schema)
    out = anomalies.isolation_anomalies(df, ["streamflow", "precipitation", "tmax"]).toPandas().sort_values("month_end")
    flagged = set(np.flatnonzero(out["anomaly"].to_numpy() == -1))
    assert {30, 120, 200} <= flagged
    assert 0.03 <= len(flagged) / 240 <= 0.06
    again = anomalies.isolation_anomalies(df.repartition(3), ["streamflow", "precipitation", "tmax"]).toPandas()
    assert np.allclose(np.sort(again["score"]), np.sort(out["score"]))


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = network.init_params([3, 5, 4, 1], seed=1)
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)
    _, grads = network.loss_and_grad(params, x, y)
    eps = 1e-6
    for k, p in enumerate(params):
        idx = tuple(rng.integers(s) for s in p.shape)
        plus = [q.copy() for q in params]
        minus = [q.copy() for q in params]
        plus[k][idx] += eps
        minus[k][idx] -= eps
        num = (network.loss_and_grad(plus, x, y)[0] - network.loss_and_grad(minus, x, y)[0]) / (2 * eps)
        assert grads[k][idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


@pytest.mark.parametrize("shards", [1, 4])
def test_network_loss_falls_on_one_and_many_partitions(spark, shards):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 3))
    y = 0.5 + 0.2 * x[:, 0] - 0.1 * x[:, 1]
    df = spark.createDataFrame(
        [(f"{i:05d}", *map(float, x[i]), float(y[i])) for i in range(200)],
        "station_id string, a double, b double, c double, y double",
    )
    params, losses = network.train_network(df, ["a", "b", "c"], "y", epochs=15, shards=shards)
    assert len(losses) == 15
    assert losses[-1] < losses[0]


def test_pca_scores_match_numpy_svd(spark, medium_dir):
    from hydrolake.functions.columns import LITHOLOGY
    from hydrolake.plans.soil import read_soils

    s = read_soils(spark, medium_dir).fillna(0.0, subset=LITHOLOGY)
    z = learn.standardize(s, LITHOLOGY)
    got = cluster.pca_scores(z, LITHOLOGY).select("station_id", "pc1", "pc2", *LITHOLOGY).toPandas()
    xm = got[LITHOLOGY].to_numpy()
    _, _, vt = np.linalg.svd(xm - xm.mean(axis=0), full_matrices=False)
    for j in range(2):
        ref = xm @ vt[j]
        assert np.allclose(np.abs(got[f"pc{j + 1}"].to_numpy()), np.abs(ref), atol=1e-6)


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(12)
    centres = np.array([[0, 0], [20, 0], [0, 20]])
    rows = []
    for c in range(3):
        for i in range(30):
            p = centres[c] + rng.normal(scale=0.5, size=2)
            rows.append((f"{c}-{i:03d}", float(p[0]), float(p[1]), c))
    df = spark.createDataFrame(rows, "station_id string, a double, b double, truth int")
    out = cluster.kmeans_assign(df, ["a", "b"], k=3).toPandas()
    pairs = set(zip(out["truth"], out["cluster"]))
    assert len(pairs) == 3


def test_signature_forest_importances_and_holdout(spark, medium_dir):
    imp = learned.rf_feature_importance(spark, medium_dir).toPandas()
    assert list(imp["rank"]) == list(range(1, len(imp) + 1))
    assert (imp["importance"] >= 0).all()
    assert imp["importance"].is_monotonic_decreasing
    score = learned.rf_holdout_score(spark, medium_dir).collect()[0]
    assert score["n_test"] >= 1 and score["n_train"] > score["n_test"]


def test_linkage_reduces_large_groups(spark):
    from hydrolake.functions.columns import SOIL_FEATURES

    rng = np.random.default_rng(13)
    rows = []
    for g, n in (("small", 12), ("large", 60)):
        for i in range(n):
            rows.append((g, f"{g}{i:03d}", *map(float, rng.normal(size=len(SOIL_FEATURES)))))
    cols = ", ".join(f"{c} double" for c in SOIL_FEATURES)
    z = spark.createDataFrame(rows, f"grp string, station_id string, {cols}")
    merges, leaves = cluster.average_linkage(z, "grp", SOIL_FEATURES, exact_limit=20, reduced_clusters=8)
    m = merges.toPandas()
    lv = leaves.toPandas()
    assert set(m[m["grp"] == "small"]["exact"]) == {True}
    assert len(m[m["grp"] == "small"]) == 11
    assert set(m[m["grp"] == "large"]["exact"]) == {False}
    for g, n in (("small", 12), ("large", 60)):
        part = lv[lv["grp"] == g]
        assert len(part) == n
        assert sorted(part["leaf_pos"]) == list(range(n))
        assert sorted(part["leaf"]) == list(range(n))
    small = lv[lv["grp"] == "small"].sort_values("station_id")
    assert list(small["leaf"]) == list(range(12))


def test_linkage_reduces_groups_whose_centres_still_move(spark):
    """Evenly spaced rows settle slowly: the reduction takes the centres it has reached."""
    z = spark.range(4000).selectExpr("'g' AS grp", "format_string('%04d', id) AS station_id", "id / 4000 AS a")
    with pytest.raises(RuntimeError, match="still move"):
        cluster.kmeans_assign(z, ["a"], k=40, max_iter=50)
    merges, leaves = cluster.average_linkage(z, "grp", ["a"], exact_limit=100, reduced_clusters=40)
    assert {r.exact for r in merges.collect()} == {False}
    assert sorted(r.leaf_pos for r in leaves.collect()) == list(range(4000))


def test_soil_kmeans_is_a_fixed_point(spark, medium_dir):
    from hydrolake.functions.columns import SOIL_FEATURES
    from hydrolake.plans.soil import soil_features, soil_kmeans_assignments, soil_kmeans_profiles

    z = learn.standardize(soil_features(spark, medium_dir), SOIL_FEATURES).select("station_id", *SOIL_FEATURES)
    a = soil_kmeans_assignments(spark, medium_dir).toPandas()
    zp = z.toPandas().merge(a[["station_id", "cluster"]], on="station_id")
    assert zp["cluster"].nunique() == 10
    cents = zp.groupby("cluster")[SOIL_FEATURES].mean()
    x = zp[SOIL_FEATURES].to_numpy()
    d = ((x[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = cents.index.to_numpy()[d.argmin(axis=1)]
    own = d[np.arange(len(x)), [list(cents.index).index(c) for c in zp["cluster"]]]
    assert np.all((nearest == zp["cluster"].to_numpy()) | np.isclose(own, d.min(axis=1)))
    prof = soil_kmeans_profiles(spark, medium_dir).toPandas()
    assert prof["n_sites"].sum() == len(zp)
    assert prof["cluster_name"].notna().all()


def test_per_station_fits_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(17)
    frame = _monthly_frame(spark, {f"S{i}": simulate_sarima(90, rng) for i in range(4)})
    a = sarima_forecast(frame).toPandas().sort_values(["station_id", "step"]).reset_index(drop=True)
    b = sarima_forecast(frame.orderBy(F.rand(3)).repartition(7)).toPandas()
    b = b.sort_values(["station_id", "step"]).reset_index(drop=True)
    assert a.equals(b)
    rain = frame.withColumnRenamed("streamflow", "precipitation")
    c = arima_fitted(rain, "precipitation", from_year=1900).toPandas().sort_values(["station_id", "month_end"])
    d = arima_fitted(rain.repartition(5).orderBy(F.rand(1)), "precipitation", from_year=1900).toPandas()
    d = d.sort_values(["station_id", "month_end"])
    assert np.allclose(c["fitted"].to_numpy(), d["fitted"].to_numpy())


def _rank_ok(values, v, p):
    x = np.sort(values)
    n = len(x)
    lo = np.searchsorted(x, v, side="left") + 1
    hi = np.searchsorted(x, v, side="right")
    # Some rank r in [lo, hi] must lie within 1% of n (plus one) of p * n.
    best = min(abs(r - p * n) for r in (lo, hi, min(max(round(p * n), lo), hi)))
    return v in x and best <= 0.01 * n + 1


def test_approximate_quantiles_meet_their_rank_bound(spark, medium_dir):
    from hydrolake.plans.rain import rain_month_box_approx, rain_threshold_approx, valid_rain

    vals = valid_rain(spark, medium_dir).toPandas()
    thr = rain_threshold_approx(spark, medium_dir).toPandas()
    for _, row in thr.iterrows():
        x = vals[vals["station_id"] == row["station_id"]]["precipitation"].to_numpy()
        assert row["n_days"] == len(x)
        assert _rank_ok(x, row["threshold"], 0.95)
    box = rain_month_box_approx(spark, medium_dir).toPandas()
    vals["month"] = vals["date"].map(lambda d: d.month)
    for _, row in box.iterrows():
        sel = (vals["station_id"] == row["station_id"]) & (vals["month"] == row["month"])
        x = vals[sel]["precipitation"].to_numpy()
        assert (row["n"], row["min"], row["max"]) == (len(x), x.min(), x.max())
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(x, row[name], p)
        assert row["min"] <= row["q1"] <= row["median"] <= row["q3"] <= row["max"]


def test_arima_111_recovers_error_variance_with_missing_months():
    rng = np.random.default_rng(23)
    n, phi, theta = 400, 0.5, 0.3
    e = rng.normal(size=n + 50)
    w = np.zeros(n + 50)
    for t in range(1, n + 50):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    y = np.cumsum(w[50:]) + 20.0
    obs = np.ones(n, bool)
    obs[rng.choice(np.arange(20, n), size=15, replace=False)] = False
    order = arima.Order(1, 1, 1, 0, 0, 0)
    params, sigma2, used = arima.fit(np.where(obs, y, 0.0), obs, order)
    assert 0.8 < sigma2 < 1.25
    assert abs(params[0] - phi) < 0.2 and abs(params[1] - theta) < 0.2
    pred, status = arima.fitted_values(np.where(obs, y, 0.0), obs, order)
    assert status == "ok" and np.all(np.isfinite(pred[~obs]))


def test_baseflow_filter_follows_its_recursion():
    from hydrolake.plans.climate import lyne_hollick_baseflow

    rng = np.random.default_rng(5)
    for days in (1, 2, 256, 257, 900):
        x = q = rng.gamma(0.5, 20.0, days)
        for order in (1, -1, 1):
            x, quick, base = x[::order], 0.0, [x[::order][0]]
            for before, now in zip(x[:-1], x[1:]):
                quick = 0.925 * quick + 1.925 / 2 * (now - before)
                base.append(min(max(now - max(quick, 0.0), 0.0), now))
            x = np.array(base)[::order]
        assert np.allclose(lyne_hollick_baseflow(q), x)


def test_baseflow_filter_properties(spark):
    from hydrolake.plans.climate import _bfi_group, lyne_hollick_baseflow

    flat = np.full(60, 5.0)
    assert np.allclose(lyne_hollick_baseflow(flat), flat)
    rng = np.random.default_rng(8)
    q = 2.0 + np.where(rng.random(300) < 0.05, rng.gamma(2.0, 20.0, 300), 0.0)
    b = lyne_hollick_baseflow(q)
    assert np.all(b >= 0) and np.all(b <= q + 1e-12)
    assert 0.0 < b.sum() / q.sum() < 1.0
    import pandas as pd

    # Two runs of days with a gap; made-up station and values for the test.
    dates = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in list(range(10)) + list(range(20, 30))]
    pdf = pd.DataFrame({"station_id": "S", "date": dates, "streamflow": [5.0] * 20})
    out = _bfi_group(pdf)
    assert out["n_segments"].iloc[0] == 2 and out["baseflow_index"].iloc[0] == pytest.approx(1.0)


def test_all_catchment_linkage_is_one_complete_dendrogram(spark, small_dir):
    from hydrolake.plans.soil import soil_linkage_all, state_soils

    merges = soil_linkage_all(spark, small_dir).toPandas().sort_values("step")
    n = state_soils(spark, small_dir, by_state=False).count()
    assert len(merges) == n - 1
    assert merges["size"].iloc[-1] == n
    assert (merges["left"] < merges["right"]).all()
    assert merges["distance"].is_monotonic_increasing
    assert set(merges["grp"]) == {"all"} and merges["exact"].all()
