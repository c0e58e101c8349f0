"""The ARIMA fit against dense Gaussian algebra on the full covariance matrix."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from hydrolake.operators import arima

SEASONAL = arima.Order(s=4)
PLAIN = arima.Order(1, 1, 1, 0, 0, 0)


def simulated(order, n, seed, params):
    """Levels that follow the model, from its weights on past errors."""
    rng = np.random.default_rng(seed)
    w = np.convolve(rng.normal(size=n + 400), error_weights(order, params, 400))[400 : 400 + n]
    levels = np.zeros(n)
    back = level_weights(order)
    for t in range(n):
        levels[t] = w[t] - sum(c * levels[t - i] for i, c in enumerate(back) if i and t >= i)
    return levels + 30.0


def level_weights(order):
    poly = np.array([1.0])
    for _ in range(order.d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(order.D):
        poly = np.convolve(poly, [1.0] + [0.0] * (order.s - 1) + [-1.0])
    return poly


def error_weights(order, params, n):
    values = dict(zip([k for k in ("p", "q", "P", "Q") if getattr(order, k)], params))
    seasonal = [0.0] * (order.s - 1)
    ar = np.convolve([1.0, -values.get("p", 0)], [1.0, *seasonal, -values.get("P", 0)])
    ma = np.convolve([1.0, values.get("q", 0)], [1.0, *seasonal, values.get("Q", 0)])
    out = np.zeros(n)
    for t in range(n):
        out[t] = (ma[t] if t < len(ma) else 0) - sum(ar[i] * out[t - i] for i in range(1, min(t, len(ar) - 1) + 1))
    return out


def dense(order, params, n):
    """Covariance of ``n`` levels whose first ones are 0, and what those first ones add to the rest."""
    psi = error_weights(order, params, 3000)
    auto = np.array([psi[: len(psi) - k] @ psi[k:] for k in range(n)])
    burn = order.burn
    back = level_weights(order)
    build = np.eye(n)
    for t in range(burn, n):
        for i in range(1, len(back)):
            build[t] -= back[i] * build[t - i]
    lag = np.abs(np.subtract.outer(np.arange(n - burn), np.arange(n - burn)))
    return build[:, burn:] @ auto[lag] @ build[:, burn:].T, build[:, :burn]


def dense_neg_loglik(y, observed, params, order):
    """Likelihood of the combinations of observed levels that the first levels do not touch."""
    cov, first = dense(order, params, len(y))
    free = np.linalg.svd(first[observed].T)[2][order.burn :]
    x, v = free @ y[observed], free @ cov[np.ix_(observed, observed)] @ free.T
    sigma2 = x @ np.linalg.solve(v, x) / len(x)
    return 0.5 * (len(x) * np.log(sigma2) + np.linalg.slogdet(v)[1]), sigma2


def dense_prediction(y, observed, t, params, order):
    """Best linear prediction of month ``t`` from the observed ones, and its variance."""
    cov, first = dense(order, params, max(t + 1, len(y)))
    seen = np.flatnonzero(observed)
    v, x, c = cov[np.ix_(seen, seen)], first[seen], cov[seen, t]
    start = np.linalg.solve(x.T @ np.linalg.solve(v + x @ x.T, x), x.T @ np.linalg.solve(v + x @ x.T, y[seen]))
    weights = np.linalg.solve(v + x @ x.T, c + x @ first[t])
    rest = first[t] - x.T @ weights
    mean = weights @ y[seen] + rest @ start
    full = np.linalg.inv(x.T @ np.linalg.solve(v + x @ x.T, x))
    variance = cov[t, t] + first[t] @ first[t] - (c + x @ first[t]) @ weights + rest @ full @ rest
    return mean, variance


def with_gaps(n, gaps):
    observed = np.ones(n, bool)
    observed[list(gaps)] = False
    return observed


CASES = [
    (SEASONAL, (0.5, -0.3, 0.3, -0.5), ()),
    (SEASONAL, (0.5, -0.3, 0.3, -0.5), (2, 17, 18, 19, 20, 21, 22, 40, 55)),
    (PLAIN, (0.6, -0.4), ()),
    (PLAIN, (0.6, -0.4), (0, 1, 9, 10, 11, 30)),
]


@pytest.mark.parametrize("order,params,gaps", CASES)
def test_likelihood_equals_the_dense_one(order, params, gaps):
    y, observed = simulated(order, 60, 1, params), with_gaps(60, gaps)
    trials = np.array([params, np.zeros(len(params)), np.full(len(params), 0.7), np.full(len(params), -0.6)])
    ours, sigma2 = arima.neg_loglik(y, observed, trials, order)
    theirs = [dense_neg_loglik(y, observed, p, order) for p in trials]
    # The two leave out different constants, so differences between coefficients are compared.
    assert np.allclose(ours - ours[0], [t[0] - theirs[0][0] for t in theirs], atol=1e-6)
    assert np.allclose(sigma2, [t[1] for t in theirs])


@pytest.mark.parametrize("order,params,gaps", [*CASES, (SEASONAL, CASES[0][1], range(3, 40, 2))])
def test_the_filter_gives_the_same_likelihood(order, params, gaps):
    y, observed = simulated(order, 80, 1, params), with_gaps(80, gaps)
    trials = np.array([params, np.full(len(params), 0.7), np.full(len(params), -0.6)])
    filtered = arima._filtered_neg_loglik(np.where(observed, y, 0.0), observed, trials, order)
    ours = arima._concentrated(*filtered, int(observed.sum()) - order.burn)
    assert np.allclose(ours, arima.neg_loglik(np.where(observed, y, 0.0), observed, trials, order))


def test_a_record_with_mostly_missing_months_is_fitted(monkeypatch):
    """The filter and the regression find the same forecast."""
    y, observed = simulated(SEASONAL, 240, 4, CASES[0][1]), with_gaps(240, [n for n in range(5, 235) if n % 5 < 3])
    found = []
    for most in (10, 1000):
        monkeypatch.setattr(arima, "MOST_GAPS", most)
        found.append(arima.forecast(np.where(observed, y, 0.0), observed, SEASONAL))
    assert found[0][2] == found[1][2] == "ok" and np.allclose(found[0][0], found[1][0], rtol=1e-3, atol=1e-2)


@pytest.mark.parametrize("order,params,gaps", CASES)
def test_forecasts_equal_the_dense_ones(order, params, gaps):
    y, observed = simulated(order, 60, 2, params), with_gaps(60, gaps)
    mean, se = arima.predict(np.where(observed, y, 0.0), observed, np.array(params), 1.7, order, 6)
    expected = [dense_prediction(y, observed, 60 + h, params, order) for h in range(6)]
    assert np.allclose(mean, [m for m, _ in expected])
    assert np.allclose(se, np.sqrt([1.7 * v for _, v in expected]))


@pytest.mark.parametrize("order,params,gaps", [CASES[0], CASES[2], CASES[3], (SEASONAL, CASES[0][1], (17, 18, 30))])
def test_fitted_values_equal_the_dense_ones(order, params, gaps):
    y, observed = simulated(order, 50, 3, params), with_gaps(50, [g for g in gaps if g < 50])
    ours = arima.one_step(np.where(observed, y, 0.0), observed, np.array(params), order)
    start = int(np.argmax(observed)) + order.burn
    assert np.all(ours[:start] == 0)
    for t in range(start, 50):
        assert ours[t] == pytest.approx(dense_prediction(y[:t], observed[:t], t, params, order)[0])


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("order,params", [(arima.Order(), (0.5, -0.3, 0.3, -0.9)), (PLAIN, (0.1, -0.95))])
def test_no_small_step_improves_the_fit(order, params, seed):
    y, observed = simulated(order, 400, seed, params), with_gaps(400, range(100, 130) if seed % 2 else ())
    found, sigma2, terms = arima.fit(y, observed, order)
    best = arima.neg_loglik(y, observed, found[None, :], order)[0][0]
    moves = np.array(list(itertools.product([-1, 0, 1], repeat=len(found))))
    for size in (0.05, 0.01, 0.001):
        near = np.clip(found + size * moves, -0.999998, 0.999998)
        assert arima.neg_loglik(y, observed, near, order)[0].min() > best - 1e-4
    assert terms == observed.sum() - order.burn and 0.7 < sigma2 < 1.4


def test_constant_and_short_series():
    flat = np.full(60, 4.0)
    mean, se, status = arima.forecast(flat, with_gaps(60, (5, 30)), arima.Order(), 12)
    assert status == "ok" and np.allclose(mean, 4.0) and np.allclose(se, 0.0)
    assert arima.forecast(flat[:17], np.ones(17, bool), arima.Order())[2] == "too short: 17 months, 18 needed"
    assert arima.forecast(np.arange(18.0) ** 1.5, np.ones(18, bool), arima.Order())[2] == "ok"
    assert arima.fitted_values(flat[:3], np.ones(3, bool), PLAIN)[0] is None
