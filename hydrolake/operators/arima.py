"""Seasonal ARIMA fitting and forecasting per station.

Models are ``(1 - phi B)(1 - Phi B^s)(1 - B)^d (1 - B^s)^D y = (1 + theta B)(1 + Theta B^s) e``
without a constant, estimated by exact Gaussian maximum likelihood.

The likelihood is that of the observed levels, with nothing assumed about the
months that start the differences.  It treats three things as unknowns of one
linear regression: what happened before the series began (known covariance),
the missing months and the months to forecast (nothing known).  Filtering a
series with trial coefficients gives its innovations; the regression on the
innovations then gives the likelihood, the missing months, and the forecasts
with their variances.  So a missing month costs one observation only, and
there is no approximation that a long gap or a root near one could spoil.

Filters run as a few whole-array steps for all trial coefficients at once.  A
station's series is at most 1,320 months, so each fit is a bounded amount of
work inside one grouped pandas call.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

Z95 = 1.959964
# Coefficients are searched as tanh(x) with |x| up to this, that is up to 0.999998.
SEARCH_EDGE = 7.0
# The search ends when no trial step improves the log-likelihood by this much.
LEAST_GAIN = 1e-7
# With more missing months than this a filter over the record is faster than solving for them.
MOST_GAPS = 100


@dataclass
class Order:
    """Orders of the model; ``p, q, P, Q`` are 0 or 1 here."""

    p: int = 1
    d: int = 1
    q: int = 1
    P: int = 1
    D: int = 1
    Q: int = 1
    s: int = 12

    @property
    def n_params(self) -> int:
        return self.p + self.q + self.P + self.Q

    @property
    def burn(self) -> int:
        """Observations consumed by differencing."""
        return self.d + self.s * self.D


def coefficients(params: np.ndarray, order: Order) -> list[np.ndarray]:
    """``phi, theta, Phi, Theta`` per candidate row of ``params``, 0 where the model has none."""
    columns = iter(params.T)
    present = (order.p, order.q, order.P, order.Q)
    return [next(columns) if used else np.zeros(len(params)) for used in present]


def lag_polynomials(params: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA polynomials of the differenced series, per candidate, by rising lag."""
    phi, theta, sphi, stheta = coefficients(params, order)
    s = order.s
    ar = np.zeros((len(params), s + 2))
    ma = np.zeros((len(params), s + 2))
    ar[:, 0] = ma[:, 0] = 1.0
    ar[:, 1], ar[:, s], ar[:, s + 1] = -phi, -sphi, phi * sphi
    ma[:, 1], ma[:, s], ma[:, s + 1] = theta, stheta, theta * stheta
    return ar[:, : 1 + order.p + s * order.P], ma[:, : 1 + order.q + s * order.Q]


def difference(x: np.ndarray, order: Order) -> np.ndarray:
    """``(1 - B)^d (1 - B^s)^D x`` along the last axis."""
    for _ in range(order.d):
        x = x[..., 1:] - x[..., :-1]
    for _ in range(order.D):
        x = x[..., order.s :] - x[..., : -order.s]
    return x


def _times(x: np.ndarray, c: np.ndarray, lag: int) -> np.ndarray:
    """``(1 + c B^lag) x`` along the last axis, for one ``c`` per candidate."""
    out = x.copy()
    out[..., lag:] += c[:, None, None] * x[..., :-lag]
    return out


def _over(x: np.ndarray, c: np.ndarray, lag: int) -> np.ndarray:
    """``x / (1 + c B^lag)``, as the product of ``1 + (-c B^lag)^(2^k)`` over k."""
    power = -c
    while lag < x.shape[-1]:
        x = _times(x, power, lag)
        power, lag = power * power, 2 * lag
    return x


def innovations(w: np.ndarray, params: np.ndarray, order: Order) -> np.ndarray:
    """Innovations (K, rows, n) of the rows of ``w`` when all before them was 0."""
    phi, theta, sphi, stheta = coefficients(params, order)
    x = np.broadcast_to(w, (len(params), *w.shape))
    if order.p:
        x = _times(x, -phi, 1)
    if order.P and w.shape[-1] > order.s:
        x = _times(x, -sphi, order.s)
    if order.q:
        x = _over(x, theta, 1)
    if order.Q:
        x = _over(x, stheta, order.s)
    return x


def stationary_state(params: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition, innovation loading and stationary covariance of the differenced series' state."""
    ar, ma = lag_polynomials(params, order)
    k, r = len(params), max(ar.shape[1] - 1, ma.shape[1])
    move = np.zeros((k, r, r))
    move[:, : ar.shape[1] - 1, 0] = -ar[:, 1:]
    move[:, np.arange(r - 1), np.arange(1, r)] = 1.0
    load = np.zeros((k, r))
    load[:, : ma.shape[1]] = ma
    cov = load[:, :, None] * load[:, None, :]
    # Sum of move^j cov move'^j over all j; each pass doubles the terms summed.
    power = move
    while True:
        more = power @ cov @ power.transpose(0, 2, 1)
        cov = cov + more
        if np.abs(more).max() <= 1e-13 * np.abs(cov).max():
            return move, load, cov
        power = power @ power


def _regression(w: np.ndarray, params: np.ndarray, order: Order):
    """Products of the rows of ``w`` weighted by their inverse covariance, and its log-determinant."""
    e = innovations(w, params, order)
    _, load, cov = stationary_state(params, order)
    # What earlier months add to the first months, beyond their own innovations.
    before = (cov - load[:, :, None] * load[:, None, :])[:, :-1, :-1]
    m, n = min(before.shape[-1], w.shape[-1]), w.shape[-1]
    if m == 0:
        return e @ e.transpose(0, 2, 1), np.zeros(len(params))
    before = before[:, :m, :m]
    _, theta, _, stheta = coefficients(params, order)
    pulse = np.zeros((len(params), 1, n))
    pulse[..., 0] = 1.0
    pulse = _over(_over(pulse, theta, 1), stheta, order.s)[:, 0]
    effect = np.zeros((len(params), m, n))
    for j in range(m):
        effect[:, j, j:] = pulse[:, : n - j]
    inner = np.eye(m) + before @ (effect @ effect.transpose(0, 2, 1))
    seen = effect @ e.transpose(0, 2, 1)
    products = e @ e.transpose(0, 2, 1) - seen.transpose(0, 2, 1) @ np.linalg.solve(inner, before @ seen)
    return products, np.linalg.slogdet(inner)[1]


def _with_unknowns(y: np.ndarray, observed: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray]:
    """The levels with gaps bridged, and the differences of (each missing month's pulse..., levels)."""
    months = np.arange(len(y))
    filled = np.interp(months, months[observed], y[observed])
    pulses = np.eye(len(y))[~observed]
    return filled, difference(np.vstack([pulses, filled]), order)


def _filtered_neg_loglik(y: np.ndarray, observed: np.ndarray, params: np.ndarray, order: Order):
    """The same likelihood from a Kalman filter that skips missing months.

    Its time grows with the record and not with the gaps.  Missing months
    among the first ``burn`` ones are unknowns of a regression on the innovations.
    """
    burn, k = order.burn, len(params)
    start = int(np.argmax(observed))
    y, observed = y[start:], observed[start:]
    unknown = np.flatnonzero(~observed[:burn])
    # The levels beside the effect of each unknown early month.
    columns = np.zeros((len(y), len(unknown) + 1))
    columns[:, -1] = np.where(observed, y, 0.0)
    columns[unknown, np.arange(len(unknown))] = -1.0
    move, load, cov = stationary_state(params, order)
    r = load.shape[1]
    pulse = np.zeros(2 * burn + 1)
    pulse[burn] = 1.0
    look = np.concatenate([np.zeros(r), -difference(pulse, order)[1:]])
    look[0] = 1.0
    trans = np.zeros((k, r + burn, r + burn))
    trans[:, :r, :r] = move
    if burn:
        trans[:, r] = look
        trans[:, np.arange(r + 1, r + burn), np.arange(r, r + burn - 1)] = 1.0
    noise = np.zeros_like(trans)
    noise[:, :r, :r] = load[:, :, None] * load[:, None, :]
    mean = np.zeros((k, r + burn, columns.shape[1]))
    mean[:, r:] = columns[:burn][::-1]
    spread = np.zeros_like(trans)
    spread[:, :r, :r] = cov
    products, logdet = np.zeros((k, columns.shape[1], columns.shape[1])), np.zeros(k)
    for t in range(burn, len(y)):
        if observed[t]:
            gain = spread @ look
            size = gain @ look
            miss = columns[t] - look @ mean
            products += miss[:, :, None] * (miss / size[:, None])[:, None, :]
            logdet += np.log(size)
            gain /= size[:, None]
            mean = mean + gain[:, :, None] * miss[:, None, :]
            spread = spread - gain[:, :, None] * (look @ spread)[:, None, :]
        mean = trans @ mean
        spread = trans @ spread @ trans.transpose(0, 2, 1) + noise
    return products, logdet


def neg_loglik(y: np.ndarray, observed: np.ndarray, params: np.ndarray, order: Order):
    """Exact negative log-likelihood of the observed levels and its error variance, per candidate.

    The error variance is the one that maximises the likelihood; constants
    that do not depend on the coefficients are left out.
    """
    _, w = _with_unknowns(y, observed, order)
    return _neg_loglik(w, int(observed.sum()) - order.burn, params, order)


def _neg_loglik(w: np.ndarray, terms: int, params: np.ndarray, order: Order):
    return _concentrated(*_regression(w, params, order), terms)


def _concentrated(products: np.ndarray, logdet: np.ndarray, terms: int):
    """Likelihood and error variance after solving for the unknowns, whose columns come before the levels."""
    rss = products[:, -1, -1]
    if products.shape[-1] > 1:
        gaps, cross = products[:, :-1, :-1], products[:, :-1, -1:]
        rss = rss - (cross * np.linalg.solve(gaps, cross)).sum(axis=(1, 2))
        logdet = logdet + np.linalg.slogdet(gaps)[1]
    sigma2 = np.maximum(rss, 1e-300) / terms
    return 0.5 * (terms * np.log(sigma2) + logdet), sigma2


def fit(y: np.ndarray, observed: np.ndarray, order: Order):
    """Maximum-likelihood coefficients, error variance and number of likelihood terms.

    The best points of a coarse grid start a Newton search on ``arctanh`` of
    the coefficients, which keeps them stationary and invertible.  It goes on
    until neither a Newton step nor a small step along any coefficient
    improves the likelihood.
    """
    terms = int(observed.sum()) - order.burn
    filled, w = _with_unknowns(y, observed, order)
    scale = np.abs(w[-1]).max()
    m = order.n_params
    if scale <= 1e-12 * np.abs(filled).max():
        return np.zeros(m), 0.0, terms
    w[-1] /= scale

    many_gaps = len(w) - 1 > MOST_GAPS

    def cost(x: np.ndarray) -> np.ndarray:
        if many_gaps:
            return _concentrated(*_filtered_neg_loglik(y / scale, observed, np.tanh(x), order), terms)[0]
        return _neg_loglik(w, terms, np.tanh(x), order)[0]

    x = np.zeros(m)
    if m:
        grid = np.array(list(itertools.product(np.linspace(-0.8, 0.8, 5), repeat=m)))
        rough = (innovations(w[-1:], grid, order) ** 2).sum(axis=(1, 2))
        starts = np.arctanh(grid[np.argsort(rough, kind="stable")[:16]])
        costs = cost(starts)
        # Starts whose AR and MA parts cancel tie; the first wins, whatever the rounding.
        first = int(np.argmin(np.round(costs, 6)))
        x, best = starts[first], costs[first]
        h = 1e-3
        pairs = list(itertools.combinations(range(m), 2))
        unit = np.eye(m)
        around = h * np.vstack([unit, -unit, *[[unit[i] + unit[j], -unit[i] - unit[j]] for i, j in pairs]])
        small = np.vstack([size * sign * unit for size in (0.3, 0.03, 0.003) for sign in (1, -1)])
        while True:
            near = cost(x + around)
            up, down = near[:m], near[m : 2 * m]
            slope = (up - down) / (2 * h)
            curve = np.diag((up + down - 2 * best) / h**2)
            for n, (i, j) in enumerate(pairs):
                both = near[2 * m + 2 * n : 2 * m + 2 * n + 2].sum()
                curve[i, j] = curve[j, i] = (both + 2 * best - up[i] - down[i] - up[j] - down[j]) / (2 * h**2)
            values, axes = np.linalg.eigh(curve)
            newton = -axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-3))
            newton *= min(1.0, 2.0 / max(np.linalg.norm(newton), 1e-300))
            steps = np.vstack([newton * 0.5 ** np.arange(8)[:, None], small])
            trials = np.clip(x + steps, -SEARCH_EDGE, SEARCH_EDGE)
            costs = cost(trials)
            i = int(np.nanargmin(costs))
            if not costs[i] < best - LEAST_GAIN:
                break
            x, best = trials[i], costs[i]
    params = np.tanh(x)
    sigma2 = _neg_loglik(w, terms, params[None, :], order)[1][0]
    return params, float(sigma2 * scale**2), terms


def _too_short(observed: np.ndarray, order: Order) -> str | None:
    """Why the series cannot be fitted: its likelihood needs more terms than coefficients."""
    need = order.burn + order.n_params + 1
    n = int(observed.sum())
    return f"too short: {n} months, {need} needed" if n < need else None


def predict(y: np.ndarray, observed: np.ndarray, params: np.ndarray, sigma2: float, order: Order, steps: int):
    """Mean and standard error of the next ``steps`` months, given the observed ones."""
    y = np.concatenate([y, np.zeros(steps)])
    observed = np.concatenate([observed, np.zeros(steps, bool)])
    filled, w = _with_unknowns(y, observed, order)
    products = _regression(w, params[None, :], order)[0][0]
    spread = np.linalg.inv(products[:-1, :-1])
    mean = filled[~observed] - spread @ products[:-1, -1]
    return mean[-steps:], np.sqrt(sigma2 * np.diag(spread)[-steps:])


def forecast(y: np.ndarray, observed: np.ndarray, order: Order, steps: int = 12):
    """Fit and forecast ``steps`` ahead: ``(mean, se, status)``.

    After a recent gap a later month can be better known than an earlier one;
    its standard error is then raised to the earlier one's, so that intervals
    never narrow with the horizon.
    """
    problem = _too_short(observed, order)
    if problem:
        return None, None, problem
    params, sigma2, _ = fit(y, observed, order)
    mean, se = predict(y, observed, params, sigma2, order, steps)
    if not np.all(np.isfinite(mean) & np.isfinite(se)):
        return None, None, "fit failed"
    return mean, np.maximum.accumulate(se), "ok"


def one_step(y: np.ndarray, observed: np.ndarray, params: np.ndarray, order: Order) -> np.ndarray:
    """Each month's expected value given the observed months before it.

    A Kalman filter whose state holds the differenced series' state and the
    last ``burn`` levels.  It starts behind the first ``burn`` observed months
    in a row; up to there predictions are 0.
    """
    burn, n = order.burn, len(y)
    out = np.zeros(n)
    runs = np.convolve(observed, np.ones(max(burn, 1)), "valid") >= burn
    if not runs.any():
        return out
    start = int(np.argmax(runs)) + burn if burn else 0
    move, load, cov = (a[0] for a in stationary_state(params[None, :], order))
    r = len(load)
    # A level is the differenced value plus this combination of earlier levels.
    pulse = np.zeros(2 * burn + 1)
    pulse[burn] = 1.0
    carry = -difference(pulse, order)[1:]
    look = np.concatenate([np.zeros(r), carry])
    look[0] = 1.0
    trans = np.zeros((r + burn, r + burn))
    trans[:r, :r] = move
    if burn:
        trans[r] = look
        trans[np.arange(r + 1, r + burn), np.arange(r, r + burn - 1)] = 1.0
    noise = np.zeros_like(trans)
    noise[:r, :r] = np.outer(load, load)
    mean = np.concatenate([np.zeros(r), y[start - burn : start][::-1]])
    p = np.zeros_like(trans)
    p[:r, :r] = cov
    for t in range(start, n):
        out[t] = look @ mean
        if observed[t]:
            gain = p @ look
            gain = gain / (look @ gain)
            mean = mean + gain * (y[t] - out[t])
            p = p - np.outer(gain, look @ p)
        mean = trans @ mean
        p = trans @ p @ trans.T + noise
    return out


def fitted_values(y: np.ndarray, observed: np.ndarray, order: Order):
    """In-sample one-step predictions (the first is 0): ``(pred, status)``."""
    problem = _too_short(observed, order)
    if problem:
        return None, problem
    params, _, _ = fit(y, observed, order)
    pred = one_step(y, observed, params, order)
    return (pred, "ok") if np.all(np.isfinite(pred)) else (None, "fit failed")
