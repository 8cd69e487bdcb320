"""Piecewise-linear trend with Fourier seasonality and holiday effects.

The model of Taylor and Letham ("Forecasting at Scale", 2018), fitted at its
posterior mode:

- ``y`` is scaled by ``max |y|`` and time to [0, 1] over the history;
- the mean is ``g(t) + Xβ`` (additive) or ``g(t)(1 + Xβ)`` (multiplicative);
- ``g(t) = m + k t + Σ δ_j max(t - s_j, 0)`` (linear) or ``g(t) = m`` (flat),
  with knots ``s_j`` at evenly spaced row positions of the first 80% of rows;
- ``X`` holds yearly (365.25, 10), weekly (7, 3), daily (1, 4) and custom
  Fourier blocks on days since 1970, plus one indicator per holiday name
  seen in training;
- priors ``k, m ~ N(0, 5)``, ``δ ~ Laplace(0, cps)``, seasonal ``β ~ N(0, sps)``,
  holiday ``β ~ N(0, 10)``, noise ``σ ~ half-N(0, 0.5)``.

The mode is found by Gauss-Newton steps on the penalised least-squares form. Each
step solves its quadratic problem exactly, Laplace prior included, so unneeded
slope changes are exactly 0; ``σ`` is updated in closed form between steps. Bounds are quantiles of
simulated paths in which future slope changes arrive at the historical rate
with Laplace scale ``mean |δ|``, plus Gaussian noise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DAY_SECONDS = 86400.0
#: Noise, in units of max |y|, below which a fit passes through all rows.
LEAST_NOISE = 1e-4
BLOCK_ORDERS = {"yearly": (365.25, 10), "weekly": (7.0, 3), "daily": (1.0, 4)}


@dataclass
class Spec:
    growth: str = "linear"
    n_changepoints: int | None = None
    changepoint_range: float = 0.8
    cps: float = 0.05
    sps: float = 10.0
    holiday_prior: float = 10.0
    mode: str = "additive"
    yearly: str = "auto"
    weekly: str = "auto"
    daily: str = "auto"
    custom: tuple = ()          # ((name, period, order), ...)
    interval_width: float = 0.8
    samples: int = 1000


@dataclass
class TrendSeasonFit:
    spec: Spec
    t0: float
    span: float
    y_scale: float
    knots: np.ndarray
    blocks: list
    holiday_names: list
    k: float
    m: float
    delta: np.ndarray
    beta: np.ndarray
    sigma: float
    extra: dict = field(default_factory=dict)


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """``[sin(2πkt/P), cos(2πkt/P)]`` for k = 1..order; ``days`` since 1970-01-01."""
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * np.pi * k * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _blocks(spec: Spec, days: np.ndarray) -> list:
    """Active seasonal blocks ``(name, period, order)``, resolving ``auto``."""
    span = days.max() - days.min() if len(days) else 0.0
    gaps = np.diff(np.sort(np.unique(days)))
    min_gap = gaps.min() if len(gaps) else np.inf
    out = []
    for name, (period, order) in BLOCK_ORDERS.items():
        setting = getattr(spec, name)
        if setting == "on":
            on = True
        elif setting == "auto":
            if name == "yearly":
                on = span >= 730
            elif name == "weekly":
                on = span >= 14 and min_gap < 7
            else:
                on = span >= 2 and min_gap < 1
        else:
            on = False
        if on:
            out.append((name, period, order))
    out += [tuple(b) for b in spec.custom]
    return out


def _knots(t: np.ndarray, spec: Spec) -> np.ndarray:
    if spec.growth == "flat":
        return np.zeros(0)
    n = len(t)
    hist = int(np.floor(n * spec.changepoint_range))
    count = 25 if spec.n_changepoints is None else int(spec.n_changepoints)
    count = min(count, hist - 1)
    if count < 1:
        return np.zeros(0)
    pos = np.rint(np.linspace(0, hist - 1, count + 1)).astype(int)[1:]
    return np.sort(t)[pos]


def _features(days, holidays, blocks, holiday_names):
    parts = [fourier(days, p, o) for _, p, o in blocks]
    if holiday_names:
        hol = np.zeros((len(days), len(holiday_names)))
        index = {h: i for i, h in enumerate(holiday_names)}
        for r, names in enumerate(holidays):
            for name in (() if names is None else names):
                if name in index:
                    hol[r, index[name]] = 1.0
        parts.append(hol)
    return np.hstack(parts) if parts else np.zeros((len(days), 0))


class _TrendGram:
    """Weighted products with the trend design ``[t, 1, (t - s_j)+]`` without forming them densely.

    ``t`` is sorted and so are the knots ``s``; a hinge column is zero up to
    its knot, so each product is a suffix sum from the knot's first row:
    ``Σ w (t - s_j)(t - s_k) = S2 - (s_j + s_k) S1 + s_j s_k S0`` over rows
    past the later knot, where ``Sp = Σ w t^p``. This takes O(n K + K²)
    instead of O(n K²) for K knots.
    """

    def __init__(self, t: np.ndarray, knots: np.ndarray, growth: str):
        self.t, self.knots, self.flat = t, knots, growth == "flat"
        first = np.searchsorted(t, knots, side="right")
        # Rows between knots are summed once, then the sums are added up.
        self.starts = np.unique(first[first < len(t)])
        self.segment = np.searchsorted(self.starts, first)

    def _suffix(self, v: np.ndarray) -> np.ndarray:
        """``Σ_{i >= first_j} v_i`` for every knot j (rows of ``v`` summed)."""
        tail = np.zeros((len(self.starts) + 1, v.shape[1]))
        if len(self.starts):
            tail[:-1] = np.cumsum(np.add.reduceat(v, self.starts, axis=0)[::-1], axis=0)[::-1]
        return tail[self.segment]

    def gram(self, w: np.ndarray) -> np.ndarray:
        """``A' diag(w) A``."""
        if self.flat:
            return np.array([[w.sum()]])
        t, s = self.t, self.knots
        wt = w * t
        p = np.stack([w, wt, wt * t], axis=1)
        tot = p.sum(axis=0)
        k = len(s)
        out = np.empty((k + 2, k + 2))
        out[0, 0], out[0, 1], out[1, 1] = tot[2], tot[1], tot[0]
        if k:
            s0, s1, s2 = self._suffix(p).T
            out[0, 2:] = s2 - s * s1
            out[1, 2:] = s1 - s * s0
            later = np.maximum.outer(np.arange(k), np.arange(k))
            out[2:, 2:] = s2[later] - np.add.outer(s, s) * s1[later] + np.multiply.outer(s, s) * s0[later]
        iu = np.tril_indices(k + 2, -1)
        out[iu] = out.T[iu]
        return out

    def cross(self, w: np.ndarray, Z: np.ndarray) -> np.ndarray:
        """``A' diag(w) Z`` for a matrix ``Z`` (rows as in ``t``)."""
        wz = w[:, None] * Z
        if self.flat:
            return wz.sum(axis=0)[None, :]
        wtz = self.t[:, None] * wz
        rows = [wtz.sum(axis=0), wz.sum(axis=0)]
        if len(self.knots):
            rows.append(self._suffix(wtz) - self.knots[:, None] * self._suffix(wz))
        return np.vstack(rows)


def _trend_design(t: np.ndarray, knots: np.ndarray, growth: str) -> np.ndarray:
    if growth == "flat":
        return np.ones((len(t), 1))
    hinge = np.maximum(t[:, None] - knots[None, :], 0.0) if len(knots) else np.zeros((len(t), 0))
    return np.column_stack([t, np.ones(len(t)), hinge])


def sparse_minimum(H: np.ndarray, b: np.ndarray, weight: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The minimum of ``½ x'Hx - b'x + Σ weight |x|`` for a positive definite ``H``, searched from ``x``.

    Active sets as in Lee et al. (2007): with the signs held, the minimum over the
    entries in use is a linear solve; the step there ends early where an entry's
    change of sign gives a lower value. Then the unused entry that most wants to
    leave zero joins, until none does.
    """
    x, gradient = x.copy(), H @ x - b
    sign = np.sign(x) * (weight > 0)
    used = (weight == 0) | (x != 0)
    slack = 1e-9 * (np.abs(b).max() + weight.max(initial=0))
    for _ in range(20 * len(x)):
        at = np.flatnonzero(used)
        step = np.linalg.solve(H[np.ix_(at, at)], -(gradient[at] + weight[at] * sign[at]))
        bent = (weight[at] > 0) & ((x[at] + step) * sign[at] < 0)
        if bent.any():
            turns = np.append(np.clip(-x[at][bent] / step[bent], 0, 1), 1.0)
            slope, curve = gradient[at] @ step, step @ H[np.ix_(at, at)] @ step
            value = slope * turns + curve * turns ** 2 / 2 + np.abs(x[at] + turns[:, None] * step) @ weight[at]
            best = int(value.argmin())
            x[at] += turns[best] * step
            if best < len(turns) - 1:
                x[at[bent][best]] = 0
        else:
            x[at] += step
        gradient = H @ x - b
        sign = np.sign(x) * (weight > 0)
        used = (weight == 0) | (x != 0)
        if not bent.any():
            wish = np.where(used, 0, np.abs(gradient) - weight)
            joins = int(wish.argmax())
            if wish[joins] <= slack:
                break
            used[joins], sign[joins] = True, -np.sign(gradient[joins])
    return x


def fit(days, y, holidays=None, spec: Spec | None = None, max_iter: int = 200, tol: float = 1e-5) -> TrendSeasonFit:
    """Fit the model to observed ``(days, y)``; ``holidays`` lists names per row.

    The fit ends when a step changes the negative log posterior by less than
    ``tol``, or when it passes through all rows, as it can where they are few. One
    that has not ended after ``max_iter`` steps raises an error.
    """
    spec = spec or Spec()
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    order = np.argsort(days, kind="stable")
    days, y = days[order], y[order]
    holidays = [holidays[i] for i in order] if holidays is not None else [()] * len(days)
    if len(y) < 2:
        raise ValueError("need at least 2 rows")
    if not np.all(np.isfinite(y)):
        raise ValueError("series has non-finite values")
    t0, span = days.min(), days.max() - days.min()
    if span <= 0:
        raise ValueError("all rows share one date")
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0:
        y_scale = 1.0
    ys = y / y_scale
    t = (days - t0) / span
    knots = _knots(t, spec)
    blocks = _blocks(spec, days)
    seen = sorted({h for names in holidays if names is not None for h in names})
    X = _features(days, holidays, blocks, seen)
    n_season = X.shape[1] - len(seen)
    prior_beta = np.r_[np.full(n_season, spec.sps), np.full(len(seen), spec.holiday_prior)]
    A = _trend_design(t, knots, spec.growth)
    n_tr = A.shape[1]
    n_cp = len(knots)

    # Start from the line through the first and last points (flat: the mean).
    if spec.growth == "flat":
        theta_t = np.array([ys.mean()])
    else:
        k0 = (ys[-1] - ys[0]) / (t[-1] - t[0])
        theta_t = np.r_[k0, ys[0] - k0 * t[0], np.zeros(n_cp)]
    beta = np.zeros(X.shape[1])
    mult = spec.mode == "multiplicative"
    n = len(ys)
    n_par = n_tr + X.shape[1]
    ones = np.ones(n)
    trend = _TrendGram(t, knots, spec.growth)

    def mean_of(theta):
        g, s = A @ theta[:n_tr], X @ theta[n_tr:]
        return (g * (1.0 + s)) if mult else (g + s), g, s

    # Precisions of the Gaussian priors and rate of the Laplace prior, by parameter.
    ridge = np.r_[np.full(min(n_tr, 2), 1 / 25.0), np.zeros(n_cp), prior_beta ** -2.0]
    lasso = np.r_[np.zeros(min(n_tr, 2)), np.full(n_cp, 1 / spec.cps), np.zeros(X.shape[1])]

    def prior(theta):
        return 0.5 * float(ridge @ theta ** 2) + float(lasso @ np.abs(theta))

    def loss(theta, sigma2):
        r = ys - mean_of(theta)[0]
        return float(r @ r) / (2 * sigma2) + prior(theta)

    def variance(theta):
        rss = float(np.sum((ys - mean_of(theta)[0]) ** 2))
        return max((-n + np.sqrt(n * n + 16.0 * rss)) / 8.0, LEAST_NOISE ** 2)

    # Columns of X that are 1 in every row, such as the cosines of a day on whole days.
    constant = n_tr + np.flatnonzero(np.abs(X - 1).max(axis=0, initial=0) < 1e-9)
    others = np.setdiff1d(np.arange(n_tr, n_par), constant)

    def balanced(theta):
        """The same mean at the lowest prior cost: the trend times ``a``, the seasonal factor divided by it."""
        if not (mult and len(constant)):
            return theta
        factor, weight = 1 + theta[constant].sum(), ridge[constant[0]] / len(constant)
        square, linear = ridge[:n_tr] @ theta[:n_tr] ** 2, lasso @ np.abs(theta)
        inverse = ridge[others] @ theta[others] ** 2 + weight * factor ** 2
        a = 1.0
        for _ in range(8):
            slope = square * a ** 2 + linear * a - inverse / a ** 2 + weight * factor / a
            curve = 2 * square * a ** 2 + linear * a + 2 * inverse / a ** 2 + weight * abs(factor) / a
            a *= np.exp(np.clip(-slope / max(curve, 1e-300), -1, 1))
        scaled = theta.copy()
        scaled[:n_tr] *= a
        scaled[others] /= a
        scaled[constant] = (factor / a - 1) / len(constant)
        return scaled if loss(scaled, sigma2) < loss(theta, sigma2) else theta

    theta = np.r_[theta_t, beta]
    sigma2 = variance(theta)
    value = np.inf
    for iterations in range(1, max_iter + 1):
        theta = balanced(theta)
        # Normal equations of the Jacobian [A u, X v]: u = 1 + s, v = g (multiplicative),
        # u = v = 1 (additive).
        mu, g, s = mean_of(theta)
        u = (1.0 + s) if mult else ones
        r = ys - mu
        Xv = X * g[:, None] if mult else X
        lhs = np.empty((n_par, n_par))
        lhs[:n_tr, :n_tr] = trend.gram(u * u)
        lhs[:n_tr, n_tr:] = trend.cross(u, Xv)
        lhs[n_tr:, :n_tr] = lhs[:n_tr, n_tr:].T
        lhs[n_tr:, n_tr:] = Xv.T @ Xv
        rhs = np.r_[trend.cross(u * r, ones[:, None])[:, 0], Xv.T @ r] + lhs @ theta
        lhs[np.diag_indices_from(lhs)] += sigma2 * ridge + 1e-12 * (1.0 + np.trace(lhs) / n_par)
        # The mean is linear in the parameters near theta; there the penalised fit is exact.
        step = sparse_minimum(lhs, rhs, sigma2 * lasso, theta) - theta
        base, rate = float(r @ r) / (2 * sigma2) + prior(theta), 1.0
        # Trend and season are linear in the parameters, so a shorter step needs no new products.
        dg, ds = A @ step[:n_tr], X @ step[n_tr:]
        while rate > 1e-4:
            moved = theta + rate * step
            trend_part, season_part = g + rate * dg, s + rate * ds
            r = ys - (trend_part * (1.0 + season_part) if mult else trend_part + season_part)
            if not float(r @ r) / (2 * sigma2) + prior(moved) > base:
                break
            rate /= 2
        if rate > 1e-4:
            theta = theta + rate * step
        sigma2 = variance(theta)
        before, value = value, loss(theta, sigma2) + 0.5 * n * np.log(sigma2) + 2 * sigma2
        if abs(before - value) <= tol or sigma2 == LEAST_NOISE ** 2:
            break
    else:
        raise ValueError(f"no optimum found in {max_iter} steps")
    theta_t, beta = theta[:n_tr], theta[n_tr:]
    if not (np.all(np.isfinite(theta_t)) and np.all(np.isfinite(beta))):
        raise ValueError("fit did not converge to finite values")
    if spec.growth == "flat":
        k, m, delta = 0.0, float(theta_t[0]), np.zeros(0)
    else:
        k, m, delta = float(theta_t[0]), float(theta_t[1]), theta_t[2:]
    return TrendSeasonFit(spec, t0, span, y_scale, knots, blocks, seen, k, m, delta, beta,
                          float(np.sqrt(sigma2)), {"iterations": iterations})


def _trend(f: TrendSeasonFit, t: np.ndarray) -> np.ndarray:
    if f.spec.growth == "flat":
        return np.full(len(t), f.m)
    out = f.m + f.k * t
    if len(f.knots):
        out = out + np.maximum(t[:, None] - f.knots[None, :], 0.0) @ f.delta
    return out


def predict(f: TrendSeasonFit, days, holidays=None, seed: int = 0, with_bounds: bool = True):
    """Point predictions and bounds at ``days`` (history and future alike).

    Returns ``(yhat, lower, upper)`` in the units of ``y``; bounds are None
    when ``with_bounds`` is false.
    """
    days = np.asarray(days, dtype=float)
    holidays = holidays if holidays is not None else [()] * len(days)
    t = (days - f.t0) / f.span
    X = _features(days, holidays, f.blocks, f.holiday_names)
    s = X @ f.beta
    g = _trend(f, t)
    mult = f.spec.mode == "multiplicative"
    yhat = (g * (1.0 + s) if mult else g + s) * f.y_scale
    if not with_bounds:
        return yhat, None, None
    rng = np.random.default_rng(seed)
    nsim = f.spec.samples
    sims = np.empty((nsim, len(days)))
    future = t > 1.0
    tmax = t.max() if len(t) else 1.0
    rate = len(f.knots)
    scale = float(np.mean(np.abs(f.delta))) + 1e-8 if len(f.delta) else 0.0
    # New slope changes fall after the history (t > 1), so they only move future rows.
    t_future = t[future]
    for i in range(nsim):
        trend = g.copy()
        if f.spec.growth != "flat" and future.any() and rate > 0 and tmax > 1.0:
            n_new = rng.poisson(rate * (tmax - 1.0))
            if n_new:
                cps = rng.uniform(1.0, tmax, n_new)
                deltas = rng.laplace(0.0, scale, n_new)
                trend[future] += np.maximum(t_future[:, None] - cps[None, :], 0.0) @ deltas
        mean = trend * (1.0 + s) if mult else trend + s
        sims[i] = (mean + rng.normal(0.0, f.sigma, len(days))) * f.y_scale
    lo_q = (1.0 - f.spec.interval_width) / 2.0
    lower, upper = np.quantile(sims, [lo_q, 1.0 - lo_q], axis=0, overwrite_input=True)
    return yhat, lower, upper
