"""Seasonal ARIMA without constant, by exact Gaussian maximum likelihood.

Model: ``(1 - φB)(1 - ΦB^s)(1 - B)^d (1 - B^s)^D y_t = (1 + θB)(1 + ΘB^s) ε_t``
with each of p, q, P, Q in {0, 1}.

The series is differenced first; the likelihood of the differenced series
``w`` is the exact Gaussian one, ``w ~ N(0, σ² R(params))``, where ``R`` is
the Toeplitz autocorrelation of the ARMA part. Autocovariances have a
closed form (the convolution of a non-seasonal and a seasonal ARMA(1, 1)),
``σ²`` is profiled out, and the remaining at most four parameters are found
with Nelder-Mead from a few starting points. The searches
of many series and orders run side by side, so that one pass over the rows
evaluates all their likelihoods. The AR part must be stationary for
the exact likelihood to exist; the MA part is not restricted.

Forecasts are the best linear predictors of the future differences given
all observed ones, integrated back; their error variance is ``σ²`` times the
sum of squared ψ-weights of the full (integrated) model.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from tonnecast.models.optimize import minimise_together


#: φ, θ, Φ and Θ.
PARAMS = ("phi", "theta", "sphi", "stheta")


@dataclass
class SarimaFit:
    order: tuple
    seasonal: tuple
    params: dict
    sigma2: float
    y: np.ndarray
    w: np.ndarray
    loglik: float


def difference_poly(d: int, sd: int, s: int) -> np.ndarray:
    """Coefficients of ``(1 - B)^d (1 - B^s)^D`` in increasing powers of B."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(sd):
        seas = np.zeros(s + 1)
        seas[0], seas[s] = 1.0, -1.0
        poly = np.convolve(poly, seas)
    return poly


def apply_difference(y: np.ndarray, poly: np.ndarray) -> np.ndarray:
    k = len(poly) - 1
    if len(y) <= k:
        return np.zeros(0)
    return np.convolve(y, poly, "valid")


def _seasonal_poly(a: float, b: float, s: int) -> np.ndarray:
    """Coefficients of ``(1 + aB)(1 + bB^s)``."""
    poly = np.zeros(s + 2)
    poly[0] = 1.0
    poly[1] += a
    poly[s] += b
    poly[s + 1] += a * b
    return poly


def _ar_poly(phi: float, sphi: float, s: int) -> np.ndarray:
    return _seasonal_poly(-phi, -sphi, s)


def _ma_poly(theta: float, stheta: float, s: int) -> np.ndarray:
    return _seasonal_poly(theta, stheta, s)


def sarima_acov(phi, theta, sphi, stheta, s: int, nlags: int) -> np.ndarray:
    """Exact autocovariances (unit innovation variance) of ``(1 + θB)(1 + ΘB^s) / ((1 - φB)(1 - ΦB^s))``.

    The spectral density is the product of a non-seasonal and a seasonal
    ARMA(1, 1), so the autocovariance is the convolution of their closed
    forms ``g`` (lags 0, 1, 2, ...) and ``c`` (non-zero on multiples of s):
    ``γ(h) = Σ_j c_|j| g_|h - js|``. Terms with ``js <= h`` are summed
    directly; the two infinite tails are geometric series in ``Φφ^s``.
    Requires ``|φ|, |Φ| < 1``; lags 0..nlags-1, with a column per model where
    the parameters are arrays.
    """
    phi, theta, sphi, stheta = np.broadcast_arrays(phi, theta, sphi, stheta)
    shape = (nlags, *phi.shape)
    if nlags <= 0:
        return np.zeros(shape)
    h = np.arange(nlags)
    pw = _powers(phi, nlags + s)
    spw = _powers(sphi, nlags // s + 2)
    g = np.empty(shape)
    g[0] = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    g1 = (1.0 + phi * theta) * (phi + theta) / (1.0 - phi * phi)
    g[1:] = g1 * pw[:nlags - 1]
    c0 = (1.0 + 2.0 * sphi * stheta + stheta * stheta) / (1.0 - sphi * sphi)
    c1 = (1.0 + sphi * stheta) * (sphi + stheta) / (1.0 - sphi * sphi)
    out = c0 * g
    for j, shift in enumerate(range(s, nlags, s)):
        out[shift:] += c1 * spw[j] * g[:nlags - shift]
    j0 = h // s + 1
    tails = spw[j0 - 1] * pw[j0 * s - h - 1] + pw[h + s - 1]
    return out + c1 * g1 / (1.0 - sphi * pw[s]) * tails


def _powers(x: np.ndarray, count: int) -> np.ndarray:
    """``x^0 .. x^(count - 1)``, one row each."""
    rows = np.broadcast_to(x, (count, *x.shape)).copy()
    rows[0] = 1.0
    return np.multiply.accumulate(rows)


def _toeplitz(c: np.ndarray, m: int) -> np.ndarray:
    return c[np.abs(np.arange(m)[:, None] - np.arange(m))]


def _filtered(rows: np.ndarray, phi: np.ndarray, sphi: np.ndarray, s: int) -> np.ndarray:
    """``(1 - φB)(1 - ΦB^s)`` applied down the columns of ``rows``, with zeros before the first row."""
    once = rows.copy()
    once[1:] -= phi * rows[:-1]
    twice = once.copy()
    twice[s:] -= sphi * once[:max(len(rows) - s, 0)]
    return twice


def _profile(w: np.ndarray, sizes: np.ndarray, params: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """``σ²`` and negative log-likelihood, with that ``σ²``, of each column of ``w``.

    Column i has ``sizes[i]`` rows, zeros below, and the model with the
    parameters ``params[:, i]``. Schur's recursion takes the rows in time
    order and turns each into its innovation, with the innovation's variance,
    for all columns at once and without a matrix per column. It runs on the
    rows and autocovariances after the AR filter, which keeps the likelihood
    and leaves covariances over ``s + 1`` lags only. Columns whose covariances
    are not positive definite get an infinite value.
    """
    (m, count), lags, (phi, _, sphi, _) = w.shape, s + 2, params
    acov = sarima_acov(*params, s, lags + 1)
    ahead = _filtered(acov[:-1], phi, sphi, s)
    rest = np.zeros((m + lags, 2, count))
    rest[:lags, 0], rest[:m, 1] = _filtered(acov[1:], phi, sphi, s), _filtered(w, phi, sphi, s)
    variance, less, both = np.empty((m, count)), np.empty((lags, count)), np.empty((lags - 1, 2, count))
    with np.errstate(all="ignore"):
        for k in range(m):
            variance[k] = ahead[0]
            rate = rest[k] / ahead[0]
            np.multiply(rate[0], rest[k:k + lags, 0], out=less)
            np.multiply(rate, ahead[1:, None], out=both)
            rest[k + 1:k + lags] -= both
            ahead -= less
        counts = np.arange(m)[:, None] < sizes
        # Running sums add in row order, whatever the number of columns.
        total = lambda rows: np.add.accumulate(rows)[-1]
        sigma2 = total(np.where(counts, rest[:m, 1] ** 2 / variance, 0.0)) / sizes
        value = 0.5 * (sizes * np.log(sigma2) + total(np.log(np.where(counts, variance, 1.0))))
    return sigma2, np.where(np.isfinite(value) & (sigma2 > 0), value, np.inf)


def _starts(p: int, q: int, sp: int, sq: int) -> list[np.ndarray]:
    """Where to start the search: all zero, and near the other peaks of the likelihood.

    An AR and an MA term of the same lag nearly cancel out when their signs
    differ, which gives the likelihood a peak for either order of the signs.
    """
    sides = [[(0.7, -0.9), (-0.7, 0.9)] if ar and ma else [(0.0,) * (ar + ma)] for ar, ma in ((p, q), (sp, sq))]
    return [np.zeros(p + q + sp + sq), *(np.array(a + b) for a, b in product(*sides) if any(a + b))]


def fit(y, order=(0, 0, 0), seasonal=(0, 0, 0, 12), max_evals: int = 400) -> SarimaFit:
    """Fit one seasonal ARIMA order to ``y`` (taken in order, gaps not filled)."""
    found, = fit_many([(y, order, seasonal)], max_evals)
    if isinstance(found, ValueError):
        raise found
    return found


def fit_many(models: list[tuple], max_evals: int = 400) -> list[SarimaFit | ValueError]:
    """Fit every ``(y, order, seasonal)`` of ``models``; one that cannot be fitted gives its error.

    The fits do not depend on each other.
    """
    found: list = [None] * len(models)
    scaled: dict[int, list] = {}
    for i, (y, order, seasonal) in enumerate(models):
        y = np.asarray(y, dtype=float)
        (p, d, q), (sp, sd, sq, s) = map(int, order), map(int, seasonal)
        try:
            if s < 1:
                raise ValueError(f"seasonal period must be at least 1, got {s}")
            if not np.all(np.isfinite(y)):
                raise ValueError("series has non-finite values")
            w = apply_difference(y, difference_poly(d, sd, s))
            if len(w) < max(2, p + q + sp + sq + 1):
                raise ValueError(f"series too short: {len(y)} rows for order {order}{seasonal}")
        except ValueError as error:
            found[i] = error
            continue
        scale = np.sqrt(np.mean(w ** 2))
        found[i] = SarimaFit((p, d, q), (sp, sd, sq, s), dict.fromkeys(PARAMS, 0.0), 0.0, y, w, np.inf)
        if np.isfinite(scale) and scale >= 1e-300:
            scaled.setdefault(s, []).append((i, scale))
    for s, some in scaled.items():
        _search(found, some, s, max_evals)
    return found


def _search(found: list, scaled: list[tuple], s: int, max_evals: int) -> None:
    """Find the parameters of the fits that ``scaled`` lists with the scale of their differences, all of period ``s``."""
    fits = [found[i] for i, _ in scaled]
    sizes = np.array([len(f.w) for f in fits])
    w = np.zeros((sizes.max(), len(fits)))
    for k, (f, (_, scale)) in enumerate(zip(fits, scaled)):
        w[:len(f.w), k] = f.w / scale

    def profile(of: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``σ²`` and negative log-likelihood of the fits ``of`` with parameters ``x``, a row each."""
        sigma2, value = np.full((2, len(of)), np.inf)
        inside = np.flatnonzero((np.abs(x) < [0.999, 20.0, 0.999, 20.0]).all(axis=1))
        for at in np.array_split(inside, len(inside) // 1000 + 1):
            if len(at):
                m = sizes[of[at]].max()
                sigma2[at], value[at] = _profile(w[:m, of[at]], sizes[of[at]], x[at].T, s)
        return sigma2, value

    # Searches of one dimension go together: the fit of each, which parameters it has, and where it starts.
    runs: dict[int, list] = {}
    for k, f in enumerate(fits):
        has = (f.order[0], f.order[2], f.seasonal[0], f.seasonal[2])
        runs.setdefault(sum(has), []).extend((k, np.flatnonzero(has), x0) for x0 in _starts(*has))
    owner, used, starts = zip(*([np.array(part) for part in zip(*some)] for some in runs.values()))

    def full(i: int, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), len(PARAMS)))
        np.put_along_axis(x, used[i][rows].astype(int), points, axis=1)
        return x

    ends = minimise_together(
        lambda asked: profile(np.concatenate([owner[i][rows] for i, rows, _ in asked]), np.vstack([full(*a) for a in asked]))[1],
        list(starts), step=0.2, max_evals=max_evals, xtol=1e-4, ftol=1e-7)
    best, least = np.zeros((len(fits), len(PARAMS))), np.full(len(fits), np.inf)
    for i, (points, values) in enumerate(ends):
        for k, x, value in zip(owner[i], full(i, np.arange(len(points)), points), values):
            if value < least[k]:
                best[k], least[k] = x, value
    sigma2s = profile(np.arange(len(fits)), best)[0]
    for (i, scale), f, x, sigma2, value in zip(scaled, fits, best, sigma2s, least):
        if not np.isfinite(value):
            found[i] = ValueError("likelihood is not finite")
            continue
        m = len(f.w)
        f.params = dict(zip(PARAMS, x.tolist()))
        f.sigma2 = float(sigma2) * scale ** 2
        f.loglik = float(-0.5 * m * (np.log(2 * np.pi) + 1) - value - m * np.log(scale))


def _model_polys(f: SarimaFit):
    s = f.seasonal[3]
    return _ar_poly(f.params["phi"], f.params["sphi"], s), _ma_poly(f.params["theta"], f.params["stheta"], s)


def _acov(f: SarimaFit, nlags: int) -> np.ndarray:
    p = f.params
    return sarima_acov(p["phi"], p["theta"], p["sphi"], p["stheta"], f.seasonal[3], nlags)


def psi_weights(f: SarimaFit, k: int) -> np.ndarray:
    """First ``k`` ψ-weights of the integrated model ``θ(B)Θ(B^s) / (φ(B)Φ(B^s)δ(B))``."""
    ar, ma = _model_polys(f)
    full_ar = np.convolve(ar, difference_poly(f.order[1], f.seasonal[1], f.seasonal[3]))
    psi = np.zeros(k)
    for j in range(k):
        acc = ma[j] if j < len(ma) else 0.0
        for i in range(1, min(j, len(full_ar) - 1) + 1):
            acc -= full_ar[i] * psi[j - i]
        psi[j] = acc
    return psi


def forecast(f: SarimaFit, h: int):
    """``h``-step conditional means and their error standard deviations."""
    if h <= 0:
        return np.zeros(0), np.zeros(0)
    m = len(f.w)
    if f.sigma2 > 0:
        acov = _acov(f, m + h) * f.sigma2
        gamma = _toeplitz(acov, m)
        sol = np.linalg.solve(gamma, f.w)
        # Covariance of w_{m+k} with w_1..w_m is acov[m + k - t] for t = 1..m.
        cross = np.array([acov[m + k - np.arange(1, m + 1)] for k in range(1, h + 1)])
        w_hat = cross @ sol
    else:
        w_hat = np.zeros(h)
    delta = difference_poly(f.order[1], f.seasonal[1], f.seasonal[3])
    hist = list(f.y)
    out = []
    for k in range(h):
        val = w_hat[k] - sum(delta[j] * hist[-j] for j in range(1, len(delta)))
        hist.append(val)
        out.append(val)
    psi = psi_weights(f, h)
    se = np.sqrt(f.sigma2 * np.cumsum(psi ** 2))
    return np.array(out), se


def one_step_predictions(f: SarimaFit):
    """In-sample one-step-ahead predictions and their standard errors.

    Rows before ``d + sD`` cannot be predicted from differences; they are
    start-up values (0 for the first row, the previous value after it) with
    the spread of the series as their error, flagged by the third output.
    """
    y = f.y
    n = len(y)
    k0 = n - len(f.w)
    yhat = np.zeros(n)
    se = np.zeros(n)
    startup = np.zeros(n, dtype=bool)
    spread = float(np.std(y)) if n > 1 else float(abs(y[0]))
    for t in range(k0):
        yhat[t] = 0.0 if t == 0 else y[t - 1]
        se[t] = spread
        startup[t] = True
    m = len(f.w)
    if m:
        if f.sigma2 > 0:
            acov = _acov(f, m)
            chol = np.linalg.cholesky(_toeplitz(acov, m))
            dvar = np.diag(chol) ** 2
            unit = chol / np.diag(chol)
            innov = np.linalg.solve(unit, f.w)
            w_hat = f.w - innov
            w_se = np.sqrt(dvar * f.sigma2)
        else:
            w_hat = np.zeros(m)
            w_se = np.zeros(m)
        yhat[k0:] = y[k0:] - f.w + w_hat
        se[k0:] = w_se
    if n:
        yhat[0] = 0.0
    return yhat, se, startup
