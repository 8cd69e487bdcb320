"""Model kernels on series with known answers, and the grouped fits around them."""

import datetime as dt
import json
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tonnecast.models import sarima
from tonnecast.models import trend_season as TS
from tonnecast.operators import forecasting as FC
from tonnecast.operators import naive


def test_random_walk_forecasts_last_value():
    f = sarima.fit([10, 12, 11, 15], (0, 1, 0), (0, 0, 0, 12))
    mean, se = sarima.forecast(f, 3)
    assert np.allclose(mean, 15.0)
    assert np.all(np.diff(se) > 0)


def test_arima_finds_the_highest_of_several_peaks(monkeypatch):
    order, seasonal, t = (1, 1, 1), (1, 0, 1, 12), np.arange(60)
    for seed in (3, 15, 36):
        rng = np.random.default_rng(seed)
        y = np.cumsum(rng.normal(size=60)) + 5 * np.sin(t * np.pi / 6) * (1 + 0.3 * rng.normal(size=60))
        found = sarima.fit(y, order, seasonal).loglik
        with monkeypatch.context() as patch:
            patch.setattr(sarima, "_starts", lambda *_: [np.array(c) for c in product((-0.7, 0.0, 0.7), repeat=4)])
            assert found > sarima.fit(y, order, seasonal).loglik - 0.05


def test_many_arima_models_share_their_passes_over_the_rows(monkeypatch):
    rng = np.random.default_rng(21)
    models = [(np.cumsum(rng.normal(size=size)) + 30, order[:3], (*order[3:], 12))
              for size in (40, 75) for order in product((0, 1), repeat=6)]
    alone = sarima.fit(*models[-1])
    passes, profile = [], sarima._profile
    monkeypatch.setattr(sarima, "_profile", lambda *args: passes.append(1) or profile(*args))
    fits = sarima.fit_many(models)
    assert len(passes) < 1000
    assert fits[-1].params == alone.params and fits[-1].loglik == alone.loglik
    for f in fits:
        p = f.params
        cov = f.sigma2 * sarima._toeplitz(sarima.sarima_acov(p["phi"], p["theta"], p["sphi"], p["stheta"], 12, len(f.w)), len(f.w))
        dense = -0.5 * (len(f.w) * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + f.w @ np.linalg.solve(cov, f.w))
        assert f.loglik == pytest.approx(dense, rel=1e-6, abs=1e-5)


def test_seasonal_difference_repeats_last_season():
    f = sarima.fit(np.arange(1, 25, dtype=float), (0, 0, 0), (0, 1, 0, 12))
    assert np.allclose(sarima.forecast(f, 12)[0], np.arange(13, 25))


def test_all_zero_order_forecasts_zero():
    f = sarima.fit([3.0, 5.0, 4.0, 6.0, 5.0], (0, 0, 0), (0, 0, 0, 12))
    assert np.allclose(sarima.forecast(f, 4)[0], 0.0)


def test_arma_coefficients_are_recovered():
    rng = np.random.default_rng(7)
    e = rng.normal(size=800)
    y = np.zeros(800)
    for t in range(1, 800):
        y[t] = 0.6 * y[t - 1] + e[t] + 0.3 * e[t - 1]
    f = sarima.fit(y[200:], (1, 0, 1), (0, 0, 0, 12))
    assert f.params["phi"] == pytest.approx(0.6, abs=0.1)
    assert f.params["theta"] == pytest.approx(0.3, abs=0.12)
    assert f.sigma2 == pytest.approx(1.0, abs=0.15)


def test_one_step_predictions_flag_startup_rows():
    y = np.cumsum(np.random.default_rng(1).normal(size=40)) + 50
    f = sarima.fit(y, (0, 1, 1), (0, 1, 0, 12))
    yhat, se, start = sarima.one_step_predictions(f)
    assert yhat[0] == 0.0 and start[:13].all() and not start[13:].any()
    assert np.all(se >= 0)


def _days(n, start="2019-01-01"):
    return (np.datetime64(start) + np.arange(n)).astype("datetime64[D]").astype(np.int64).astype(float)


def test_trend_and_seasonality_are_recovered():
    rng = np.random.default_rng(3)
    days = _days(1750)
    t = (days - days[0]) / (days[-1] - days[0])
    y = 100 + 50 * t - 40 * np.maximum(t - 0.5, 0) + 10 * np.sin(2 * np.pi * days / 365.25) \
        + 5 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 1, len(days))
    spec = TS.Spec(n_changepoints=50, cps=0.05, sps=1.0, yearly="on", weekly="on", daily="off",
                   custom=(("monthly", 30.5, 5),), interval_width=0.8, samples=300)
    f = TS.fit(days[:1575], y[:1575], None, spec)
    yhat, lo, up = TS.predict(f, days, None, seed=1)
    assert np.sqrt(np.mean((yhat[1575:] - y[1575:]) ** 2)) < 2.0
    cover = np.mean((y[1575:] >= lo[1575:]) & (y[1575:] <= up[1575:]))
    assert 0.6 <= cover <= 0.95
    assert np.all(lo <= yhat + 1e-9) and np.all(yhat <= up + 1e-9)


def test_multiplicative_wave_prefers_multiplicative_mode():
    rng = np.random.default_rng(5)
    days = _days(1400)
    t = (days - days[0]) / (days[-1] - days[0])
    trend = 20 + 200 * t
    y = trend * (1 + 0.3 * np.sin(2 * np.pi * days / 365.25)) + rng.normal(0, 1, len(days))
    errs = {}
    for mode in ("additive", "multiplicative"):
        spec = TS.Spec(mode=mode, cps=0.05, sps=1.0, yearly="on", weekly="off", daily="off")
        f = TS.fit(days[:1260], y[:1260], None, spec)
        yhat = TS.predict(f, days[1260:], None, with_bounds=False)[0]
        errs[mode] = np.mean(np.abs(yhat - y[1260:]))
    assert errs["multiplicative"] < errs["additive"]


def test_flat_growth_does_not_drift():
    rng = np.random.default_rng(2)
    days = _days(700)
    y = 50 + 3 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 0.5, len(days))
    f = TS.fit(days, y, None, TS.Spec(growth="flat", weekly="on", yearly="off", daily="off"))
    future = _days(300, "2020-12-01")
    yhat = TS.predict(f, future, None, with_bounds=False)[0]
    assert abs(yhat[:7].mean() - yhat[-7:].mean()) < 0.5


def test_holiday_dip_reappears_on_its_future_date():
    rng = np.random.default_rng(4)
    days = _days(1500)
    # A made-up holiday whose date moves 11 days earlier each year.
    hol_days = {float(_days(1, f"{2019 + k}-06-20")[0] - 11 * k) for k in range(6)}
    names = [("Moving Feast",) if d in hol_days else () for d in days]
    y = 100 + rng.normal(0, 1, len(days))
    y = np.where([bool(n) for n in names], y * 0.6, y)
    f = TS.fit(days[:1200], y[:1200], names[:1200], TS.Spec(growth="flat", yearly="off", weekly="off", daily="off"))
    yhat = TS.predict(f, days[1200:], names[1200:], with_bounds=False)[0]
    on = np.array([bool(n) for n in names[1200:]])
    assert on.any()
    assert yhat[on].mean() < 0.75 * yhat[~on].mean()


def test_grouped_fit_matches_closed_forms_and_isolates_failures(spark):
    rng = np.random.default_rng(9)
    base = dt.date(2015, 1, 1)
    rows = []
    for k in range(3):
        for i in range(40):
            rows.append((f"s{k}", base.replace(year=2015 + (i // 12), month=i % 12 + 1), float(rng.normal(100, 10))))
    rows.append(("one_row", base, 5.0))
    series = spark.createDataFrame(rows, "kpi string, ds date, y double")
    orders = [(0, 1, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0), (0, 1, 0, 0, 1, 0)]
    settings = [json.dumps({"candidate_id": cid, "model": "sarima", "p": o[0], "d": o[1], "q": o[2], "sp": o[3],
                            "sd": o[4], "sq": o[5], "s": 12, "interval_width": 0.95}) for cid, o in enumerate(orders)]
    candidates = spark.createDataFrame([(7, settings)], "spec_id long, candidates array<string>")
    assignments = series.select("kpi").distinct().withColumn("spec_id", F.lit(7))
    last = series.groupBy("kpi").agg(F.max("ds").alias("_last"))
    targets = (last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(12))))
               .withColumn("ds", F.add_months(F.trunc("_last", "MM"), F.col("step"))))
    fits = FC.grouped_fit(series, targets.select("kpi", "ds", "step"), assignments, candidates, ["kpi"],
                          batch_size=2).collect()
    errors = {(r.kpi, r.candidate_id) for r in fits if r.error}
    assert errors == {("one_row", 1), ("one_row", 2), ("one_row", 0)}
    got = {(r.kpi, r.candidate_id, r.step): r.yhat for r in fits if not r.error}
    tails = naive.series_tails(series.where("kpi != 'one_row'"), ["kpi"])
    exp = naive.difference_forecasts(tails, ["kpi"], 12).collect()
    assert len(exp) == 3 * 3 * 12
    for r in exp:
        assert got[(r.kpi, r.candidate_id, r.step)] == pytest.approx(r.yhat, rel=1e-9, abs=1e-6)


def test_series_of_one_group_are_fitted_as_alone():
    """Short, long and failing series may share a group; none sees the rows of another."""
    spec = [json.dumps({"candidate_id": c, "model": "sarima", "p": 1, "d": c, "q": 1, "s": 12}) for c in (0, 1)]

    def rows(kpi, size):
        y = np.random.default_rng(size).normal(100, 10, size)
        ds = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(size + 3)]
        return pd.DataFrame({"kpi": kpi, "_batch": 0, "_seed": size, "_kind": ["obs"] * size + ["tgt"] * 3 + ["spec"],
                             "ds": [*ds, None], "y": [*y, *[None] * 4], "step": [*[None] * size, 1, 2, 3, None],
                             "candidates": [*[None] * (size + 3), spec], "_holidays": None})

    run = FC._make_fit_fn(["kpi"], history=True, bounds=True)
    parts = [rows("a", 30), rows("b", 1), rows("c", 61)]
    together = run(pd.concat(parts, ignore_index=True))
    assert together.groupby("kpi").size().to_dict() == {"a": 66, "b": 2, "c": 128}
    assert together.loc[together["kpi"] == "b", "error"].notna().all()
    pd.testing.assert_frame_equal(together, pd.concat([run(p) for p in parts], ignore_index=True), check_dtype=False)


def test_arima_interval_coverage_is_near_nominal():
    rng = np.random.default_rng(21)
    inside = 0
    trials = 300
    for _ in range(trials):
        y = np.cumsum(rng.normal(0, 2.0, 61)) + 100
        f = sarima.fit(y[:60], (0, 1, 0), (0, 0, 0, 12))
        mean, se = sarima.forecast(f, 1)
        inside += abs(y[60] - mean[0]) <= 1.959964 * se[0]
    assert 0.90 <= inside / trials <= 0.985


def test_trend_season_bounds_cover_near_nominal():
    rng = np.random.default_rng(8)
    days = _days(400)
    inside = total = 0
    for _ in range(20):
        y = 30 + 2 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 1.0, len(days))
        f = TS.fit(days[:360], y[:360], None, TS.Spec(growth="flat", weekly="on", yearly="off", daily="off",
                                                     interval_width=0.8, samples=400))
        _, lo, up = TS.predict(f, days[360:], None, seed=int(rng.integers(1 << 30)))
        inside += int(np.sum((y[360:] >= lo) & (y[360:] <= up)))
        total += 40
    assert 0.72 <= inside / total <= 0.88


def test_trend_gram_matches_dense_products():
    from tonnecast.models.trend_season import _TrendGram, _knots, _trend_design

    rng = np.random.default_rng(4)
    for n in (3, 40, 900):
        # Repeated days included: two rows may share a time.
        days = np.sort(rng.integers(0, 2 * n, n)).astype(float)
        t = (days - days.min()) / (days.max() - days.min())
        for growth, cps in (("linear", 0), ("linear", 25), ("linear", 150), ("flat", 25)):
            knots = _knots(t, TS.Spec(growth=growth, n_changepoints=cps))
            A = _trend_design(t, knots, growth)
            g = _TrendGram(t, knots, growth)
            w, Z = rng.random(n), rng.normal(size=(n, 5))
            np.testing.assert_allclose(g.gram(w), A.T @ (w[:, None] * A), rtol=1e-11, atol=1e-11)
            np.testing.assert_allclose(g.cross(w, Z), A.T @ (w[:, None] * Z), rtol=1e-11, atol=1e-11)


def test_sarima_autocovariance_matches_psi_weight_sums():
    rng = np.random.default_rng(12)
    for _ in range(60):
        phi, sphi = rng.uniform(-0.9, 0.9, 2) * rng.integers(0, 2, 2)
        theta, stheta = rng.uniform(-2, 2, 2) * rng.integers(0, 2, 2)
        s, nlags = int(rng.choice([1, 2, 4, 12])), int(rng.integers(1, 60))
        ar, ma = sarima._ar_poly(phi, sphi, s), sarima._ma_poly(theta, stheta, s)
        # ψ-weights of ma/ar by long division, long enough for 0.9^k to vanish.
        k = 6000
        psi = np.zeros(k)
        for j in range(k):
            acc = ma[j] if j < len(ma) else 0.0
            for i in range(1, min(j, len(ar) - 1) + 1):
                acc -= ar[i] * psi[j - i]
            psi[j] = acc
        brute = np.array([psi[: k - h] @ psi[h:] for h in range(nlags)])
        got = sarima.sarima_acov(phi, theta, sphi, stheta, s, nlags)
        np.testing.assert_allclose(got, brute, rtol=1e-9, atol=1e-9 * abs(brute[0]))


def test_sarima_rejects_a_seasonal_period_below_one():
    with pytest.raises(ValueError, match="seasonal period"):
        sarima.fit(np.arange(40.0), (0, 1, 0), (1, 0, 0, 0))


def test_sparse_minimum_meets_its_optimality_conditions():
    rng = np.random.default_rng(8)
    for size in (1, 3, 40):
        root = rng.normal(size=(size + 5, size)) @ np.diag(10.0 ** rng.uniform(-2, 1, size))
        H, b = root.T @ root + 1e-6 * np.eye(size), rng.normal(size=size) * 3
        weight = np.where(rng.random(size) < 0.3, 0.0, rng.uniform(0.1, 2, size))
        for start in (np.zeros(size), rng.normal(size=size)):
            x = TS.sparse_minimum(H, b, weight, start)
            gradient = H @ x - b
            assert np.allclose(gradient[x != 0], -(weight * np.sign(x))[x != 0], atol=1e-6)
            assert (np.abs(gradient[x == 0]) <= weight[x == 0] + 1e-6).all()


def test_trend_fit_with_a_far_outlier_reaches_its_optimum():
    """One day a hundred times too large must not end the search early."""
    rng = np.random.default_rng(9)
    days = np.sort(rng.choice(np.arange(18_000, 19_750), 528, replace=False)).astype(float)
    y = 80 + 0.05 * (days - days[0]) + 15 * np.sin(2 * np.pi * days / 365.25) + rng.normal(0, 8, len(days))
    y[300] *= 100
    spec = TS.Spec(mode="multiplicative", cps=0.1, sps=0.5, n_changepoints=50, yearly="on", weekly="on", daily="on",
                             custom=(("custom", 30.5, 5),))
    fitted = TS.fit(days, y, spec=spec)
    t, scaled = (days - fitted.t0) / fitted.span, y / fitted.y_scale
    hinges = np.maximum(t[:, None] - fitted.knots, 0)
    X = np.hstack([TS.fourier(days, period, order) for _, period, order in fitted.blocks])
    trend, season = fitted.m + fitted.k * t + hinges @ fitted.delta, 1 + X @ fitted.beta
    residual = (scaled - trend * season) / fitted.sigma

    def imbalance(columns, prior_slope):
        """The slope of the log posterior along each parameter, in units of the parameter's own precision."""
        columns = columns / fitted.sigma
        return (residual @ columns - prior_slope) / np.sqrt((columns ** 2).sum(axis=0))

    assert np.abs(imbalance(np.c_[t, np.ones(len(t))] * season[:, None], np.array([fitted.k, fitted.m]) / 25)).max() < 0.01
    assert np.abs(imbalance(X * trend[:, None], fitted.beta / spec.sps ** 2)).max() < 0.01
    used, slopes = fitted.delta != 0, hinges * season[:, None]
    assert used.any() and not used.all()
    assert np.abs(imbalance(slopes, np.sign(fitted.delta) / spec.cps)[used]).max() < 0.01
    # An unused slope change gains less than its prior costs.
    beyond = np.abs(imbalance(slopes, 0.0)) - 1 / spec.cps / np.sqrt((slopes ** 2).sum(axis=0)) * fitted.sigma
    assert beyond[~used].max() < 0.01
    with pytest.raises(ValueError, match="no optimum found in 2 steps"):
        TS.fit(days, y, spec=spec, max_iter=2)
