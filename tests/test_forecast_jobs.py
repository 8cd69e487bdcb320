"""The forecasting and report jobs as callers run them, on the smallest tables."""

import csv
import glob
import os
from collections import defaultdict

import numpy as np
import pytest

from tonnecast.functions import labels as L
from tonnecast.models import sarima
from tonnecast.operators import grid as G
from tonnecast.operators import series as S
from tonnecast.plans import reports, tuning
from tonnecast.sources import tables


@pytest.fixture(scope="module")
def kpi_series(spark, sf0001):
    """Values per KPI in date order, and the dates."""
    found = defaultdict(list)
    for r in S.kpi_monthly_series(tables.kpi_facts(spark, sf0001)).orderBy("ds").collect():
        found[r.kpi].append((r.ds, r.y))
    return found


@pytest.fixture(scope="module")
def area_series(spark, sf0001):
    """Daily values per category and area."""
    found = defaultdict(dict)
    for r in S.production_area_series(tables.production_facts(spark, sf0001)).collect():
        found[r.kategori, r.area][r.ds] = r.y
    return found


@pytest.fixture(scope="module")
def daily_report(spark, sf0001, tmp_path_factory):
    """A published daily report: its folder and its rows."""
    target = str(tmp_path_factory.mktemp("daily") / "table")
    return target, reports.daily_production_report(spark, sf0001, target).collect()


def _by_series(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


def test_backtest_scores_match_a_fit_of_the_training_part(spark, sf0001, kpi_series):
    scores = {(r.kpi, r.candidate_id): r for r in tuning.grid_backtest(spark, sf0001).collect()}
    specs = G.spec_candidates(tables.model_grid(spark, sf0001).where("job = 'monthly'"))
    assert len(scores) == specs.count()
    routed = tuning.routed_specs(S.kpi_monthly_series(tables.kpi_facts(spark, sf0001)), tables.model_grid(spark, sf0001),
                                 ["kpi"], "monthly").select("kpi", "spec_id")
    checked = 0
    for c in specs.where("model = 'sarima' AND candidate_id % 13 = 5").join(routed, "spec_id").collect():
        y = np.array([v for _, v in kpi_series[c.kpi]])
        n = int(np.floor(0.8 * len(y)))
        got = scores[c.kpi, c.candidate_id]
        assert (got.n_train, got.n_holdout) == (n, len(y) - n)
        if got.error is None:
            mean, _ = sarima.forecast(sarima.fit(y[:n], (c.p, c.d, c.q), (c.sp, c.sd, c.sq, 12)), len(y) - n)
            terms = 2 * np.abs(y[n:] - mean) / (np.abs(y[n:]) + np.abs(mean))
            assert got.smape == pytest.approx(100 * terms.mean(), rel=1e-6)
            checked += 1
    assert checked >= 3


def test_seasonal_arima_jobs_agree_and_cover_their_dates(spark, sf0001, kpi_series):
    points = {(r.kpi, r.step): r for r in tuning.sarima_forecast(spark, sf0001).collect()}
    bounds = _by_series(tuning.sarima_intervals(spark, sf0001).collect(), "kpi")
    fitted = _by_series(tuning.sarima_fitted(spark, sf0001).collect(), "kpi")
    assert bounds and set(bounds) == set(fitted) == {(k,) for k, _ in points}
    for (kpi,), rows in bounds.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, 13))
        last = kpi_series[kpi][-1][0]
        assert [r.ds.year * 12 + r.ds.month for r in rows] == [last.year * 12 + last.month + s for s in range(1, 13)]
        assert all(r.yhat == points[kpi, r.step].yhat and r.lower <= r.yhat <= r.upper for r in rows)
        width = [r.upper - r.lower for r in rows]
        assert all(b >= a * (1 - 1e-9) for a, b in zip(width, width[1:]))
        assert sorted(r.ds for r in fitted[kpi,]) == [d for d, _ in kpi_series[kpi]]


def test_trend_bounds_enclose_history_and_a_year(spark, sf0001, kpi_series):
    found = _by_series(tuning.trend_season_intervals(spark, sf0001).collect(), "kpi")
    assert found
    for (kpi,), rows in found.items():
        assert len(rows) == len(kpi_series[kpi]) + 12
        assert all(r.lower <= r.yhat <= r.upper and r.width == 0.8 for r in rows)


def test_interval_coverage_counts_the_holdout(spark, sf0001, kpi_series):
    rows = tuning.interval_coverage(spark, sf0001).collect()
    assert rows
    for r in rows:
        n = len(kpi_series[r.kpi])
        assert r.n_holdout == n - int(np.floor(0.8 * n))
        assert 0 <= r.inside <= r.n_holdout and r.coverage == r.inside / r.n_holdout


def test_daily_report_feeds_its_score_rows_and_reconciliation(spark, sf0001, daily_report):
    _, rows = daily_report
    scores = {(r.kategori, r.loc_src_Area_Name): r.tonase for r in rows if r.jenis == L.DAILY_SCORE}
    assert scores == {(r.kategori, r.loc_src_Area_Name): r.tonase for r in reports.daily_score_rows(spark, sf0001).collect()}
    areas, total = defaultdict(list), {}
    for r in rows:
        if r.jenis == L.DAILY_FORECAST and r.loc_src_Area_Name == L.ALL_AREA:
            total[r.kategori, r.tanggal] = r.tonase
        elif r.jenis == L.DAILY_FORECAST:
            areas[r.kategori, r.tanggal].append(r.tonase)
    found = {(r.kategori, r.ds): r for r in reports.area_forecast_reconciliation(spark, sf0001).collect()}
    assert found and set(found) == set(total) & set(areas)
    for key, r in found.items():
        assert r.areas == len(areas[key]) and r.all_area == total[key]
        assert r.area_sum == pytest.approx(sum(areas[key])) and abs(r.gap) == pytest.approx(abs(r.area_sum - r.all_area))


def test_csv_snapshot_holds_every_report_row(spark, sf0001, daily_report, tmp_path):
    path = str(tmp_path / "csv")
    written = reports.report_csv_snapshot(spark, sf0001, path).first().rows_written
    lines = []
    for name in glob.glob(os.path.join(path, "*.csv")):
        with open(name, newline="", encoding="utf-8") as f:
            lines += list(csv.DictReader(f))
    assert written == len(lines) == len(daily_report[1])
    assert {r["last_update"] for r in lines} == {"2024-10-21 06:00:00"}


def test_daily_coverage_counts_the_holdout(spark, sf0001, daily_report):
    days = defaultdict(int)
    for r in daily_report[1]:
        if r.jenis == L.DAILY_ACTUAL:
            days[r.kategori, r.loc_src_Area_Name] += 1
    rows = reports.daily_interval_coverage(spark, sf0001).collect()
    assert rows
    for r in rows:
        n = days[r.kategori, r.area]
        assert r.n_holdout == n - int(np.floor(0.9 * n)) and 0 <= r.inside <= r.n_holdout
