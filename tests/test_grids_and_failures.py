"""Parameter grids against a brute-force product, and failing series kept apart from healthy ones."""

import datetime as dt
import itertools
import json

import numpy as np
from pyspark.sql import functions as F

from tonnecast.operators import forecasting as FC
from tonnecast.operators import grid as G
from tonnecast.sources import schemas, tables

CANDIDATES = "spec_id long, candidates array<string>"


def test_param_grid_matches_itertools_product(spark, sf0001):
    grid = tables.model_grid(spark, sf0001)
    # A made-up spec whose named axis is null: it counts as one null value.
    extra = spark.createDataFrame([(99, "daily", None, "Coal", "X", "trend_season", 0.9, 300, "day", "position", 0.95,
                                    "linear", [0.1, 0.2], ["additive"], [1.0], None, "on", "on", "on", 30.5, 5, None,
                                    "ID", None, None, None, None, None, None, None,
                                    ["cps", "sps", "n_changepoints", "mode"])], schemas.MODEL_GRID)
    grid = grid.unionByName(extra)
    got = {(r.spec_id, r.candidate_id): r for r in G.param_grid_expand(grid).collect()}
    total = 0
    for spec in grid.collect():
        axes = [[None] if spec[a] is None else list(spec[a]) for a in spec.axis_order]
        for cid, values in enumerate(itertools.product(*axes)):
            row = got[(spec.spec_id, cid)]
            assert [row[a] for a in spec.axis_order] == list(values)
            assert all(row[a] is None for a in G.AXES if a not in spec.axis_order)
            total += 1
    assert total == len(got)
    assert sum(1 for k in got if k[0] != 99) == 338


def _daily(spark, rows):
    return spark.createDataFrame(rows, "kategori string, area string, ds date, y double")


def test_failing_series_do_not_change_healthy_results(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2022, 1, 1)
    healthy = []
    for area in ("A", "B"):
        for i in range(400):
            d = start + dt.timedelta(days=i)
            healthy.append(("Coal", area, d, float(50 + 10 * np.sin(i / 7) + rng.normal(0, 1))))
    odd = [("Coal", "one", start, 5.0)]
    odd += [("Coal", "flat", start + dt.timedelta(days=7 * i), 25.0) for i in range(60)]
    odd += [("Coal", "zero", start + dt.timedelta(days=i), 0.0) for i in range(30)]
    spec = {"model": "trend_season", "growth": "linear", "cps": 0.05, "sps": 1.0, "mode": "multiplicative",
            "n_changepoints": 25, "yearly": "off", "weekly": "on", "daily": "off", "interval_width": 0.9}
    keys = ["kategori", "area"]

    def run(rows, partitions):
        series = _daily(spark, rows)
        routed = (series.select(*keys).distinct()
                  .withColumns({"spec_id": F.lit(3), "split_fraction": F.lit(0.9), "holdout_align": F.lit("position"),
                                "horizon": F.lit(30), "horizon_unit": F.lit("day"),
                                "holidays_country": F.lit(None).cast("string")}))
        settings = [json.dumps({"candidate_id": 0, **spec}), json.dumps({"candidate_id": 1, **spec, "mode": "additive"})]
        candidates = spark.createDataFrame([(3, settings)], CANDIDATES)
        scores = FC.backtest(series, routed, candidates, keys, batch_size=1, partitions=partitions)
        return FC.failure_summary(scores, series.select(*keys).distinct(), keys), scores

    summary, scores = run(healthy + odd, 6)
    status = {r.area: (r.status, r.candidates_failed) for r in summary.collect()}
    assert status["A"] == ("ok", 0) and status["B"] == ("ok", 0)
    assert status["one"][0] == "failed" and status["one"][1] == 2
    assert status["zero"][0] == "failed"
    alone = {(r.area, r.candidate_id): r.smape for r in run(healthy, 3)[1].collect()}
    mixed = {(r.area, r.candidate_id): r.smape for r in scores.where(F.col("area").isin("A", "B")).collect()}
    assert alone == mixed


def test_backtest_pairs_the_holdout_by_position_or_date(spark):
    # Made-up days with gaps after the training part; a random walk forecasts its last value for every step.
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in (0, 1, 2, 3, 4, 5, 7, 20)]
    values = [3.0, 5.0, 4.0, 6.0, 8.0, 10.0, 12.0, 20.0]
    series = _daily(spark, [("Coal", align, d, y) for align in ("position", "date") for d, y in zip(days, values)])
    keys = ["kategori", "area"]
    routed = (series.select(*keys).distinct()
              .withColumns({"spec_id": F.lit(3), "split_fraction": F.lit(0.625), "holdout_align": F.col("area"),
                            "horizon_unit": F.lit("day"), "holidays_country": F.lit(None).cast("string")}))
    settings = json.dumps({"candidate_id": 0, "model": "sarima", "p": 0, "d": 1, "q": 0, "s": 12})
    scores = FC.backtest(series, routed, spark.createDataFrame([(3, [settings])], CANDIDATES), keys).collect()
    got = {r.area: r for r in scores}

    def smape(actual):
        return 100 * np.mean([2 * abs(y - 8) / (y + 8) for y in actual])

    assert {(r.n_train, r.n_holdout) for r in scores} == {(5, 3)}
    assert np.isclose(got["position"].smape, smape([10, 12, 20]))
    # The forecast covers the 6th to the 8th of January; only two holdout days are among them.
    assert np.isclose(got["date"].smape, smape([10, 12]))


def test_holdout_coverage_matches_kernel_per_series(spark):
    from statistics import NormalDist

    from tonnecast.models import sarima

    # Made-up monthly random walks; the random-walk model is the true one, so about 95% of holdout
    # actuals should fall inside its 95% bounds.
    rng = np.random.default_rng(5)
    months = [dt.date(2010 + i // 12, i % 12 + 1, 1) for i in range(120)]
    lengths = {f"k{i}": int(n) for i, n in enumerate(rng.integers(40, 121, 30))}
    data = {k: np.cumsum(rng.normal(0, 3.0, n)) + 100 for k, n in lengths.items()}
    rows = [(k, months[i], float(v)) for k, ys in data.items() for i, v in enumerate(ys)]
    series = spark.createDataFrame(rows, "kpi string, ds date, y double")
    routed = (series.select("kpi").distinct()
              .withColumns({"spec_id": F.lit(7), "split_fraction": F.lit(0.8), "holdout_align": F.lit("position"),
                            "horizon": F.lit(12), "horizon_unit": F.lit("month"), "interval_width": F.lit(0.95),
                            "holidays_country": F.lit(None).cast("string")}))
    spec = {"candidate_id": 0, "model": "sarima", "p": 0, "d": 1, "q": 0, "sp": 0, "sd": 0, "sq": 0, "s": 12, "interval_width": 0.95}
    winners = series.select("kpi").distinct().withColumn("candidate_id", F.lit(0))
    got = {r.kpi: r for r in FC.holdout_coverage(
        series, winners, routed, spark.createDataFrame([(7, [json.dumps(spec)])], CANDIDATES), ["kpi"]).collect()}
    assert set(got) == set(data)
    z = NormalDist().inv_cdf(0.975)
    inside = total = 0
    for k, ys in data.items():
        nt = int(np.floor(0.8 * len(ys)))
        mean, se = sarima.forecast(sarima.fit(ys[:nt], (0, 1, 0), (0, 0, 0, 12)), len(ys) - nt)
        want = int(np.sum(np.abs(ys[nt:] - mean) <= z * se))
        assert got[k].n_holdout == len(ys) - nt and got[k].inside == want, k
        assert got[k].width == 0.95
        inside += want
        total += len(ys) - nt
    assert 0.85 <= inside / total <= 1.0
