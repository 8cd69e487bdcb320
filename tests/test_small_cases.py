"""Small hand-made cases with known answers for the column functions and operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonnecast.functions import parse_day
from tonnecast.operators import calendars, features, scoring, series
from tonnecast.sources import schemas

D = dt.date


def tickets(spark, rows):
    """Made-up ticket rows (ticket_id, tanggal, tonase, jenis, product, area)."""
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, *r, ts) for i, r in enumerate(rows)], schemas.PRODUCTION_FACTS)


def kpis(spark, rows):
    """Made-up KPI rows (report_date, breakdown, tipe, amount, last_updated, updated_date)."""
    return spark.createDataFrame([(i, 1, *r) for i, r in enumerate(rows)], schemas.KPI_FACTS)


def test_parse_day_layouts(spark):
    df = spark.createDataFrame([("2024-01-02",), ("03/04/2024",), ("13/04/2024",), ("x",), ("2024-01-02 00:00:00",),
                                (" 2024-01-02",), ("2023-02-30",), ("31/31/2023",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_day(F.col("t"))).collect()]
    assert got == [D(2024, 1, 2), D(2024, 3, 4), D(2024, 4, 13), None, D(2024, 1, 2), None, None, None, None]


def test_smape_example_and_symmetry(spark):
    pairs = spark.createDataFrame([("k", 0, 100.0, 110.0), ("k", 0, 200.0, 180.0), ("k", 0, 0.0, 0.0),
                                   ("k", 0, 0.0, 5.0), ("k", 0, None, 3.0)], "kpi string, candidate_id int, y double, yhat double")
    r = scoring.smape_score(pairs, ["kpi", "candidate_id"]).first()
    assert r["smape"] == pytest.approx(73.350, abs=5e-4)
    assert r["n_pairs"] == 3
    swapped = pairs.select("kpi", "candidate_id", F.col("yhat").alias("y"), F.col("y").alias("yhat"))
    assert scoring.smape_score(swapped, ["kpi", "candidate_id"]).first()["smape"] == pytest.approx(r["smape"])


def test_best_candidate_ignores_null_and_nan(spark):
    scores = spark.createDataFrame([("k", 0, None), ("k", 1, 2.0), ("k", 2, 2.0), ("k", 3, float("nan")),
                                    ("z", 0, None)], "kpi string, candidate_id int, smape double")
    rows = scoring.best_candidate(scores, ["kpi"]).collect()
    assert [(r.kpi, r.candidate_id, r.smape) for r in rows] == [("k", 1, 2.0)]
    rep = {r.candidate_id: (r["rank"], r.is_best) for r in scoring.tuning_report(scores.where("kpi = 'k'"), ["kpi"]).collect()}
    assert rep == {0: (None, False), 1: (1, True), 2: (2, False), 3: (None, False)}


def test_holdout_alignment_by_position_and_date(spark):
    hold = spark.createDataFrame([("s", D(2024, 1, 4), 10.0), ("s", D(2024, 1, 6), 30.0)], "k string, ds date, y double")
    fc = spark.createDataFrame([("s", D(2024, 1, 4), 10.0), ("s", D(2024, 1, 5), 20.0), ("s", D(2024, 1, 6), 30.0)],
                               "k string, ds date, yhat double")
    pos = scoring.holdout_alignment(hold, fc.where(F.col("ds") <= D(2024, 1, 5)), ["k"], "position")
    assert sorted((r.y, r.yhat) for r in pos.collect()) == [(10.0, 10.0), (30.0, 20.0)]
    date = scoring.holdout_alignment(hold, fc, ["k"], "date")
    assert sorted((r.y, r.yhat) for r in date.collect()) == [(10.0, 10.0), (30.0, 30.0)]
    pairs = pos.withColumn("candidate_id", F.lit(0))
    assert scoring.smape_score(pairs, ["k", "candidate_id"]).first().smape == pytest.approx(20.0)


def test_kpi_recode_and_scenario_sums(spark):
    a, b = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    rows = [(D(2024, 1, 1), "Total Production", "Actual", 100.0, a, a), (D(2024, 1, 1), "BAP", "Actual", 20.0, a, a),
            (D(2024, 1, 1), "Total Production", "Budget", 10.0, a, a),
            (D(2024, 1, 1), "Total Production", "Budget", 5.0, a, a),
            (D(2024, 1, 1), "Total Production", "Budget", 7.0, b, b),
            (D(2024, 1, 1), "Total Production", "Budget", 9.0, None, a),
            (D(2024, 1, 1), "total production", "Actual", 1.0, a, a)]
    facts = kpis(spark, rows)
    assert [(r.kpi, r.y) for r in series.kpi_monthly_series(facts).collect()] == [("Total Production", 120.0)]
    sums = sorted(r.amount for r in series.kpi_scenario_sums(facts).collect())
    assert sums == [7.0, 15.0]


def _parses_above_the_sums(df) -> bool:
    """Whether days are parsed only after tickets were added up, read from the optimised plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.rpartition("Aggregate [")
    return "MM/dd/yyyy" in above and "MM/dd/yyyy" not in below


def test_actual_days_are_parsed_once_per_text(spark):
    rows = [("2024-01-02", 5.0, "Real", "Waste", "MTB"), ("01/02/2024", 2.0, "Real", "Waste", "MTB"),
            ("2024-01-02 00:00:00", 1.0, "Real", "Waste", "MTB"), ("x", 9.0, "Real", "Waste", "MTB"),
            ("2024-01-02", 4.0, "Plan", "Waste", "MTB"), ("2024-01-02", None, "Real", "Waste", None)]
    sums = series.daily_area_sums(tickets(spark, rows))
    assert {(r.area, r.ds): r.y for r in sums.collect()} == {("MTB", D(2024, 1, 2)): 8.0, (None, D(2024, 1, 2)): 0.0}
    assert _parses_above_the_sums(sums)


def test_zero_days_dropped_and_all_area_totals(spark):
    rows = [("2024-01-01", 5.0, "Real", "Mine Brand", "MTB"), ("2024-01-01", -5.0, "Real", "Mine Brand", "MTB"),
            ("2024-01-02", None, "Real", "Mine Brand", "MTB"), ("2024-01-03", -2.0, "Real", "Mine Brand", "MTB"),
            ("2024-01-04", 10.0, "Real", "Mine Brand", "MTB"), ("2024-01-04", 5.0, "Real", "Market Brand", "Other"),
            ("2024-01-04", 1.0, "Real", "Mine Brand", None)]
    facts = tickets(spark, rows)
    s = series.production_area_series(facts)
    got = sorted((r.area, str(r.ds), r.y) for r in s.collect())
    assert got == [("MTB", "2024-01-03", -2.0), ("MTB", "2024-01-04", 10.0), ("Other", "2024-01-04", 5.0)]
    tot = {str(r.ds): r.y for r in series.production_all_area_totals(facts).collect()}
    assert tot == {"2024-01-03": -2.0, "2024-01-04": 16.0}


def test_plan_rows_keep_detail_and_add_total(spark):
    rows = [("2024-01-01", 3.0, "Plan", "Mine Brand", "MTB"), ("2024-01-01", 3.0, "Plan", "Mine Brand", "MTB"),
            ("2024-01-01", 0.0, "Plan", "Mine Brand", "MTB"), ("2030-01-01", 1.0, "Plan", "Waste", None)]
    out = series.production_plan_rows(tickets(spark, rows)).collect()
    mtb = sorted(r.tonase for r in out if r.loc_src_Area_Name == "MTB")
    total = [r.tonase for r in out if r.loc_src_Area_Name == "All Area" and r.kategori == "Coal"]
    assert mtb == [0.0, 3.0, 3.0] and total == [6.0]
    assert any(r.kategori == "Overburden" and r.loc_src_Area_Name is None for r in out)


def test_future_month_calendar_from_mid_month(spark):
    s = spark.createDataFrame([("k", D(2024, 1, 15), 1.0)], "kpi string, ds date, y double")
    fut = [r.ds for r in calendars.future_month_calendar(s, ["kpi"], 2).where("future").orderBy("step").collect()]
    assert fut == [D(2024, 2, 1), D(2024, 3, 1)]
    assert calendars.future_month_calendar(s, ["kpi"], 0).count() == 1


def test_fourier_terms_match_numpy(spark):
    import numpy as np

    s = spark.createDataFrame([("k", D(2021, 3, 7))], "kpi string, ds date")
    r = features.fourier_features(s, ["kpi"], (("weekly", 7.0, 3),)).first()
    t = (np.datetime64("2021-03-07") - np.datetime64("1970-01-01")).astype(int)
    exp = [f(2 * np.pi * k * t / 7.0) for k in (1, 2, 3) for f in (np.sin, np.cos)]
    assert np.allclose(r.terms, exp)


def test_changepoint_knots_match_even_spacing(spark):
    import numpy as np

    days = [D(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(100)]
    s = spark.createDataFrame([("k", d, 1.0) for d in days], "kpi string, ds date, y double")
    got = [(r.pos, r.ds) for r in features.changepoint_knots(s, ["kpi"], 25).orderBy("knot").collect()]
    pos = np.rint(np.linspace(0, 79, 26)).astype(int)[1:]
    assert got == [(int(p), days[p]) for p in pos]
