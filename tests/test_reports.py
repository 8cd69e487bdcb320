"""End-to-end reports on the smallest tables: row-count laws and stable results."""

import datetime as dt

from pyspark.sql import functions as F

from tonnecast.functions import labels as L
from tonnecast.functions import parse_day
from tonnecast.operators import series as S
from tonnecast.plans import reports
from tonnecast.sources import tables


def test_monthly_report_row_laws(spark, sf0001):
    facts = tables.kpi_facts(spark, sf0001)
    report, failures = reports.monthly_report_rows(facts, tables.model_grid(spark, sf0001))
    report = report.checkpoint(eager=True)
    check = reports.monthly_report_row_check(report, facts, reports.MONTHLY_RUN_TS).collect()
    assert check and all(r.ok for r in check), [r.asDict() for r in check if not r.ok]
    n_series = S.kpi_monthly_series(facts).select("kpi").distinct().count()
    assert len(check) == n_series
    assert failures.count() == 0
    assert report.where(F.col("amount").isNull() & (F.col("tipe") == L.MONTHLY_ACTUAL)).count() == 0


def test_row_check_finds_wrong_scenario_and_actual_rows(spark, sf0001):
    facts, run_ts = tables.kpi_facts(spark, sf0001), reports.MONTHLY_RUN_TS
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    actual = S.kpi_monthly_series(facts).select(F.col("ds").alias("Date"), F.col("kpi").alias("BreakDown"), F.lit("actual").alias("tipe"),
                                                F.round("y", 2).alias("amount"), stamp.alias("last_updated"), stamp.alias("Updated_Date"))
    plans = S.kpi_scenario_sums(facts).checkpoint()
    one = plans.where("BreakDown = 'SR' and amount <> 0").orderBy("Date", "tipe", "last_updated", "Updated_Date").limit(1).checkpoint()
    others = plans.join(one, plans.columns, "left_anti")

    def marks(rows, kpi="SR"):
        found = {r.BreakDown: r for r in reports.monthly_report_row_check(rows, facts, run_ts).collect()}
        assert all(r.ok for k, r in found.items() if k != kpi)
        return found[kpi].actual_ok, found[kpi].scenario_ok, found[kpi].ok

    good = actual.unionByName(plans)
    assert marks(good) == (True, True, True)
    assert marks(actual.unionByName(others)) == (True, False, False)
    assert marks(good.unionByName(one)) == (True, False, False)
    times = lambda factor: one.withColumn("amount", F.col("amount") * factor)
    assert marks(actual.unionByName(others).unionByName(times(1 + 1e-12))) == (True, True, True)
    assert marks(actual.unionByName(others).unionByName(times(1.001))) == (True, False, False)
    # With one stamp of the run, a row is no row of the run.
    assert marks(good.unionByName(one.withColumn("last_updated", stamp))) == (True, False, False)
    sr = F.col("BreakDown") == "SR"
    assert marks(plans.unionByName(actual.withColumn("amount", F.when(sr, F.col("amount") + 1).otherwise(F.col("amount"))))) == (False, True, False)


def test_daily_report_row_laws(spark, sf0001):
    facts = tables.production_facts(spark, sf0001)
    run_ts = dt.datetime(2024, 10, 21, 6, 0)
    report, _ = reports.daily_report_rows(facts, tables.model_grid(spark, sf0001),
                                          tables.holiday_calendar(spark, sf0001), run_ts)
    counts = {(r.jenis, r.kategori, r.loc_src_Area_Name): r["count"]
              for r in report.groupBy("jenis", "kategori", "loc_src_Area_Name").count().collect()}
    series = reports.daily_series(facts)
    for r in series.groupBy("kategori", "area").count().collect():
        key = (r.kategori, r.area)
        assert counts[("Actual", *key)] == r["count"]
        if ("Smape", *key) in counts:
            assert counts[("Forecast", *key)] == r["count"] + 300
            assert counts[("Smape", *key)] == 1
    assert report.where(F.col("last_update") != F.lit(run_ts)).count() == 0


def test_daily_report_counts_unreadable_days(spark, sf0001, caplog):
    facts = tables.production_facts(spark, sf0001)
    clean = facts.where(parse_day(F.col("tanggal")).isNotNull())
    spoilt = clean.limit(3).withColumn("tanggal", F.lit("no day"))
    with caplog.at_level("WARNING"):
        reports.daily_report_rows(clean.unionByName(spoilt), tables.model_grid(spark, sf0001),
                                  tables.holiday_calendar(spark, sf0001))
    assert "3 tickets have a day that does not parse" in caplog.text


def test_failures_name_untuned_series_and_failed_refits(spark):
    scores = spark.createDataFrame([("a", 0, None), ("b", 0, None), ("b", 1, "too short"), ("c", 0, None), ("c", 1, "flat")],
                                   "kpi string, candidate_id int, error string")
    winners = spark.createDataFrame([("a", 0), ("b", 0)], "kpi string, candidate_id int")
    fits = spark.createDataFrame([("a", None), ("b", "not finite")], "kpi string, error string")
    got = {tuple(r) for r in reports.fit_failures(scores, winners, fits, ["kpi"]).collect()}
    assert got == {("b", "refit: not finite", 1), ("c", "flat", 1)}


def test_forecast_plan_gap_matches_report_rows(spark, sf0001):
    facts = tables.production_facts(spark, sf0001)
    report, _ = reports.daily_report_rows(facts, tables.model_grid(spark, sf0001),
                                          tables.holiday_calendar(spark, sf0001))
    rows = report.collect()
    last, forecast, plan = {}, {}, {}
    for r in rows:
        key = (r.kategori, r.loc_src_Area_Name)
        if r.jenis == L.DAILY_ACTUAL:
            last[key] = max(last.get(key, r.tanggal), r.tanggal)
    for r in rows:
        key = (r.kategori, r.loc_src_Area_Name, r.tanggal)
        if r.jenis == L.DAILY_FORECAST and key[:2] in last and r.tanggal > last[key[:2]]:
            forecast[key] = r.tonase
        elif r.jenis == L.DAILY_PLAN:
            total, n = plan.get(key, (0.0, 0))
            plan[key] = (total + (r.tonase or 0.0), n + 1)
    want = {k: (f, *plan[k]) for k, f in forecast.items() if k in plan}
    got = {(r.kategori, r.area, r.ds): r for r in reports.forecast_plan_gap(spark, sf0001).collect()}
    assert want and set(got) == set(want)
    for key, (f, p, n) in want.items():
        r = got[key]
        assert r.forecast == f and r.plan_rows == n
        assert abs(r.plan - p) <= 1e-9 * max(1.0, abs(p))
        assert abs(r.gap - (f - p)) <= 1e-9 * max(1.0, abs(p))
        assert (r.gap_pct is None) == (r.plan == 0)
