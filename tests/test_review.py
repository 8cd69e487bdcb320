"""Cross-validation, forecast revisions, the year outlook, outliers and strip ratios on small tables."""

import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonnecast.operators.outliers import exact_median, tonnage_outliers
from tonnecast.plans import review
from tonnecast.sources import tables

KEYS = ["kategori", "area"]


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def cross_validation(spark, sf0001):
    """Cross-validates invented series, with or without a jump after a day."""
    grid, holidays = tables.model_grid(spark, sf0001), tables.holiday_calendar(spark, sf0001)
    winners = spark.createDataFrame([("Coal", "MTB", 1), ("Coal", "TAL", 0), ("Coal", "Blok 1", 0)], "kategori string, area string, candidate_id int")
    lengths = {"MTB": 1501, "TAL": 1201, "Blok 1": 1200, "Blok 2": 1400}

    def run(jump_after):
        rng = np.random.default_rng(1)
        rows = [("Coal", area, day(n), float(100 + 10 * np.sin(n / 58) + rng.normal()) + 500 * (n > jump_after))
                for area, length in lengths.items() for n in range(length) if n in (0, length - 1) or n % 7]
        series = spark.createDataFrame(rows, "kategori string, area string, ds date, y double")
        found, failures = review.cross_validated(series, grid, holidays, winners)
        assert failures.count() == 0
        return {(r.area, r.cutoff, r.ds): r for r in found.collect()}, {(a, d): y for _, a, d, y in rows}

    return run


def test_cut_offs_and_pairs(cross_validation):
    found, observed = cross_validation(10_000)
    cuts = defaultdict(set)
    for area, cutoff, _ in found:
        cuts[area].add(cutoff)
    # "Blok 1" is a day too short and "Blok 2" has no winner.
    assert cuts == {"MTB": {day(1200), day(1050), day(900)}, "TAL": {day(900)}}
    for area, cutoffs in cuts.items():
        for cutoff in cutoffs:
            expected = {d for a, d in observed if a == area and 0 < (d - cutoff).days <= 300}
            assert {d for a, c, d in found if (a, c) == (area, cutoff)} == expected
            last = max(d for a, d in observed if a == area and d <= cutoff)
            for d in expected:
                row = found[area, cutoff, d]
                assert (row.lead, row.y, row.naive) == ((d - cutoff).days, observed[area, d], observed[area, last])
    assert np.mean([abs(r.yhat - r.y) for r in found.values()]) < 10


def test_later_rows_do_not_change_a_forecast(cross_validation):
    before, _ = cross_validation(10_000)
    after, _ = cross_validation(1050)
    assert any(r.y != after[k].y for k, r in before.items())
    assert all(after[k].yhat == pytest.approx(r.yhat, abs=1e-9) for k, r in before.items() if k[1] <= day(1050))


def test_monthly_revision_uses_what_each_run_knew(spark, sf0001, tmp_path):
    facts = tables.kpi_facts(spark, sf0001).where(F.col("breakdown").isin("SR", "Coal Cash Cost"))
    grid = tables.model_grid(spark, sf0001)
    previous, current = review.MONTHLY_RUNS
    series, forecasts, failures = review.forecasts_as_known(facts, grid, review.MONTHLY_RUNS)
    assert failures.count() == 0
    history = review.write_history(forecasts, str(tmp_path / "history"))
    found = review.forecast_revision(series, history, previous, current).collect()
    assert len(found) == 24
    known = {(r.run, r.kpi, r.ds): r.y for r in series.collect()}
    ahead = {(r.run, r.kpi, r.ds): r.forecast for r in history.collect()}
    for r in found:
        assert r.previous == ahead[previous, r.kpi, r.ds]
        assert r.actual == known.get((current, r.kpi, r.ds)) and r.current == ahead.get((current, r.kpi, r.ds))
        now = r.actual if r.actual is not None else r.current
        assert r.change == (None if now is None else now - r.previous)
        assert r.change is None or r.change_pct == pytest.approx(100 * r.change / abs(r.previous))
    assert any(r.actual is not None for r in found) and any(r.current is not None for r in found)

    # Rows loaded later don't reach the previous run, and repeating the current run replaces its part only.
    late = facts.withColumn("amount", F.when(F.coalesce("last_updated", "updated_date") >= F.lit(previous), F.col("amount") + 1e6).otherwise(F.col("amount")))
    _, again, _ = review.forecasts_as_known(late, grid, review.MONTHLY_RUNS)
    assert {(r.kpi, r.ds): r.forecast for r in again.where(F.col("run") == F.lit(previous)).collect()} == {
        (k, d): y for (run, k, d), y in ahead.items() if run == previous}
    review.write_history(forecasts.where(F.col("run") == F.lit(current)).withColumn("forecast", F.lit(1.0)), str(tmp_path / "history"))
    after = {(r.run, r.kpi, r.ds): r.forecast for r in history.sparkSession.read.schema(forecasts.schema).parquet(str(tmp_path / "history")).collect()}
    assert after == {k: 1.0 if k[0] == current else y for k, y in ahead.items()}


def test_year_outlook(spark):
    as_of = dt.date(2024, 10, 21)
    rows = lambda *found: spark.createDataFrame([("Coal", a, dt.date(*d), y) for a, d, y in found], "kategori string, area string, ds date, y double")
    series = rows(("MTB", (2023, 12, 31), 7.0), ("MTB", (2024, 1, 1), 1.0), ("MTB", (2024, 1, 31), 2.0), ("MTB", (2024, 10, 21), 4.0), ("New", (2024, 9, 1), 5.0))
    forecast = rows(("MTB", (2024, 10, 21), 99.0), ("MTB", (2024, 10, 22), 10.0), ("MTB", (2024, 12, 31), -3.0), ("MTB", (2025, 1, 1), 50.0)).withColumnRenamed("y", "yhat")
    plans = rows(("MTB", (2024, 1, 5), 2.0), ("MTB", (2024, 12, 5), 6.0), ("Other", (2024, 1, 5), 9.0))
    found = {(r.area, r.month.month): r for r in review.year_outlook(series, forecast, plans, as_of).collect()}
    assert set(found) == {(a, m) for a in ("MTB", "New") for m in range(1, 13)}
    values = lambda area, month: tuple(found[area, month])[3:]
    assert values("MTB", 1) == (3.0, 0.0, 3.0, 2.0, 3.0, 2.0, 1.0)
    assert values("MTB", 10) == (4.0, 10.0, 14.0, 0.0, 17.0, 2.0, 15.0)
    assert values("MTB", 12) == (0.0, -3.0, -3.0, 6.0, 14.0, 8.0, 6.0)
    # Without a model the months after September are open, and so are their sums.
    assert values("New", 9) == (5.0, 0.0, 5.0, 0.0, 5.0, 0.0, 5.0)
    assert values("New", 10) == (0.0, None, None, 0.0, None, 0.0, None)


def ticket(ticket_id, tonase, product="Mine Brand", area="MTB", jenis="Real", tanggal="2024-01-02", hour=0):
    return ticket_id, tanggal, tonase, jenis, product, area, dt.datetime(2024, 1, 3, hour)


def tickets(spark, rows):
    columns = ["ticket_id", "tanggal", "tonase", "jenis", "product_type_name", "loc_src_area_name", "loaded_at"]
    return spark.createDataFrame(rows, "ticket_id long, tanggal string, tonase double, jenis string, product_type_name string, "
                                       "loc_src_area_name string, loaded_at timestamp_ntz").select(*columns)


def test_daily_plans_count_unknown_areas_in_the_total(spark):
    rows = [ticket(1, 5.0, jenis="Plan"), ticket(2, 7.0, jenis="Plan", area=None), ticket(3, 2.0, jenis="Plan", area="All Area"),
            ticket(4, None, jenis="Plan"), ticket(5, 9.0)]
    assert {r.area: r.y for r in review.daily_plans(tickets(spark, rows)).collect()} == {"MTB": 5.0, "All Area": 14.0}


def test_plan_days_are_parsed_once_per_text(spark):
    plan = review.daily_plans(tickets(spark, [ticket(1, 5.0, jenis="Plan")]))._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.rpartition("Aggregate [")
    assert "MM/dd/yyyy" in above and "MM/dd/yyyy" not in below


def test_exact_median(spark):
    rng = np.random.default_rng(4)
    groups = {"odd": rng.lognormal(3, 2, 1001), "even": rng.lognormal(3, 2, 1000), "ties": np.repeat([1.0, 2.0, 50.0], [400, 400, 1]),
              "split": np.array([1.0, 1000.0]), "one": np.array([3.5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [("odd", None), ("odd", float("nan")), ("odd", 0.0), ("none", None)]
    found = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert found == {g: statistics.median(map(float, values)) for g, values in groups.items()}


def test_outliers_count_the_latest_version_and_ignore_the_unit(spark):
    rows = [ticket(i, 20.0 + i) for i in range(10)] + [ticket(20, 3000.0), ticket(21, -3000.0, area=None, tanggal="TBD"), ticket(22, 3000.0, "Waste"),
                                                       ticket(23, 9000.0), ticket(23, 25.0, hour=5), ticket(24, float("nan")), ticket(25, None)]
    found = {r.ticket_id: r for r in tonnage_outliers(tickets(spark, rows + rows[:12])).collect()}
    typical = statistics.median([20.0 + i for i in range(10)] + [3000.0, 3000.0, 25.0])
    assert set(found) == {20, 21}
    assert tuple(found[21]) == (21, "Coal", None, "TBD", -3000.0, typical, 3000.0 / typical)
    doubled = {r.ticket_id: r.ratio for r in tonnage_outliers(tickets(spark, rows).withColumn("tonase", F.col("tonase") * 2)).collect()}
    assert doubled == {i: r.ratio for i, r in found.items()}
