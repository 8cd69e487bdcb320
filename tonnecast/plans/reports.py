"""The two reporting jobs: the monthly KPI report and the daily production report.

Both follow one plan, keyed by series so that it runs the same for ten
series or millions: build series -> route each to its spec -> backtest the
spec's grid on a time split -> pick the lowest holdout SMAPE -> refit the
winner on all rows -> stack actuals, model rows and plans -> round, stamp ->
replace the report table in one commit.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonnecast.functions import labels as L
from tonnecast.functions import parse_day, round_half_even
from tonnecast.functions.metrics import exact_sum
from tonnecast.operators import forecasting as FC
from tonnecast.operators import reshape, scoring
from tonnecast.operators.reconcile import reconcile
from tonnecast.operators import series as S
from tonnecast.plans.tuning import model_and_refit_inputs, model_inputs
from tonnecast.session import cut_lineage, job_folder
from tonnecast.sources import schemas, sinks, tables

log = logging.getLogger(__name__)

# Run stamps used when none is given, so that reruns of a report are identical.
MONTHLY_RUN_TS = dt.datetime(2024, 10, 1, 6, 0, 0)
DAILY_RUN_TS = dt.datetime(2024, 10, 21, 6, 0, 0)

MONTHLY_KEYS = ["kpi"]
DAILY_KEYS = ["kategori", "area"]


def _require_columns(df: DataFrame, schema) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"report lacks required columns {missing}")


def _log_failures(failures: DataFrame, label: str, keys: tuple[str, ...], sample: int = 20) -> None:
    """Log how many series have no model, with the first few and their messages."""
    failures = failures.persist()
    total = failures.count()
    if total:
        log.warning("%d series have no model; first %d:", total, min(total, sample))
        for row in failures.limit(sample).collect():
            log.warning("no model for " + label + ": %s", *[row[k] for k in keys], row["message"])
    failures.unpersist()


def fit_failures(scores: DataFrame, winners: DataFrame, fits: DataFrame, keys: list[str]) -> DataFrame:
    """Series without a forecast, each with a message.

    Either no candidate won, or the winner failed when it was refitted on all rows.
    """
    first_err = F.min_by("error", F.when(F.col("error").isNotNull(), F.col("candidate_id")))
    untuned = (scores.groupBy(*keys).agg(first_err.alias("message"),
                                         F.count(F.when(F.col("error").isNotNull(), 1)).alias("candidates_failed"))
               .join(winners.select(*keys), keys, "left_anti"))
    return untuned.unionByName(fits.where(F.col("error").isNotNull()).select(
        *keys, F.concat(F.lit("refit: "), "error").alias("message"), F.lit(1).cast("long").alias("candidates_failed")))


def monthly_report_rows(facts: DataFrame, grid: DataFrame, holidays: DataFrame | None = None,
                        run_ts: dt.datetime = MONTHLY_RUN_TS):
    """Rows of the monthly KPI report and the table of KPIs whose fits all failed.

    Per KPI with n dates: n ``actual`` rows and n + 12 rows each of
    ``forecast``, ``lower bound`` and ``upper bound``; then the non-actual
    scenario sums with their own stamps. Model and actual rows carry
    ``run_ts`` in both stamps; amounts are rounded half to even at 2 places.
    """
    keys = MONTHLY_KEYS
    # The series feed the backtest, the refit and the actual rows: materialise them once.
    series = cut_lineage(S.kpi_monthly_series(facts))
    routed, cands, refit_cands = model_and_refit_inputs(series, grid, keys, "monthly")
    scores = FC.backtest(series, routed, cands, keys, holidays)
    winners = scoring.best_candidate(scores, keys)
    fits = FC.refit(series, winners, routed, refit_cands, keys, holidays)
    # Model rows come from the fits only, so a KPI without a winner keeps just its actuals.
    model = reshape.forecast_unpivot(fits.where(F.col("error").isNull()), keys, places=2, with_actual=False)
    actual = series.select(*keys, "ds", F.lit(L.MONTHLY_ACTUAL).alias("tipe"),
                           round_half_even(F.col("y"), 2).alias("amount"))
    long = model.unionByName(actual)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    modelled = long.select(F.col("ds").alias("Date"), F.col("kpi").alias("BreakDown"), "tipe", "amount",
                           ts.alias("last_updated"), ts.alias("Updated_Date"))
    report = modelled.unionByName(S.kpi_scenario_sums(facts, places=2))
    _require_columns(report, schemas.MONTHLY_REPORT)
    return report.select(*schemas.MONTHLY_REPORT.fieldNames()), fit_failures(scores, winners, fits, keys)


def monthly_kpi_report(spark: SparkSession, data_dir: str, target: str | None = None,
                       run_ts: dt.datetime = MONTHLY_RUN_TS) -> DataFrame:
    """Build the monthly KPI report and replace the report table with it.

    Returns the committed table. KPIs whose fits all fail are logged and
    keep their actual rows.
    """
    facts = tables.kpi_facts(spark, data_dir)
    report, failures = monthly_report_rows(facts, tables.model_grid(spark, data_dir), run_ts=run_ts)
    _log_failures(failures, "KPI %s", ("kpi",))
    target = target or job_folder(spark, "monthly_kpi_report", "table")
    staged = job_folder(spark, "monthly_kpi_report", "candidate")
    report.write.mode("overwrite").parquet(staged)
    written = replace_checked(spark.read.parquet(staged), facts, target, run_ts)
    log.info("monthly report: %d rows written", written)
    return sinks.read_report_table(spark, target)


def _same_amount(one: Column, other: Column) -> Column:
    """Whether two amounts differ by no more than the order of their sums can explain."""
    return one.eqNullSafe(other) | F.coalesce(F.abs(one - other) <= 1e-9 * F.greatest(F.abs(one), F.abs(other)), F.lit(False))


def monthly_report_row_check(report: DataFrame, facts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Check a monthly report against its row-count law, its actual rows and its scenario rows.

    Rows with ``run_ts`` in both stamps are the run's own; all others are
    scenario rows, the mart's lower-case ``actual`` scenario included. One row per
    BreakDown: the run's actual and model rows, the expected model rows
    ``3 (n_actual + 12)`` when there are any, whether every actual amount equals the
    rounded consolidated series value, whether the scenario rows are exactly
    the mart's scenario sums, and ``ok``.
    """
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    own = F.col("last_updated").eqNullSafe(stamp) & F.col("Updated_Date").eqNullSafe(stamp)
    series = S.kpi_monthly_series(facts).select(
        F.col("kpi").alias("BreakDown"), F.col("ds").alias("Date"), round_half_even(F.col("y"), 2).alias("_exp"))
    is_actual = F.col("tipe") == L.MONTHLY_ACTUAL
    count_if = lambda mark: F.count(F.when(mark, 1))
    run = (report.where(own).join(series, ["BreakDown", "Date"], "left").groupBy("BreakDown").agg(
        count_if(is_actual).alias("n_actual"),
        count_if(F.col("tipe").isin(L.MONTHLY_FORECAST, L.MONTHLY_LOWER, L.MONTHLY_UPPER)).alias("n_model"),
        F.bool_and(~is_actual | (F.col("_exp").isNotNull() & _same_amount(F.col("amount"), F.col("_exp")))).alias("actual_ok")))
    keys = ["BreakDown", "Date", "tipe", "last_updated", "Updated_Date"]
    there = report.where(~own).select(*keys, F.col("amount").alias("_is"), F.lit(None).cast("double").alias("_exp"), F.lit(1).alias("_n"))
    wanted = S.kpi_scenario_sums(facts).select(*keys, F.lit(None).cast("double").alias("_is"), F.col("amount").alias("_exp"), F.lit(0).alias("_n"))
    scenario = (there.unionByName(wanted).groupBy(*keys)
                .agg(((F.sum("_n") == 1) & (F.count(F.lit(1)) == 2)
                      & _same_amount(F.max("_is"), F.max("_exp"))).alias("_ok"))
                .groupBy("BreakDown").agg(F.bool_and(F.coalesce("_ok", F.lit(False))).alias("scenario_ok")))
    expected = F.when(F.col("n_model") > 0, F.lit(3) * (F.col("n_actual") + 12)).otherwise(0).cast("long")
    zero, true = F.lit(0).cast("long"), F.lit(True)
    return (report.select("BreakDown").distinct().join(run, "BreakDown", "left").join(scenario, "BreakDown", "left")
            .select("BreakDown", F.coalesce("n_actual", zero).alias("n_actual"), F.coalesce("n_model", zero).alias("n_model"),
                    F.coalesce("actual_ok", true).alias("actual_ok"), F.coalesce("scenario_ok", true).alias("scenario_ok"))
            .withColumn("expected_model", expected)
            .withColumn("ok", F.col("actual_ok") & F.col("scenario_ok") & (F.col("n_model") == F.col("expected_model")))
            .select("BreakDown", "n_actual", "n_model", "expected_model", "actual_ok", "scenario_ok", "ok"))


def monthly_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row check of a freshly built monthly report (before it would replace the table)."""
    facts = tables.kpi_facts(spark, data_dir)
    report, _ = monthly_report_rows(facts, tables.model_grid(spark, data_dir))
    path = job_folder(spark, "monthly_report_row_check", "candidate")
    report.write.mode("overwrite").parquet(path)
    return monthly_report_row_check(spark.read.parquet(path), facts, MONTHLY_RUN_TS)


def replace_checked(report: DataFrame, facts: DataFrame, target: str, run_ts: dt.datetime) -> int:
    """Replace the monthly table only when every BreakDown passes the row check."""
    bad = monthly_report_row_check(report, facts, run_ts).where(~F.col("ok")).limit(5).collect()
    if bad:
        raise sinks.ReportTableError(f"monthly report fails its row check: {[r.asDict() for r in bad]}")
    return sinks.replace_report_table(report, target)


def monthly_report_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the monthly report table in one commit; one row with the rows written."""
    facts = tables.kpi_facts(spark, data_dir)
    report, _ = monthly_report_rows(facts, tables.model_grid(spark, data_dir))
    target = target or job_folder(spark, "monthly_report_replace", "table")
    written = replace_checked(report, facts, target, MONTHLY_RUN_TS)
    return spark.createDataFrame([(written,)], "rows_written bigint")


def daily_series(facts: DataFrame, start: dt.date = S.DAILY_START, as_of: dt.date = S.DAILY_AS_OF) -> DataFrame:
    """The daily report's series: the four modelled areas per category and the Coal total."""
    return S.daily_model_series(facts, start, as_of, areas=L.MODELLED_AREAS, total_categories=("Coal",))


def daily_report_rows(facts: DataFrame, grid: DataFrame, holidays: DataFrame,
                      run_ts: dt.datetime = DAILY_RUN_TS, start: dt.date = S.DAILY_START,
                      as_of: dt.date = S.DAILY_AS_OF):
    """Rows of the daily production report and the table of series whose fits all failed.

    Per series with n days: n ``Actual`` rows, n + 300 ``Forecast`` rows and
    one ``Smape`` row; then every plan row plus one All Area plan per
    category and day. Tonnage is rounded half to even at 3 places and every
    row is stamped with ``run_ts``.
    """
    keys = DAILY_KEYS
    # Tickets without a readable day fall out of the series; the scan that builds it counts them.
    unread = Observation()
    seen = (facts.select("tanggal", "tonase", "jenis", "product_type_name", "loc_src_area_name")
            .observe(unread, F.count_if(parse_day(F.col("tanggal")).isNull()).alias("tickets")))
    series = cut_lineage(daily_series(seen, start, as_of))
    if unread.get["tickets"]:
        log.warning("%d tickets have a day that does not parse", unread.get["tickets"])
    routed, cands = model_inputs(series, grid, keys, "daily")
    scores = FC.backtest(series, routed, cands, keys, holidays)
    winners = scoring.best_candidate(scores, keys)
    fits = FC.refit(series, winners, routed, cands, keys, holidays, bounds=False)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    forecast = fits.where(F.col("error").isNull()).select(
        F.col("ds").alias("tanggal"), F.lit(L.DAILY_FORECAST).alias("jenis"), "kategori",
        F.col("area").alias("loc_src_Area_Name"), F.col("yhat").alias("tonase"))
    actual = series.select(F.col("ds").alias("tanggal"), F.lit(L.DAILY_ACTUAL).alias("jenis"), "kategori",
                           F.col("area").alias("loc_src_Area_Name"), F.col("y").alias("tonase"))
    # A winner whose refit fails has no forecast that its score could describe.
    refitted = winners.join(fits.where(F.col("error").isNull()), keys, "left_semi")
    score_rows = reshape.daily_score_rows(refitted, run_ts).drop("last_update")
    plans = S.production_plan_rows(facts, start)
    report = (forecast.unionByName(actual).unionByName(score_rows).unionByName(plans)
              .withColumn("tonase", round_half_even(F.col("tonase"), 3))
              .withColumn("last_update", ts))
    _require_columns(report, schemas.DAILY_REPORT)
    return report.select(*schemas.DAILY_REPORT.fieldNames()), fit_failures(scores, winners, fits, keys)


def daily_production_report(spark: SparkSession, data_dir: str, target: str | None = None,
                            run_ts: dt.datetime = DAILY_RUN_TS) -> DataFrame:
    """Build the daily production report and replace the report table with it.

    Returns the committed table. Tickets whose day does not parse are counted
    in the log, and so are series without a forecast.
    """
    facts = tables.production_facts(spark, data_dir)
    report, failures = daily_report_rows(facts, tables.model_grid(spark, data_dir),
                                         tables.holiday_calendar(spark, data_dir), run_ts)
    _log_failures(failures, "%s / %s", ("kategori", "area"))
    target = target or job_folder(spark, "daily_production_report", "table")
    written = sinks.replace_report_table(report, target)
    log.info("daily report: %d rows written", written)
    return sinks.read_report_table(spark, target)


def daily_report_truncate_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the daily report into an existing table, keeping its definition; one row with the count."""
    facts = tables.production_facts(spark, data_dir)
    report, _ = daily_report_rows(facts, tables.model_grid(spark, data_dir), tables.holiday_calendar(spark, data_dir))
    if target is None:
        # Without a table of the caller's the job loads one of its own; a named table must exist.
        target = job_folder(spark, "daily_report_truncate_load", "table")
        sinks.create_report_table(spark, target, schemas.DAILY_REPORT, not_null=("tanggal", "jenis", "kategori"))
    written = sinks.truncate_load(report, target)
    return spark.createDataFrame([(written,)], "rows_written bigint")


def report_csv_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the daily production report as a CSV snapshot; one row with the data lines."""
    facts = tables.production_facts(spark, data_dir)
    report, _ = daily_report_rows(facts, tables.model_grid(spark, data_dir), tables.holiday_calendar(spark, data_dir))
    path = path or job_folder(spark, "report_csv_snapshot", "csv")
    written = sinks.csv_snapshot(report, path)
    return spark.createDataFrame([(written,)], "rows_written bigint")


def daily_score_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DAILY_RUN_TS) -> DataFrame:
    """Smape rows of the daily report: each series' winning holdout score."""
    facts = tables.production_facts(spark, data_dir)
    series = cut_lineage(daily_series(facts))
    routed, cands = model_inputs(series, tables.model_grid(spark, data_dir), DAILY_KEYS, "daily")
    scores = FC.backtest(series, routed, cands, DAILY_KEYS, tables.holiday_calendar(spark, data_dir))
    return reshape.daily_score_rows(scoring.best_candidate(scores, DAILY_KEYS), run_ts)


def daily_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of daily holdout actuals inside the winner's bounds, refitted on the training part.

    The daily twin of the monthly interval check: each report series' winning
    candidate is refitted on its first 90% of days, forecasts the holdout
    with its published width, and the holdout days are paired by position.
    """
    facts = tables.production_facts(spark, data_dir)
    holidays = tables.holiday_calendar(spark, data_dir)
    series = cut_lineage(daily_series(facts))
    routed, cands = model_inputs(series, tables.model_grid(spark, data_dir), DAILY_KEYS, "daily")
    winners = scoring.best_candidate(FC.backtest(series, routed, cands, DAILY_KEYS, holidays), DAILY_KEYS)
    return FC.holdout_coverage(series, winners, routed, cands, DAILY_KEYS, holidays)


def area_forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and day, the area forecasts of the daily report summed against its All Area forecast.

    The report models the total and each area on their own, so they need not
    add up; this shows by how much they differ, for days where both exist.
    """
    facts = tables.production_facts(spark, data_dir)
    report, _ = daily_report_rows(facts, tables.model_grid(spark, data_dir), tables.holiday_calendar(spark, data_dir))
    fc = cut_lineage(report.where(F.col("jenis") == L.DAILY_FORECAST)
                     .select("kategori", F.col("tanggal").alias("ds"), "loc_src_Area_Name", "tonase"))
    out = reconcile(fc.where(F.col("loc_src_Area_Name") != L.ALL_AREA),
                    fc.where(F.col("loc_src_Area_Name") == L.ALL_AREA), ["kategori", "ds"], "tonase")
    return out.select("kategori", "ds", F.col("parts").alias("areas"), F.col("part_sum").alias("area_sum"),
                      F.col("total").alias("all_area"), "gap", "gap_pct")


def forecast_plan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, area and day after the last actual, the daily report's forecast against its plan.

    The report keeps repeated plan rows apart, so plans are summed per
    category, area and day first (map-side, before the shuffle). Only days
    with both a forecast and a plan are returned; ``gap_pct`` is the gap in
    percent of the plan, null when the plan is 0.
    """
    facts = tables.production_facts(spark, data_dir)
    report, _ = daily_report_rows(facts, tables.model_grid(spark, data_dir), tables.holiday_calendar(spark, data_dir))
    keys = ["kategori", "area"]
    rows = cut_lineage(report.where(F.col("jenis").isin(L.DAILY_ACTUAL, L.DAILY_FORECAST, L.DAILY_PLAN))
                       .select("kategori", F.col("loc_src_Area_Name").alias("area"), F.col("tanggal").alias("ds"),
                               "jenis", "tonase"))
    last = rows.where(F.col("jenis") == L.DAILY_ACTUAL).groupBy(*keys).agg(F.max("ds").alias("_last"))
    forecast = (rows.where(F.col("jenis") == L.DAILY_FORECAST).join(last, keys)
                .where(F.col("ds") > F.col("_last")).select(*keys, "ds", F.col("tonase").alias("forecast")))
    plan = (rows.where(F.col("jenis") == L.DAILY_PLAN).groupBy(*keys, "ds")
            .agg(exact_sum(F.col("tonase")).alias("plan"), F.count(F.lit(1)).alias("plan_rows")))
    gap = F.col("forecast") - F.col("plan")
    return (forecast.join(plan, [*keys, "ds"])
            .select(*keys, "ds", "forecast", "plan", "plan_rows", gap.alias("gap"),
                    F.when(F.col("plan") != 0, F.lit(100.0) * gap / F.abs(F.col("plan"))).alias("gap_pct")))
