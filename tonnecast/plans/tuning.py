"""Grid backtests, winners and refits of the consolidated monthly KPI series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.operators import forecasting as FC
from tonnecast.operators import grid as G
from tonnecast.operators import scenarios, scoring
from tonnecast.operators import series as S
from tonnecast.session import cut_lineage
from tonnecast.sources import tables

KEYS = ["kpi"]
ROUTE_FIELDS = ("split_fraction", "holdout_align", "horizon", "horizon_unit", "holidays_country", "interval_width")


def routed_specs(series_keys: DataFrame, grid: DataFrame, keys: list[str], job: str,
                 kpi_col: str = "kpi") -> DataFrame:
    """Each series' spec id and the spec settings the fit plan needs."""
    if job == "daily":
        routed = G.route_daily_series(series_keys, grid, job)
    else:
        routed = G.route_monthly_series(series_keys.select(*keys).distinct(), grid, kpi_col, job)
    settings = grid.select("spec_id", "model", *ROUTE_FIELDS)
    return routed.where(F.col("spec_id").isNotNull()).join(settings, "spec_id")


def model_inputs(series: DataFrame, grid: DataFrame, keys: list[str], job: str, refit: bool = False,
                 kpi_col: str = "kpi"):
    """``(routed, candidates)`` for a series table and the grid rows of ``job``.

    ``routed`` has one row per series with its spec and settings, ``candidates``
    one row per spec (see :func:`~tonnecast.operators.forecasting.candidate_sets`).
    """
    routed = routed_specs(series.select(*keys).distinct(), grid, keys, job, kpi_col)
    return routed, FC.candidate_sets(G.spec_candidates(grid.where(F.col("job") == job)), refit=refit)


def model_and_refit_inputs(series: DataFrame, grid: DataFrame, keys: list[str], job: str, kpi_col: str = "kpi"):
    """``(routed, tuning candidates, refit candidates)``, see :func:`model_inputs`."""
    routed, cands = model_inputs(series, grid, keys, job, kpi_col=kpi_col)
    return routed, cands, model_inputs(series, grid, keys, job, refit=True, kpi_col=kpi_col)[1]


def _monthly(spark: SparkSession, data_dir: str):
    series = cut_lineage(S.kpi_monthly_series(tables.kpi_facts(spark, data_dir)))
    grid = tables.model_grid(spark, data_dir)
    return series, grid


def monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    series, grid = _monthly(spark, data_dir)
    routed, cands = model_inputs(series, grid, KEYS, "monthly")
    return FC.backtest(series, routed, cands, KEYS)


def param_grid_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec's numbered parameter candidates."""
    return G.param_grid_expand(tables.model_grid(spark, data_dir))


def grid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout SMAPE of every grid candidate of every consolidated KPI series."""
    return monthly_scores(spark, data_dir)


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's holdout score per KPI with its rank and the winner marked."""
    scores = monthly_scores(spark, data_dir).select("kpi", "candidate_id", "smape", "error")
    return scoring.tuning_report(scores, KEYS)


def refit_best(spark: SparkSession, data_dir: str, interval_width: float | None = None) -> DataFrame:
    """Each KPI's winner refitted on all rows: history plus 12 months with bounds.

    The bounds have the width that the model grid gives each KPI, unless
    ``interval_width`` sets one for all.
    """
    series, grid = _monthly(spark, data_dir)
    if interval_width is not None:
        grid = grid.withColumn("interval_width", F.lit(interval_width))
    routed, cands, refit_cands = model_and_refit_inputs(series, grid, KEYS, "monthly")
    scores = FC.backtest(series, routed, cands, KEYS)
    winners = scoring.best_candidate(scores, KEYS)
    fits = FC.refit(series, winners, routed, refit_cands, KEYS)
    return fits.where(F.col("error").isNull()).select("kpi", "ds", "candidate_id", "yhat", "lower", "upper")


def kpi_forecast_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI's forecast for the months after its last actual against the newest plan versions.

    One row per KPI, month and plan scenario (Budget, Outlook) that has both a
    forecast from :func:`refit_best` and a plan: the forecast with its 95%
    bounds, the plan amount and version, the gap in units and in percent of
    the plan (null when the plan is 0), and whether the plan lies inside the
    forecast's bounds.
    """
    facts = tables.kpi_facts(spark, data_dir)
    last = S.kpi_monthly_series(facts).groupBy("kpi").agg(F.max("ds").alias("_last"))
    forecast = (cut_lineage(refit_best(spark, data_dir, interval_width=0.95)).join(last, "kpi")
                .where(F.col("ds") > F.col("_last")).select("kpi", "ds", "yhat", "lower", "upper"))
    plan = scenarios.plan_version_latest(facts).select("kpi", "ds", F.col("tipe").alias("scenario"),
                                                       "version", F.col("amount").alias("plan"))
    gap = F.col("yhat") - F.col("plan")
    return (forecast.join(plan, ["kpi", "ds"])
            .select("kpi", "ds", "scenario", "version", F.col("yhat").alias("forecast"), "lower", "upper",
                    "plan", gap.alias("gap"),
                    F.when(F.col("plan") != 0, F.lit(100.0) * gap / F.abs(F.col("plan"))).alias("gap_pct"),
                    F.col("plan").between(F.col("lower"), F.col("upper")).alias("plan_inside")))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of holdout actuals inside the winner's bounds when refitted on the training part."""
    series, grid = _monthly(spark, data_dir)
    routed, cands, refit_cands = model_and_refit_inputs(series, grid, KEYS, "monthly")
    winners = scoring.best_candidate(FC.backtest(series, routed, cands, KEYS), KEYS)
    return FC.holdout_coverage(series, winners, routed, refit_cands, KEYS)


def _sarima_winners(spark: SparkSession, data_dir: str):
    series, grid = _monthly(spark, data_dir)
    routed, cands = model_inputs(series, grid, KEYS, "monthly")
    routed = routed.where(F.col("model") == "sarima")
    winners = scoring.best_candidate(FC.backtest(series, routed, cands, KEYS), KEYS)
    return series, routed, cands, winners


def sarima_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned seasonal ARIMA order of each sarima-routed KPI, refitted on all rows."""
    series, routed, cands, winners = _sarima_winners(spark, data_dir)
    return FC.refit(series, winners, routed, cands, KEYS).where(F.col("error").isNull())


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month point forecasts of the tuned seasonal ARIMA of each sarima KPI."""
    return sarima_fits(spark, data_dir).where(F.col("step") > 0).select("kpi", "step", "ds", "yhat")


def sarima_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step in-sample predictions with 95% bounds of the tuned seasonal ARIMA."""
    return (sarima_fits(spark, data_dir).where(F.col("step") == 0)
            .select("kpi", "ds", "yhat", "lower", "upper", "startup"))


def sarima_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month forecasts of the tuned seasonal ARIMA with Gaussian 95% bounds."""
    return (sarima_fits(spark, data_dir).where(F.col("step") > 0)
            .select("kpi", "step", "ds", "yhat", "lower", "upper"))


def trend_season_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of each trend-and-seasonality KPI's first grid candidate, history and 12 months."""
    series, grid = _monthly(spark, data_dir)
    routed, cands = model_inputs(series, grid, KEYS, "monthly", refit=True)
    routed = routed.where(F.col("model") == "trend_season")
    first = routed.select(*KEYS, F.lit(0).alias("candidate_id"))
    fits = FC.refit(series, first, routed, cands, KEYS)
    return (fits.where(F.col("error").isNull())
            .join(routed.select(*KEYS, F.col("interval_width").alias("width")), KEYS)
            .select("kpi", "ds", "step", "yhat", "lower", "upper", "width"))
