"""How far forecasts can be trusted, how they move between runs, and what year they add up to."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonnecast.functions import labels as L
from tonnecast.functions.metrics import smape_term
from tonnecast.operators import forecasting as FC
from tonnecast.operators import scoring
from tonnecast.operators import series as S
from tonnecast.plans.many_series import forecast_all
from tonnecast.plans.tuning import model_and_refit_inputs
from tonnecast.session import cut_lineage, job_folder
from tonnecast.sources import tables

log = logging.getLogger(__name__)

DAILY_KEYS = ["kategori", "area"]
MONTHLY_RUNS = (dt.datetime(2024, 9, 20), dt.datetime(2024, 10, 20))


def _report(failures: DataFrame, path: str, what: str, sample: int = 20) -> None:
    """Write ``failures`` as a table, and log their number and the first few."""
    failures.write.mode("overwrite").parquet(path)
    written = failures.sparkSession.read.schema(failures.schema).parquet(path)
    total = written.count()
    if total:
        log.warning("%d %s; all at %s", total, what, path)
        for row in written.limit(sample).collect():
            log.warning("%s", ", ".join(str(value) for value in row))


def _all_daily_series(facts: DataFrame, as_of: dt.date = S.DAILY_AS_OF) -> DataFrame:
    """Every category and area, and the Coal total."""
    return cut_lineage(S.daily_model_series(facts, as_of=as_of, areas=None, total_categories=("Coal",)))


def cross_validated(series: DataFrame, grid: DataFrame, holidays: DataFrame, winners: DataFrame | None = None):
    """Forecasts of each daily series' winner at past cut-offs, and the fits that failed.

    The winner is the candidate that the series' holdout picks, unless ``winners``
    names it. See :func:`tonnecast.operators.forecasting.past_forecasts`.
    """
    keys = DAILY_KEYS
    routed, cands, refit_cands = model_and_refit_inputs(series, grid, keys, "daily")
    if winners is None:
        winners = cut_lineage(scoring.best_candidate(FC.backtest(series, routed, cands, keys, holidays), keys))
    past = FC.past_forecasts(series, winners, routed, refit_cands, keys, holidays)
    return (past.where(F.col("error").isNull())
            .select(*keys, "cutoff", "ds", F.col("step").alias("lead"), "y", "yhat", "naive", "candidate_id"),
            past.where(F.col("error").isNotNull()).select(*keys, "cutoff", F.col("error").alias("message")))


def daily_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily series' winner at several past cut-offs: its 300-day forecast beside what came, and beside the last value.

    Writes the SMAPE of both per series and lead, over all cut-offs, as a table,
    and another of the fits that failed.
    """
    series = _all_daily_series(tables.production_facts(spark, data_dir))
    found, failures = cross_validated(series, tables.model_grid(spark, data_dir), tables.holiday_calendar(spark, data_dir))
    folder = job_folder(spark, "daily_cross_validation", "current")
    score = lambda forecast: F.lit(100.0) * F.avg(smape_term(F.col("y"), F.col(forecast)))
    (found.groupBy(*DAILY_KEYS, "lead").agg(score("yhat").alias("smape"), score("naive").alias("naive_smape"), F.count(F.lit(1)).alias("cutoffs"))
     .write.mode("overwrite").parquet(f"{folder}/scores"))
    _report(failures, f"{folder}/failures", "cut-offs whose fit failed")
    return found


def forecasts_as_known(facts: DataFrame, grid: DataFrame, runs: tuple[dt.datetime, ...]):
    """Series, forecasts and failures of the monthly job as it would have run at each of ``runs``.

    A run knows the rows loaded before it: by ``last_updated``, or
    ``updated_date`` where that is null. Rows with neither are left out. Each
    result has the column ``run``.
    """
    loaded = F.coalesce("last_updated", "updated_date")
    known = [S.kpi_monthly_series(facts.where(loaded < F.lit(run).cast("timestamp_ntz"))).withColumn("run", F.lit(run).cast("timestamp_ntz"))
             for run in runs]
    series = cut_lineage(reduce(DataFrame.unionByName, known))
    forecast, failures = forecast_all(series, grid, ["run", "kpi"], "monthly", bounds=False)
    last = series.groupBy("run", "kpi").agg(F.max("ds").alias("_last"))
    future = forecast.join(last, ["run", "kpi"]).where(F.col("ds") > F.col("_last"))
    return series, future.select("run", "kpi", "ds", F.col("yhat").alias("forecast"), "candidate_id"), failures


def write_history(forecasts: DataFrame, path: str) -> DataFrame:
    """Add forecasts to the history table at ``path``; those of a run that is there already are replaced."""
    label = F.date_format("run", "yyyy-MM-dd'T'HHmmss")
    (forecasts.withColumn("run_label", label).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_label").parquet(path))
    return forecasts.sparkSession.read.schema(forecasts.schema).parquet(path)


def forecast_revision(series: DataFrame, forecasts: DataFrame, previous: dt.datetime, current: dt.datetime) -> DataFrame:
    """How each forecast of the ``previous`` run moved: against the actual where the ``current`` run knows it, else against its forecast."""
    of = lambda df, run, value, name: df.where(F.col("run") == F.lit(run).cast("timestamp_ntz")).select("kpi", "ds", F.col(value).alias(name))
    change = F.coalesce("actual", "current") - F.col("previous")
    return (of(forecasts, previous, "forecast", "previous")
            .join(of(series, current, "y", "actual"), ["kpi", "ds"], "left")
            .join(of(forecasts, current, "forecast", "current"), ["kpi", "ds"], "left")
            .select("kpi", "ds", "previous", "actual", "current", change.alias("change"),
                    F.when(F.col("previous") != 0, F.lit(100.0) * change / F.abs("previous")).alias("change_pct")))


def monthly_forecast_revision(spark: SparkSession, data_dir: str, runs: tuple[dt.datetime, dt.datetime] = MONTHLY_RUNS,
                              history: str | None = None) -> DataFrame:
    """How the monthly forecasts moved between two runs, each with the facts known at its time.

    The forecasts of both runs go to the ``history`` table (one of the job's own by default).
    """
    series, forecasts, failures = forecasts_as_known(tables.kpi_facts(spark, data_dir), tables.model_grid(spark, data_dir), runs)
    kept = write_history(forecasts, history or job_folder(spark, "monthly_forecast_revision", "history"))
    _report(failures, job_folder(spark, "monthly_forecast_revision", "failures"), "KPIs without a forecast")
    return forecast_revision(series, kept, *runs)


def year_outlook(series: DataFrame, forecast: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Tonnage of the year of ``as_of`` by series and month: so far, still expected, and planned.

    ``series`` holds observed days (``y``), ``forecast`` predicted ones (``yhat``)
    and ``plans`` planned tonnage by category, area and day (``y``). The
    forecast of a month reaching past ``as_of`` is null for a series without any
    forecast, and so is every sum that it enters.
    """
    keys, first = DAILY_KEYS, dt.date(as_of.year, 1, 1)
    month = F.trunc("ds", "MM").alias("month")
    by_month = lambda df, value, name: df.where(F.year("ds") == as_of.year).groupBy(*keys, month).agg(F.sum(value).alias(name))
    modelled = forecast.select(*keys).distinct().withColumn("_modelled", F.lit(True))
    months = series.select(*keys).distinct().join(modelled, keys, "left").withColumn(
        "month", F.explode(F.sequence(F.lit(first), F.lit(first.replace(month=12)), F.expr("INTERVAL 1 MONTH"))))
    unknown = (F.last_day("month") > F.lit(as_of)) & F.col("_modelled").isNull()
    rows = (months.join(by_month(series, "y", "actual"), [*keys, "month"], "left")
            .join(by_month(forecast.where(F.col("ds") > F.lit(as_of)), "yhat", "forecast"), [*keys, "month"], "left")
            .join(by_month(plans, "y", "plan"), [*keys, "month"], "left")
            .select(*keys, "month", F.coalesce("actual", F.lit(0.0)).alias("actual"),
                    F.when(~unknown, F.coalesce("forecast", F.lit(0.0))).alias("forecast"), F.coalesce("plan", F.lit(0.0)).alias("plan"))
            .withColumn("outlook", F.col("actual") + F.col("forecast")))
    so_far = Window.partitionBy(*keys).orderBy("month")
    return (rows.withColumns({"outlook_ytd": F.when(F.bool_and(F.col("outlook").isNotNull()).over(so_far), F.sum("outlook").over(so_far)),
                              "plan_ytd": F.sum("plan").over(so_far)})
            .select(*keys, "month", "actual", "forecast", "outlook", "plan", "outlook_ytd", "plan_ytd",
                    (F.col("outlook_ytd") - F.col("plan_ytd")).alias("gap_ytd")))


def daily_plans(facts: DataFrame, start: dt.date = S.DAILY_START) -> DataFrame:
    """Planned tonnage per category, area and day, with a total over every area, unknown ones included."""
    sums = S.daily_sums(facts, L.TICKET_PLAN, start)
    # Each sum goes to its own area, if that is known, and to the total.
    own = F.when(F.col("area") != L.ALL_AREA, F.col("area"))
    return (sums.select("kategori", F.explode(F.array(own, F.lit(L.ALL_AREA))).alias("area"), "ds", "y").where(F.col("area").isNotNull())
            .groupBy("kategori", "area", "ds").agg(F.sum("y").alias("y")))


def production_year_outlook(spark: SparkSession, data_dir: str, as_of: dt.date = S.DAILY_AS_OF) -> DataFrame:
    """Expected full-year tonnage per category and area, month by month and cumulated, against plan."""
    facts = tables.production_facts(spark, data_dir)
    series = _all_daily_series(facts, as_of)
    forecast, failures = forecast_all(series, tables.model_grid(spark, data_dir), DAILY_KEYS, "daily",
                                      tables.holiday_calendar(spark, data_dir), bounds=False)
    _report(failures, job_folder(spark, "production_year_outlook", "failures"), "series without a forecast")
    return year_outlook(series, forecast, daily_plans(facts), as_of)
