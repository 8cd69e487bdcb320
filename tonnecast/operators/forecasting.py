"""Grouped model fits: backtest a grid, pick winners, refit and forecast.

Fits run in ``applyInPandas`` tasks, one group per series and batch of
candidates. A group holds the series' observed rows, the dates to predict
and one row with the settings of the batch's candidates, so a series is shipped
once per batch, never once per candidate. Seasonal ARIMA models are searched
side by side, which takes a fraction of the time of single searches, so all
candidates of a series and several series share a group. A backtest pairs each date to
predict with its holdout value before the fit; what is kept of a candidate
is its score, not its forecast. The series are explicitly
repartitioned on the group keys first: fits are small in bytes but heavy in
CPU, and adaptive coalescing would otherwise pack them into a few tasks.

Everything around the fits (splits, calendars, holiday lookups, holdout
pairing, SMAPE, winner selection) is plain Spark.
"""

from __future__ import annotations

import json
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from tonnecast.operators.scoring import smape_score
from tonnecast.session import cut_lineage

# Settings of a candidate that the kernels read, besides its grid values.
CANDIDATE_FIELDS = ("model", "growth", "cps", "sps", "mode", "n_changepoints", "yearly", "weekly", "daily",
                    "custom_period", "fourier_order", "interval_width", "p", "d", "q", "sp", "sd", "sq", "s",
                    "horizon_unit")

FIT_FIELDS = [
    StructField("candidate_id", IntegerType()),
    StructField("ds", DateType()),
    StructField("step", IntegerType()),
    StructField("y", DoubleType()),
    StructField("yhat", DoubleType()),
    StructField("lower", DoubleType()),
    StructField("upper", DoubleType()),
    StructField("startup", BooleanType()),
    StructField("error", StringType()),
]


def candidate_sets(cands: DataFrame, refit: bool = False) -> DataFrame:
    """One row per spec, ``(spec_id, candidates)``: its candidates' settings as JSON texts in candidate order.

    ``cands`` has one row per spec and candidate. With ``refit`` the spec's
    refit Fourier order, when set, replaces the tuning one.
    """
    order = F.col("fourier_order")
    if refit and "refit_fourier_order" in cands.columns:
        order = F.coalesce(F.col("refit_fourier_order"), order)
    fields = [order.alias(c) if c == "fourier_order" else F.col(c)
              for c in ("candidate_id", *CANDIDATE_FIELDS) if c in cands.columns]
    numbered = F.struct("candidate_id", F.to_json(F.struct(*fields)).alias("settings"))
    return (cands.groupBy(F.col("spec_id").cast("long").alias("spec_id"))
            .agg(F.array_sort(F.collect_list(numbered))["settings"].alias("candidates")))


def _days(values) -> np.ndarray:
    return pd.to_datetime(pd.Series(values)).values.astype("datetime64[D]").astype(np.int64).astype(float)


def _spec_of(c: dict):
    from tonnecast.models.trend_season import Spec

    custom = ()
    if c.get("custom_period") and c.get("fourier_order"):
        custom = (("custom", float(c["custom_period"]), int(c["fourier_order"])),)
    return Spec(growth=c.get("growth") or "linear",
                n_changepoints=c.get("n_changepoints"),
                cps=float(c.get("cps") or 0.05), sps=float(c.get("sps") or 10.0),
                mode=c.get("mode") or "additive",
                yearly=c.get("yearly") or "auto", weekly=c.get("weekly") or "auto",
                daily=c.get("daily") or "auto", custom=custom,
                interval_width=float(c.get("interval_width") or 0.8))


def _arima_of(c: dict, y: np.ndarray) -> tuple:
    """The ``(y, order, seasonal)`` of a seasonal ARIMA candidate."""
    return (y, (c.get("p") or 0, c.get("d") or 0, c.get("q") or 0),
            (c.get("sp") or 0, c.get("sd") or 0, c.get("sq") or 0, c.get("s") or 12))


def _predict_arima(f, c: dict, obs: dict, tgt: dict, history: bool):
    """``(ds, step, y, yhat, lower, upper, startup)`` arrays of a fitted seasonal ARIMA candidate."""
    from tonnecast.models import sarima

    z = NormalDist().inv_cdf(0.5 + float(c.get("interval_width") or 0.8) / 2.0)
    mean, se = sarima.forecast(f, len(tgt["ds"]))
    start = np.zeros(len(mean), dtype=bool)
    if history:
        hy, hse, early = sarima.one_step_predictions(f)
        mean, se, start = np.r_[hy, mean], np.r_[hse, se], np.r_[early, start]
    dates = [np.concatenate([obs[k], tgt[k]]) if history else tgt[k] for k in ("ds", "step", "y")]
    return *dates, mean, mean - z * se, mean + z * se, start


def _fit_trend(c: dict, obs: dict, tgt: dict, seed: int, history: bool, bounds: bool):
    """Fit a trend-and-seasonality candidate; return the arrays of :func:`_predict_arima`."""
    from tonnecast.models import trend_season

    f = trend_season.fit(obs["days"], obs["y"], obs["holidays"], _spec_of(c))
    ds, step, y, days = (np.concatenate([obs[k], tgt[k]]) if history else tgt[k] for k in ("ds", "step", "y", "days"))
    holidays = obs["holidays"] + tgt["holidays"] if history else tgt["holidays"]
    yhat, lo, up = trend_season.predict(f, days, holidays, seed=seed, with_bounds=bounds)
    if lo is None:
        lo = up = np.full(len(yhat), np.nan)
    return ds, step, y, yhat, lo, up, np.zeros(len(yhat), dtype=bool)


def _rows_of(part: pd.DataFrame, order: str) -> dict:
    """The columns of a series' rows as arrays, its days as numbers and its holiday names as a list."""
    part = part.sort_values(order, kind="stable")
    return {"ds": part["ds"].to_numpy(), "step": part["step"].fillna(0).to_numpy(dtype="int32"),
            "y": part["y"].to_numpy(dtype=float), "days": _days(part["ds"]), "holidays": list(part["_holidays"])}


def _make_fit_fn(keys: list[str], history: bool, bounds: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from tonnecast.models import sarima

        tasks = []
        for _, part in pdf.groupby([*keys, "_batch"], sort=False, dropna=False):
            kind = part["_kind"]
            obs, tgt = _rows_of(part[kind == "obs"], "ds"), _rows_of(part[kind == "tgt"], "step")
            of = [part[k].iloc[0] for k in keys], int(part["_seed"].iloc[0]) & 0x7FFFFFFF, obs, tgt
            tasks += [(json.loads(text), *of) for text in part.loc[kind == "spec", "candidates"].iloc[0]]
        is_arima = lambda c: c.get("model") == "sarima"
        arima = iter(sarima.fit_many([_arima_of(c, obs["y"]) for c, _, _, obs, _ in tasks if is_arima(c)]))
        out = []
        for c, key, seed, obs, tgt in tasks:
            cid, fitted = c["candidate_id"], next(arima) if is_arima(c) else None
            try:
                if isinstance(fitted, ValueError):
                    raise fitted
                found = (_predict_arima(fitted, c, obs, tgt, history) if fitted else
                         _fit_trend(c, obs, tgt, seed + cid, history, bounds))
                if not np.all(np.isfinite(found[3])):
                    raise ValueError("forecast is not finite")
                error = None
            except Exception as exc:  # a failed fit is reported, never fatal
                nothing = np.array([None], dtype=object)
                found = (nothing, nothing, *[np.array([np.nan])] * 4, nothing)
                error = f"{type(exc).__name__}: {exc}"[:300]
            out.append((key, cid, found, error))
        if not out:
            return pd.DataFrame(columns=keys + [f.name for f in FIT_FIELDS])
        sizes = [len(found[0]) for _, _, found, _ in out]
        each = lambda values: pd.Series(list(values)).repeat(sizes).reset_index(drop=True)
        columns = {k: each(key[i] for key, *_ in out) for i, k in enumerate(keys)}
        columns["candidate_id"] = each(cid for _, cid, _, _ in out)
        for i, name in enumerate(("ds", "step", "y", "yhat", "lower", "upper", "startup")):
            columns[name] = np.concatenate([found[i] for _, _, found, _ in out])
        columns["error"] = each(error for *_, error in out)
        return pd.DataFrame(columns)

    return run


def _holiday_col(df: DataFrame) -> list[str]:
    return ["_holidays"] if "_holidays" in df.columns else []


def grouped_fit(obs: DataFrame, targets: DataFrame, assignments: DataFrame, candidates: DataFrame,
                keys: list[str], history: bool = False, bounds: bool = True, batch_size: int = 4,
                partitions: int | None = None, together: int = 24) -> DataFrame:
    """Fit the candidates of every series and predict its target dates.

    ``obs``: ``(keys, ds, y[, _holidays])`` rows to fit on.
    ``targets``: ``(keys, ds, step[, y][, _holidays])`` rows to predict, in step order; the fit never sees their ``y``.
    ``assignments``: one row per series, ``(keys, spec_id[, candidate_id])``; with
    ``candidate_id`` only that candidate is fitted, otherwise every candidate
    of the spec in :func:`candidate_sets` ``candidates``.
    Returns ``(keys, candidate_id, ds, step, y, yhat, lower, upper, startup, error)``;
    with ``history`` the observed dates are predicted too (step 0). A failed
    candidate gives one row with ``error`` set. A group holds ``batch_size``
    candidates of one series, or all seasonal ARIMA candidates of about ``together``
    series, fewer if some tasks would have none.
    """
    spark = obs.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism * 4, 8)
    hol_type = "array<string>"
    spec = assignments.join(candidates, "spec_id").withColumn(
        "_arima", F.coalesce(F.get_json_object(F.element_at("candidates", 1), "$.model") == "sarima", F.lit(False)))
    if "candidate_id" in assignments.columns:
        is_it = lambda c: F.get_json_object(c, "$.candidate_id").cast("int") == F.col("candidate_id")
        spec = spec.select(*keys, "_arima", F.lit(0).alias("_batch"), F.filter("candidates", is_it).alias("candidates"))
    else:
        size = F.when(F.col("_arima"), F.size("candidates")).otherwise(F.lit(batch_size))
        spec = (spec.withColumn("_batch", F.explode(F.sequence(F.lit(0), F.floor((F.size("candidates") - 1) / size).cast("int"))))
                .select(*keys, "_arima", "_batch", F.slice("candidates", F.col("_batch") * size + 1, size).alias("candidates")))
    groups = max(parts, -(-spec.where("_arima").count() // together))
    gid = F.xxhash64(*keys, "_batch")
    spec = spec.withColumn("_gid", F.when(F.col("_arima"), F.pmod(gid, F.lit(groups))).otherwise(gid))
    batches = spec.select(*keys, "_batch", "_gid")

    def shape(df, kind):
        cols = {"_kind": F.lit(kind)}
        for name, typ in (("ds", "date"), ("y", "double"), ("step", "int"),
                          ("candidates", "array<string>"), ("_holidays", hol_type)):
            if name not in df.columns:
                cols[name] = F.lit(None).cast(typ)
        return df.withColumns(cols).select(*keys, "_batch", "_gid", "_kind", "ds", "y", F.col("step").cast("int"),
                                           "candidates", F.col("_holidays").cast(hol_type))

    obs_rows = shape(obs.select(*keys, "ds", "y", *_holiday_col(obs)).join(batches, keys), "obs")
    known = [c for c in ("y", "_holidays") if c in targets.columns]
    tgt_rows = shape(targets.select(*keys, "ds", "step", *known).join(batches, keys), "tgt")
    frame = obs_rows.unionByName(tgt_rows).unionByName(shape(spec, "spec"))
    frame = frame.withColumn("_seed", F.xxhash64(*keys))
    schema = StructType([obs.schema[k] for k in keys] + FIT_FIELDS)
    # Range partitioning on the number of the group, a hash, spreads groups evenly over the tasks even when
    # there are only a few of them (hash partitioning would stack some in one task); it also
    # satisfies the grouping, so the fit adds no second shuffle.
    return (frame.repartitionByRange(parts, "_gid")
            .groupBy("_gid")
            .applyInPandas(_make_fit_fn(keys, history, bounds), schema))


def attach_holidays(df: DataFrame, holidays: DataFrame | None, country_col: str = "holidays_country") -> DataFrame:
    """Add ``_holidays``, the holiday names of the row's country on its date (empty when none)."""
    empty = F.array().cast("array<string>")
    if holidays is None:
        return df.withColumn("_holidays", empty)
    table = holidays.groupBy(F.col("country").alias("_hc"), "ds").agg(
        F.array_sort(F.collect_set("holiday")).alias("_holidays"))
    out = df.join(table, (F.col(country_col) == F.col("_hc")) & (df["ds"] == table["ds"]), "left")
    return out.drop(table["ds"]).drop("_hc").withColumn("_holidays", F.coalesce("_holidays", empty))


def future_dates(last_ds, step, unit_col):
    """Date ``step`` units after ``last_ds``: month starts after its month, or days."""
    step = step.cast("int")
    return F.when(unit_col == "month", F.add_months(F.trunc(last_ds, "MM"), step)).otherwise(F.date_add(last_ds, step))


def backtest(series: DataFrame, routed: DataFrame, candidates: DataFrame, keys: list[str],
             holidays: DataFrame | None = None, batch_size: int = 4,
             partitions: int | None = None) -> DataFrame:
    """Score every candidate of every series on its holdout.

    ``routed``: ``(keys, spec_id, split_fraction, holdout_align, horizon_unit,
    holidays_country)`` per series; ``candidates`` from :func:`candidate_sets`.
    Training is the first ``floor(f n)`` rows; each candidate forecasts the
    holdout length ahead of the training end and is paired with the holdout
    by position or date. Returns ``(keys, candidate_id, n_train, n_holdout,
    smape, error)``, materialised in the checkpoint folder.
    """
    by_key = Window.partitionBy(*keys)
    sp = (series.select(*keys, "ds", "y").join(routed, keys)
          .withColumns({"_pos": F.row_number().over(by_key.orderBy("ds")) - 1,
                        "_n": F.count(F.lit(1)).over(by_key)})
          .withColumn("_nt", F.floor(F.col("split_fraction") * F.col("_n")).cast("int")))
    train = sp.where(F.col("_pos") < F.col("_nt"))
    # Where a holdout row meets its forecast: at the step of its position, or on its day.
    place = lambda step, ds: F.when(F.col("holdout_align") == "position", step).otherwise(F.unix_date(ds))
    hold = sp.where(F.col("_pos") >= F.col("_nt")).select(
        *keys, place(F.col("_pos") - F.col("_nt") + 1, F.col("ds")).alias("_place"), "y")
    sizes = sp.groupBy(*keys).agg(F.max("_nt").alias("n_train"), F.max(F.col("_n") - F.col("_nt")).cast("int").alias("n_holdout"),
                                  F.max(F.when(F.col("_pos") < F.col("_nt"), F.col("ds"))).alias("_last"),
                                  F.first("horizon_unit").alias("horizon_unit"),
                                  F.first("holdout_align").alias("holdout_align"),
                                  F.first("holidays_country").alias("holidays_country"))
    targets = (sizes.where(F.col("n_holdout") > 0)
               .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("n_holdout"))))
               .withColumn("ds", future_dates(F.coalesce(F.col("_last"), F.lit("1970-01-01").cast("date")),
                                              F.col("step"), F.col("horizon_unit")))
               .withColumn("_place", place(F.col("step"), F.col("ds")))
               .join(hold, [*keys, "_place"], "left"))
    train = attach_holidays(train, holidays)
    targets = attach_holidays(targets, holidays)
    fits = grouped_fit(train.select(*keys, "ds", "y", "_holidays"),
                       targets.select(*keys, "ds", "step", "y", "_holidays"),
                       routed.select(*keys, "spec_id"), candidates, keys, history=False, bounds=False,
                       batch_size=batch_size, partitions=partitions)
    scores = smape_score(fits, [*keys, "candidate_id"], F.max("error").alias("error"))
    return cut_lineage(scores.join(sizes.select(*keys, "n_train", "n_holdout"), keys)
                       .select(*keys, "candidate_id", "n_train", "n_holdout", "smape", "error"))


def refit(series: DataFrame, winners: DataFrame, routed: DataFrame, candidates: DataFrame, keys: list[str],
          holidays: DataFrame | None = None, horizon_col: str = "horizon", bounds: bool = True,
          partitions: int | None = None, materialize: bool = True) -> DataFrame:
    """Refit each series' winning candidate on all rows and predict history plus horizon.

    ``winners``: ``(keys, candidate_id, ...)``; ``candidates`` must hold the
    refit settings (see :func:`candidate_sets` with ``refit``). Returns the rows of
    :func:`grouped_fit` with ``history``, materialised in the checkpoint
    folder unless ``materialize`` is false.
    """
    win = winners.select(*keys, "candidate_id").join(routed.select(*keys, "spec_id"), keys)
    obs = attach_holidays(series.select(*keys, "ds", "y").join(
        routed.select(*keys, "holidays_country"), keys), holidays)
    last = (series.groupBy(*keys).agg(F.max("ds").alias("_last"))
            .join(routed.select(*keys, horizon_col, "horizon_unit", "holidays_country"), keys)
            .join(winners.select(*keys), keys))
    targets = (last.where(F.col(horizon_col) > 0)
               .withColumn("step", F.explode(F.sequence(F.lit(1), F.col(horizon_col).cast("int"))))
               .withColumn("ds", future_dates(F.col("_last"), F.col("step"), F.col("horizon_unit"))))
    targets = attach_holidays(targets, holidays)
    fits = grouped_fit(obs.join(winners.select(*keys), keys).select(*keys, "ds", "y", "_holidays"),
                       targets.select(*keys, "ds", "step", "_holidays"),
                       win, candidates, keys, history=True, bounds=bounds, partitions=partitions)
    return cut_lineage(fits) if materialize else fits


def past_forecasts(series: DataFrame, winners: DataFrame, routed: DataFrame, candidates: DataFrame, keys: list[str],
                   holidays: DataFrame | None = None, horizon: int = 300, period: int = 150, initial: int = 900) -> DataFrame:
    """What each daily series' winner would have forecast at several past cut-offs.

    The cut-offs lie ``horizon`` days before the series' last day and every
    ``period`` days further back, none before its first day plus ``initial``.
    At each the winner is fitted on the rows up to it and predicts the observed
    days of the next ``horizon``. Returns ``(keys, cutoff, candidate_id, ds,
    step, y, naive, yhat, error)``, materialised: ``step`` counts days from the
    cut-off and ``naive`` is the last value up to it. A failed fit gives
    one row with ``error`` set.
    """
    first, last = F.date_add(F.min("ds"), initial), F.date_sub(F.max("ds"), horizon)
    count = F.floor(F.datediff("_last", "_first") / period).cast("int")
    cuts = (series.groupBy(*keys).agg(first.alias("_first"), last.alias("_last")).where(F.col("_last") >= F.col("_first"))
            .join(winners.select(*keys, "candidate_id"), keys).join(routed.select(*keys, "spec_id", "holidays_country"), keys)
            .withColumn("_back", F.explode(F.sequence(F.lit(0), count)))
            .withColumn("cutoff", F.date_sub("_last", F.col("_back") * period)))
    rows = attach_holidays(series.select(*keys, "ds", "y").join(cuts.select(*keys, "cutoff", "holidays_country"), keys), holidays)
    each = [*keys, "cutoff"]
    step = F.datediff("ds", "cutoff")
    known = rows.where(step <= 0)
    asked = rows.where(step.between(1, horizon)).withColumn("step", step)
    fits = grouped_fit(known.select(*each, "ds", "y", "_holidays"), asked.select(*each, "ds", "step", "y", "_holidays"),
                       cuts.select(*each, "spec_id", "candidate_id"), candidates, each, bounds=False)
    naive = known.groupBy(*each).agg(F.max_by("y", "ds").alias("naive"))
    return cut_lineage(fits.join(naive, each).select(*each, "candidate_id", "ds", "step", "y", "naive", "yhat", "error"))


def holdout_coverage(series: DataFrame, winners: DataFrame, routed: DataFrame, candidates: DataFrame,
                     keys: list[str], holidays: DataFrame | None = None) -> DataFrame:
    """Refit each winner on the training part and count holdout actuals inside its bounds.

    Holdout rows pair with forecast steps by position. Returns ``(keys,
    n_holdout, inside, coverage, width)``.
    """
    by_key = Window.partitionBy(*keys)
    sp = (series.select(*keys, "ds", "y").join(routed.select(*keys, "split_fraction", "interval_width"), keys)
          .withColumns({"_pos": F.row_number().over(by_key.orderBy("ds")) - 1,
                        "_n": F.count(F.lit(1)).over(by_key)})
          .withColumn("_nt", F.floor(F.col("split_fraction") * F.col("_n")).cast("int")))
    train = sp.where(F.col("_pos") < F.col("_nt")).select(*keys, "ds", "y")
    hold = sp.where(F.col("_pos") >= F.col("_nt")).select(*keys, (F.col("_pos") - F.col("_nt") + 1).alias("step"), "y")
    m = hold.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("_m"))
    r = routed.join(m, keys).withColumn("_h", F.col("_m"))
    fits = refit(train, winners.join(m, keys).select(*keys, "candidate_id"), r, candidates, keys, holidays,
                 horizon_col="_h")
    fut = fits.where((F.col("step") > 0) & F.col("error").isNull()).select(*keys, "step", "lower", "upper")
    pairs = hold.join(fut, [*keys, "step"])
    inside = (F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper"))
    return (pairs.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_holdout"),
                                     F.count(F.when(inside, 1)).cast("int").alias("inside"))
            .withColumn("coverage", F.col("inside") / F.col("n_holdout"))
            .join(routed.select(*keys, F.col("interval_width").alias("width")), keys))


def failure_summary(scores: DataFrame, series_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: ``ok`` when a candidate has a finite score, else ``failed``.

    ``candidates_failed`` counts candidates whose fit raised or gave
    non-finite output; ``message`` is the first failure's text. Series that
    never reached a fit (no spec) count as failed with a message saying so.
    """
    from tonnecast.functions.metrics import finite

    agg = scores.groupBy(*keys).agg(
        F.count(F.when(F.col("error").isNotNull(), 1)).cast("int").alias("candidates_failed"),
        F.min_by("error", F.when(F.col("error").isNotNull(), F.col("candidate_id"))).alias("message"),
        F.max(F.when(finite(F.col("smape")) & F.col("error").isNull(), 1)).alias("_ok"))
    return (series_keys.join(agg, keys, "left")
            .select(*keys, F.when(F.col("_ok") == 1, "ok").otherwise("failed").alias("status"),
                    F.coalesce("candidates_failed", F.lit(0)).alias("candidates_failed"),
                    F.when(F.col("_ok").isNull() & F.col("message").isNull() & F.col("candidates_failed").isNull(),
                           F.lit("no model spec")).otherwise(F.col("message")).alias("message")))
