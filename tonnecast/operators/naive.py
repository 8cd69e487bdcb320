"""Closed-form forecasts of the differencing-only seasonal ARIMA orders.

The three orders without AR or MA terms have no parameters to estimate:
``rw`` (0,1,0) repeats the last value, ``snaive`` (0,0,0)(0,1,0,s) repeats
the last season, and ``both`` (0,1,0)(0,1,0,s) adds the last year's change
to the last season. Each needs only the last ``s + 1`` values of a series,
which are gathered per series (at most 13 values), so these forecasts are
plain Spark expressions with no model fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Differencing-only orders, numbered as candidates in this order.
DIFFERENCE_ORDERS = ("rw", "snaive", "both")


def series_tails(series: DataFrame, keys: list[str], season: int = 12,
                 limit: Column | None = None) -> DataFrame:
    """Per series, its length ``n`` and last ``season + 1`` values in date order.

    ``limit`` (a column over ``n``, e.g. the training size) restricts the
    series to its first ``limit`` rows before the tail is taken.
    Returns ``(keys, n, tail array<double>)`` with the newest value last.
    """
    by_key = Window.partitionBy(*keys)
    pos = series.withColumns({
        "_pos": F.row_number().over(by_key.orderBy("ds")) - 1,
        "n": F.count(F.lit(1)).over(by_key),
    })
    if limit is not None:
        pos = pos.withColumn("n", limit.cast("long")).where(F.col("_pos") < F.col("n"))
    tail = pos.where(F.col("_pos") >= F.col("n") - (season + 1))
    return (tail.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.array_sort(F.collect_list(F.struct("_pos", "y"))).alias("_t"))
        .select(*keys, "n", F.transform("_t", lambda s: s["y"]).alias("tail")))


def _at(tail: Column, back: Column | int) -> Column:
    """Value ``back`` steps before the newest (0 is the newest)."""
    back = F.lit(back) if isinstance(back, int) else back
    return F.try_element_at(tail, (F.size(tail) - back).cast("int"))


def difference_forecast_expr(order: str, tail: Column, step: Column, season: int = 12) -> Column:
    """Closed-form k-step forecast of one differencing-only order from a series tail."""
    last = _at(tail, 0)
    # y(n - s + ((k - 1) mod s) + 1): the same period of the last season.
    same_period = _at(tail, F.lit(season - 1) - ((step - 1) % season))
    if order == "rw":
        return last
    if order == "snaive":
        return same_period
    if order == "both":
        # Each further season adds the last year's change once more.
        year_change = last - _at(tail, season)
        return same_period + year_change * (F.floor((step - 1) / season) + 1)
    raise ValueError(f"unknown order {order!r}")


def min_rows(order: str, season: int = 12) -> int:
    """Shortest series an order can forecast from: 1, s and s + 1 rows."""
    return {"rw": 1, "snaive": season, "both": season + 1}[order]


def difference_forecasts(tails: DataFrame, keys: list[str], horizon: Column | int,
                         orders=DIFFERENCE_ORDERS, season: int = 12) -> DataFrame:
    """k-step forecasts, k = 1..horizon, of each order from the tails of :func:`series_tails`.

    Returns ``(keys, candidate_id, order, step, yhat)``; an order the series
    is too short for gives no rows. ``horizon`` may be a per-row column.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    parts = []
    for cid, order in enumerate(DIFFERENCE_ORDERS):
        if order not in orders:
            continue
        parts.append(F.when(F.col("n") >= min_rows(order, season),
                            F.struct(F.lit(cid).alias("candidate_id"), F.lit(order).alias("order"))))
    out = (tails.withColumn("_o", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())))
           .where(h >= 1)
           .withColumn("step", F.explode(F.sequence(F.lit(1), h.cast("int")))))
    yhat = F.lit(None).cast("double")
    for order in orders:
        yhat = F.when(F.col("_o.order") == order,
                      difference_forecast_expr(order, F.col("tail"), F.col("step"), season)).otherwise(yhat)
    return out.select(*keys, F.col("_o.candidate_id").alias("candidate_id"), F.col("_o.order").alias("order"),
                      F.col("step").cast("int").alias("step"), yhat.alias("yhat"))


def last_value_wide(series: DataFrame, keys: list[str], horizon: int, z: float) -> DataFrame:
    """A last-value forecast in the wide shape ``(keys, ds, y, yhat, lower, upper)``.

    Observed rows are forecast by the previous value and the ``horizon``
    month starts after the last date by the last value. Bounds are
    ``yhat ± z σ √step`` with σ the standard deviation of the changes.
    """
    by_key = Window.partitionBy(*keys)
    obs = series.select(*keys, "ds", "y").withColumns({
        "yhat": F.lag("y").over(by_key.orderBy("ds")),
        "step": F.lit(1),
    })
    stats = obs.groupBy(*keys).agg(
        F.stddev_samp(F.col("y") - F.col("yhat")).alias("_sigma"),
        F.max("ds").alias("_last_ds"),
        F.max_by("y", "ds").alias("_yn"))
    fut = (stats.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))
           .select(*keys, F.add_months(F.trunc("_last_ds", "MM"), F.col("step")).alias("ds"),
                   F.lit(None).cast("double").alias("y"), F.col("_yn").alias("yhat"), "step"))
    wide = obs.unionByName(fut).join(stats.select(*keys, "_sigma"), keys)
    spread = F.lit(z) * F.col("_sigma") * F.sqrt(F.col("step").cast("double"))
    return wide.select(*keys, "ds", "y", "yhat", (F.col("yhat") - spread).alias("lower"),
                       (F.col("yhat") + spread).alias("upper"))


def naive_backtest(series: DataFrame, keys: list[str], fraction: float = 0.8, horizon: int = 12,
                   season: int = 12) -> DataFrame:
    """Choose per series among the differencing-only orders by holdout SMAPE and forecast.

    Each order forecasts the holdout from the first ``floor(fraction n)``
    rows and is paired with the holdout by position; the lowest finite SMAPE
    wins (lower candidate first). The winner, applied to all rows, gives
    ``horizon`` month starts after the last date. Output:
    ``(keys, candidate_id, smape, ds, yhat)``.
    """
    from tonnecast.operators.scoring import best_candidate, smape_score
    from tonnecast.operators.splits import series_time_split

    sp = series_time_split(series, keys, fraction)
    sizes = sp.groupBy(*keys).agg(F.max("n").alias("n_all"), F.max("n_train").alias("n_train"))
    train_tails = (series_tails(series, keys, season, limit=F.floor(F.lit(fraction) * F.col("n")))
                   .join(sizes, keys))
    fc = difference_forecasts(train_tails.where(F.col("n_all") > F.col("n_train")), keys,
                              F.col("n_all") - F.col("n_train"), season=season)
    hold = sp.where(~F.col("train")).select(*keys, (F.col("pos") - F.col("n_train") + 1).alias("step"), "y")
    pairs = fc.join(hold, [*keys, "step"], "inner")
    best = best_candidate(smape_score(pairs, [*keys, "candidate_id"]), keys)
    full = series_tails(series, keys, season).join(
        series.groupBy(*keys).agg(F.max("ds").alias("_last_ds")), keys)
    final = difference_forecasts(full.drop("_last_ds"), keys, horizon, season=season)
    return (final.join(best, [*keys, "candidate_id"], "inner")
            .join(full.select(*keys, "_last_ds"), keys)
            .select(*keys, "candidate_id", "smape",
                    F.add_months(F.trunc("_last_ds", "MM"), F.col("step")).alias("ds"), "yhat"))
