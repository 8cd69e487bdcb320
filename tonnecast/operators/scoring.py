"""Holdout pairing, SMAPE, candidate selection and the tuning report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.metrics import finite, smape_term


def smape_score(pairs: DataFrame, keys: list[str], *others: Column, y: str = "y", yhat: str = "yhat") -> DataFrame:
    """SMAPE in percent per group of ``keys`` over paired values, the pairs used and ``others``, more aggregates.

    Pairs with a null, NaN or infinite side, or with both sides 0, are
    skipped; a group with no usable pair scores null. A partial aggregate,
    so the pairs are never gathered in one place.
    """
    term = smape_term(F.col(y), F.col(yhat))
    return pairs.groupBy(*keys).agg(
        (F.lit(100.0) * F.avg(term)).alias("smape"),
        F.count(term).alias("n_pairs"),
        *others,
    )


def holdout_alignment(holdout: DataFrame, forecast: DataFrame, keys: list[str],
                      align: str = "date") -> DataFrame:
    """Pair holdout rows ``(keys, ds, y)`` with forecast rows ``(keys, ds, yhat)``.

    ``position``: the i-th holdout row by date pairs with the i-th of the last
    m forecast rows, m being the holdout length; the holdout's date is kept.
    ``date``: rows pair on equal dates and unmatched holdout rows drop.
    """
    if align == "date":
        return (holdout.select(*keys, "ds", "y")
                .join(forecast.select(*keys, "ds", "yhat"), [*keys, "ds"], "inner"))
    if align != "position":
        raise ValueError(f"unknown alignment {align!r}")
    by_key = Window.partitionBy(*keys)
    h = holdout.select(*keys, "ds", "y").withColumns({
        "_i": F.row_number().over(by_key.orderBy("ds")),
        "_m": F.count(F.lit(1)).over(by_key),
    })
    m = h.groupBy(*keys).agg(F.max("_m").alias("_m"))
    f = (forecast.select(*keys, F.col("ds").alias("_fds"), "yhat")
         .join(m, keys, "inner")
         .withColumn("_r", F.row_number().over(by_key.orderBy(F.col("_fds").desc())))
         .where(F.col("_r") <= F.col("_m"))
         .withColumn("_i", F.col("_m") - F.col("_r") + 1)
         .select(*keys, "_i", "yhat"))
    return h.join(f, [*keys, "_i"], "inner").select(*keys, "ds", "y", "yhat")


def best_candidate(scores: DataFrame, keys: list[str], score: str = "smape",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Per series, the candidate with the lowest finite score; lowest id wins ties.

    Null, NaN and infinite scores never win; a series without a finite score
    is absent. ``extra`` columns of the winning row are carried along.
    """
    ok = scores.where(finite(F.col(score)))
    if "error" in scores.columns:
        ok = ok.where(F.col("error").isNull())
    win = F.min_by(F.struct("candidate_id", score, *extra),
                   F.struct(F.col(score), F.col("candidate_id")))
    return ok.groupBy(*keys).agg(win.alias("_w")).select(*keys, "_w.*")


def tuning_report(scores: DataFrame, keys: list[str], score: str = "smape") -> DataFrame:
    """Every candidate's score with its rank among finite, error-free scores and the winner.

    ``rank`` is 1-based by score then ``candidate_id``; null for rows that
    cannot win. ``is_best`` marks rank 1.
    """
    has_error = F.col("error").isNotNull() if "error" in scores.columns else F.lit(False)
    valid = finite(F.col(score)) & ~has_error
    w = Window.partitionBy(*keys, "_valid").orderBy(F.col(score), F.col("candidate_id"))
    out = scores.withColumn("_valid", valid)
    out = out.withColumn("rank", F.when(F.col("_valid"), F.row_number().over(w)).cast("int"))
    return out.withColumn("is_best", F.coalesce(F.col("rank") == 1, F.lit(False))).drop("_valid")


def published_accuracy(published: DataFrame, actuals: DataFrame, keys: list[str], cutoff) -> DataFrame:
    """Score a forecast published at ``cutoff`` against the actuals dated after it.

    One row per series with an actual after the cut-off: ``n`` pairs joined
    on date, SMAPE over them (null without usable pairs) and the mean bias
    ``yhat - y``.
    """
    later = actuals.where(F.col("ds") > F.lit(cutoff)).select(*keys, "ds", "y")
    pairs = later.join(published.select(*keys, "ds", "yhat"), [*keys, "ds"], "left")
    term = smape_term(F.col("y"), F.col("yhat"))
    return pairs.groupBy(*keys).agg(
        F.count("yhat").alias("n"),
        (F.lit(100.0) * F.avg(term)).alias("smape"),
        F.avg(F.col("yhat") - F.col("y")).alias("bias"))
