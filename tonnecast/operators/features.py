"""Regressors of the trend-and-seasonality model as Spark columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions.dates import days_since_epoch

# Default seasonal blocks: (name, period in days, Fourier order).
DEFAULT_BLOCKS = (("yearly", 365.25, 10), ("weekly", 7.0, 3), ("monthly", 30.5, 5))


def fourier_terms(ds_col, period: float, order: int):
    """``[sin(2πkt/P), cos(2πkt/P)]`` for k = 1..order, t = days since 1970-01-01."""
    t = days_since_epoch(ds_col)
    terms = []
    for k in range(1, order + 1):
        arg = F.lit(2.0 * math.pi * k) * t / F.lit(float(period))
        terms += [F.sin(arg), F.cos(arg)]
    return F.array(*terms)


def fourier_features(calendar: DataFrame, keys: list[str],
                     blocks=DEFAULT_BLOCKS) -> DataFrame:
    """One row per calendar row and seasonal block, with the block's terms as an array.

    All blocks are built in one projection and exploded, so the calendar is
    scanned once whatever the number of blocks.
    """
    structs = [F.struct(F.lit(name).alias("name"), fourier_terms(F.col("ds"), period, order).alias("terms"))
               for name, period, order in blocks]
    return (calendar.select(*keys, "ds", F.inline(F.array(*structs))))


def changepoint_knots(series: DataFrame, keys: list[str], count: int = 25,
                      changepoint_range: float = 0.8) -> DataFrame:
    """Potential changepoints: evenly spaced row positions in the first 80% of history.

    For ``n`` rows, ``H = floor(0.8 n)`` and ``c = min(count, H - 1)``; knot
    ``j`` (1..c) sits at position ``rint(j (H - 1) / c)`` in date order. The
    knots of a series are generated from its length alone and joined back to
    the positioned series to pick up their dates.
    """
    by_key = Window.partitionBy(*keys)
    pos = series.select(*keys, "ds").withColumns({
        "pos": (F.row_number().over(by_key.orderBy("ds")) - 1).cast("int"),
        "n": F.count(F.lit(1)).over(by_key),
    })
    h = F.floor(F.lit(changepoint_range) * F.col("n")).cast("int")
    c = F.least(F.lit(int(count)), h - 1)
    knots = (pos.where(F.col("pos") == 0)
             .select(*keys, h.alias("h"), c.alias("c"))
             .where(F.col("c") >= 1)
             .withColumn("knot", F.explode(F.sequence(F.lit(1), F.col("c"))))
             .withColumn("pos", F.rint(F.col("knot") * (F.col("h") - 1) / F.col("c")).cast("int"))
             .groupBy(*keys, "pos").agg(F.min("knot").alias("knot")))
    return (knots.join(pos.select(*keys, "pos", "ds"), on=[*keys, "pos"], how="inner")
            .select(*keys, F.col("knot").cast("int").alias("knot"), "pos", "ds"))
