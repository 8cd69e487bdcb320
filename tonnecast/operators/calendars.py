"""Forecast calendars and holiday lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _future_steps(series: DataFrame, keys: list[str], h: int) -> DataFrame:
    return (series.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(h))))))


def future_month_calendar(series: DataFrame, keys: list[str], h: int = 12) -> DataFrame:
    """Observed dates (``step`` 0) followed by the next ``h`` month starts per series.

    Future months start after the month of the last date, so a last date of
    2024-01-15 gives 2024-02-01, 2024-03-01, ...; ``h`` = 0 adds nothing.
    """
    observed = series.select(*keys, "ds", F.lit(False).alias("future"), F.lit(0).alias("step"))
    if h <= 0:
        return observed
    fut = (_future_steps(series, keys, h)
           .select(*keys, F.add_months(F.trunc("last_ds", "MM"), F.col("step")).alias("ds"),
                   F.lit(True).alias("future"), F.col("step").cast("int").alias("step")))
    return observed.unionByName(fut)


def future_day_calendar(series: DataFrame, keys: list[str], h: int = 300) -> DataFrame:
    """Observed days (``step`` 0) followed by the ``h`` days after each series' last day."""
    observed = series.select(*keys, "ds", F.lit(False).alias("future"), F.lit(0).alias("step"))
    if h <= 0:
        return observed
    fut = (_future_steps(series, keys, h)
           .select(*keys, F.date_add("last_ds", F.col("step")).alias("ds"),
                   F.lit(True).alias("future"), F.col("step").cast("int").alias("step")))
    return observed.unionByName(fut)


def future_calendar(series: DataFrame, keys: list[str], h: int, unit: str) -> DataFrame:
    """:func:`future_month_calendar` or :func:`future_day_calendar` by ``unit``."""
    if unit == "month":
        return future_month_calendar(series, keys, h)
    if unit == "day":
        return future_day_calendar(series, keys, h)
    raise ValueError(f"unknown horizon unit {unit!r}")


def holidays_by_date(holidays: DataFrame, country: str) -> DataFrame:
    """One row per holiday date of ``country``: ``(ds, holidays array<string>)``, names sorted."""
    return (holidays.where(F.col("country") == country)
            .groupBy("ds").agg(F.array_sort(F.collect_set("holiday")).alias("holidays")))


def holiday_flags(calendar: DataFrame, holidays: DataFrame, country: str = "ID") -> DataFrame:
    """Attach to each calendar row the sorted holiday names of ``country`` on that date."""
    by_date = holidays_by_date(holidays, country)
    empty = F.array().cast("array<string>")
    return (calendar.join(by_date, on="ds", how="left")
            .withColumn("holidays", F.coalesce(F.col("holidays"), empty)))
