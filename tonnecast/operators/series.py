"""Turn fact tables into keyed series and report scenario rows.

A series table has the shape ``(*keys, ds date, y double)`` and is unique on
``(*keys, ds)``. Sums are partial-aggregated before the shuffle, so a hot key
(one area holding a third of all tickets) costs one row per map task, not one
row per ticket, on the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.functions import exact_sum, parse_day, round_half_even
from tonnecast.functions import labels as L
from tonnecast.session import cut_lineage

# Default window of the daily report: actuals from the start day up to the as-of day.
DAILY_START = dt.date(2020, 1, 1)
DAILY_AS_OF = dt.date(2024, 10, 21)


def _kpi_rows(facts: DataFrame) -> DataFrame:
    """KPI facts whose breakdown is one of the reported labels, with ``kpi`` recoded."""
    return (facts.where(F.col("breakdown").isin(*L.KPI_LABELS))
            .withColumn("kpi", L.kpi_label_expr(F.col("breakdown"))))


def kpi_actual_rows(facts: DataFrame) -> DataFrame:
    """Actual KPI rows of the reported labels with a known date."""
    return (_kpi_rows(facts)
            .where((F.col("tipe") == L.KPI_ACTUAL) & F.col("report_date").isNotNull()))


def kpi_monthly_series(facts: DataFrame) -> DataFrame:
    """One consolidated actual series per KPI: ``(kpi, ds, y)``.

    Dates are used as given (a date on the 15th stays its own point); amounts
    are summed over all entities and rows, repeats and adjustments included,
    with null and NaN adding 0.
    """
    return (kpi_actual_rows(facts)
            .groupBy("kpi", F.col("report_date").alias("ds"))
            .agg(exact_sum(F.col("amount")).alias("y")))


def kpi_entity_series(facts: DataFrame) -> DataFrame:
    """One monthly actual series per reporting entity and KPI: ``(entity_id, kpi, ds, y)``."""
    return (kpi_actual_rows(facts)
            .groupBy("entity_id", "kpi", F.col("report_date").alias("ds"))
            .agg(exact_sum(F.col("amount")).alias("y")))


def kpi_scenario_rows(facts: DataFrame) -> DataFrame:
    """KPI rows of every scenario except exactly ``Actual``; null scenarios are kept."""
    return facts.where(~F.col("tipe").eqNullSafe(L.KPI_ACTUAL))


def kpi_scenario_sums(facts: DataFrame, places: int = 2) -> DataFrame:
    """Non-actual KPI amounts summed per date, KPI, scenario and both version stamps.

    Plan versions stay apart because their stamps are grouping keys. Rows
    with a null date, scenario or stamp are dropped. Output uses the monthly
    report's column names.
    """
    rows = (kpi_scenario_rows(_kpi_rows(facts))
            .where(F.col("report_date").isNotNull() & F.col("tipe").isNotNull()
                   & F.col("last_updated").isNotNull() & F.col("updated_date").isNotNull()))
    return (rows.groupBy(F.col("report_date").alias("Date"), F.col("kpi").alias("BreakDown"),
                         "tipe", "last_updated", F.col("updated_date").alias("Updated_Date"))
            .agg(round_half_even(exact_sum(F.col("amount")), places).alias("amount"))
            .select("Date", "BreakDown", "tipe", "amount", "last_updated", "Updated_Date"))


def classify_tickets(facts: DataFrame) -> DataFrame:
    """Add the parsed ``day`` and the report ``kategori`` of each ticket row."""
    return facts.withColumns({
        "day": parse_day(F.col("tanggal")),
        "kategori": L.category_expr(F.col("product_type_name")),
    })


def daily_sums(facts: DataFrame, jenis: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Tonnage of one ticket scenario per category, area (null kept) and day from ``start`` to ``end``.

    Tickets are added up by the text of their day first, so each text is
    parsed once per category and area and not once per ticket.
    """
    texts = (facts.withColumn("kategori", L.category_expr(F.col("product_type_name")))
             .where((F.col("jenis") == jenis) & F.col("kategori").isNotNull())
             .groupBy("kategori", F.col("loc_src_area_name").alias("area"), "tanggal")
             .agg(F.sum(F.coalesce(F.col("tonase"), F.lit(0.0))).alias("y")))
    # A plain column would let the filter on the day, and with it the parsing, move below the sums.
    days = texts.select("kategori", "area", F.explode(F.array(parse_day(F.col("tanggal")))).alias("ds"), "y")
    asked = F.col("ds") >= F.lit(start) if end is None else F.col("ds").between(F.lit(start), F.lit(end))
    return days.where(asked).groupBy("kategori", "area", "ds").agg(F.sum("y").alias("y"))


def daily_area_sums(facts: DataFrame, start: dt.date = DAILY_START,
                    as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    """Actual tonnage per category, area (null kept) and day, before any zero filter.

    This is the one aggregation over the raw tickets; the area series and
    the all-area totals are both derived from it.
    """
    return daily_sums(facts, L.TICKET_ACTUAL, start, as_of)


def area_series_from_sums(sums: DataFrame) -> DataFrame:
    """Area series from :func:`daily_area_sums`: known areas only, zero days dropped."""
    return sums.where(F.col("area").isNotNull() & (F.col("y") != 0))


def all_area_totals_from_sums(sums: DataFrame) -> DataFrame:
    """Per-category day totals over every area, null area included, zero days dropped."""
    return (sums.groupBy("kategori", "ds").agg(F.sum("y").alias("y"))
            .where(F.col("y") != 0)
            .select("kategori", F.lit(L.ALL_AREA).alias("area"), "ds", "y"))


def production_area_series(facts: DataFrame, start: dt.date = DAILY_START,
                           as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    """One daily actual tonnage series per category and area: ``(kategori, area, ds, y)``.

    Area text is taken as given, so `` MTB`` and ``MTB`` are different series;
    days whose sum is 0 are dropped and negative sums stay.
    """
    return area_series_from_sums(daily_area_sums(facts, start, as_of))


def production_all_area_totals(facts: DataFrame, start: dt.date = DAILY_START,
                               as_of: dt.date = DAILY_AS_OF) -> DataFrame:
    """Daily actual tonnage per category over all areas, unknown and null areas included."""
    return all_area_totals_from_sums(daily_area_sums(facts, start, as_of))


def daily_model_series(facts: DataFrame, start: dt.date = DAILY_START,
                       as_of: dt.date = DAILY_AS_OF,
                       areas: tuple[str, ...] | None = None,
                       total_categories: tuple[str, ...] | None = ("Coal",)) -> DataFrame:
    """The daily series a forecast job models: area series plus all-area totals.

    ``areas`` limits the area series (None keeps every area);
    ``total_categories`` names the categories that also get an all-area
    total series (None gives every category one). The tickets are scanned
    and aggregated once; each per-area sum is then routed to its own series
    and to its category total, and a second, small aggregation adds up the
    totals.
    """
    sums = daily_area_sums(facts, start, as_of)
    keep_area = F.col("area").isNotNull()
    if areas is not None:
        keep_area = keep_area & F.col("area").isin(*areas)
    keep_total = F.lit(True) if total_categories is None else F.col("kategori").isin(*total_categories)
    routed = sums.select("kategori", "ds", F.explode(F.array(
        F.when(keep_area, F.struct(F.col("area").alias("_area"), F.col("y").alias("_y"))),
        F.when(keep_total, F.struct(F.lit(L.ALL_AREA).alias("_area"), F.col("y").alias("_y"))))).alias("_r"))
    return (routed.where(F.col("_r").isNotNull())
            .groupBy("kategori", F.col("_r._area").alias("area"), "ds").agg(F.sum("_r._y").alias("y"))
            .where(F.col("y") != 0))


def production_plan_rows(facts: DataFrame, start: dt.date = DAILY_START,
                         places: int = 3) -> DataFrame:
    """Plan rows of the daily report: every plan row as given plus one All Area total.

    No as-of cut applies, so future plan days stay; zero and repeated rows
    stay in the detail. Totals are a separate aggregation (a rollup would
    merge the detail rows); both read the plan rows from the checkpoint
    folder, so the tickets are scanned once.
    """
    plans = (classify_tickets(facts)
             .where((F.col("jenis") == L.TICKET_PLAN) & F.col("kategori").isNotNull()
                    & (F.col("day") >= F.lit(start))))
    detail = cut_lineage(plans.select(F.col("day").alias("tanggal"), "kategori",
                                      F.col("loc_src_area_name").alias("loc_src_Area_Name"), "tonase"))
    totals = (detail.groupBy("tanggal", "kategori")
              .agg(F.sum(F.coalesce(F.col("tonase"), F.lit(0.0))).alias("tonase"))
              .withColumn("loc_src_Area_Name", F.lit(L.ALL_AREA)))
    return (detail.unionByName(totals)
            .select("tanggal", F.lit(L.DAILY_PLAN).alias("jenis"), "kategori", "loc_src_Area_Name",
                    round_half_even(F.col("tonase"), places).alias("tonase")))


def as_series(df: DataFrame, keys: list[str], ds: str | Column, y: str | Column) -> DataFrame:
    """Project any table onto the series shape ``(*keys, ds, y)``."""
    ds_col = F.col(ds) if isinstance(ds, str) else ds
    y_col = F.col(y) if isinstance(y, str) else y
    return df.select(*keys, ds_col.alias("ds"), y_col.cast("double").alias("y"))
