"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""

from tonnecast.functions import labels as L


def sql_list(values) -> str:
    """A SQL list literal of strings."""
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def day_sql(col: str) -> str:
    """Mixed-layout day parse: ISO (time allowed), month-first, day-first, else null."""
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::date END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')::date END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({col}, '%m/%d/%Y')::date END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({col}, '%d/%m/%Y')::date END)"
    )


def round_sql(expr: str, places: int) -> str:
    """Half-to-even rounding on the binary product, as the reports round."""
    scale = float(10 ** places)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def zero_sql(expr: str) -> str:
    """Null and NaN as 0."""
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0.0 ELSE {expr} END)"


KPI_IN = sql_list(L.KPI_LABELS)
KPI_SQL = "CASE WHEN breakdown = 'BAP' THEN 'Total Production' ELSE breakdown END"
COAL_IN = sql_list(L.CATEGORY_PRODUCTS["Coal"])
OB_IN = sql_list(L.CATEGORY_PRODUCTS["Overburden"])
CATEGORY_SQL = (f"CASE WHEN product_type_name IN {COAL_IN} THEN 'Coal' "
                f"WHEN product_type_name IN {OB_IN} THEN 'Overburden' END")

# Consolidated KPI series.
KPI_SERIES_SQL = f"""
SELECT {KPI_SQL} AS kpi, report_date AS ds, sum({zero_sql('amount')}) AS y
FROM kpi_facts
WHERE breakdown IN {KPI_IN} AND tipe = 'Actual' AND report_date IS NOT NULL
GROUP BY ALL
"""

# Daily ticket rows with parsed day and category.
TICKETS_SQL = f"""
SELECT *, {day_sql('tanggal')} AS day, {CATEGORY_SQL} AS kategori FROM production_facts
"""

# Daily actual area series (start 2020-01-01, as of 2024-10-21).
AREA_SERIES_SQL = f"""
SELECT kategori, loc_src_area_name AS area, day AS ds, sum(coalesce(tonase, 0.0)) AS y
FROM ({TICKETS_SQL})
WHERE jenis = 'Real' AND kategori IS NOT NULL AND loc_src_area_name IS NOT NULL
  AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'
GROUP BY ALL HAVING sum(coalesce(tonase, 0.0)) <> 0
"""
