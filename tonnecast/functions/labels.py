"""Business labels the reports are defined on.

Labels are compared exactly: case and surrounding spaces matter, and a label
that differs only in those is a data-quality finding (see the label audit),
not a match.
"""

# The eleven KPI labels the monthly report covers, as they appear in the KPI mart.
KPI_LABELS = (
    "Total Production",
    "BAP",
    "Total Transport",
    "Total Qty of Coal Sales",
    "SR",
    "Coal Cash Cost",
    "Average Market Price IDR",
    "Cash and Deposit",
    "Total Revenue",
    "EBITDA After Minority",
    "Net Profit After Minority",
)

# KPI labels that are reported under another KPI: BAP counts as Total Production.
KPI_RECODE = {"BAP": "Total Production"}

# A KPI that is valid in the mart but never reported.
IGNORED_KPI_LABELS = ("Overhead Allocation",)

# Scenario label of observed KPI values; every other scenario is a plan or outlook.
KPI_ACTUAL = "Actual"

# Product types of each category of the daily production report.
CATEGORY_PRODUCTS = {
    "Coal": ("Mine Brand", "Market Brand"),
    "Overburden": ("Waste",),
}

# Scenario labels of the ticket export: actual loads and planned amounts.
TICKET_ACTUAL = "Real"
TICKET_PLAN = "Plan"

# Areas that the daily report models one by one.
MODELLED_AREAS = ("MTB", "TAL", "Banko Barat", "Banko Tengah")

# Area label of the per-category total over every area.
ALL_AREA = "All Area"

# Report scenario labels.
DAILY_ACTUAL = "Actual"
DAILY_FORECAST = "Forecast"
DAILY_SCORE = "Smape"
DAILY_PLAN = "Plan"
MONTHLY_ACTUAL = "actual"
MONTHLY_FORECAST = "forecast"
MONTHLY_LOWER = "lower bound"
MONTHLY_UPPER = "upper bound"


def kpi_label_expr(col):
    """The reported KPI of a breakdown label (BAP folded into Total Production)."""
    from pyspark.sql import functions as F

    expr = col
    for src, dst in KPI_RECODE.items():
        expr = F.when(col == src, F.lit(dst)).otherwise(expr)
    return expr


def category_expr(col):
    """Category of a product type, or null for products no report uses."""
    from pyspark.sql import functions as F

    expr = F.lit(None).cast("string")
    for cat, products in reversed(list(CATEGORY_PRODUCTS.items())):
        expr = F.when(col.isin(*products), F.lit(cat)).otherwise(expr)
    return expr
