"""Ingestion with quarantine.

Every input row is kept and tagged with the first rule it fails (``reason``
null when valid). The tagged rows are materialised, so the facts are scanned
once whatever their size, and written to two tables, one of valid and one of
quarantined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonnecast.functions import parse_day
from tonnecast.functions import labels as L
from tonnecast.session import cut_lineage


def flag_kpi_facts(facts: DataFrame) -> DataFrame:
    """KPI facts with ``reason``, the first failed rule, or null for a valid row.

    Rules in order: ``null_date``, ``not_month_start``, ``unknown_breakdown``
    (not exactly a reported or ignored label), ``null_tipe``, ``bad_amount``
    (null or NaN) and ``null_stamp``. No value is changed.
    """
    known = list(L.KPI_LABELS) + list(L.IGNORED_KPI_LABELS)
    reason = (F.when(F.col("report_date").isNull(), "null_date")
              .when(F.dayofmonth("report_date") != 1, "not_month_start")
              .when(~F.col("breakdown").isin(*known), "unknown_breakdown")
              .when(F.col("tipe").isNull(), "null_tipe")
              .when(F.col("amount").isNull() | F.isnan("amount"), "bad_amount")
              .when(F.col("last_updated").isNull() | F.col("updated_date").isNull(), "null_stamp"))
    return facts.withColumn("reason", reason)


def flag_production_facts(facts: DataFrame) -> DataFrame:
    """Ticket rows with the parsed ``day`` and ``reason``, the first failed rule.

    Rules in order: ``bad_day`` (day text does not parse), ``bad_jenis`` (not
    exactly Real or Plan), ``bad_product`` (not a product of a reported
    category) and ``null_tonase``. Areas are not checked: unknown and null
    areas still count in totals.
    """
    products = [p for ps in L.CATEGORY_PRODUCTS.values() for p in ps]
    day = parse_day(F.col("tanggal"))
    reason = (F.when(day.isNull(), "bad_day")
              .when(~F.col("jenis").isin(L.TICKET_ACTUAL, L.TICKET_PLAN) | F.col("jenis").isNull(), "bad_jenis")
              .when(~F.col("product_type_name").isin(*products) | F.col("product_type_name").isNull(), "bad_product")
              .when(F.col("tonase").isNull(), "null_tonase"))
    return facts.select("ticket_id", day.alias("day"), "tonase", "jenis", "product_type_name",
                        "loc_src_area_name", "loaded_at", reason.alias("reason"))


def write_flagged(flagged: DataFrame, path: str) -> dict[str, int]:
    """Write valid rows to the table ``<path>/clean`` and the others to ``<path>/quarantine``.

    Replaces both tables, so a rerun after a stop leaves the same ones. Returns
    the row count per reason (``None`` keyed by the clean count).
    """
    flagged = cut_lineage(flagged)
    flagged.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{path}/clean")
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/quarantine")
    written = read_flagged(flagged.sparkSession, path, flagged.schema)
    counts = written.groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in counts}


def read_flagged(spark: SparkSession, path: str, schema: StructType, quality: str | None = None) -> DataFrame:
    """Read back the rows of the given ``schema``, of both tables or of one (``clean`` or ``quarantine``).

    An export without rows gives an empty table.
    """
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in ((quality,) if quality else ("clean", "quarantine"))])
