"""Explicit schemas of the inputs and reports.

Inputs are always read with these schemas instead of inferring them, so a
changed export fails loudly at the scan instead of deep inside a job.
"""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

PRODUCTION_FACTS = StructType([
    StructField("ticket_id", LongType()),
    StructField("tanggal", StringType()),
    StructField("tonase", DoubleType()),
    StructField("jenis", StringType()),
    StructField("product_type_name", StringType()),
    StructField("loc_src_area_name", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

KPI_FACTS = StructType([
    StructField("fact_id", LongType()),
    StructField("entity_id", LongType()),
    StructField("report_date", DateType()),
    StructField("breakdown", StringType()),
    StructField("tipe", StringType()),
    StructField("amount", DoubleType()),
    StructField("last_updated", TimestampNTZType()),
    StructField("updated_date", TimestampNTZType()),
])

HOLIDAY_CALENDAR = StructType([
    StructField("country", StringType()),
    StructField("ds", DateType()),
    StructField("holiday", StringType()),
])

MODEL_GRID = StructType([
    StructField("spec_id", LongType()),
    StructField("job", StringType()),
    StructField("breakdown", StringType()),
    StructField("kategori", StringType()),
    StructField("area", StringType()),
    StructField("model", StringType()),
    StructField("split_fraction", DoubleType()),
    StructField("horizon", IntegerType()),
    StructField("horizon_unit", StringType()),
    StructField("holdout_align", StringType()),
    StructField("interval_width", DoubleType()),
    StructField("growth", StringType()),
    StructField("cps", ArrayType(DoubleType())),
    StructField("mode", ArrayType(StringType())),
    StructField("sps", ArrayType(DoubleType())),
    StructField("n_changepoints", ArrayType(IntegerType())),
    StructField("yearly", StringType()),
    StructField("weekly", StringType()),
    StructField("daily", StringType()),
    StructField("custom_period", DoubleType()),
    StructField("fourier_order", IntegerType()),
    StructField("refit_fourier_order", IntegerType()),
    StructField("holidays_country", StringType()),
    StructField("p", ArrayType(IntegerType())),
    StructField("d", ArrayType(IntegerType())),
    StructField("q", ArrayType(IntegerType())),
    StructField("sp", ArrayType(IntegerType())),
    StructField("sd", ArrayType(IntegerType())),
    StructField("sq", ArrayType(IntegerType())),
    StructField("s", IntegerType()),
    StructField("axis_order", ArrayType(StringType())),
])

MONTHLY_REPORT = StructType([
    StructField("Date", DateType()),
    StructField("BreakDown", StringType()),
    StructField("tipe", StringType()),
    StructField("amount", DoubleType()),
    StructField("last_updated", TimestampNTZType()),
    StructField("Updated_Date", TimestampNTZType()),
])

DAILY_REPORT = StructType([
    StructField("tanggal", DateType()),
    StructField("jenis", StringType()),
    StructField("kategori", StringType()),
    StructField("loc_src_Area_Name", StringType()),
    StructField("tonase", DoubleType()),
    StructField("last_update", TimestampNTZType()),
])
