"""Readers: CSV exports with spaced header names, explicit schemas."""

import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tonnecast.sources import ingest, schemas, tables

EXPORT = StructType([
    StructField("tanggal", StringType()),
    StructField("tonase", DoubleType()),
    StructField("jenis", StringType()),
    StructField("product_type_name", StringType()),
    StructField("loc_src_area_name", StringType()),
])


def test_csv_export_maps_spaced_headers_and_nulls_bad_cells(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # A made-up export in the layout of the dispatch system, with one malformed number.
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write("Tanggal,Tonase,Jenis,Product Type Name,Loc Src Area Name\n")
        fh.write("2024-01-02,12.5,Real,Mine Brand,MTB\n")
        fh.write("2024-01-03,n/a,Plan,Waste,\"Banko Barat\"\n")
    names = ["Tanggal", "Tonase", "Jenis", "Product Type Name", "Loc Src Area Name"]
    df = tables.read_csv_export(spark, folder, EXPORT, names)
    assert df.schema == EXPORT
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("2024-01-02", 12.5, "Real", "Mine Brand", "MTB"),
                    ("2024-01-03", None, "Plan", "Waste", "Banko Barat")]


def test_tables_are_read_with_their_declared_schema(spark, sf0001):
    for name, schema in tables.TABLE_SCHEMAS.items():
        assert tables.read_table(spark, sf0001, name).schema == schema


def test_csv_export_with_reordered_columns_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write("Jenis,Tanggal,Tonase,Product Type Name,Loc Src Area Name\nReal,2024-01-02,12.5,Mine Brand,MTB\n")
    names = ["Tanggal", "Tonase", "Jenis", "Product Type Name", "Loc Src Area Name"]
    with pytest.raises(Exception, match="header"):
        tables.read_csv_export(spark, folder, EXPORT, names).collect()


def test_an_empty_export_is_ingested_as_an_empty_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "tickets")
    flagged = ingest.flag_production_facts(spark.createDataFrame([], schemas.PRODUCTION_FACTS))
    assert ingest.write_flagged(flagged, path) == {}
    for quality in (None, "clean", "quarantine"):
        back = ingest.read_flagged(spark, path, flagged.schema, quality)
        assert back.columns == flagged.columns and back.count() == 0


def test_quarantined_rows_have_a_table_of_their_own(spark, sf0001, tmp_path):
    flagged = ingest.flag_production_facts(tables.production_facts(spark, sf0001))
    counts = ingest.write_flagged(flagged, str(tmp_path / "tickets"))
    clean, quarantine = (spark.read.parquet(str(tmp_path / "tickets" / name)) for name in ("clean", "quarantine"))
    assert clean.count() == counts.pop(None) and clean.where("reason is not null").count() == 0
    assert {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()} == counts
