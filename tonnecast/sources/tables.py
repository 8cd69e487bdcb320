"""Readers for the input tables.

Every reader takes the location as an argument and applies the explicit
schema from :mod:`tonnecast.sources.schemas`. Parquet is the default format;
CSV exports (whose header names may contain spaces) and JDBC tables are read
through the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonnecast.sources import schemas

TABLE_SCHEMAS = {
    "production_facts": schemas.PRODUCTION_FACTS,
    "kpi_facts": schemas.KPI_FACTS,
    "holiday_calendar": schemas.HOLIDAY_CALENDAR,
    "model_grid": schemas.MODEL_GRID,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def production_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "production_facts")


def kpi_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_facts")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_grid")


def read_csv_export(spark: SparkSession, path: str, schema: StructType,
                    header_names: list[str] | None = None) -> DataFrame:
    """Read a CSV export with a header line using ``schema``.

    Exports name their columns with spaces (``Loc Src Area Name``); pass the
    header names in file order and they are mapped onto the schema by
    position. A file whose header differs from them, as when its columns are
    reordered, is an error. Every value is read as text first so that a malformed cell
    becomes a null instead of failing the scan, then cast to the schema type.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructField

    names = header_names or schema.fieldNames()
    text_schema = StructType([StructField(n, StringType()) for n in names])
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("enforceSchema", False)
           .schema(text_schema).csv(path))
    return raw.select([F.col(f"`{n}`").try_cast(f.dataType).alias(f.name)
                       for n, f in zip(names, schema.fields)])


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, schema: StructType,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table (or a ``(SELECT ...)`` query) in parallel.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries, one per task; without them it is a
    single query. The result is projected onto ``schema`` by name.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format("jdbc").option("url", url)
    # A query is read as a derived table, which a range-partitioned read accepts too.
    is_query = table_or_query.lstrip().lower().startswith("select")
    reader = reader.option("dbtable", f"({table_or_query}) rows_read" if is_query else table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
