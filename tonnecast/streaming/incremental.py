"""Incremental refresh of stored series tables.

A stored series is a set of month folders that never change, and commit files::

    <root>/data/<run>/month=2024-03-01/   the rows of one month
    <root>/_commits/000003                the cut reached and the folder of each month

A refresh finds the months that new rows touch, writes only those to a new
folder, and then creates one commit file that names the new folders and the new
cut together. A run that stops before that leaves the table and its cut as they
were, so it is simply repeated. Folders that no commit names any more are left
to the table's owner.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.operators import series as S
from tonnecast.session import cut_lineage
from tonnecast.sources.sinks import COMMITS, ReportTableError, _create_exclusive, _fs, _read_text, _versions

EPOCH = dt.datetime(1970, 1, 1)


def _committed(spark: SparkSession, root: str) -> dict:
    """The newest commit: ``cut`` in microseconds (None before the first) and ``months``, folders by name."""
    for version in sorted(_versions(spark, root, COMMITS, ""), reverse=True):
        try:
            return json.loads(_read_text(spark, root, f"{COMMITS}/{version:06d}"))
        except json.JSONDecodeError:
            continue  # its writer stopped before the file was whole
    return {"cut": None, "months": {}}


def recorded_cut(spark: SparkSession, root: str) -> dt.datetime | None:
    """The cut that the stored table at ``root`` covers, if it has one."""
    cut = _committed(spark, root)["cut"]
    return None if cut is None else EPOCH + dt.timedelta(microseconds=cut)


def _commit(rows: DataFrame, root: str, cut: dt.datetime, kept: dict[str, str]) -> None:
    """Write ``rows`` by month, then make them and the ``kept`` month folders the table, with its cut."""
    spark = rows.sparkSession
    version = max(_versions(spark, root, COMMITS, ""), default=0) + 1
    folder = f"data/{uuid.uuid4().hex}"
    # Few files per month, but more than one writer for a large one.
    (rows.withColumn("month", F.trunc("ds", "MM")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{root}/{folder}"))
    fs, Path = _fs(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(Path(f"{root}/{folder}"))]
    months = kept | {n: f"{folder}/{n}" for n in names if n.startswith("month=")}
    text = json.dumps({"cut": (cut - EPOCH) // dt.timedelta(microseconds=1), "months": months})
    if not _create_exclusive(spark, f"{root}/{COMMITS}/{version:06d}", text):
        raise ReportTableError(f"another writer changed {root} in the meantime")


def _read_months(spark: SparkSession, root: str, months: dict[str, str], schema: str) -> DataFrame:
    if not months:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in months.values()])


def _split_months(stored: dict[str, str], keys: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
    """The stored month folders that the dates ``ds`` of ``keys`` touch, and the others."""
    # At most one row per calendar month of the data.
    names = {f"month={r[0]}" for r in keys.select(F.trunc("ds", "MM")).distinct().collect()}
    return {n: f for n, f in stored.items() if n in names}, {n: f for n, f in stored.items() if n not in names}


def store_series(df: DataFrame, root: str, cut: dt.datetime) -> None:
    """Make ``df`` the whole series table at ``root`` and record the cut it covers."""
    _commit(df, root, cut, kept={})


# ----- daily area series: additive merge of newly loaded tickets -------------------------------

AREA_SERIES_SCHEMA = "kategori string, area string, ds date, y double"


def merge_new_tickets(facts: DataFrame, root: str, new_cut: dt.datetime,
                      start: dt.date = S.DAILY_START, as_of: dt.date = S.DAILY_AS_OF) -> DataFrame:
    """Merge the tickets loaded since the recorded cut into the stored area series.

    The area series is a plain sum over rows, so the merge is additive: the
    rows loaded in ``[recorded cut, new_cut)`` are summed per key and added to
    the stored values of their months; keys whose sum becomes 0 disappear.
    Only touched months are rewritten. They and ``new_cut`` are committed
    together, so merging the same batch twice changes nothing, also after a
    stop. Returns the merged table.
    """
    spark = facts.sparkSession
    stored = _committed(spark, root)
    cut = recorded_cut(spark, root) or EPOCH
    if new_cut > cut:
        batch = facts.where((F.col("loaded_at") >= F.lit(cut)) & (F.col("loaded_at") < F.lit(new_cut)))
        delta = cut_lineage(S.daily_area_sums(batch, start, as_of).where(F.col("area").isNotNull())
                            .select("kategori", "area", "ds", "y"))
        touched, others = _split_months(stored["months"], delta)
        merged = (_read_months(spark, root, touched, AREA_SERIES_SCHEMA).unionByName(delta)
                  .groupBy("kategori", "area", "ds").agg(F.sum("y").alias("y"))
                  .where(F.col("y") != 0))
        _commit(merged, root, new_cut, others)
    return read_area_series(spark, root)


def read_area_series(spark: SparkSession, root: str) -> DataFrame:
    """The stored area series."""
    return _read_months(spark, root, _committed(spark, root)["months"], AREA_SERIES_SCHEMA)


# ----- consolidated KPI series: recompute the months touched by late loads ---------------------

KPI_SERIES_SCHEMA = "kpi string, ds date, y double"


def refresh_kpi_series(facts: DataFrame, root: str) -> DataFrame:
    """Recompute the stored KPI series for the (KPI, date) keys touched since the last run.

    Rows stamped at or after the recorded watermark, or without a stamp,
    mark their key as touched; touched keys are recomputed from all rows and
    replace the stored ones (only their months are rewritten).
    The new watermark is the latest stamp seen. Returns the refreshed table
    with ``changed`` true on recomputed keys.
    """
    spark = facts.sparkSession
    stored = _committed(spark, root)
    mark = recorded_cut(spark, root) or EPOCH
    actual = S.kpi_actual_rows(facts)
    touched = cut_lineage(actual.where(F.col("last_updated").isNull() | (F.col("last_updated") >= F.lit(mark)))
                          .select("kpi", F.col("report_date").alias("ds")).distinct())
    recomputed = S.kpi_monthly_series(actual.join(touched.withColumnRenamed("ds", "report_date"),
                                                  ["kpi", "report_date"], "left_semi"))
    months, others = _split_months(stored["months"], touched)
    kept = _read_months(spark, root, months, KPI_SERIES_SCHEMA).join(touched, ["kpi", "ds"], "left_anti")
    newest = actual.agg(F.max("last_updated")).first()[0]
    new_mark = mark if newest is None else max(mark, newest + dt.timedelta(microseconds=1))
    _commit(kept.unionByName(recomputed), root, new_mark, others)
    refreshed = _read_months(spark, root, _committed(spark, root)["months"], KPI_SERIES_SCHEMA)
    return (refreshed.join(touched.withColumn("changed", F.lit(True)), ["kpi", "ds"], "left")
            .select("kpi", "ds", "y", F.coalesce("changed", F.lit(False)).alias("changed")))
