"""Loads whose tonnage is out of all proportion to their category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnecast.functions import labels as L
from tonnecast.operators.audits import production_ticket_latest
from tonnecast.session import cut_lineage

#: Value ranges for each doubling of the value.
RANGES = 256


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of the positive ``value`` per group of ``keys``, as column ``median``.

    Null, NaN and values of 0 or less are left out; for an even count it is the
    mean of the two middle values. Values are counted by ranges first, and only the
    ranges that hold the middle are looked into, so no task holds all values of
    a group, whatever its size.
    """
    counted = cut_lineage(df.where((F.col(value) > 0) & ~F.isnan(value)).groupBy(*keys, F.col(value).alias("_value"))
                          .agg(F.count(F.lit(1)).alias("_count"))
                          .withColumn("_range", F.floor(F.log2("_value") * RANGES)))
    group = Window.partitionBy(*keys)
    before = lambda window, order: F.sum("_count").over(window.orderBy(order)) - F.col("_count")
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds = lambda place: (F.col("_before") < place) & (place <= F.col("_before") + F.col("_count"))
    ranges = (counted.groupBy(*keys, "_range").agg(F.sum("_count").alias("_count"))
              .withColumns({"_all": F.sum("_count").over(group), "_before": before(group, "_range")})
              .where(holds(low) | holds(high)).select(*keys, "_range", "_all", F.col("_before").alias("_start")))
    inside = (counted.join(ranges, [*keys, "_range"])
              .withColumn("_before", F.col("_start") + before(Window.partitionBy(*keys, "_range"), "_value")))
    middle = F.when(holds(low), F.col("_value")).otherwise(0.0) + F.when(holds(high), F.col("_value")).otherwise(0.0)
    return inside.groupBy(*keys).agg((F.sum(middle) / 2).alias("median"))


def tonnage_outliers(facts: DataFrame, factor: float = 10.0) -> DataFrame:
    """Actual loads of more than ``factor`` times the typical tonnage of their category.

    Each ticket counts in its latest version. ``typical`` is the median size of
    the category's loads, leaving out null, NaN and 0, and ``ratio`` the load's
    size in units of it. Null areas and unreadable days are kept.
    """
    loads = cut_lineage(production_ticket_latest(facts).withColumn("kategori", L.category_expr(F.col("product_type_name")))
                        .where((F.col("jenis") == L.TICKET_ACTUAL) & F.col("kategori").isNotNull())
                        .select("ticket_id", "kategori", F.col("loc_src_area_name").alias("area"), "tanggal", "tonase",
                                F.abs("tonase").alias("_size")))
    typical = exact_median(loads, ["kategori"], "_size").withColumnRenamed("median", "typical")
    # One row for each category of the reports.
    return (loads.where(~F.isnan("_size")).join(F.broadcast(typical), "kategori").where(F.col("_size") > factor * F.col("typical"))
            .select("ticket_id", "kategori", "area", "tanggal", "tonase", "typical", (F.col("_size") / F.col("typical")).alias("ratio")))
