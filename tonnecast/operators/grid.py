"""Parameter grids and the routing of series to model specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grid axes a spec may list in ``axis_order``, with the type of one candidate value.
AXES = {
    "cps": "double", "mode": "string", "sps": "double", "n_changepoints": "int",
    "p": "int", "d": "int", "q": "int", "sp": "int", "sd": "int", "sq": "int",
}


def _axis_size(name: str) -> str:
    # A null list on a named axis counts as one value, null.
    return f"coalesce(size(`{name}`), 1)"


def param_grid_expand(grid: DataFrame) -> DataFrame:
    """Expand each spec into its numbered candidates, the last axis varying fastest.

    Candidates are the Cartesian product of the list columns named in
    ``axis_order``; ``candidate_id`` is their mixed-radix number. The grid is
    a handful of rows, so the expansion is a generator over each spec row,
    not a join.
    """
    size_of = "CASE a " + " ".join(f"WHEN '{a}' THEN {_axis_size(a)}" for a in AXES) + " ELSE 1 END"
    sizes = F.expr(f"transform(axis_order, a -> {size_of})")
    out = (grid.withColumn("_sizes", sizes)
           .withColumn("_total", F.aggregate("_sizes", F.lit(1), lambda acc, x: acc * x))
           .withColumn("candidate_id", F.explode(F.sequence(F.lit(0), F.col("_total") - 1)))
           .where(F.col("_total") > 0))
    cols = [F.col("spec_id"), F.col("candidate_id").cast("int").alias("candidate_id")]
    for a, typ in AXES.items():
        # 1-based index of this axis; product of the sizes of the axes after it.
        idx = F.array_position(F.col("axis_order"), F.lit(a)).cast("int")
        stride = F.aggregate(
            F.slice(F.col("_sizes"), idx + 1, F.greatest(F.size("_sizes") - idx, F.lit(0))),
            F.lit(1), lambda acc, x: acc * x)
        digit = (F.floor(F.col("candidate_id") / stride) % F.element_at("_sizes", F.greatest(idx, F.lit(1)))).cast("int")
        value = F.when((idx > 0) & F.col(a).isNotNull(), F.element_at(F.col(a), digit + 1))
        cols.append(value.cast(typ).alias(a))
    return out.select(*cols)


def route_daily_series(series_keys: DataFrame, grid: DataFrame, job: str = "daily") -> DataFrame:
    """Spec of each ``(kategori, area)`` series: the exact area row, else the category default.

    The default of a category is its spec row with a null area. Series of a
    category without specs get a null ``spec_id``.
    """
    specs = grid.where(F.col("job") == job).select("spec_id", "kategori", "area")
    exact = specs.where(F.col("area").isNotNull()).select(
        F.col("kategori").alias("_k"), F.col("area").alias("_a"), F.col("spec_id").alias("_exact"))
    default = (specs.where(F.col("area").isNull()).groupBy(F.col("kategori").alias("_k2"))
               .agg(F.min("spec_id").alias("_default")))
    keys = series_keys.select("kategori", "area").distinct()
    routed = (keys.join(exact, (F.col("kategori") == F.col("_k")) & (F.col("area") == F.col("_a")), "left")
              .join(default, F.col("kategori") == F.col("_k2"), "left"))
    return routed.select("kategori", "area", F.coalesce("_exact", "_default").alias("spec_id"))


def route_monthly_series(series_keys: DataFrame, grid: DataFrame, kpi_col: str = "kpi",
                         job: str = "monthly") -> DataFrame:
    """Spec of each monthly series, matched on its KPI label (``breakdown``)."""
    specs = (grid.where((F.col("job") == job) & F.col("breakdown").isNotNull())
             .groupBy(F.col("breakdown").alias("_b")).agg(F.min("spec_id").alias("spec_id")))
    return series_keys.join(specs, F.col(kpi_col) == F.col("_b"), "left").drop("_b")


def spec_candidates(grid: DataFrame) -> DataFrame:
    """Every spec's settings joined to its expanded candidates: one row per (spec, candidate)."""
    settings = grid.drop(*AXES, "job", "breakdown", "kategori", "area")
    return param_grid_expand(grid).join(settings, "spec_id")
