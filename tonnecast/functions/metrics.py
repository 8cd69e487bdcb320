"""Accuracy measures as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(col: Column) -> Column:
    """True when ``col`` is a finite number (not null, NaN or infinite)."""
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))


def zero_if_missing(col: Column) -> Column:
    """Treat null and NaN as 0, the way summed measures are defined."""
    return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0))


def smape_term(y: Column, yhat: Column) -> Column:
    """One term of SMAPE, ``2|yhat - y| / (|yhat| + |y|)``.

    Null when the pair must be skipped: either side null, NaN or infinite,
    or both zero. Averaging the non-null terms and multiplying by 100 gives
    SMAPE in percent, from 0 to 200.
    """
    denom = F.abs(yhat) + F.abs(y)
    ok = finite(y) & finite(yhat) & (denom != 0)
    return F.when(ok, F.lit(2.0) * F.abs(yhat - y) / denom)


# Exact decimal type used to sum money: order-independent, cast to double last.
MONEY_SUM_TYPE = "decimal(38,10)"


def exact_sum(col: Column) -> Column:
    """Sum of a double measure (null and NaN as 0), exact and independent of row order.

    Values are summed as decimals and the total is cast back to double, so
    a total never depends on partitioning or arrival order.
    """
    return F.sum(zero_if_missing(col).cast(MONEY_SUM_TYPE)).cast("double")
