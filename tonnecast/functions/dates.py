"""Day parsing and calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the day text, in the order they are tried.
ISO_DAY = "yyyy-MM-dd"
ISO_DAY_TIME = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy"
DAY_FIRST = "dd/MM/yyyy"


def parse_day(col: Column) -> Column:
    """Parse day text given in mixed layouts; anything else becomes null.

    Tries ISO (optionally with a time of day), then month-first, then
    day-first. Parsing is strict: surrounding spaces and impossible dates
    (2023-02-30, 31/31/2023) give null rather than an error.
    """
    return F.coalesce(
        F.try_to_date(col, ISO_DAY),
        F.to_date(F.try_to_timestamp(col, F.lit(ISO_DAY_TIME))),
        F.try_to_date(col, MONTH_FIRST),
        F.try_to_date(col, DAY_FIRST),
    )


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "MM")


def days_since_epoch(col: Column) -> Column:
    """Whole days from 1970-01-01 to a date, as a double."""
    return F.unix_date(col).cast("double")
