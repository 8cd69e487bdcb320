"""Column expressions shared by the operators: labels, day parsing, rounding, scores."""

from tonnecast.functions.dates import month_start, parse_day
from tonnecast.functions.metrics import exact_sum, finite, smape_term, zero_if_missing

__all__ = ["parse_day", "month_start", "smape_term", "finite", "zero_if_missing", "exact_sum"]
