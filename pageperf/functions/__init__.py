"""Column expressions used across the jobs."""

from pageperf.functions.params import coalesce_numeric, param_count, param_entry, param_number, param_string
from pageperf.functions.ratings import rate, rate_against, with_bounds
from pageperf.functions.scalars import (
    exact_mean,
    exact_sum,
    is_compact_date,
    is_decimal_number,
    parse_compact_date,
    parse_decimal_number,
    scale_round,
    threshold_excess,
)

__all__ = [
    "coalesce_numeric",
    "exact_mean",
    "exact_sum",
    "is_compact_date",
    "is_decimal_number",
    "param_count",
    "param_entry",
    "param_number",
    "param_string",
    "parse_compact_date",
    "parse_decimal_number",
    "rate",
    "rate_against",
    "scale_round",
    "threshold_excess",
    "with_bounds",
]
