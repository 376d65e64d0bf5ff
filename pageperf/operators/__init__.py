"""DataFrame operators: ranking, group percentiles and the percentile trim."""

from pageperf.operators.aggregates import group_sum, select_columns
from pageperf.operators.percentiles import (
    group_percentile,
    named_group_aggregate,
    order_statistics,
    quantile_profile,
    value_at_rank,
)
from pageperf.operators.ranking import (
    first_of_repeats,
    highest_with_count,
    keep_highest,
    rank_by_value,
)
from pageperf.operators.trim import filter_within_threshold, join_threshold, trim_upper_tail

__all__ = [
    "group_sum",
    "select_columns",
    "first_of_repeats",
    "filter_within_threshold",
    "group_percentile",
    "highest_with_count",
    "join_threshold",
    "keep_highest",
    "named_group_aggregate",
    "order_statistics",
    "quantile_profile",
    "rank_by_value",
    "trim_upper_tail",
    "value_at_rank",
]
