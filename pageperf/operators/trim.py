"""Trimming the upper tail of each group against its own percentile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.functions.scalars import threshold_excess
from pageperf.operators.percentiles import DEFAULT_ACCURACY, group_percentile
from pageperf.session import stage


def join_threshold(df: DataFrame, thresholds: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach each row's group threshold (many-to-one equi-join on ``keys``).

    NULL keys never match.  The threshold table has one row per group and
    grows with days x pages, so the join is left to the planner: adaptive
    execution broadcasts it when its measured size is small and otherwise
    sort-merges, splitting a skewed group's partition across tasks.
    """
    return df.join(thresholds, list(keys), how)


def filter_within_threshold(df: DataFrame, value: str, threshold: str) -> DataFrame:
    """Keep rows with ``value <= threshold``, ties included; NULL on either side drops."""
    return df.where(F.col(value) <= F.col(threshold))


def trim_upper_tail(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    p: float = 0.9,
    method: str = "nearest",
    threshold_col: str = "p90",
    keep_helpers: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
    materialize: bool = True,
) -> DataFrame:
    """Drop rows whose value lies above their group's percentile ``p``.

    Rows with a NULL key or a NULL value are dropped too.  ``method`` is
    ``nearest`` (exact nearest rank), ``linear`` (exact, interpolated) or
    ``approx`` (bounded rank error).  With ``keep_helpers`` the result also
    carries the threshold and ``sub_value = value - threshold``.  With
    ``materialize`` (the default) the candidate rows are computed once into a
    table in the session's checkpoint folder.
    """
    keys = list(keys)
    candidates = df.where(F.col(value).isNotNull())
    for k in keys:
        candidates = candidates.where(F.col(k).isNotNull())
    if materialize:
        # The candidates feed the percentile twice (counts and histogram) and
        # the final join once; each consumer prunes other columns, so their
        # plans differ and would each rerun the upstream scan and shuffles.
        # Writing them once to the checkpoint folder reads the input once.
        candidates = stage(candidates, "trim-candidates")
    thresholds = group_percentile(candidates, keys, value, p, method, out=threshold_col, accuracy=accuracy,
                                  null_keys=False).drop("n")
    if materialize:
        # Read from a table, the thresholds need a shuffle of their own for the
        # join, and only then can Spark split the partition of a large group.
        thresholds = stage(thresholds, "thresholds")
    kept = filter_within_threshold(join_threshold(candidates, thresholds, keys), value, threshold_col)
    if keep_helpers:
        return kept.withColumn("sub_value", threshold_excess(value, threshold_col))
    return kept.drop(threshold_col)
