"""Rating values GOOD, NEEDS IMPROVEMENT or POOR against per-metric bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD = "GOOD"
NEEDS_IMPROVEMENT = "NEEDS IMPROVEMENT"
POOR = "POOR"


def rate(value: str | Column, good_max: str | Column, poor_above: str | Column) -> Column:
    """GOOD up to ``good_max``, NEEDS IMPROVEMENT up to ``poor_above``, POOR
    above it.  A value on a bound takes the better rating; a NULL value or
    NULL bounds give NULL."""
    v = F.col(value) if isinstance(value, str) else value
    good = F.col(good_max) if isinstance(good_max, str) else good_max
    poor = F.col(poor_above) if isinstance(poor_above, str) else poor_above
    return (
        F.when(v <= good, F.lit(GOOD))
        .when(v <= poor, F.lit(NEEDS_IMPROVEMENT))
        .when(v > poor, F.lit(POOR))
    )


def with_bounds(df: DataFrame, bounds: DataFrame, metric_col: str = "event_name") -> DataFrame:
    """Attach ``good_max`` and ``poor_above`` of each row's metric.

    The bounds table has one row per metric, a size fixed by the number of
    metrics, so it is broadcast.  Rows of a metric without bounds get NULLs.
    """
    b = bounds.select(F.col("metric").alias("_metric"), "good_max", "poor_above")
    return df.join(F.broadcast(b), F.col(metric_col) == F.col("_metric"), "left").drop("_metric")


def rate_against(df: DataFrame, bounds: DataFrame, value: str, out: str = "rating",
                 metric_col: str = "event_name") -> DataFrame:
    """Add a rating column for ``value`` by the row's metric bounds."""
    return (
        with_bounds(df, bounds, metric_col)
        .withColumn(out, rate(value, "good_max", "poor_above"))
        .drop("good_max", "poor_above")
    )


def bound_of(bounds: DataFrame, metric: str, which: str) -> DataFrame:
    """A one-row frame holding one bound of one metric, for broadcast joins."""
    return bounds.where(F.col("metric") == F.lit(metric)).select(F.col(which).alias("_bound"))
