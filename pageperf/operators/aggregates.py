"""Plain grouped aggregations and column selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.functions.scalars import EXACT_SCALE


def group_sum(df: DataFrame, dimensions: Sequence[str], measures: Sequence[str], exact: bool = True) -> DataFrame:
    """Sum each measure per distinct dimension tuple (NULLs form groups).

    A measure whose values are all NULL in a group stays NULL.  With
    ``exact`` the sums are taken as decimals, so they do not depend on the
    order in which partitions are added.
    """
    sums = []
    for m in measures:
        c = F.col(m).cast(f"decimal(38,{EXACT_SCALE})") if exact else F.col(m)
        sums.append(F.sum(c).cast("double").alias(m))
    return df.groupBy(*dimensions).agg(*sums)


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep a column subset (all when ``keep`` is None), then drop helpers."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out
