"""Rows that hold for a time, so that one pass gives the results of many dates.

Such a row has ``since``, when it begins to hold, and ``until``, when it no
longer does (NULL: it still holds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageperf.operators.ranking import keep_highest, value_order


def holds_at(when) -> Column:
    """Whether a row holds at ``when``."""
    return (F.col("since") <= F.lit(when)) & (F.col("until").isNull() | (F.col("until") > F.lit(when)))


def split_at_changes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut each row's time wherever a row of its group begins or ends (NULL keys form groups).

    Rows of a group that hold together then have the same ``since``, so with
    it as one more key, each group is whole at every time.  ``rows`` is read
    twice.  Only groups that change after they begin are joined with their changes.
    """
    changes = rows.select(*keys, F.explode(F.array("since", "until")).alias("_change")).where("_change is not null")
    changes = changes.groupBy(*keys).agg(F.array_sort(F.collect_set("_change")).alias("_changes")).where("size(_changes) > 1")
    changes = changes.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_changes")
    same_group = F.lit(True)
    for k in keys:
        same_group &= rows[k].eqNullSafe(changes[f"_of_{k}"])
    times = F.transform("_changes", lambda change, i: F.struct(change.alias("since"), F.get("_changes", i + 1).alias("until")))
    own = F.filter(times, lambda t: (t["since"] >= F.col("since")) & (F.col("until").isNull() | (t["since"] < F.col("until"))))
    whole = F.array(F.struct("since", "until"))
    others = [c for c in rows.columns if c not in ("since", "until")]
    return rows.join(changes, same_group, "left").select(*others, F.inline(F.coalesce(own, whole)))


def highest_over_time(rows: DataFrame, ids: Sequence[str], value: str, tie_order: Sequence[str]) -> DataFrame:
    """The rows that were the highest of their id group at some time, with ``until``.

    ``rows`` arrive at ``since``; a row equal to one held already changes nothing.
    """
    # One row per group and time is left, so even all rows without an id are few.
    best = keep_highest(rows, [*ids, "since"], value, tie_order)
    higher = Window.partitionBy(*ids).orderBy(*value_order(value, [*tie_order, "since"])).rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("until", F.min("since").over(higher)).where("until is null or until > since")
