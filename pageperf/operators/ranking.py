"""Ranking the reports of a measurement.

A browser sends several reports per measurement (``metric_id``) with growing
values; the highest one stands for the measurement.  Ties between equal
values are broken by an explicit column order, ascending with NULLs last, so
that every run picks the same winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageperf.session import stage


def value_order(value: str, tie_order: Sequence[str]) -> list[Column]:
    """Highest value first (NULLs last), then the tie columns ascending."""
    return [F.desc_nulls_last(value)] + [F.asc_nulls_last(c) for c in tie_order]


def rank_by_value(
    df: DataFrame,
    id_cols: Sequence[str],
    value: str,
    tie_order: Sequence[str] = (),
    rank_col: str = "is_last_received_value",
    hot_group_rows: int | None = 5_000_000,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Number the rows sharing ``id_cols`` from 1, highest value first.

    All rows with a NULL id form one group.  The rank is a ``bigint``.

    A window puts each group in one task, which is right for the small
    groups of real measurements but not for a group holding a large share of
    the rows (all reports without an id form one).  Groups that a sample
    shows to hold about ``hot_group_rows`` rows or more are ranked by
    ``rank_large_groups`` instead, which spreads each group over many tasks.
    The sample (one small job) only picks the strategy; ranks are exact
    either way.  ``hot_group_rows=None`` ranks every group with the window.
    """
    order = value_order(value, tie_order)
    w = Window.partitionBy(*id_cols).orderBy(*order)
    by_window = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    if hot_group_rows is None:
        return by_window
    hot_keys = hot_groups(df, id_cols, hot_group_rows, sample_fraction).collect()
    if not hot_keys:
        return by_window
    key_schema = ", ".join(f"_hot_{c} {df.schema[c].dataType.simpleString()}" for c in id_cols)
    hot = df.sparkSession.createDataFrame([tuple(r) for r in hot_keys], key_schema)
    cond = _null_safe_match(df, hot, id_cols)
    cold = df.join(F.broadcast(hot), cond, "left_anti")
    large = df.join(F.broadcast(hot), cond, "left_semi")
    ranked_cold = cold.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked_cold.unionByName(rank_large_groups(large, id_cols, order, rank_col))


def hot_groups(df: DataFrame, id_cols: Sequence[str], min_rows: int, sample_fraction: float = 0.01,
               seed: int = 17) -> DataFrame:
    """Groups that likely hold ``min_rows`` rows or more, estimated on a sample.

    At most ``rows / (min_rows / 2)`` groups can qualify, so the result is
    small whatever the size of ``df``.
    """
    needed = max(1.0, min_rows * sample_fraction / 2)
    sampled = df.select(*id_cols).sample(fraction=sample_fraction, seed=seed)
    return (
        sampled.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_sampled"))
        .where(F.col("_sampled") >= F.lit(needed))
        .select(*[F.col(c).alias(f"_hot_{c}") for c in id_cols])
    )


def _null_safe_match(df: DataFrame, hot: DataFrame, id_cols: Sequence[str]) -> Column:
    cond = None
    for c in id_cols:
        term = df[c].eqNullSafe(hot[f"_hot_{c}"])
        cond = term if cond is None else cond & term
    return cond


def rank_large_groups(df: DataFrame, id_cols: Sequence[str], order: Sequence[Column],
                      rank_col: str) -> DataFrame:
    """Row numbers within very large groups without one task per group.

    The rows are range-partitioned on ``(ids, order)`` and sorted within each
    partition, so a group spans a run of consecutive partitions and is in
    order inside each.  A row's rank is its position inside its partition's
    slice of the group plus the sizes of the group's slices in earlier
    partitions.  The slice sizes form a table with at most one row per
    partition and group boundary, which is broadcast.
    """
    ids = [F.col(c) for c in id_cols]
    sort = [F.asc_nulls_first(c) for c in id_cols] + list(order)
    # Positions come from monotonically_increasing_id, which numbers the rows
    # of a partition consecutively in the order the sort emits them.  Both
    # the slice sizes and the rows must see the same placement, so it is
    # written once to the session's checkpoint folder.
    placed = stage(
        df.repartitionByRange(*sort).sortWithinPartitions(*sort)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mono"), 33))
        .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))),
        "large-group-placement",
    )
    slices = placed.groupBy("_part", *ids).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*ids).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in id_cols], "_first", "_before"
    )
    cond = placed["_part"] == offsets["_o_part"]
    for c in id_cols:
        cond = cond & placed[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = placed.join(F.broadcast(offsets), cond)
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint")
    return joined.select(*[placed[c] for c in df.columns], rank.alias(rank_col))


def keep_highest(
    df: DataFrame,
    id_cols: Sequence[str],
    value: str,
    tie_order: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """The single highest row of each id group (one row for all NULL ids).

    Written as ``row_number() <= 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards only its
    local winner per id, which bounds the work of a very large group.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*id_cols).orderBy(*value_order(value, tie_order))
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= 1)
    if rank_col:
        return out.withColumn(rank_col, F.col(rank_col).cast("bigint"))
    return out.drop(name)


def _ordering_struct(value: str, tie_order: Sequence[str]) -> Column:
    """A struct whose ascending order is: highest value first, then the tie
    columns ascending, NULLs last everywhere."""
    parts: list[Column] = [F.col(value).isNull(), -F.col(value)]
    for c in tie_order:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def highest_with_count(
    df: DataFrame,
    id_cols: Sequence[str],
    value: str,
    tie_order: Sequence[str],
    keep: Sequence[str],
    count_col: str = "reports",
) -> DataFrame:
    """The highest row per id together with the number of rows the id had.

    One aggregation does both: ``min_by`` over an ordering struct picks the
    winner and ``count`` counts the rows; both combine map-side, so even a
    very large id group reaches the reducer as one partial row per task.
    """
    winner = F.min_by(F.struct(*[F.col(c) for c in keep]), _ordering_struct(value, tie_order))
    agg = df.groupBy(*id_cols).agg(winner.alias("_w"), F.count(F.lit(1)).alias(count_col))
    return agg.select(*id_cols, *[F.col("_w").getField(c).alias(c) for c in keep], count_col)


def first_of_repeats(df: DataFrame, same: Sequence[str], rank_col: str) -> DataFrame:
    """Of rows that agree in ``same`` (NULL equals NULL), the one with the lowest rank.

    Spark limits each group before the shuffle, so many repeats of one value stay cheap.
    """
    w = Window.partitionBy(*same).orderBy(rank_col)
    return df.withColumn("_repeat", F.row_number().over(w)).where("_repeat = 1").drop("_repeat")

