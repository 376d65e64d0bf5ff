"""Per-group percentiles: exact nearest-rank, exact linear, and approximate.

Exact percentiles are order statistics: the value at a given 1-based rank
among a group's non-null values, repeats counted.  A page-day can hold a
large share of all rows, so no step may gather a whole group in one task:

1. ``stats``  -- per group, the count ``n`` and a quantile sketch
   (``percentile_approx``) at ``p - m`` and ``p + m``.  Both aggregate
   map-side, so a large group reaches the reducer as a few partial buffers.
2. ``hist``   -- distinct ``(group, value)`` pairs with their counts, also
   aggregated map-side and shuffled on the pair, which spreads a large group
   over every reducer.
3. ``narrow`` -- each distinct value is joined to its group's sketch bounds;
   values below the lower bound collapse into one "below" bucket and values
   above the upper bound into one "above" bucket.  A group is left with the
   candidates near its target rank (about ``2 m n`` values at most).
4. ``pick``   -- a running count over the candidates, ordered by value, finds
   the value whose cumulative count first reaches the target rank.

Spark documents the sketch's rank error as at most ``n / accuracy``; the
margin ``m`` is three times that, and only groups of at least ``2 x
accuracy`` values are narrowed, so the margin always spans the few ranks by
which a requested rank may differ from ``p * n`` and the target rank always
falls among the candidates: the pick is exact.  The pick is checked at run
time: a pick outside the candidates fails the job rather than return a wrong
value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
"""Sketch accuracy: relative rank error 1/10000."""


def _exact(p: float) -> Column:
    """``p`` as an exact decimal literal, so ``p * n`` carries no binary error."""
    return F.lit(Decimal(repr(float(p))))


def nearest_rank(p: float, n: Column) -> Column:
    """1-based rank ``ceil(p * n)`` of the nearest-rank percentile (at least 1)."""
    return F.greatest(F.ceil(_exact(p) * n).cast("bigint"), F.lit(1).cast("bigint"))


def linear_position(p: float, n: Column) -> Column:
    """Zero-based interpolation position ``h = p * (n - 1)``, exact decimal."""
    return _exact(p) * (n - F.lit(1))


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    conds = [left[k].eqNullSafe(right[prefix + k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _prefixed(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in keys else F.col(c) for c in df.columns])


def _pick_ranks(hist: DataFrame, keys: Sequence[str], ranks: dict[str, str]) -> DataFrame:
    """For each group of a ``(keys, _side, _bv, _c)`` histogram, the bucket at
    each requested rank column (``ranks`` maps output name to rank column).

    Buckets are ordered by ``_side`` (-1 below the candidates, 0 a candidate
    value, +1 above) and then by value ``_bv``.  Each output is a struct of
    the bucket's side and value.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("_side").asc(), F.col("_bv").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = hist.withColumn("_cum", F.sum("_c").over(w))
    hit = {r: (F.col("_cum") - F.col("_c") < F.col(r)) & (F.col(r) <= F.col("_cum")) for r in ranks.values()}
    picks = [F.max(F.when(hit[r], F.struct("_side", "_bv"))).alias(out) for out, r in ranks.items()]
    return cum.groupBy(*keys, *ranks.values(), "_n").agg(*picks)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: dict[str, Column],
    p: float,
    accuracy: int = DEFAULT_ACCURACY,
    null_keys: bool = True,
) -> DataFrame:
    """Exact order statistics per group.

    ``ranks`` maps an output column to a rank expression over ``_n`` (the
    group's non-null count); all requested ranks must lie near ``p * n``.
    Returns ``keys``, ``_n``, the rank columns and one value column per rank.
    NULL keys form groups of their own.  A caller whose keys are never NULL
    passes ``null_keys=False``: the join to the group statistics is then a
    plain equi-join, whose output stays partitioned on the keys, so the
    steps after it need no further shuffle.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    bounds = F.array(F.lit(max(0.0, p - margin)), F.lit(min(1.0, p + margin)))

    rank_cols = {out: f"_k_{i}" for i, out in enumerate(ranks)}
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", bounds, accuracy).alias("_b")
    )
    stats = stats.select(
        *keys, "_n", "_b",
        *[ranks[out].alias(rank_cols[out]) for out in ranks],
    )
    hist = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))

    if null_keys:
        s = _prefixed(stats, keys, "_s_")
        joined = hist.join(s, _null_safe_join_cond(hist, s, keys, "_s_"))
    else:
        joined = hist.join(stats, keys)
    # Only groups large enough for the margin to span several ranks are
    # narrowed; a smaller group keeps all its (at most 2 x accuracy) values.
    narrow = F.col("_n") >= F.lit(2 * accuracy)
    lo, hi = F.col("_b").getItem(0), F.col("_b").getItem(1)
    side = (
        F.when(narrow & (F.col("_v") < lo), F.lit(-1))
        .when(narrow & (F.col("_v") > hi), F.lit(1))
        .otherwise(F.lit(0))
    )
    narrowed = (
        joined.withColumn("_side", side)
        .withColumn("_bv", F.when(F.col("_side") == 0, F.col("_v")))
        .groupBy(*keys, "_n", *rank_cols.values(), "_side", "_bv")
        .agg(F.sum("_c").alias("_c"))
    )
    picked = _pick_ranks(narrowed, keys, rank_cols)

    checked = []
    for out in ranks:
        pick = F.col(out)
        missed = pick.isNull() | (pick.getField("_side") != F.lit(0))
        message = F.lit(f"percentile candidate narrowing missed the target rank of column {out}")
        checked.append(F.when(missed, F.raise_error(message)).otherwise(pick.getField("_bv")).alias(out))
    return picked.select(*keys, "_n", *rank_cols.values(), *checked)


def group_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    p: float = 0.9,
    method: str = "nearest",
    out: str = "p90",
    count_col: str = "n",
    accuracy: int = DEFAULT_ACCURACY,
    null_keys: bool = True,
) -> DataFrame:
    """Percentile ``p`` of ``value`` per group of ``keys`` over non-null values.

    ``method``:

    * ``nearest`` -- the ``ceil(p * n)``-th smallest value (exact);
    * ``linear``  -- interpolated at zero-based position ``h = p * (n - 1)``:
      ``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])`` (exact);
    * ``approx``  -- ``percentile_approx`` with rank error at most ``n /
      accuracy``; exact for small groups.

    Returns ``keys``, ``count_col`` (non-null values, repeats counted) and
    ``out``.  Groups without a non-null value are absent.  NULL keys form
    groups unless ``null_keys`` is False, which promises there are none.
    """
    keys = list(keys)
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"p must lie in [0, 1], got {p}")
    if method == "approx":
        vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
        return vals.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(count_col), F.percentile_approx("_v", F.lit(p), accuracy).alias(out)
        )
    n = F.col("_n")
    if method == "nearest":
        stats = order_statistics(df, keys, value, {"_at": nearest_rank(p, n)}, p, accuracy, null_keys)
        return stats.select(*keys, F.col("_n").alias(count_col), F.col("_at").alias(out))
    if method == "linear":
        h = linear_position(p, n)
        ranks = {"_lo": (F.floor(h) + 1).cast("bigint"), "_hi": (F.ceil(h) + 1).cast("bigint")}
        stats = order_statistics(df, keys, value, ranks, p, accuracy, null_keys)
        h = linear_position(p, F.col("_n"))
        frac = (h - F.floor(h)).cast("double")
        interpolated = F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))
        return stats.select(*keys, F.col("_n").alias(count_col), interpolated.alias(out))
    raise ValueError(f"unknown percentile method {method!r}; use nearest, linear or approx")


def named_group_aggregate(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Apply caller-supplied aggregate columns per group under chosen names.

    An aggregate may be any aggregate expression, including a grouped
    ``pandas_udf``; built-in expressions keep the work inside the JVM.
    """
    return df.groupBy(*keys).agg(*[col.alias(name) for name, col in aggregates.items()])


def _running_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """``counts`` of distinct values with ``_until``, the values up to each, and ``_n``, those of its group."""
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_until", F.sum(count).over(ordered)).withColumn("_n", F.sum(count).over(Window.partitionBy(*keys)))


def rank_of_counts(p: float) -> Column:
    """The nearest rank of ``p`` for ``value_at_rank``."""
    return nearest_rank(p, F.col("_n"))


def value_at_rank(counts: DataFrame, keys: Sequence[str], value: str, count: str, rank: Column, out: str, count_col: str = "n") -> DataFrame:
    """The value at a 1-based ``rank`` of each group, from counts of its distinct values.

    A group's distinct values are ordered in one task; they are bounded by the
    measure's resolution, not by the number of rows.  NULL values don't belong in ``counts``.
    """
    running = _running_counts(counts, keys, value, count)
    hit = (F.col("_until") - F.col(count) < rank) & (rank <= F.col("_until"))
    return running.where(hit).select(*keys, F.col("_n").cast("bigint").alias(count_col), F.col(value).alias(out))


def values_at_ranks(counts: DataFrame, keys: Sequence[str], value: str, count: str, ranks: dict[str, Column], count_col: str = "n") -> DataFrame:
    """Like ``value_at_rank`` for several ranks: ``ranks`` maps output columns to ranks over ``_n``.

    A rank below 1 or above the group's size gives NULL.
    """
    running = _running_counts(counts, keys, value, count)
    picks = [F.max(F.when((F.col("_until") - F.col(count) < rank) & (rank <= F.col("_until")), F.col(value))).alias(out) for out, rank in ranks.items()]
    return running.groupBy(*keys, F.col("_n").cast("bigint").alias(count_col)).agg(*picks)


def quantile_profile(df: DataFrame, keys: Sequence[str], value: str, intervals: int = 100) -> DataFrame:
    """All exact quantile boundaries per group: ``n`` and ``boundaries``, an
    array of ``intervals + 1`` values from the minimum to the maximum.

    Item ``i`` is the value at rank ``ceil(i * n / intervals)``, at least 1.
    All ranks are read from one running count over distinct values, of which at
    most ``intervals + 1`` per group go on.  NULL values don't count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = _running_counts(counts, keys, value, "_c")
    # Items up to this one have ranks within the values counted so far.
    until = F.expr(f"_until * {intervals} div _n")
    before = F.when(F.expr("_until = _c"), F.lit(-1)).otherwise(F.expr(f"(_until - _c) * {intervals} div _n"))
    items = running.select(*keys, "_n", F.col(value).alias("_v"), (until - before).cast("int").alias("_items")).where("_items > 0")
    grouped = items.groupBy(*keys, F.col("_n").cast("bigint").alias("n")).agg(F.array_sort(F.collect_list(F.struct("_v", "_items"))).alias("_runs"))
    return grouped.select(*keys, "n", F.flatten(F.transform("_runs", lambda run: F.array_repeat(run["_v"], run["_items"]))).alias("boundaries"))
