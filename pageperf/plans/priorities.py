"""What to look at first: pages whose rating is certain, pages to repair, and what moved a metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageperf.functions.ratings import rate, with_bounds
from pageperf.operators.percentiles import nearest_rank, values_at_ranks

PAGE_KEYS = ["event_name", "page_location_clean"]
DIMENSIONS = ("device", "browser", "source_medium", "page_location_clean")


def interval_rank(n: Column, side: int) -> Column:
    """Rank that bounds the 75th percentile of ``n`` values with 95% confidence, below (-1) or above it (1).

    That is ``0.75 n`` plus or minus ``1.96 * sqrt(0.1875 n)``, rounded up.  Four times
    the distance from ``0.75 n``, squared, is compared in whole numbers, so
    the result is exact where the square root is not.
    """
    near = F.ceil(0.75 * n + side * F.sqrt(0.7203 * n)).cast("bigint")

    def reached(rank: Column) -> Column:
        distance = (4 * rank - 3 * n) * side
        square, limit = 10_000 * distance * distance, 115_248 * n
        return (distance >= 0) & (square >= limit) if side > 0 else (distance <= 0) | (square <= limit)

    return near - 1 + (~reached(near - 1)).cast("bigint") + (~reached(near - 1) & ~reached(near)).cast("bigint")


def page_rating_certainty(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each page's 75th percentile with its 95% confidence interval, and whether all of it has one rating."""
    counts = measurements.where("page_location_clean is not null").groupBy(*PAGE_KEYS, "value").agg(F.count("*").alias("count"))
    n = F.col("_n")
    ranks = {"p75": nearest_rank(0.75, n), "low": interval_rank(n, -1), "high": interval_rank(n, 1)}
    rated = with_bounds(values_at_ranks(counts, PAGE_KEYS, "value", "count", ranks, count_col="measurements"), bounds)
    rating = {c: rate(c, "good_max", "poor_above") for c in ranks}
    certain = (rating["low"] == rating["p75"]) & (rating["high"] == rating["p75"])
    return rated.select(*PAGE_KEYS, "measurements", "p75", "low", "high", rating["p75"].alias("rating"),
                        F.coalesce(certain, F.lit(False)).alias("certain"))


def site_repair_plan(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Pages in the order in which repairing them helps the site most, with
    the site's share of GOOD measurements once each is repaired.

    A metric's pages are put in order in one task, one small row per page;
    measurements are counted before that.
    """
    rated = with_bounds(measurements, bounds).where("good_max is not null")
    pages = rated.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("measurements"), F.count(F.when(~(F.col("value") <= F.col("good_max")), 1)).alias("not_good"))
    site = pages.groupBy("event_name").agg(F.sum("measurements").alias("_all"), F.sum("not_good").alias("_bad"))
    order = Window.partitionBy("event_name").orderBy(F.desc("not_good"), "page_location_clean")
    listed = pages.where("page_location_clean is not null and not_good > 0").select(
        "*", F.row_number().over(order).cast("bigint").alias("position"),
        F.sum("not_good").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_repaired"))
    # One row per metric.
    good = F.col("_all") - F.col("_bad") + F.col("_repaired")
    return listed.join(F.broadcast(site), "event_name").select(
        "event_name", "position", "page_location_clean", "measurements", "not_good",
        (good / F.col("_all")).alias("good_share_after"), (4 * good >= 3 * F.col("_all")).alias("passes_after"))


def weekly_change_drivers(measurements: DataFrame) -> DataFrame:
    """How much each device, browser, medium and page contributes to the
    change of a metric's mean since the week before.

    ``value_effect`` is what the segment's own values changed, ``mix_effect`` what its
    share of the measurements did.  All effects of one dimension add up to the
    change of the mean.
    """
    week = F.trunc("event_date", "week").alias("week_start")
    segments = F.explode(F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in DIMENSIONS)))
    total = F.sum(F.col("value").cast("decimal(38,12)")).alias("total")
    # Counted before a row is repeated for each dimension.
    cells = measurements.groupBy(week, "event_name", *DIMENSIONS).agg(F.count("*").alias("n"), total)
    weekly = cells.select("week_start", "event_name", "n", "total", segments.alias("_s")).groupBy(
        "week_start", "event_name", "_s.dimension", "_s.segment").agg(F.sum("n").alias("n"), F.sum("total").cast("double").alias("total"))

    def beside_last_week(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Figures of a week (1) and of the one before (0), in one row."""
        both = rows.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
            "week_start", F.date_add("week_start", F.col("_back") * 7))
        picked = [F.coalesce(F.sum(F.when(F.col("_back") == 1 - at, F.col(c))), F.lit(0)).alias(f"{c}{at}") for at in (0, 1) for c in ("n", "total")]
        return both.groupBy("week_start", *keys).agg(*picked)

    site = beside_last_week(weekly.where(F.col("dimension") == DIMENSIONS[0]).groupBy("week_start", "event_name").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), ["event_name"]).where("n0 > 0 and n1 > 0")
    # One row per week and metric.
    site = site.select("week_start", "event_name", F.col("n0").alias("_all0"), F.col("n1").alias("_all1"), (F.col("total0") / F.col("n0")).alias("_mean0"))
    rows = beside_last_week(weekly, ["event_name", "dimension", "segment"]).join(F.broadcast(site), ["week_start", "event_name"])
    mean0, mean1 = (F.when(F.col(f"n{at}") > 0, F.col(f"total{at}") / F.nullif(F.col(f"n{at}"), F.lit(0))) for at in (0, 1))
    mean0, mean1 = F.coalesce(mean0, mean1), F.coalesce(mean1, mean0)
    share0, share1 = F.col("n0") / F.col("_all0"), F.col("n1") / F.col("_all1")
    return rows.select(
        "week_start", "event_name", "dimension", "segment", F.col("n1").alias("measurements"), F.col("n0").alias("prev_measurements"),
        ((mean1 - mean0) * (share1 + share0) / 2).alias("value_effect"),
        ((share1 - share0) * ((mean1 + mean0) / 2 - F.col("_mean0"))).alias("mix_effect"))
