"""Final measurements and the field assessments built on them.

A final measurement is the highest report of a ``(event_name, metric_id)``
pair.  The usual field assessment scores a page (or a section, device,
browser ...) at the 75th percentile of its final measurements, nearest rank,
and rates that score against the metric's bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.functions.ratings import rate_against, with_bounds
from pageperf.functions.scalars import exact_mean
from pageperf.operators.percentiles import group_percentile
from pageperf.operators.ranking import highest_with_count
from pageperf.plans.export import CONTEXT, combined_tie_order, metric_rows
from pageperf.specs import METRICS

MEASUREMENT_COLUMNS = (
    "event_name", "metric_id", "event_date", "page_location_clean", "element", "browser",
    "device", "source_medium", "search_engine", "value", "render_delay", "ttfb",
    "shift_time", "reports",
)


def final_measurements(events: DataFrame, divisor: int = 1000) -> DataFrame:
    """One row per measurement: its highest report, for all metrics at once.

    Only valid reports (with an id and a value) count.  Ties between equal
    values follow each metric's own tie order.  ``value`` and the other
    measures are divided by ``divisor`` (to seconds) without rounding;
    ``reports`` counts the id's rows, repeats and shard copies included.
    """
    rows = metric_rows(events, METRICS).where(
        F.col("metric_id").isNotNull() & F.col("metric_value").isNotNull()
    )
    ties = combined_tie_order(METRICS)
    keep = ["event_date", "page_location_clean", "element", "event_target", "largest_shift_target",
            *CONTEXT, "metric_value", "element_render_delay", "element_time_to_first_byte",
            "largest_shift_time"]
    top = highest_with_count(rows, ["event_name", "metric_id"], "metric_value", ties, keep)
    d = F.lit(float(divisor))
    element = F.coalesce("element", "event_target", "largest_shift_target")
    return top.select(
        "event_name", "metric_id", "event_date", "page_location_clean", element.alias("element"),
        *CONTEXT,
        (F.col("metric_value") / d).alias("value"),
        (F.col("element_render_delay") / d).alias("render_delay"),
        (F.col("element_time_to_first_byte") / d).alias("ttfb"),
        (F.col("largest_shift_time") / d).alias("shift_time"),
        "reports",
    )


def _p75(df: DataFrame, keys: list[str], count_col: str = "measurements") -> DataFrame:
    return group_percentile(df, keys, "value", 0.75, "nearest", out="p75", count_col=count_col)


def _with_page(measurements: DataFrame) -> DataFrame:
    return measurements.where(F.col("page_location_clean").isNotNull())


def page_day_p75(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each page's 75th percentile per day and metric, with its rating."""
    keys = ["event_date", "event_name", "page_location_clean"]
    scored = _p75(_with_page(measurements), keys)
    return rate_against(scored, bounds, "p75").select(*keys, "measurements", "p75", "rating")


def page_passing_assessment(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Whether each page passes over the whole range."""
    return assess_pages(_p75(_with_page(measurements), ["page_location_clean", "event_name"]), bounds, ["page_location_clean"])


def assess_pages(scored: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Whether all three metrics are GOOD at the 75th percentile (NULL when no
    metric fails but one is missing).

    ``scored`` has ``keys``, ``event_name``, ``measurements`` and ``p75``.
    """
    scored = with_bounds(scored, bounds).withColumn("_good", F.col("p75") <= F.col("good_max"))
    cols = []
    for spec in METRICS:
        is_metric = F.col("event_name") == F.lit(spec.name)
        low = spec.name.lower()
        cols += [
            F.coalesce(F.max(F.when(is_metric, F.col("measurements"))), F.lit(0).cast("bigint")).alias(f"{low}_n"),
            F.max(F.when(is_metric, F.col("p75"))).alias(f"{low}_p75"),
            F.max(F.when(is_metric, F.col("_good").cast("int"))).alias(f"_{low}_good"),
        ]
    pivoted = scored.groupBy(*keys).agg(*cols)
    goods = [F.col(f"_{s.name.lower()}_good") for s in METRICS]
    any_bad = F.greatest(*[F.when(g == 0, F.lit(1)).otherwise(F.lit(0)) for g in goods]) == 1
    all_good = F.least(*[F.coalesce(g, F.lit(0)) for g in goods]) == 1
    passes = F.when(any_bad, F.lit(False)).when(all_good, F.lit(True))
    return pivoted.select(
        *keys, "lcp_n", "lcp_p75", "inp_n", "inp_p75", "cls_n", "cls_p75", passes.alias("passes")
    )


def page_section(page: str = "page_location_clean") -> F.Column:
    """A page's site section: the path up to, not including, its second '/'."""
    return F.substring_index(F.col(page), "/", 2)


def page_section_daily_p75(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Sections scored per day and metric at the 75th percentile, with rating."""
    rows = _with_page(measurements).withColumn("section", page_section())
    keys = ["event_date", "event_name", "section"]
    pages = rows.groupBy(*keys).agg(F.count_distinct("page_location_clean").alias("pages"))
    scored = _p75(rows, keys).join(pages, keys)
    return rate_against(scored, bounds, "p75").select(*keys, "pages", "measurements", "p75", "rating")


def site_daily_p75_by_device(measurements: DataFrame) -> DataFrame:
    """Whole-site 75th percentile and mean per day, metric and device."""
    keys = ["event_date", "event_name", "device"]
    means = measurements.groupBy(*keys).agg(exact_mean("value").alias("avg_value"))
    return _join_null_safe(_p75(measurements, keys), means, keys).select(
        *keys, "measurements", "p75", "avg_value"
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (NULL keys are groups)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def worst_pages_lcp(measurements: DataFrame, top: int = 20, min_measurements: int = 10) -> DataFrame:
    """The pages with the slowest 75th-percentile LCP over the whole range,
    among pages with at least ``min_measurements`` measurements."""
    lcp = _with_page(measurements).where(F.col("event_name") == "LCP")
    scored = _p75(lcp, ["page_location_clean"]).where(F.col("measurements") >= min_measurements)
    ordered = scored.orderBy(F.desc("p75"), F.asc("page_location_clean")).limit(top)
    w = Window.orderBy(F.desc("p75"), F.asc("page_location_clean"))
    return ordered.select(
        F.row_number().over(w).cast("bigint").alias("position"), "page_location_clean", "measurements", "p75"
    )


def _poor(measurements: DataFrame, bounds: DataFrame, metric: str) -> DataFrame:
    """Measurements of ``metric`` flagged ``_poor`` when above its POOR bound."""
    rows = with_bounds(measurements.where(F.col("event_name") == F.lit(metric)), bounds)
    return rows.withColumn("_poor", F.col("value") > F.col("poor_above"))


def poor_lcp_elements(measurements: DataFrame, bounds: DataFrame, top: int = 5) -> DataFrame:
    """Per page, the elements most often behind a POOR LCP measurement."""
    poor = _poor(_with_page(measurements), bounds, "LCP").where(F.col("_poor"))
    counts = poor.groupBy("page_location_clean", "element").agg(F.count(F.lit(1)).alias("poor_count"))
    page = Window.partitionBy("page_location_clean")
    ranked = counts.withColumn("_total", F.sum("poor_count").over(page)).withColumn(
        "position",
        F.row_number().over(page.orderBy(F.desc("poor_count"), F.asc_nulls_last("element"))).cast("bigint"),
    )
    return ranked.where(F.col("position") <= top).select(
        "page_location_clean", "position", "element", "poor_count",
        (F.col("poor_count") / F.col("_total")).alias("share"),
    )


def inp_target_hotspots(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Interaction targets ranked by how often they give POOR responsiveness."""
    rows = _poor(measurements, bounds, "INP")
    counts = rows.groupBy("element").agg(
        F.count(F.lit(1)).alias("measurements"), F.count(F.when(F.col("_poor"), F.lit(1))).alias("poor")
    )
    scored = _join_null_safe(_p75(rows, ["element"]), counts.drop("measurements"), ["element"])
    return scored.select(
        "element", "measurements", "poor", (F.col("poor") / F.col("measurements")).alias("poor_share"), "p75"
    )


def cls_shift_targets(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Layout-shift sources ranked by how often they give POOR stability."""
    rows = _poor(measurements, bounds, "CLS")
    agg = rows.groupBy("element").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count(F.when(F.col("_poor"), F.lit(1))).alias("poor"),
        exact_mean("shift_time").alias("avg_shift_time"),
    )
    return agg.select(
        "element", "measurements", "poor", (F.col("poor") / F.col("measurements")).alias("poor_share"), "avg_shift_time"
    )


def browser_device_matrix(measurements: DataFrame) -> DataFrame:
    """Count, mean and 75th percentile per metric, browser and device."""
    keys = ["event_name", "browser", "device"]
    means = measurements.groupBy(*keys).agg(exact_mean("value").alias("avg_value"))
    return _join_null_safe(_p75(measurements, keys), means, keys).select(
        *keys, "measurements", "avg_value", "p75"
    )


def channel_average(measurements: DataFrame, bounds: DataFrame) -> DataFrame:
    """Mean value and GOOD share per metric and acquisition medium and source."""
    rows = with_bounds(measurements, bounds)
    return rows.groupBy("event_name", "source_medium", "search_engine").agg(
        F.count(F.lit(1)).alias("measurements"),
        exact_mean("value").alias("avg_value"),
        (F.count(F.when(F.col("value") <= F.col("good_max"), F.lit(1))) / F.count(F.lit(1))).alias("good_share"),
    )


def lcp_subpart_breakdown(measurements: DataFrame) -> DataFrame:
    """Each page's LCP split into server response (TTFB) and render delay."""
    lcp = _with_page(measurements).where(F.col("event_name") == "LCP")
    agg = lcp.groupBy("page_location_clean").agg(
        F.count(F.lit(1)).alias("measurements"),
        exact_mean("value").alias("avg_lcp"),
        exact_mean("ttfb").alias("avg_ttfb"),
        exact_mean("render_delay").alias("avg_render_delay"),
    )
    share = F.when(F.col("avg_lcp") != 0, F.col("avg_ttfb") / F.col("avg_lcp"))
    return agg.select("page_location_clean", "measurements", "avg_lcp", "avg_ttfb", "avg_render_delay",
                      share.alias("ttfb_share"))


def lcp_element_device_breakdown(measurements: DataFrame) -> DataFrame:
    """LCP and its two subparts per page element and device category, from
    final measurements (NULL element or device a group of its own)."""
    lcp = measurements.where(F.col("event_name") == "LCP")
    return lcp.groupBy("element", "device").agg(
        F.count(F.lit(1)).alias("measurements"),
        exact_mean("value").alias("avg_lcp"),
        exact_mean("render_delay").alias("avg_render_delay"),
        exact_mean("ttfb").alias("avg_ttfb"),
    )


def approx_page_p75(measurements: DataFrame) -> DataFrame:
    """Each page's 75th percentile per metric, approximate with bounded rank error."""
    keys = ["event_name", "page_location_clean"]
    return group_percentile(_with_page(measurements), keys, "value", 0.75, "approx", out="p75",
                            count_col="measurements")


def page_day_regression(p75_rows: DataFrame, days: int = 7, threshold: float = 1.2) -> DataFrame:
    """Page-days whose 75th percentile exceeds ``threshold`` x the mean of the
    page's preceding ``days`` calendar days (days without a score are skipped)."""
    day_number = F.unix_date("event_date")
    w = Window.partitionBy("event_name", "page_location_clean").orderBy(day_number).rangeBetween(-days, -1)
    with_base = p75_rows.withColumn("_base_n", F.count("p75").over(w)).withColumn(
        "baseline", (F.sum(F.col("p75").cast("decimal(38,9)")).over(w).cast("double") / F.col("_base_n"))
    )
    kept = with_base.where(F.col("_base_n") > 0)
    return kept.select(
        "event_date", "event_name", "page_location_clean", "p75", "baseline",
        F.when(F.col("baseline") != 0, F.col("p75") / F.col("baseline") - F.lit(1.0)).alias("change"),
        (F.col("p75") > F.lit(threshold) * F.col("baseline")).alias("regressed"),
    )
