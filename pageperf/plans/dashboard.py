"""Dashboard tables: the common fact table and the tables behind each widget.

The dashboard has an overview page (averages per period, rating shares) and
one detail page per metric (daily average, rating statistics, device
averages, daily counts and a page-element table).  Each table here serves
all three metrics at once by grouping on ``event_name``.  Averages are exact
decimal means, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageperf.functions.ratings import rate, rate_against, with_bounds
from pageperf.functions.scalars import exact_mean, scale_round
from pageperf.sinks.tables import read_table, replace_table

FACT_COLUMNS = (
    "event_date", "event_name", "metric_id", "rank", "element", "page_location_clean",
    "browser", "device", "source_medium", "search_engine", "metric_value",
)


def _element_of_metric() -> F.Column:
    return (
        F.when(F.col("event_name") == "LCP", F.col("element"))
        .when(F.col("event_name") == "INP", F.col("event_target"))
        .when(F.col("event_name") == "CLS", F.col("largest_shift_target"))
    )


def dashboard_facts_from_export(all_facts: DataFrame) -> DataFrame:
    """Export fact rows of all metrics with one attribution column ``element``.

    ``rank`` is the report rank (NULL for CLS, whose facts keep only the
    highest report); values stay in seconds (LCP, INP) or score (CLS).
    """
    return all_facts.select(
        "event_date", "event_name", "metric_id",
        F.col("is_last_received_value").cast("bigint").alias("rank"),
        _element_of_metric().alias("element"),
        "page_location_clean", "browser", "device", "source_medium", "search_engine", "metric_value",
    )


def dashboard_facts_from_report(all_report_facts: DataFrame, divisor: int = 1000) -> DataFrame:
    """Report-route fact rows in the export route's units and shape.

    Values are divided by 1000 and rounded to 3 decimals; ``search_engine``
    does not exist on this route and is NULL; every row is a rank-1 report.
    """
    return all_report_facts.select(
        F.col("date").alias("event_date"), "event_name", "metric_id",
        F.lit(1).cast("bigint").alias("rank"),
        _element_of_metric().alias("element"),
        "page_location_clean", "browser", "device", "source_medium",
        F.lit(None).cast("string").alias("search_engine"),
        scale_round("metric_value", divisor).alias("metric_value"),
    )


def report_facts_as_exported(all_report_facts: DataFrame, divisor: int = 1000) -> DataFrame:
    """Report-route fact rows with the columns and units of the export route's, all measures included."""
    measures = ("metric_value", "element_render_delay", "element_time_to_first_byte", "largest_shift_time")
    return all_report_facts.select(
        F.col("date").alias("event_date"), "event_name", "metric_id",
        F.lit(1).cast("bigint").alias("is_last_received_value"),
        "element", "event_target", "largest_shift_target", "page_location_clean",
        "browser", "device", "source_medium", F.lit(None).cast("string").alias("search_engine"),
        *[scale_round(c, divisor).alias(c) for c in measures],
    )


def rate_facts(facts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every fact with its rating by its metric's bounds."""
    return rate_against(facts, bounds, "metric_value")


def overview_period_average(facts: DataFrame) -> DataFrame:
    """Average value per metric for every day, ISO week, month and the whole range.

    Each fact is expanded to its four periods before one aggregation, so the
    facts are read once and combined map-side.  ``period_start`` of ``all``
    is the metric's earliest day.
    """
    day = F.col("event_date")
    periods = F.array(
        F.struct(F.lit("day").alias("period"), day.alias("start")),
        F.struct(F.lit("week").alias("period"), F.date_trunc("week", day).cast("date").alias("start")),
        F.struct(F.lit("month").alias("period"), F.trunc(day, "month").alias("start")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start")),
    )
    expanded = facts.select("event_name", "event_date", "metric_value", F.inline(periods))
    agg = expanded.groupBy("event_name", "period", "start").agg(
        F.count(F.lit(1)).alias("events"),
        exact_mean("metric_value").alias("avg_value"),
        F.min("event_date").alias("_first"),
    )
    return agg.select(
        "event_name", "period",
        F.coalesce("start", "_first").alias("period_start"),
        "events", "avg_value",
    )


def _with_share(counts: DataFrame, within: list[str], count_col: str = "events") -> DataFrame:
    """Add ``share`` = count / total of its ``within`` group (a window over the
    already aggregated counts, which are few)."""
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return counts.withColumn("share", F.col(count_col) / total)


def overview_rating_distribution(rated: DataFrame) -> DataFrame:
    """Count and share of facts per rating and metric (NULL rating a group)."""
    counts = rated.groupBy("event_name", "rating").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts, ["event_name"]).select("event_name", "rating", "events", "share")


def daily_average(facts: DataFrame) -> DataFrame:
    """Average value per metric and day."""
    return facts.groupBy("event_name", "event_date").agg(exact_mean("metric_value").alias("avg_value"))


def rating_statistics(rated: DataFrame) -> DataFrame:
    """Distinct pages, facts and average value per metric and rating."""
    return rated.groupBy("event_name", "rating").agg(
        F.count_distinct("page_location_clean").alias("pages"),
        F.count(F.lit(1)).alias("events"),
        exact_mean("metric_value").alias("avg_value"),
    )


def device_average(facts: DataFrame) -> DataFrame:
    """Facts and average value per metric and device category (NULL a group)."""
    return facts.groupBy("event_name", "device").agg(
        F.count(F.lit(1)).alias("events"), exact_mean("metric_value").alias("avg_value")
    )


def daily_event_count(facts: DataFrame) -> DataFrame:
    """Facts per metric and day; days without facts are absent."""
    return facts.groupBy("event_name", "event_date").agg(F.count(F.lit(1)).alias("events"))


def page_element_table(all_facts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per metric, page and element: facts, the mean of every measure and the
    rating of the mean value."""
    rows = all_facts.select(
        "event_name", "page_location_clean", _element_of_metric().alias("element"),
        "metric_value", "element_render_delay", "element_time_to_first_byte", "largest_shift_time",
    )
    agg = rows.groupBy("event_name", "page_location_clean", "element").agg(
        F.count(F.lit(1)).alias("events"),
        exact_mean("metric_value").alias("avg_value"),
        exact_mean("element_render_delay").alias("avg_render_delay"),
        exact_mean("element_time_to_first_byte").alias("avg_ttfb"),
        exact_mean("largest_shift_time").alias("avg_shift_time"),
    )
    return with_bounds(agg, bounds).select(
        "event_name", "page_location_clean", "element", "events", "avg_value", "avg_render_delay",
        "avg_ttfb", "avg_shift_time", rate("avg_value", "good_max", "poor_above").alias("rating"),
    )


def device_rating_distribution(rated: DataFrame) -> DataFrame:
    """Share of each rating per metric and device category."""
    counts = rated.groupBy("event_name", "device", "rating").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts, ["event_name", "device"]).select("event_name", "device", "rating", "events", "share")


def weekly_rating_distribution(rated: DataFrame) -> DataFrame:
    """Share of each rating per metric and week (weeks start on Monday)."""
    weekly = rated.withColumn("week_start", F.date_trunc("week", "event_date").cast("date"))
    counts = weekly.groupBy("event_name", "week_start", "rating").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts, ["event_name", "week_start"]).select(
        "event_name", "week_start", "rating", "events", "share"
    )


def refresh_dashboard(spark: SparkSession, all_facts: DataFrame, bounds: DataFrame, root: str) -> DataFrame:
    """Rebuild every dashboard table under ``root`` in one run.

    The metric fact rows are written first and every other table is computed
    from the written copy, so the upstream jobs run once.  Returns one row
    per table written with its path and row count.
    """
    metric_facts_path = f"{root}/metric_facts"
    replace_table(all_facts, metric_facts_path)
    metric_facts = read_table(spark, metric_facts_path)
    facts_path = f"{root}/facts"
    replace_table(dashboard_facts_from_export(metric_facts), facts_path)
    facts = read_table(spark, facts_path)
    rated = rate_facts(facts, bounds)
    tables = {
        "rated_facts": rated,
        "overview_period_average": overview_period_average(facts),
        "overview_rating_distribution": overview_rating_distribution(rated),
        "daily_average": daily_average(facts),
        "rating_statistics": rating_statistics(rated),
        "device_average": device_average(facts),
        "daily_event_count": daily_event_count(facts),
        "page_element_table": page_element_table(metric_facts, bounds),
    }
    written = [("metric_facts", metric_facts_path), ("facts", facts_path)]
    for name, df in tables.items():
        replace_table(df, f"{root}/{name}")
        written.append((name, f"{root}/{name}"))
    summary = None
    for name, path in written:
        part = read_table(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


WIDGETS = (
    "overview_period_average", "overview_rating_distribution", "daily_average", "rating_statistics",
    "device_average", "daily_event_count", "page_element_table",
)
WIDGET_COLUMNS = (
    "widget", "event_name", "period", "period_start", "event_date", "rating", "device", "page_location_clean",
    "element", "events", "pages", "share", "avg_value", "avg_render_delay", "avg_ttfb", "avg_shift_time",
)


def read_widgets(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every widget's table that ``refresh_dashboard`` wrote under
    ``root``; columns that a widget lacks are NULL."""
    out = None
    for name in WIDGETS:
        part = read_table(spark, f"{root}/{name}").withColumn("widget", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*WIDGET_COLUMNS)
