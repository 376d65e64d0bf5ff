"""Data-quality checks and diagnostics of the event log.

These jobs size and explain the work of the fact pipelines: how many reports
a measurement gets, how late events arrive, which rows repeat, which
parameters are malformed, and which days exceed the export limit.  Each is a
single aggregation (or a few) over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageperf.functions.params import param_count, param_entry
from pageperf.functions.scalars import exact_mean, parse_compact_date
from pageperf.operators.percentiles import group_percentile
from pageperf.operators.ranking import rank_by_value
from pageperf.plans.export import THRESHOLD_KEYS, combined_tie_order, metric_rows
from pageperf.plans.flatten import METRIC_NAMES, filter_event_name, flatten_events, flatten_metric_events, split_quarantine
from pageperf.session import stage
from pageperf.specs import EVENT_SCHEMA, METRICS

EXPORT_LIMIT = 1_000_000
"""Events per day the warehouse export route can carry."""


def event_params_long(events: DataFrame) -> DataFrame:
    """One row per parameter entry with its event context and zero-based position."""
    exploded = events.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id", "table_suffix",
        F.posexplode("event_params").alias("position", "_entry"),
    )
    return exploded.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id", "table_suffix",
        F.col("position").cast("bigint").alias("position"),
        F.col("_entry.key").alias("key"),
        F.col("_entry.value.string_value").alias("string_value"),
        F.col("_entry.value.int_value").alias("int_value"),
        F.col("_entry.value.double_value").alias("double_value"),
    )


def param_key_inventory(events: DataFrame) -> DataFrame:
    """Which keys each event name carries, how often, in which slots, and how
    often a key repeats within one bag.

    Each entry knows whether it is its key's first occurrence in the bag and
    how many times the key occurs there, so one aggregation over the entries
    counts events and repeats without a row identifier.
    """
    bag = F.col("event_params")
    exploded = events.select("event_name", "event_params", F.posexplode(bag).alias("_pos", "_entry"))
    key = F.col("_entry.key")

    def same_key(e):
        return e.getField("key").eqNullSafe(key)

    # Entries before this one (the slice is never empty, so position 0 is
    # handled on its own).
    before = F.slice(bag, F.lit(1), F.greatest(F.col("_pos"), F.lit(1)))
    is_first = (F.col("_pos") == 0) | (F.size(F.filter(before, same_key)) == 0)
    occurrences = F.size(F.filter(bag, same_key))
    v = F.col("_entry.value")
    entries = exploded.select(
        "event_name", key.alias("key"), is_first.alias("_first"), occurrences.alias("_occ"),
        v.getField("string_value").isNotNull().alias("_s"),
        v.getField("int_value").isNotNull().alias("_i"),
        v.getField("double_value").isNotNull().alias("_d"),
    )
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    return entries.groupBy("event_name", "key").agg(
        n(F.col("_first")).alias("events"),
        F.count(F.lit(1)).alias("entries"),
        n(F.col("_first") & (F.col("_occ") >= 2)).alias("repeated_in_bag"),
        n(F.col("_s")).alias("string_slot"),
        n(F.col("_i")).alias("int_slot"),
        n(F.col("_d")).alias("double_slot"),
        n(F.col("_i") & F.col("_d")).alias("both_numeric"),
    )


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Exact repeated rows per stored day and shard (NULL equals NULL).

    Rows are told apart by a SHA-256 digest, so that a task need not hold whole rows.
    """
    rows = events.select("event_date", "table_suffix", row_digest().alias("row_digest"))
    return rows.groupBy("event_date", "table_suffix").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_digest").alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def row_digest() -> Column:
    """Digest of an event's columns: equal for equal rows, to the microsecond."""
    def positive_zero(entry: Column) -> Column:
        return entry.withField("value.double_value", entry["value"]["double_value"] + F.lit(0.0))

    columns = {c: F.col(c) for c in EVENT_SCHEMA.fieldNames()}
    columns["event_params"] = F.transform("event_params", positive_zero)
    for c in ("event_timestamp", "server_received_at"):
        columns[c] = F.unix_micros(c)
    return F.unhex(F.sha2(F.to_json(F.struct(*(value.alias(c) for c, value in columns.items()))), 256))


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """How late events reach the collector, per stored day and delay bucket."""
    delay_us = F.unix_micros("server_received_at") - F.unix_micros("event_timestamp")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (
        F.when(delay_us < minute, F.lit("under_1m"))
        .when(delay_us < hour, F.lit("1m_1h"))
        .when(delay_us < day, F.lit("1h_1d"))
        .when(delay_us < 3 * day, F.lit("1d_3d"))
        .otherwise(F.lit("over_3d"))
    )
    rows = events.select("event_date", bucket.alias("bucket"), delay_us.alias("_delay"))
    return rows.groupBy("event_date", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def event_name_variants(events: DataFrame) -> DataFrame:
    """Event names that equal a metric only once case and surrounding white
    space are ignored -- rows the exact-name filters drop."""
    names = events.groupBy("event_name").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.upper(F.regexp_replace("event_name", r"^\s+|\s+$", ""))
    metric = F.when(folded.isin(*METRIC_NAMES), folded)
    return names.select(
        "event_name", "rows", metric.alias("metric"),
        F.when(metric.isNotNull(), F.col("event_name") == metric).alias("exact"),
    )


def metric_value_anomalies(events: DataFrame) -> DataFrame:
    """Metric events whose ``metric_value`` parameter is missing, text-only,
    in both numeric slots, NaN or repeated; one aggregation, then unpivot."""
    rows = filter_event_name(events, METRIC_NAMES)
    entry = param_entry("event_params", "metric_value")
    s, i, d = entry.getField("string_value"), entry.getField("int_value"), entry.getField("double_value")
    problems = {
        "missing": entry.isNull(),
        "text_only": entry.isNotNull() & s.isNotNull() & i.isNull() & d.isNull(),
        "both_slots": i.isNotNull() & d.isNotNull(),
        "nan": F.coalesce(F.isnan(d), F.lit(False)),
        "repeated": param_count("event_params", "metric_value") >= 2,
    }
    agg = rows.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(cond, F.lit(1))).alias(f"_p_{name}") for name, cond in problems.items()],
    )
    stacked = agg.select(
        "event_name", "_total",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("problem"), F.col(f"_p_{name}").alias("rows")) for name in problems
        ])),
    )
    return stacked.where(F.col("rows") > 0).select(
        "event_name", "problem", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def missing_dimension_counts(events: DataFrame) -> DataFrame:
    """Metric events per day lacking id, value, page, device or browser."""
    flat = flatten_metric_events(events, columns=(
        "event_date", "event_name", "metric_id", "metric_value", "page_location_clean", "device", "browser"
    ))
    def nulls(c):
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))
    return flat.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("metric_id").alias("null_metric_id"),
        nulls("metric_value").alias("null_metric_value"),
        nulls("page_location_clean").alias("null_page"),
        nulls("device").alias("null_device"),
        nulls("browser").alias("null_browser"),
    )


def export_capacity_check(resolved: DataFrame, limit: int = EXPORT_LIMIT) -> DataFrame:
    """Daily event volume against the export limit, and the route it calls for."""
    day = parse_compact_date("event_date")
    is_metric = F.col("event_name").isin(*METRIC_NAMES)
    agg = resolved.groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("all_events"), F.count(F.when(is_metric, F.lit(1))).alias("metric_events")
    )
    return agg.select(
        "event_date", "all_events", "metric_events",
        (F.col("all_events") > F.lit(limit)).alias("over_limit"),
        F.when(F.col("metric_events") > F.lit(limit), F.lit("report")).otherwise(F.lit("export")).alias("route"),
    )


def metric_id_report_counts(resolved: DataFrame) -> DataFrame:
    """How many reports measurements get: ids per (metric, report count)."""
    flat = flatten_metric_events(resolved.distinct(), columns=("event_name", "metric_id"))
    per_id = flat.where(F.col("metric_id").isNotNull()).groupBy("event_name", "metric_id").agg(
        F.count(F.lit(1)).alias("reports")
    )
    return per_id.groupBy("event_name", "reports").agg(F.count(F.lit(1)).alias("ids")).withColumn(
        "rows", F.col("ids") * F.col("reports")
    )


def cross_day_metric_ids(events: DataFrame) -> DataFrame:
    """Measurements whose reports fall on two or more days, with the day of
    the highest report (earliest such day on a tie)."""
    flat = flatten_metric_events(events, columns=("event_date", "event_name", "metric_id", "metric_value"))
    valid = flat.where(F.col("metric_id").isNotNull() & F.col("metric_value").isNotNull())
    agg = valid.groupBy("event_name", "metric_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("reports"),
        F.min_by("event_date", F.struct(-F.col("metric_value"), F.col("event_date"))).alias("winning_date"),
    )
    return agg.where(F.col("first_date") != F.col("last_date"))


def duplicate_report_check(events: DataFrame) -> DataFrame:
    """Measurements reported more than once with the same numeric value."""
    flat = flatten_metric_events(events, columns=("event_name", "metric_id", "metric_value", "table_suffix"))
    agg = flat.groupBy("event_name", "metric_id", "metric_value").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("table_suffix").alias("shards")
    )
    return agg.where(F.col("copies") >= 2)


def page_url_variants(events: DataFrame) -> DataFrame:
    """How many raw URLs map to each clean path, and how many clean paths
    differ only by case or a trailing slash."""
    rows = events.select(
        param_entry("event_params", "page_location_clean").getField("string_value").alias("page_location_clean"),
        param_entry("event_params", "page_location").getField("string_value").alias("page_location"),
    )
    pages = rows.where(F.col("page_location_clean").isNotNull()).groupBy("page_location_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_location").alias("raw_urls"),
        F.count(F.when(F.col("page_location").contains("?"), F.lit(1))).alias("with_query"),
    )
    page = F.col("page_location_clean")
    stripped = F.when(page != F.lit("/"), F.regexp_replace(page, "/$", "")).otherwise(page)
    grouped = pages.withColumn("variant_group", F.lower(stripped))
    return grouped.withColumn(
        "variants", F.count(F.lit(1)).over(Window.partitionBy("variant_group"))
    ).select("page_location_clean", "rows", "raw_urls", "with_query", "variant_group", "variants")


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct browsers and exact report counts per day and metric
    (HyperLogLog++ sketches merge map-side)."""
    rows = filter_event_name(events, METRIC_NAMES)
    return rows.groupBy(parse_compact_date("event_date").alias("event_date"), "event_name").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users"), F.count(F.lit(1)).alias("reports")
    )


def trim_rate_by_page_day(events: DataFrame, p: float = 0.9) -> DataFrame:
    """Per page-day, how many reports the export route's percentile trim removes."""
    # The flat rows feed the ranking, its sample and the trim's consumers.
    rows = stage(metric_rows(events, METRICS), "flat-metric-rows")
    ranked = rank_by_value(rows, ["event_name", "metric_id"], "metric_value", combined_tie_order(METRICS))
    top = [s.name for s in METRICS if not s.keep_all_ranks]
    candidates = ranked.where((F.col("is_last_received_value") == 1) | ~F.col("event_name").isin(top))
    for k in (*THRESHOLD_KEYS, "metric_value"):
        candidates = candidates.where(F.col(k).isNotNull())
    keys = list(THRESHOLD_KEYS)
    thresholds = group_percentile(candidates, keys, "metric_value", p, "nearest").drop("n")
    joined = candidates.join(thresholds, keys)
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("metric_value") <= F.col("p90"), F.lit(1))).alias("kept"),
    )
    return agg.withColumn("trimmed_share", (F.col("candidates") - F.col("kept")) / F.col("candidates"))


def route_reconciliation(export_facts: DataFrame, report_facts: DataFrame) -> DataFrame:
    """Facts and mean value per day and metric on the export and report routes
    (both in dashboard shape and units), side by side."""

    keys = ["event_date", "event_name"]
    export = export_facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("export_rows"), exact_mean("metric_value").alias("export_avg")
    )
    report = report_facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("report_rows"), exact_mean("metric_value").alias("report_avg")
    )
    both = export.join(report, keys, "full_outer")
    return both.select(
        *keys,
        F.coalesce("export_rows", F.lit(0).cast("bigint")).alias("export_rows"),
        F.coalesce("report_rows", F.lit(0).cast("bigint")).alias("report_rows"),
        "export_avg", "report_avg",
        (F.col("report_avg") - F.col("export_avg")).alias("avg_gap"),
    )


def quarantine_summary(events: DataFrame) -> DataFrame:
    """Metric events the flatten step sets aside, per day, metric and reason,
    so that rows dropped for lacking an id or a value stay visible."""
    flat = flatten_metric_events(events, columns=("event_date", "event_name", "metric_id", "metric_value"))
    _, quarantine = split_quarantine(flat)
    return quarantine.groupBy("event_date", "event_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def route_gap_by_page(export_facts: DataFrame, report_facts: DataFrame) -> DataFrame:
    """Facts and mean value per metric and page on the export and report
    routes side by side, to find pages where the two routes disagree."""
    from pageperf.functions.scalars import exact_mean

    keys = ["event_name", "page_location_clean"]
    export = export_facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("export_rows"), exact_mean("metric_value").alias("export_avg")
    )
    report = report_facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("report_rows"), exact_mean("metric_value").alias("report_avg")
    )
    cond = (export["event_name"] == report["event_name"]) & export["page_location_clean"].eqNullSafe(
        report["page_location_clean"]
    )
    both = export.join(report, cond, "full_outer")
    return both.select(
        F.coalesce(export["event_name"], report["event_name"]).alias("event_name"),
        F.coalesce(export["page_location_clean"], report["page_location_clean"]).alias("page_location_clean"),
        F.coalesce("export_rows", F.lit(0).cast("bigint")).alias("export_rows"),
        F.coalesce("report_rows", F.lit(0).cast("bigint")).alias("report_rows"),
        "export_avg", "report_avg",
        (F.col("report_avg") - F.col("export_avg")).alias("avg_gap"),
    )


def last_received_check(events: DataFrame) -> DataFrame:
    """Whether the report received last is also a measurement's highest, and
    what the 75th percentile would be from either, in seconds."""
    columns = ["event_name", "event_timestamp", "metric_id", "metric_value"]
    flat = flatten_events(filter_event_name(events, METRIC_NAMES), columns, more={"received": F.col("server_received_at")})
    measured = split_quarantine(flat)[0].groupBy("event_name", "metric_id").agg(
        F.max("metric_value").alias("highest"), F.max(F.struct("received", "metric_value")).getField("metric_value").alias("last"),
        (F.min("event_timestamp") < F.max("event_timestamp")).alias("repeated"))
    measured = stage(measured, "last-received")
    counts = measured.groupBy("event_name").agg(
        F.count("*").alias("measurements"), F.count_if("repeated").alias("repeated"), F.count_if(F.col("last") < F.col("highest")).alias("last_is_lower"))
    for column in ("highest", "last"):
        p75 = group_percentile(measured, ["event_name"], column, 0.75, "nearest", out="p75", null_keys=False)
        counts = counts.join(p75.select("event_name", (F.col("p75") / 1000).alias(f"p75_{column}")), "event_name")
    return counts
