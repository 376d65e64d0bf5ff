"""Report route: fact tables from flat analytics reports.

A flat report holds one line per distinct dimension tuple with its measures
summed by the analytics service; every value is text.  For each metric the
job keeps that metric's lines from the first reporting day on, parses dates
and measures (quarantining lines that do not parse), keeps the highest line
of each measurement, removes lines above the daily page 90th percentile
(exact, linearly interpolated) and applies the table contract.  Measures
stay in their original units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.functions.params import param_number, param_string
from pageperf.functions.scalars import is_compact_date, is_decimal_number, parse_compact_date, parse_decimal_number
from pageperf.operators.aggregates import group_sum
from pageperf.operators.percentiles import group_percentile
from pageperf.operators.ranking import keep_highest
from pageperf.operators.trim import trim_upper_tail
from pageperf.sinks.tables import conform_schema, create_if_missing, read_table, replace_table, stage_profile
from pageperf.sources.responses import report_flatten, response_lines_as_report
from pageperf.specs import METRICS, MetricSpec, report_fact_schema

REPORT_START = "2024-08-05"
"""First day the report route requests."""

# Flat-report columns renamed in the fact table.
REPORT_RENAMES = {
    "event_date": "date",
    "device_category": "device",
    "first_user_default_channel_group": "source_medium",
}
_FACT_TO_REPORT = {v: k for k, v in REPORT_RENAMES.items()}

# Column order of the combined report-route fact table of several metrics.
ALL_REPORT_COLUMNS = (
    "event_name", "date", "metric_id", "device", "source_medium", "browser", "element",
    "element_url", "event_target", "largest_shift_target", "page_location_clean",
    "element_render_delay", "element_time_to_first_byte", "largest_shift_time",
    "metric_value",
)


NOT_SET = "(not set)"
"""How the report service shows a missing dimension value."""


def report_query(events: DataFrame, spec: MetricSpec, start: str | None = "20240805",
                 end: str | None = None) -> DataFrame:
    """A metric's flat report computed from the nested event log, as the
    report service would return it for the metric's request.

    Keeps events named exactly like the metric with stored days in
    ``[start, end]`` (``YYYYMMDD``; no limit where ``None``), then totals
    each measure per distinct dimension tuple.  A missing dimension reads
    ``(not set)`` and a missing measure counts as 0, so repeated reports with
    equal dimensions are added together.  The acquisition medium stands in
    for the first-user channel group.  Every column is text, totals printed
    from exact decimal sums.
    """
    rows = events.where(F.col("event_name") == F.lit(spec.name))
    if start is not None:
        rows = rows.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("event_date") <= F.lit(end))
    context = {
        "device_category": F.col("device.category"),
        "first_user_default_channel_group": F.col("traffic_source.medium"),
        "browser": F.col("device.web_info.browser"),
    }
    dims = []
    for c in spec.report_dimensions:
        if c in ("event_name", "event_date"):
            expr = F.col(c)
        elif c in context:
            expr = context[c]
        else:
            expr = param_string("event_params", c)
        dims.append(F.coalesce(expr, F.lit(NOT_SET)).alias(c))
    measures = [F.coalesce(param_number("event_params", m), F.lit(0.0)).alias(m) for m in spec.measures]
    totals = group_sum(rows.select(*dims, *measures), list(spec.report_dimensions), list(spec.measures))
    as_text = [
        F.regexp_replace(F.col(m).cast("decimal(38,9)").cast("string"), r"\.?0+$", "").alias(m)
        for m in spec.measures
    ]
    return totals.select(*spec.report_dimensions, *as_text)


def report_tie_order(spec: MetricSpec) -> list[str]:
    """Tie columns of the highest-line choice, in flat-report names."""
    return [_FACT_TO_REPORT.get(c, c) for c in spec.report_tie_order]


def rename_report_columns(df: DataFrame) -> DataFrame:
    """Flat-report names to fact-table names."""
    return df.withColumnsRenamed({k: v for k, v in REPORT_RENAMES.items() if k in df.columns})


def type_report(
    report: DataFrame,
    spec: MetricSpec,
    start: str | None = REPORT_START,
    end: str | Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse a flat report; return ``(typed, quarantine)``.

    ``typed`` holds the metric's lines with ``event_date`` as a date and the
    measures as doubles, restricted to ``[start, end]``.  Without ``end`` every
    later day counts: days are in the property's time zone, which can be ahead
    of the session's.  Lines whose date is not a calendar date or whose measure is not
    a finite decimal number go to ``quarantine`` with the failing columns.
    """
    lines = report.where(F.col("event_name") == F.lit(spec.name))
    checks = {"event_date": is_compact_date("event_date")}
    checks.update({m: is_decimal_number(m) for m in spec.measures})
    failing = F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in checks.items()]))
    flagged = lines.withColumn("_failing", failing)
    quarantine = flagged.where(F.size("_failing") > 0).select(
        *report.columns, F.array_join("_failing", ",").alias("unparsable_columns")
    )
    parsed = flagged.where(F.size("_failing") == 0).select(*[
        parse_compact_date(c, lenient=True).alias(c) if c == "event_date"
        else parse_decimal_number(c).alias(c) if c in spec.measures
        else F.col(c)
        for c in report.columns
    ])
    if start is not None:
        parsed = parsed.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        parsed = parsed.where(F.col("event_date") <= (end if isinstance(end, Column) else F.lit(end).cast("date")))
    return parsed, quarantine


def highest_lines(typed: DataFrame, spec: MetricSpec) -> DataFrame:
    """The highest line of each ``metric_id`` (``(not set)`` is an ordinary id)."""
    return keep_highest(typed, ["metric_id"], "metric_value", report_tie_order(spec))


def trimmed_lines(typed: DataFrame, spec: MetricSpec, p: float = 0.9, keep_helpers: bool = False) -> DataFrame:
    """Highest lines at or below their daily page percentile (linear), flat-report names."""
    return trim_upper_tail(
        highest_lines(typed, spec), ["event_date", "page_location_clean"], "metric_value", p,
        method="linear", keep_helpers=keep_helpers,
    )


def report_facts(report: DataFrame, spec: MetricSpec, p: float = 0.9, start: str | None = REPORT_START) -> DataFrame:
    """A metric's report-route fact table from its flat report."""
    typed, _ = type_report(report, spec, start)
    return conform_schema(rename_report_columns(trimmed_lines(typed, spec, p)), report_fact_schema(spec))


def report_quarantine(report: DataFrame, spec: MetricSpec) -> DataFrame:
    """The metric's lines that could not be parsed, with the failing columns."""
    return type_report(report, spec)[1]


def responses_facts(responses: DataFrame, spec: MetricSpec, p: float = 0.9) -> DataFrame:
    """A metric's report-route fact table straight from saved response pages."""
    lines, _ = report_flatten(responses)
    return report_facts(response_lines_as_report(lines, spec), spec, p)


def as_all_report_metrics(facts: DataFrame) -> DataFrame:
    """Report facts in the combined column order, NULL where a metric lacks a column."""
    cols = []
    for c in ALL_REPORT_COLUMNS:
        if c in facts.columns:
            cols.append(F.col(c))
        else:
            numeric = c in ("element_render_delay", "element_time_to_first_byte", "largest_shift_time")
            cols.append(F.lit(None).cast("double" if numeric else "string").alias(c))
    return facts.select(*cols)


def all_report_facts(reports: dict[str, DataFrame], p: float = 0.9) -> DataFrame:
    """The three report-route fact tables together; each metric is processed
    within its own report only."""
    parts = [as_all_report_metrics(report_facts(reports[s.name], s, p)) for s in METRICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_report_facts(spark: SparkSession, report: DataFrame, spec: MetricSpec, target: str,
                       quarantine_target: str, p: float = 0.9, start: str | None = REPORT_START,
                       end: str | None = None) -> DataFrame:
    """Create the target if missing, replace it in full with the facts of the
    lines in ``[start, end]``, and keep the quarantine beside it.  Returns the
    table as written."""
    schema = report_fact_schema(spec)
    create_if_missing(spark, target, schema)
    typed, quarantine = type_report(report, spec, start, end)
    facts = conform_schema(rename_report_columns(trimmed_lines(typed, spec, p)), schema)
    replace_table(quarantine, quarantine_target)
    replace_table(facts, target)
    return read_table(spark, target, schema)


def page_day_p90_linear(reports: dict[str, DataFrame], p: float = 0.9) -> DataFrame:
    """The report route's threshold table: linear percentile per (date, metric,
    page) over each measurement's highest line."""
    parts = []
    for spec in METRICS:
        typed, _ = type_report(reports[spec.name], spec)
        parts.append(group_percentile(
            highest_lines(typed, spec), ["event_date", "event_name", "page_location_clean"],
            "metric_value", p, method="linear",
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("event_date").alias("date"), "event_name", "page_location_clean", "n", "p90")


def report_stage_profiles(report: DataFrame, spec: MetricSpec, p: float = 0.9) -> DataFrame:
    """Profile the report job at its three stages: ``extract`` (lines as
    read), ``trim`` (kept lines with the threshold helpers) and ``output``."""
    typed, _ = type_report(report, spec)
    trimmed = trimmed_lines(typed, spec, p, keep_helpers=True)
    trim_stage = trimmed.select(*report.columns, "p90", "sub_value")
    output = conform_schema(rename_report_columns(trimmed.drop("p90", "sub_value")), report_fact_schema(spec))
    return (
        stage_profile(report, "extract")
        .unionByName(stage_profile(trim_stage, "trim"))
        .unionByName(stage_profile(output, "output"))
    )


def report_parse_errors(reports: dict[str, DataFrame]) -> DataFrame:
    """Every stored value that is not a calendar date (``event_date``) or a
    finite decimal number (measures), one row per (line, bad value)."""
    parts = []
    for spec in METRICS:
        report = reports[spec.name]
        checks = [("event_date", is_compact_date("event_date"))] + [(m, is_decimal_number(m)) for m in spec.measures]
        bad = F.array(*[
            F.when(F.col(c).isNotNull() & ~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
            for c, ok in checks
        ])
        parts.append(report.select(
            F.lit(spec.report_name).alias("report_name"), "metric_id", F.explode(F.array_compact(bad)).alias("_bad"),
        ).select("report_name", "_bad.column_name", "_bad.bad_value", "metric_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_response_audit(responses: DataFrame) -> DataFrame:
    """Completeness of each report's saved pages: expected and delivered lines,
    repeated fetches, short lines and empty responses."""
    from pageperf.sources.responses import latest_fetches

    lines = F.coalesce(F.size("rows"), F.lit(0))
    short = F.coalesce(F.size(F.filter(F.coalesce("rows", F.array()), lambda r: (
        (F.size(r.getField("dimensionValues")) != F.size("dimensionHeaders"))
        | (F.size(r.getField("metricValues")) != F.size("metricHeaders"))
        | r.getField("dimensionValues").isNull() | r.getField("metricValues").isNull()
    ))), F.lit(0))
    per_report = responses.groupBy("report_name").agg(
        F.max("rowCount").alias("expected_rows"),
        F.count(F.when(lines > 0, F.lit(1))).alias("_pages_with_lines"),
        F.count_distinct(F.when(lines > 0, F.col("page_offset"))).alias("_offsets_with_lines"),
        F.sum(short).cast("bigint").alias("short_lines"),
        F.count(F.when(lines == 0, F.lit(1))).alias("empty_responses"),
    )
    delivered = latest_fetches(responses).groupBy("report_name").agg(
        F.sum(lines).cast("bigint").alias("delivered_rows")
    )
    out = per_report.join(delivered, "report_name", "left")
    return out.select(
        "report_name", "expected_rows",
        F.coalesce("delivered_rows", F.lit(0).cast("bigint")).alias("delivered_rows"),
        (F.col("_pages_with_lines") - F.col("_offsets_with_lines")).alias("repeated_fetches"),
        "short_lines", "empty_responses",
        (F.coalesce("delivered_rows", F.lit(0)) == F.col("expected_rows")).alias("complete"),
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Saved response pages as report lines (report_name, line_number, fields)."""
    return report_flatten(responses)[0]


def write_flat_reports(responses: DataFrame, targets: dict[str, str], quarantine_target: str,
                       names: Sequence[str] = ("lcp", "inp", "cls")) -> None:
    """Write one flat-line table per report, and the short lines to quarantine."""
    lines, quarantine = report_flatten(responses)
    for name in names:
        replace_table(lines.where(F.col("report_name") == F.lit(name)), targets[name])
    replace_table(quarantine, quarantine_target)
