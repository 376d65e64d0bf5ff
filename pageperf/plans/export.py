"""Export route: fact tables from the nested event log.

For each metric the job keeps that metric's events, flattens them, ranks the
reports of each measurement from the highest value down, removes values
above the daily page percentile (nearest rank, 90th by default) and scales
the measures from milliseconds (or score x 1000) to seconds, rounded to 3
decimals.  LCP and INP keep every report rank; CLS keeps only the highest
report of each measurement before the percentile.

Several metrics can run in one pass over the log: ranks are partitioned by
``(event_name, metric_id)`` and percentiles by ``(event_date, event_name,
page_location_clean)``, and every column a metric does not carry is masked to
NULL for its rows, so each metric's result equals its own single-metric job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.functions.scalars import scale_round
from pageperf.operators.percentiles import group_percentile
from pageperf.operators.periods import split_at_changes
from pageperf.operators.ranking import first_of_repeats, keep_highest, rank_by_value
from pageperf.operators.trim import trim_upper_tail
from pageperf.plans.flatten import filter_date_range, filter_event_name, flatten_events
from pageperf.session import stage
from pageperf.sinks.tables import read_table, replace_table
from pageperf.specs import METRICS, MetricSpec, export_fact_schema

RANK = "is_last_received_value"
THRESHOLD_KEYS = ("event_date", "event_name", "page_location_clean")
CONTEXT = ("browser", "device", "source_medium", "search_engine")

# Column order of the combined fact table of several metrics.
ALL_FACT_COLUMNS = (
    "event_date", "event_name", "metric_id", "element", "event_target",
    "largest_shift_target", "page_location_clean", "element_url", "browser", "device",
    "source_medium", "search_engine", RANK, "metric_value", "element_render_delay",
    "element_time_to_first_byte", "largest_shift_time",
)


def _ordered_union(groups: Sequence[Sequence[str]]) -> list[str]:
    out: list[str] = []
    for g in groups:
        for c in g:
            if c not in out:
                out.append(c)
    return out


def combined_tie_order(specs: Sequence[MetricSpec]) -> list[str]:
    """Tie columns of several metrics in one order.  Because columns a metric
    lacks are NULL for its rows, each metric's rows compare exactly as under
    the metric's own tie order."""
    head = ["event_date", "page_location_clean"]
    attrs = _ordered_union([s.attributes for s in specs])
    measures = _ordered_union([s.other_measures for s in specs])
    return head + attrs + list(CONTEXT) + measures


def metric_rows(events: DataFrame, specs: Sequence[MetricSpec],
                date_range: tuple[str | None, str | None] | None = None, more: dict[str, Column] | None = None) -> DataFrame:
    """Flat rows of the given metrics' events, before any validation.

    ``more`` adds columns computed from the event.

    The metric and date filters apply to the stored columns, ahead of the
    flattening, so they reach the Parquet scan.
    """
    names = [s.name for s in specs]
    events = filter_event_name(events, names[0] if len(names) == 1 else names)
    if date_range is not None:
        events = filter_date_range(events, *date_range)
    attrs = _ordered_union([s.attributes for s in specs])
    measures = _ordered_union([s.measures for s in specs])
    columns = ["event_date", "event_name", "metric_id", "page_location_clean", *attrs, *CONTEXT, *measures]
    flat = flatten_events(events, columns, more=more)
    if len(specs) == 1:
        return flat
    masked = []
    for c in columns:
        owners = [s.name for s in specs if c in s.attributes or c in s.measures]
        if owners and len(owners) < len(specs):
            masked.append(F.when(F.col("event_name").isin(owners), F.col(c)).alias(c))
        else:
            masked.append(F.col(c))
    return flat.select(*masked, *(more or {}))


def export_facts(
    events: DataFrame,
    specs: Sequence[MetricSpec] = METRICS,
    *,
    top_only: bool | None = None,
    repeats_removed: bool = False,
    method: str = "nearest",
    p: float = 0.9,
    date_range: tuple[str | None, str | None] | None = None,
    scale: bool = True,
    materialize: bool = True,
) -> DataFrame:
    """Fact rows of one or more metrics, with the columns of every metric.

    ``top_only`` forces (True) or forbids (False) keeping only each
    measurement's highest report before the percentile; by default each
    metric follows its spec.  ``repeats_removed`` keeps one report of each value
    of a measurement instead, whatever the metric.  ``method`` is the percentile method of
    ``trim_upper_tail``.  ``date_range`` = (start, end), ``YYYYMMDD`` text,
    both inclusive, applied before ranking.  ``materialize`` writes the flat
    metric rows once to the checkpoint folder, so the nested log is read
    once however many steps read the rows; turn it off to inspect the whole
    plan at once.
    """
    specs = list(specs)
    rows = metric_rows(events, specs, date_range)
    if materialize:
        # The hot-group sample and the ranking both read the flat rows; the
        # trim then writes the ranked rows and its thresholds, too.
        rows = stage(rows, "flat-metric-rows")
    return facts_from_rows(rows, specs, top_only=top_only, repeats_removed=repeats_removed, method=method,
                           p=p, scale=scale, materialize=materialize)


def facts_from_rows(
    rows: DataFrame,
    specs: Sequence[MetricSpec] = METRICS,
    *,
    top_only: bool | None = None,
    repeats_removed: bool = False,
    method: str = "nearest",
    p: float = 0.9,
    scale: bool = True,
    materialize: bool = True,
    over_time: bool = False,
) -> DataFrame:
    """Rank, trim and scale flat metric rows (as ``metric_rows`` returns them).

    With ``over_time``, rows hold from ``since`` to ``until``, and so do the facts:
    those that hold at a time are the facts of the rows that hold then.
    """
    specs = list(specs)
    ties = combined_tie_order(specs)
    top = [] if repeats_removed else [s.name for s in specs if (top_only if top_only is not None else not s.keep_all_ranks)]
    ids = ["event_name", "metric_id"]
    if over_time:
        # The hot-group sample and the ranking both read the split rows.
        rows = stage(split_at_changes(rows, ids), "rows-over-time")
        ids.append("since")
    if len(top) == len(specs):
        ranked = keep_highest(rows, ids, "metric_value", ties, rank_col=RANK)
    else:
        ranked = rank_by_value(rows, ids, "metric_value", ties, rank_col=RANK)
        if top:
            ranked = ranked.where((F.col(RANK) == 1) | ~F.col("event_name").isin(top))
    if repeats_removed:
        ranked = first_of_repeats(ranked, [*ids, "metric_value"], RANK)
    return trimmed_facts(ranked, specs, method=method, p=p, scale=scale, materialize=materialize, over_time=over_time)


def trimmed_facts(ranked: DataFrame, specs: Sequence[MetricSpec], *, method: str = "nearest", p: float = 0.9,
                  scale: bool = True, materialize: bool = True, over_time: bool = False) -> DataFrame:
    """Trim and scale the flat metric rows that ranking has left (``over_time``: see ``facts_from_rows``)."""
    keys = list(THRESHOLD_KEYS)
    if over_time:
        ranked = split_at_changes(stage(ranked, "ranked-over-time"), keys)
        keys.append("since")
    kept = trim_upper_tail(ranked, keys, "metric_value", p, method, materialize=materialize)
    measures = _ordered_union([s.measures for s in specs])
    if scale:
        divisor = specs[0].divisor
        kept = kept.select(*[
            scale_round(c, divisor).alias(c) if c in measures else F.col(c) for c in kept.columns
        ])
    present = [c for c in ALL_FACT_COLUMNS if c in kept.columns]
    return kept.select(*present, *(["since", "until"] if over_time else []))


def select_export_columns(facts: DataFrame, spec: MetricSpec) -> DataFrame:
    """One metric's fact rows in its own column order."""
    return facts.where(F.col("event_name") == F.lit(spec.name)).select(*spec.export_columns)


def as_all_metrics(facts: DataFrame, specs: Sequence[MetricSpec] = METRICS) -> DataFrame:
    """Fact rows in the combined column order; rows of a metric whose fact
    table has no rank column (CLS) carry a NULL rank."""
    ranked = [s.name for s in specs if RANK in s.export_columns]
    cols = []
    for c in ALL_FACT_COLUMNS:
        if c == RANK:
            cols.append(F.when(F.col("event_name").isin(ranked), F.col(RANK)).cast("bigint").alias(RANK))
        elif c in facts.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("date" if c == "event_date" else "string").alias(c))
    return facts.select(*cols)


def export_metric_facts(events: DataFrame, spec: MetricSpec, **options) -> DataFrame:
    """One metric's export fact table (see ``export_facts`` for options)."""
    return select_export_columns(export_facts(events, [spec], **options), spec)


def write_export_facts(spark: SparkSession, events: DataFrame, targets: dict[str, str],
                       specs: Sequence[MetricSpec] = METRICS, **options) -> DataFrame:
    """Build the fact tables of ``specs`` in one pass and replace each in full.

    ``targets`` maps metric name to table path.  The combined result is
    written once to the session's checkpoint folder, so the log is read once
    however many tables are written.  Returns the written rows, read back, in
    the combined column order.
    """
    specs = list(specs)
    facts = export_facts(events, specs, **options)
    if len(specs) > 1:
        facts = stage(facts, "export-facts")
    written = []
    for spec in specs:
        replace_table(select_export_columns(facts, spec), targets[spec.name])
        written.append(read_table(spark, targets[spec.name], export_fact_schema(spec)))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w, allowMissingColumns=True)
    return as_all_metrics(out)


def write_facts_without_repeats(spark: SparkSession, events: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Build one fact table for each metric from reports with repeats removed, and replace each in full.

    Reports of a measurement with the same value count once.  All metrics,
    CLS too, keep the rank that a report had before.
    """
    facts = stage(export_facts(events, repeats_removed=True), "facts-without-repeats")
    written = []
    for spec in METRICS:
        columns = [c for c in ALL_FACT_COLUMNS if c in spec.export_columns or c == RANK]
        replace_table(facts.where(F.col("event_name") == spec.name).select(*columns), targets[spec.name])
        written.append(read_table(spark, targets[spec.name]))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w, allowMissingColumns=True)
    return out.select(*ALL_FACT_COLUMNS)


def page_day_thresholds(events: DataFrame, method: str = "nearest", p: float = 0.9) -> DataFrame:
    """The export route's threshold table over every report of every metric:
    percentile ``p`` of ``metric_value`` per (day, metric, page), raw units.
    Groups need a date, a page and at least one value."""
    rows = metric_rows(events, METRICS).select(*THRESHOLD_KEYS, "metric_value")
    rows = rows.where(F.col("event_date").isNotNull() & F.col("page_location_clean").isNotNull())
    # The percentile reads its input twice (counts and histogram).
    rows = stage(rows, "threshold-rows")
    out = group_percentile(rows, list(THRESHOLD_KEYS), "metric_value", p, method, null_keys=False)
    return out.select(*THRESHOLD_KEYS, "n", "p90")
