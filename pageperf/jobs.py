"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files or folders named ``<table>.parquet`` inside
``data_dir`` (``vitals_events``, ``lcp_report``, ``inp_report``,
``cls_report``, ``report_responses``, ``rating_bounds``).  Jobs that produce
tables write them under the session's warehouse (``new_version``) and return
what they wrote, read back; the others return their result lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.plans import dashboard as dash
from pageperf.plans import export as ex
from pageperf.plans import measurements as ms
from pageperf.plans import priorities as pr
from pageperf.plans import profiles as pf
from pageperf.plans import quality as qa
from pageperf.plans import refresh as rf
from pageperf.plans import report as rp
from pageperf.plans import sessions as ss
from pageperf.plans import versions as vs
from pageperf.plans import flatten as fl
from pageperf.session import output_path, stage
from pageperf.sinks.tables import read_table, replace_table
from pageperf.sources.events import resolve_intraday_shards as resolve_shards
from pageperf.sources.events import scan_event_shards as scan_shards
from pageperf.sources.reports import read_rating_bounds, read_report, read_responses
from pageperf.specs import CLS, INP, LCP, METRICS, MetricSpec, export_fact_schema, report_fact_schema
from pageperf.streaming import counts as stream_counts
from pageperf.streaming import highest as stream_highest
from pageperf.streaming import hourly as stream_hourly
from pageperf.streaming import incidents as stream_incidents
from pageperf.streaming import ingest as stream_ingest
from pageperf.streaming import sessions as stream_sessions


def new_version(spark: SparkSession, name: str) -> str:
    """A new folder for one run's version of table (or state) ``name``.

    A run never writes where another has written, so what a job returned stays
    readable whatever runs next, and stateful jobs start from nothing.
    """
    return output_path(spark, f"{name}/{uuid.uuid4().hex}")


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_shards(spark, table_path(data_dir, "vitals_events"))


def bounds_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rating_bounds(spark, table_path(data_dir, "rating_bounds"))


def reports_of(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_report(spark, table_path(data_dir, f"{s.report_name}_report"), s) for s in METRICS}


def responses_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, "report_responses"))


# --- event log -------------------------------------------------------------

def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily and intraday shards of the event log, typed, unchanged."""
    return events_of(spark, data_dir)


def resolve_intraday_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with intraday copies of days that have a daily shard removed."""
    return resolve_shards(events_of(spark, data_dir))


def flatten_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid flat metric events partitioned by day, and the quarantine."""
    target = new_version(spark, "flat_metric_events")
    fl.write_flat_metric_events(fl.flatten_metric_events(events_of(spark, data_dir)), target,
                                new_version(spark, "flat_metric_events_quarantine"))
    return read_table(spark, target).select(*fl.FLAT_COLUMNS)


# --- export route ----------------------------------------------------------

def _export_one(spark: SparkSession, data_dir: str, spec: MetricSpec) -> DataFrame:
    target = new_version(spark, f"export_{spec.name.lower()}_facts")
    replace_table(ex.export_metric_facts(events_of(spark, data_dir), spec), target)
    return read_table(spark, target, export_fact_schema(spec))


def export_lcp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP fact table, every report rank kept; replaced in full."""
    return _export_one(spark, data_dir, LCP)


def export_inp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """INP fact table, every report rank kept; replaced in full."""
    return _export_one(spark, data_dir, INP)


def export_cls_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLS fact table, highest report per measurement; replaced in full."""
    return _export_one(spark, data_dir, CLS)


def export_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three export fact tables from one read of the log."""
    targets = {s.name: new_version(spark, f"export_{s.name.lower()}_facts") for s in METRICS}
    return ex.write_export_facts(spark, events_of(spark, data_dir), targets)


def export_facts_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three export fact tables, trimmed at the daily page 75th percentile."""
    targets = {s.name: new_version(spark, f"export_{s.name.lower()}_facts_p75") for s in METRICS}
    return ex.write_export_facts(spark, events_of(spark, data_dir), targets, p=0.75)


def export_facts_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three export fact tables from all reports but repeats of a value,
    instead of each measurement's highest report."""
    targets = {s.name: new_version(spark, f"export_{s.name.lower()}_facts_repeats_removed") for s in METRICS}
    return ex.write_facts_without_repeats(spark, events_of(spark, data_dir), targets)


def export_lcp_facts_top_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP facts from each measurement's highest report only."""
    return ex.export_metric_facts(events_of(spark, data_dir), LCP, top_only=True)


def export_inp_facts_top_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """INP facts from each measurement's highest report only."""
    return ex.export_metric_facts(events_of(spark, data_dir), INP, top_only=True)


def export_lcp_facts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP facts with an approximate daily page 90th percentile."""
    return ex.export_metric_facts(events_of(spark, data_dir), LCP, method="approx")


def export_cls_facts_date_range(spark: SparkSession, data_dir: str,
                                start: str = "20240805", end: str = "20240915") -> DataFrame:
    """CLS facts computed over one date range only (a partial backfill)."""
    return ex.export_metric_facts(events_of(spark, data_dir), CLS, date_range=(start, end))


def page_day_p90_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank 90th percentile per day, metric and page, raw units."""
    return ex.page_day_thresholds(events_of(spark, data_dir), method="nearest")


def page_day_p90_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th percentile per day, metric and page (rank error <= 1%)."""
    return ex.page_day_thresholds(events_of(spark, data_dir), method="approx")


def trim_rate_by_page_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and kept reports of the export trim per page-day."""
    return qa.trim_rate_by_page_day(events_of(spark, data_dir))


# --- report route ----------------------------------------------------------

def _report_one(spark: SparkSession, data_dir: str, spec: MetricSpec, **options) -> DataFrame:
    report = read_report(spark, table_path(data_dir, f"{spec.report_name}_report"), spec)
    name = f"report_{spec.report_name}_facts"
    return rp.write_report_facts(spark, report, spec, new_version(spark, name),
                                 new_version(spark, f"{name}_quarantine"), **options)


def report_lcp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP fact table from the flat report; created if missing, replaced in full."""
    return _report_one(spark, data_dir, LCP)


def report_inp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """INP fact table from the flat report; created if missing, replaced in full."""
    return _report_one(spark, data_dir, INP)


def report_cls_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLS fact table from the flat report; created if missing, replaced in full."""
    return _report_one(spark, data_dir, CLS)


def report_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three report-route fact tables in one job."""
    parts = [rp.as_all_report_metrics(_report_one(spark, data_dir, s)) for s in METRICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_facts_date_range(spark: SparkSession, data_dir: str,
                            start: str = "2024-09-01", end: str = "2024-09-15") -> DataFrame:
    """The three report-route fact tables from the lines of a date range only."""
    parts = [rp.as_all_report_metrics(_report_one(spark, data_dir, s, start=start, end=end)) for s in METRICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_route_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report route run on reports computed from the event log itself:
    the service's aggregation, then the same typing, highest line and trim."""
    events = events_of(spark, data_dir)
    parts = [rp.as_all_report_metrics(rp.report_facts(rp.report_query(events, s), s)) for s in METRICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def page_day_p90_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report route's linear 90th percentile per day, metric and page."""
    return rp.page_day_p90_linear(reports_of(spark, data_dir))


def report_flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved response pages as report lines; one flat table per report."""
    targets = {s.report_name: new_version(spark, f"response_lines_{s.report_name}") for s in METRICS}
    rp.write_flat_reports(responses_of(spark, data_dir), targets, new_version(spark, "response_lines_quarantine"))
    out = None
    for path in targets.values():
        part = read_table(spark, path).select("report_name", "line_number", "fields")
        out = part if out is None else out.unionByName(part)
    return out


def report_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each report's saved response pages."""
    return rp.report_response_audit(responses_of(spark, data_dir))


def report_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat-report value that is not a calendar date or a number."""
    return rp.report_parse_errors(reports_of(spark, data_dir))


def _responses_one(spark: SparkSession, data_dir: str, spec: MetricSpec) -> DataFrame:
    target = new_version(spark, f"responses_{spec.report_name}_facts")
    replace_table(rp.responses_facts(responses_of(spark, data_dir), spec), target)
    return read_table(spark, target, report_fact_schema(spec))


def responses_to_lcp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route end to end, saved responses to the LCP fact table."""
    return _responses_one(spark, data_dir, LCP)


def responses_to_inp_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route end to end, saved responses to the INP fact table."""
    return _responses_one(spark, data_dir, INP)


def responses_to_cls_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route end to end, saved responses to the CLS fact table."""
    return _responses_one(spark, data_dir, CLS)


def stage_profile_report_lcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the LCP report job at extract, trim and output, written as a table."""
    report = read_report(spark, table_path(data_dir, "lcp_report"), LCP)
    target = new_version(spark, "report_lcp_facts_profile")
    replace_table(rp.report_stage_profiles(report, LCP), target)
    return read_table(spark, target).select("stage", "column_name", "data_type", "rows", "non_null")


# --- dashboard ------------------------------------------------------------

def _all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.as_all_metrics(ex.export_facts(events_of(spark, data_dir), METRICS))


def _dashboard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.dashboard_facts_from_export(_all_facts(spark, data_dir))


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.rate_facts(_dashboard_facts(spark, data_dir), bounds_of(spark, data_dir))


def dashboard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard fact table of all three metrics, replaced in full."""
    target = new_version(spark, "dashboard_facts")
    replace_table(_dashboard_facts(spark, data_dir), target)
    return read_table(spark, target).select(*dash.FACT_COLUMNS)


def dashboard_facts_report_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard fact table built from the report route, in seconds."""
    target = new_version(spark, "dashboard_facts_report_route")
    facts = dash.dashboard_facts_from_report(rp.all_report_facts(reports_of(spark, data_dir)))
    replace_table(facts, target)
    return read_table(spark, target).select(*dash.FACT_COLUMNS)


def rate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard fact rated GOOD, NEEDS IMPROVEMENT or POOR."""
    return _rated(spark, data_dir)


def overview_period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per metric for each day, week, month and the whole range."""
    return dash.overview_period_average(_dashboard_facts(spark, data_dir))


def overview_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of facts per rating and metric."""
    return dash.overview_rating_distribution(_rated(spark, data_dir))


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average value per metric and day."""
    return dash.daily_average(_dashboard_facts(spark, data_dir))


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, facts and average per metric and rating."""
    return dash.rating_statistics(_rated(spark, data_dir))


def device_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and average per metric and device category."""
    return dash.device_average(_dashboard_facts(spark, data_dir))


def daily_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per metric and day."""
    return dash.daily_event_count(_dashboard_facts(spark, data_dir))


def page_element_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and element: facts, measure averages and the rating of the average."""
    return dash.page_element_table(_all_facts(spark, data_dir), bounds_of(spark, data_dir))


def device_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating per metric and device category."""
    return dash.device_rating_distribution(_rated(spark, data_dir))


def weekly_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating per metric and week."""
    return dash.weekly_rating_distribution(_rated(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every dashboard table in one run; returns the tables written."""
    return dash.refresh_dashboard(spark, _all_facts(spark, data_dir), bounds_of(spark, data_dir),
                                  new_version(spark, "dashboard"))


def report_route_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard widget from the report route's facts, for sites too
    large for the event export; one table per widget, returned together."""
    root = new_version(spark, "report_route_dashboard")
    facts = dash.report_facts_as_exported(rp.all_report_facts(reports_of(spark, data_dir)))
    dash.refresh_dashboard(spark, facts, bounds_of(spark, data_dir), root)
    return dash.read_widgets(spark, root)


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and average value per day and metric on both routes."""
    export = dash.dashboard_facts_from_export(_all_facts(spark, data_dir))
    report = dash.dashboard_facts_from_report(rp.all_report_facts(reports_of(spark, data_dir)))
    return qa.route_reconciliation(export, report)


def route_gap_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and average value per metric and page on both routes."""
    export = dash.dashboard_facts_from_export(_all_facts(spark, data_dir))
    report = dash.dashboard_facts_from_report(rp.all_report_facts(reports_of(spark, data_dir)))
    return qa.route_gap_by_page(export, report)


# --- final measurements and field assessments ------------------------------

def _measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    # Assessments read the measurements several times (percentile counts,
    # histogram, means); one measurement row stands for several reports, so
    # staging them is far cheaper than reading the log again.
    return stage(ms.final_measurements(events_of(spark, data_dir)), "final-measurements")


def final_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final row per measurement (its highest report), all metrics."""
    return ms.final_measurements(events_of(spark, data_dir))


def page_day_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's daily 75th percentile per metric, rated."""
    return ms.page_day_p75(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def page_passing_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is GOOD on all three metrics at the 75th percentile."""
    return ms.page_passing_assessment(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def page_section_daily_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site sections scored per day and metric at the 75th percentile."""
    return ms.page_section_daily_p75(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def site_daily_p75_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-site daily 75th percentile per metric and device."""
    return ms.site_daily_p75_by_device(_measurements(spark, data_dir))


def worst_pages_lcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pages with the slowest 75th-percentile LCP."""
    return ms.worst_pages_lcp(_measurements(spark, data_dir))


def poor_lcp_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the five elements most often behind a POOR LCP."""
    return ms.poor_lcp_elements(ms.final_measurements(events_of(spark, data_dir)), bounds_of(spark, data_dir))


def inp_target_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction targets by POOR responsiveness."""
    return ms.inp_target_hotspots(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def cls_shift_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout-shift sources by POOR stability."""
    return ms.cls_shift_targets(ms.final_measurements(events_of(spark, data_dir)), bounds_of(spark, data_dir))


def browser_device_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and 75th percentile per metric, browser and device."""
    return ms.browser_device_matrix(_measurements(spark, data_dir))


def channel_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and GOOD share per metric, medium and source."""
    return ms.channel_average(ms.final_measurements(events_of(spark, data_dir)), bounds_of(spark, data_dir))


def lcp_subpart_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's LCP split into server response and render delay."""
    return ms.lcp_subpart_breakdown(ms.final_measurements(events_of(spark, data_dir)))


def lcp_element_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP, render delay and time to first byte per element and device."""
    return ms.lcp_element_device_breakdown(ms.final_measurements(events_of(spark, data_dir)))


def approx_page_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 75th percentile per page and metric."""
    return ms.approx_page_p75(ms.final_measurements(events_of(spark, data_dir)))


def page_day_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-days whose 75th percentile worsened by over 20% on the week before."""
    p75 = ms.page_day_p75(_measurements(spark, data_dir), bounds_of(spark, data_dir))
    return ms.page_day_regression(p75)


def page_day_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 101 quantile boundaries of each page, day and metric, raw units."""
    return pf.page_day_quantile_profile(events_of(spark, data_dir))


def page_rolling_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page passes over the 28 days up to each day."""
    return pf.page_rolling_assessment(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def engagement_by_load_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, scrolling and engaged time per day, by the rating of a browser's loads."""
    return pf.engagement_by_load_rating(events_of(spark, data_dir), bounds_of(spark, data_dir))


def page_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median daily change of each page's 75th percentile."""
    return pf.page_trend(page_day_p75(spark, data_dir))


def page_period_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly, monthly and overall figures of each page, from stored daily summaries."""
    target = new_version(spark, "page_day_summaries")
    return pf.page_period_figures(spark, events_of(spark, data_dir), _measurements(spark, data_dir), target)


def page_rating_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page has enough measurements to trust its rating."""
    return pr.page_rating_certainty(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def site_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages to repair first until the whole site passes."""
    return pr.site_repair_plan(_measurements(spark, data_dir), bounds_of(spark, data_dir))


def weekly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each device, browser, medium and page contributes to a metric's weekly change."""
    return pr.weekly_change_drivers(_measurements(spark, data_dir))


# --- data quality ---------------------------------------------------------

def param_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter keys per event name with slot usage and repeats."""
    return qa.param_key_inventory(events_of(spark, data_dir))


def event_params_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parameter entry with its position and event context."""
    return qa.event_params_long(events_of(spark, data_dir))


def duplicate_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements reported more than once with the same value."""
    return qa.duplicate_report_check(events_of(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per stored day and shard."""
    return qa.duplicate_event_rows(events_of(spark, data_dir))


def last_received_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a measurement's highest report is also the one received last."""
    return qa.last_received_check(events_of(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events arrive, per day and delay bucket."""
    return qa.late_arrival_profile(events_of(spark, data_dir))


def event_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names that match a metric only when case is ignored."""
    return qa.event_name_variants(events_of(spark, data_dir))


def metric_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed metric_value parameters per metric and problem."""
    return qa.metric_value_anomalies(events_of(spark, data_dir))


def missing_dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric events per day lacking the fields facts depend on."""
    return qa.missing_dimension_counts(events_of(spark, data_dir))


def export_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume against the export limit and the route it calls for."""
    return qa.export_capacity_check(resolve_shards(events_of(spark, data_dir)))


def metric_id_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of reports per measurement."""
    return qa.metric_id_report_counts(resolve_shards(events_of(spark, data_dir)))


def cross_day_metric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements whose reports span several days."""
    return qa.cross_day_metric_ids(events_of(spark, data_dir))


def page_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw URLs per clean path and paths differing only by case or slash."""
    return qa.page_url_variants(events_of(spark, data_dir))


def inp_session_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of activity sessions per day and device by their worst INP rating."""
    return ss.inp_session_rating_distribution(events_of(spark, data_dir), bounds_of(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric events set aside for lacking an id or a value, per day, metric and reason."""
    return qa.quarantine_summary(events_of(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct browsers per day and metric."""
    return qa.approx_daily_users(events_of(spark, data_dir))


# --- table maintenance ----------------------------------------------------

def facts_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the CLS fact table if missing and replace it in full per run."""
    return rf.rerun_replace(spark, events_of(spark, data_dir), new_version(spark, "cls_facts_rerun"))


def facts_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load LCP facts twice; the second load replaces only the days it covers."""
    return rf.replace_days_demo(spark, events_of(spark, data_dir), new_version(spark, "lcp_facts_by_day"))


def published_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact tables for each week, and show how later versions restate earlier days."""
    tables = {s.name: new_version(spark, f"published_{s.name.lower()}_facts") for s in METRICS}
    versions = vs.publish_weekly_facts(spark, events_of(spark, data_dir), tables)
    return vs.restated_days(vs.all_versions(spark, tables), versions)


def cls_facts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh CLS facts run by run from newly arrived events only."""
    return rf.incremental_cls_refresh(spark, table_path(data_dir, "vitals_events"),
                                      new_version(spark, "cls_facts_incremental"))


# --- streaming -------------------------------------------------------------

def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a raw table, exact repeats stored once."""
    return stream_ingest.run(spark, table_path(data_dir, "vitals_events"), new_version(spark, "raw_events"))


def stream_daily_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day report and measurement counts on the stream."""
    return stream_counts.run(spark, table_path(data_dir, "vitals_events"), new_version(spark, "stream_daily_counts"))


def stream_highest_per_metric_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement's highest report, upserted as reports stream in."""
    return stream_highest.run(spark, table_path(data_dir, "vitals_events"), new_version(spark, "stream_highest"))


def stream_hourly_page_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-page counts and means per metric on the stream."""
    return stream_hourly.run(spark, table_path(data_dir, "vitals_events"), new_version(spark, "stream_hourly"))


def stream_session_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """INP reports grouped into 30-minute activity sessions per browser."""
    return stream_sessions.run(spark, table_path(data_dir, "vitals_events"), new_version(spark, "stream_sessions"))


def stream_slow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a metric is POOR, kept up to date on the stream."""
    return stream_incidents.run(spark, table_path(data_dir, "vitals_events"), bounds_of(spark, data_dir), new_version(spark, "stream_incidents"))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimum end-to-end slice: CLS facts from the nested log."""
    return ex.export_metric_facts(events_of(spark, data_dir), CLS).select(
        *[F.col(c) for c in CLS.export_columns]
    )
