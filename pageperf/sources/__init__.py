"""Typed readers for the event log, flat reports, saved responses and bounds."""

from pageperf.sources.events import resolve_intraday_shards, scan_event_shards
from pageperf.sources.reports import read_rating_bounds, read_report, read_responses
from pageperf.sources.responses import report_flatten, response_lines_as_report

__all__ = [
    "read_rating_bounds",
    "read_report",
    "read_responses",
    "report_flatten",
    "resolve_intraday_shards",
    "response_lines_as_report",
    "scan_event_shards",
]
