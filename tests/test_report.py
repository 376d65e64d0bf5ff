"""Report route: response flattening round trip and the report aggregation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import event, events, param
from pageperf import jobs
from pageperf.plans.report import report_query, report_response_audit, type_report
from pageperf.sources.responses import header_for, report_flatten, response_lines_as_report
from pageperf.specs import LCP, RESPONSE_SCHEMA


def _pages(lines, spec, page_size, fetched_at, first_id):
    dims = [{"name": header_for(c)} for c in spec.report_dimensions]
    mets = [{"name": header_for(c)} for c in spec.report_measures]
    out = []
    for i in range(0, len(lines), page_size):
        chunk = lines[i:i + page_size]
        rows = [{
            "dimensionValues": [{"value": line[c]} for c in spec.report_dimensions],
            "metricValues": [{"value": line[c]} for c in spec.report_measures],
        } for line in chunk]
        out.append((first_id + i, spec.report_name, fetched_at, i, len(lines), dims, mets, rows))
    return out


def test_flattening_saved_pages_gives_back_the_report(spark, small):
    report = jobs.reports_of(spark, small)["LCP"]
    lines = [r.asDict() for r in report.collect()]
    fetched = dt.datetime(2024, 10, 1, 12, 0)
    pages = _pages(lines, LCP, 40, fetched, 1000)
    # An earlier fetch of the first page with different (made-up) values must
    # lose to the later one.
    stale = list(pages[0])
    stale[0], stale[2] = 1, fetched - dt.timedelta(hours=1)
    stale[7] = [{"dimensionValues": r["dimensionValues"], "metricValues": [{"value": "1"}] * 3} for r in stale[7]]
    # A short line (one measure missing) and an empty response, made up.
    short_line = {"dimensionValues": pages[0][7][0]["dimensionValues"], "metricValues": [{"value": "1"}]}
    broken = (2, "lcp", fetched, len(lines), len(lines) + 1, pages[0][5], pages[0][6], [short_line])
    empty = (3, "lcp", fetched, 0, 0, pages[0][5], pages[0][6], [])
    responses = spark.createDataFrame(pages + [tuple(stale), broken, empty], RESPONSE_SCHEMA)

    flat, quarantine = report_flatten(responses)
    back = response_lines_as_report(flat, LCP)
    assert back.count() == len(lines)
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0
    assert [r["line_number"] for r in quarantine.collect()] == [len(lines)]
    numbers = sorted(r["line_number"] for r in flat.collect())
    assert numbers == list(range(len(lines)))


def test_report_query_sums_repeats_and_marks_missing_dimensions(spark):
    # Made-up reports: two with equal dimensions, one without page or device.
    def lcp(metric_id, value, page, device=("mobile", "Chrome")):
        params = [param("metric_id", metric_id), param("metric_value", value), param("element", "#hero")]
        if page:
            params.append(param("page_location_clean", page))
        return event("LCP", "20240810", params, device=device)

    rows = [lcp("m1", 100.5, "/a"), lcp("m1", 200.0, "/a"), lcp("m2", 7.0, None, device=None)]
    report = report_query(events(spark, rows), LCP, start="20240805", end="20240831")
    got = {(r["metric_id"], r["page_location_clean"], r["device_category"], r["browser"]): r for r in report.collect()}
    assert got[("m1", "/a", "mobile", "Chrome")]["metric_value"] == "300.5"
    assert got[("m1", "/a", "mobile", "Chrome")]["element_render_delay"] == "0"
    assert got[("m2", "(not set)", "(not set)", "(not set)")]["metric_value"] == "7"
    typed, quarantine = type_report(report, LCP)
    assert quarantine.count() == 0
    assert typed.where(F.col("metric_value") == 300.5).count() == 1


def test_an_empty_later_fetch_replaces_nothing(spark):
    # Made-up pages: the second fetch of page 0 is newer and wins; the third came back empty, the fourth without a list.
    def page(response_id, hour, offset, values):
        rows = None if values is None else [([("x",)], [(v,)]) for v in values]
        return response_id, "inp", dt.datetime(2024, 10, 1, hour), offset, 3, [("eventName",)], [("customEvent:metric_value",)], rows

    pages = [page(1, 1, 0, ["1", "2"]), page(2, 2, 0, ["3", "4"]), page(3, 3, 0, []), page(4, 4, 0, None), page(5, 1, 2, ["5"]), page(6, 9, 7, [])]
    table = spark.createDataFrame(pages, RESPONSE_SCHEMA)
    lines, _ = report_flatten(table)
    got = {r.line_number: r.fields["customEvent:metric_value"] for r in lines.collect()}
    assert got == {0: "3", 1: "4", 2: "5"}
    audit = report_response_audit(table).first()
    assert (audit.delivered_rows, audit.repeated_fetches, audit.empty_responses, audit.complete) == (3, 1, 3, True)
