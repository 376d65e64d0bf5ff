"""Facts with repeated reports removed, and the dashboard of the report route."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import events, metric_event
from pageperf import jobs
from pageperf.plans.export import export_facts


def test_a_repeated_value_counts_once(spark):
    # Made-up reports: m1 sends 100 twice and 50 once, m2 sends 70 under two metrics.
    rows = [metric_event("CLS", "m1", value, "/a") for value in (100.0, 100.0, 50.0)]
    rows += [metric_event("CLS", "m2", 70.0, "/a"), metric_event("LCP", "m2", 70.0, "/a")]

    def facts(given):
        found = export_facts(events(spark, given), repeats_removed=True).collect()
        return sorted((r.event_name, r.metric_id, r.metric_value, r.is_last_received_value) for r in found)

    assert facts(rows) == [("CLS", "m1", 0.05, 3), ("CLS", "m1", 0.1, 1), ("CLS", "m2", 0.07, 1), ("LCP", "m2", 0.07, 1)]
    assert [r[:3] for r in facts(rows * 2)] == [r[:3] for r in facts(rows)]


def test_every_widget_counts_every_fact_of_the_report_route(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts = {r.event_name: r["count"] for r in jobs.dashboard_facts_report_route(spark, folder).groupBy("event_name").count().collect()}
    widgets = jobs.report_route_dashboard(spark, folder)
    counted = widgets.where("events is not null").groupBy("event_name", "widget", "period").agg(F.sum("events").alias("n")).collect()
    assert len(counted) == len(facts) * 9  # five widgets, and one with four periods
    assert all(r.n == facts[r.event_name] for r in counted)
