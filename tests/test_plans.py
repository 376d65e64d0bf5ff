"""Physical plans: filters reach the scan, no Python runs per row, top-1 is
limited before the shuffle."""

from __future__ import annotations

import datetime as dt

from builders import event, events, param
from pageperf import jobs
from pageperf.plans.export import export_metric_facts
from pageperf.plans.quality import duplicate_event_rows
from pageperf.specs import CLS, LCP


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "4000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(export_metric_facts(jobs.events_of(spark, small), LCP, materialize=False))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,LCP)]" in plan


def test_top_one_is_limited_before_the_shuffle(spark, small):
    plan = _plan(export_metric_facts(jobs.events_of(spark, small), CLS, materialize=False))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_nested_log_is_read_once_per_fact_job(spark, small):
    facts = export_metric_facts(jobs.events_of(spark, small), LCP)
    plan = _plan(facts)
    assert "vitals_events" not in plan and "trim-candidates" in plan


def test_no_python_evaluation_in_fact_pipelines(spark, small):
    for job in (jobs.export_all_facts, jobs.report_lcp_facts, jobs.final_measurements, jobs.page_day_p75):
        plan = _plan(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_date_range_reaches_the_scan(spark, small):
    events = jobs.events_of(spark, small)
    plan = _plan(export_metric_facts(events, CLS, date_range=("20240805", "20240915"), materialize=False))
    assert "GreaterThanOrEqual(event_date,20240805)" in plan and "LessThanOrEqual(event_date,20240915)" in plan


def test_a_hot_page_day_can_be_split_in_the_trims_join(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for spec in (LCP, CLS):
            plan = _plan(export_metric_facts(jobs.events_of(spark, small), spec))
            assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_rows_are_found_without_shuffling_whole_rows(spark):
    base = event("LCP", params=[param("a", 0.0), param("b", None)], device=("mobile", None), ts=dt.datetime(2024, 8, 1, 12, 0, 0, 1))
    others = [event("LCP", params=base[3], device=device, ts=ts) for device, ts in (
        ((None, "mobile"), base[1]), (None, base[1]), ((None, None), base[1]), (("mobile", None), dt.datetime(2024, 8, 1, 12, 0, 0, 2)))]
    negative_zero = event("LCP", params=[param("a", -0.0), param("b", None)], device=("mobile", None), ts=base[1])
    found = duplicate_event_rows(events(spark, [base, base, negative_zero, *others]))
    assert list(map(tuple, found.collect())) == [("20240801", "20240801", 7, 5, 2)]
    assert "event_params" not in " ".join(line for line in _plan(found).splitlines() if "Exchange" in line or "Aggregate" in line)
