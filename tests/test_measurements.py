"""Field assessments over a handful of final measurements made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pageperf.plans import measurements as ms

COLUMNS = ("event_date date, event_name string, page_location_clean string, element string, browser string, device string, "
           "source_medium string, search_engine string, value double, render_delay double, ttfb double, shift_time double")


def day(number):
    return dt.date(2024, 8, number)


def measured(spark, *rows):
    """Measurements with the given fields; the others take ordinary values."""
    usual = {"event_date": day(1), "event_name": "LCP", "page_location_clean": "/", "element": "img", "browser": "Chrome", "device": "mobile",
             "source_medium": "organic", "search_engine": "search", "value": 1.0, "render_delay": None, "ttfb": None, "shift_time": None}
    return spark.createDataFrame([tuple({**usual, **row}.values()) for row in rows], COLUMNS)


@pytest.fixture(scope="module")
def bounds(spark):
    return spark.createDataFrame([("LCP", 2.5, 4.0), ("INP", 0.2, 0.5), ("CLS", 0.1, 0.25)], "metric string, good_max double, poor_above double")


def rows_of(df):
    return set(map(tuple, df.collect()))


def test_approximate_page_percentiles_of_few_values_are_exact(spark):
    rows = measured(spark, *({"value": float(v)} for v in range(1, 9)), {"page_location_clean": None}, {"event_name": "INP", "value": 0.3})
    assert rows_of(ms.approx_page_p75(rows)) == {("LCP", "/", 8, 6.0), ("INP", "/", 1, 0.3)}


def test_channels_with_mean_and_good_share(spark, bounds):
    rows = measured(spark, {"value": 2.5}, {"value": 3.5}, {"source_medium": None, "search_engine": None, "value": 1.0})
    assert rows_of(ms.channel_average(rows, bounds)) == {("LCP", "organic", "search", 2, 3.0, 0.5), ("LCP", None, None, 1, 1.0, 1.0)}


def test_browsers_and_devices_without_a_name_are_groups(spark):
    rows = measured(spark, {"value": 1.0}, {"value": 2.0}, {"browser": None, "value": 4.0}, {"browser": None, "device": None, "value": 8.0})
    assert rows_of(ms.browser_device_matrix(rows)) == {
        ("LCP", "Chrome", "mobile", 2, 1.5, 2.0), ("LCP", None, "mobile", 1, 4.0, 4.0), ("LCP", None, None, 1, 8.0, 8.0)}


def test_layout_shift_targets_with_share_of_poor_ones(spark, bounds):
    rows = measured(spark, *({"event_name": "CLS", **row} for row in (
        {"value": 0.25, "shift_time": 1.0}, {"value": 0.5, "shift_time": 2.0}, {"element": None, "value": 0.5})), {"value": 9.0})
    assert rows_of(ms.cls_shift_targets(rows, bounds)) == {("img", 2, 1, 0.5, 1.5), (None, 1, 1, 1.0, None)}


def test_interaction_targets_with_share_of_poor_ones(spark, bounds):
    rows = measured(spark, *({"event_name": "INP", **row} for row in ({"value": 0.5}, {"value": 0.75}, {"element": None, "value": 0.1})), {"value": 9.0})
    assert rows_of(ms.inp_target_hotspots(rows, bounds)) == {("img", 2, 1, 0.5, 0.75), (None, 1, 0, 0.0, 0.1)}


def test_elements_by_device_with_parts_of_their_lcp(spark):
    rows = measured(spark, {"value": 2.0, "ttfb": 0.5, "render_delay": 1.0}, {"value": 4.0, "ttfb": 1.5}, {"element": None, "device": None}, {"event_name": "CLS"})
    assert rows_of(ms.lcp_element_device_breakdown(rows)) == {("img", "mobile", 2, 3.0, 1.0, 1.0), (None, None, 1, 1.0, None, None)}


def test_share_of_the_server_response_in_a_pages_lcp(spark):
    rows = measured(spark, {"value": 2.0, "ttfb": 0.5, "render_delay": 1.0}, {"value": 6.0, "ttfb": 1.5}, {"page_location_clean": "/still", "value": 0.0, "ttfb": 0.0},
                    {"page_location_clean": None})
    assert rows_of(ms.lcp_subpart_breakdown(rows)) == {("/", 2, 4.0, 1.0, 1.0, 0.25), ("/still", 1, 0.0, 0.0, None, None)}


def test_regressions_against_the_seven_days_before(spark):
    scores = [(day(1), "LCP", "/", 9.0), (day(2), "LCP", "/", 1.0), (day(8), "LCP", "/", 3.0), (day(9), "LCP", "/", 4.0), (day(20), "LCP", "/", 9.0)]
    got = ms.page_day_regression(spark.createDataFrame(scores, "event_date date, event_name string, page_location_clean string, p75 double"))
    assert rows_of(got.drop("event_name", "page_location_clean")) == {
        (day(2), 1.0, 9.0, 1 / 9 - 1, False), (day(8), 3.0, 5.0, 3 / 5 - 1, False), (day(9), 4.0, 2.0, 1.0, True)}


def test_sections_end_before_the_second_slash(spark, bounds):
    rows = measured(spark, *({"page_location_clean": page, "value": value} for page, value in (
        ("/shop/a", 1.0), ("/shop/a", 2.0), ("/shop/b/c", 3.0), ("/shop", 5.0), ("/Shop/a", 5.0), ("/", 1.0), (None, 9.0))))
    assert rows_of(ms.page_section_daily_p75(rows, bounds)) == {
        (day(1), "LCP", "/shop", 3, 4, 3.0, "NEEDS IMPROVEMENT"), (day(1), "LCP", "/Shop", 1, 1, 5.0, "POOR"), (day(1), "LCP", "/", 1, 1, 1.0, "GOOD")}


def test_five_elements_most_often_behind_a_poor_lcp(spark, bounds):
    often = {"a": 1, "b": 3, "c": 1, "d": 1, "e": 1, None: 1, "f": 2}
    rows = measured(spark, *({"element": name, "value": 5.0} for name, times in often.items() for _ in range(times)), {"element": "a", "value": 4.0})
    assert rows_of(ms.poor_lcp_elements(rows, bounds)) == {
        ("/", 1, "b", 3, 0.3), ("/", 2, "f", 2, 0.2), ("/", 3, "a", 1, 0.1), ("/", 4, "c", 1, 0.1), ("/", 5, "d", 1, 0.1)}


def test_site_scores_count_devices_and_pages_without_a_name(spark):
    rows = measured(spark, {"value": 1.0}, {"page_location_clean": None, "value": 3.0}, {"device": None, "value": 5.0}, {"event_date": day(2), "value": 7.0})
    assert rows_of(ms.site_daily_p75_by_device(rows)) == {
        (day(1), "LCP", "mobile", 2, 3.0, 2.0), (day(1), "LCP", None, 1, 5.0, 5.0), (day(2), "LCP", "mobile", 1, 7.0, 7.0)}


def test_slowest_pages_need_ten_measurements(spark):
    rows = measured(spark, *({"page_location_clean": page, "value": value} for page, value, times in (
        ("/b", 4.0, 10), ("/a", 4.0, 11), ("/few", 9.0, 9), ("/slow", 6.0, 10)) for _ in range(times)))
    assert rows_of(ms.worst_pages_lcp(rows)) == {(1, "/slow", 10, 6.0), (2, "/a", 11, 4.0), (3, "/b", 10, 4.0)}
