"""Column functions: parameter lookup, parsing, scaling, ratings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import event, events, param
from pageperf.functions.params import param_count, param_number, param_string
from pageperf.functions.ratings import rate
from pageperf.functions.scalars import exact_mean, parse_compact_date, parse_decimal_number, scale_round
from pageperf.plans.flatten import flatten_metric_events, split_quarantine


def _lookup(spark, params, key="metric_value"):
    df = events(spark, [event("LCP", params=params)])
    row = df.select(
        param_string("event_params", key).alias("s"),
        param_number("event_params", key).alias("n"),
        param_count("event_params", key).alias("c"),
    ).collect()[0]
    return row["s"], row["n"], row["c"]


def test_absent_key_and_empty_bag_give_null(spark):
    assert _lookup(spark, [param("other", 1)]) == (None, None, 0)
    assert _lookup(spark, []) == (None, None, 0)
    df = events(spark, [event("LCP", params=[])]).withColumn("event_params", F.lit(None).cast("array<struct<key:string,value:struct<string_value:string,int_value:bigint,double_value:double>>>"))
    row = df.select(param_number("event_params", "metric_value").alias("n"), param_count("event_params", "metric_value").alias("c")).collect()[0]
    assert row["n"] is None and row["c"] == 0


def test_double_slot_wins_over_integer_slot(spark):
    both = [("metric_value", (None, 7, 2.5))]
    assert _lookup(spark, both)[1] == 2.5
    assert _lookup(spark, [param("metric_value", 7)])[1] == 7.0


def test_number_only_in_string_slot_is_not_a_number(spark):
    assert _lookup(spark, [param("metric_value", "123.4")])[1] is None


def test_nan_is_null(spark):
    assert _lookup(spark, [param("metric_value", float("nan"))])[1] is None


def test_first_of_repeated_keys_wins(spark):
    params = [param("metric_value", 10), param("x", 1), param("metric_value", 99), param("x", 2)]
    assert _lookup(spark, params)[1:] == (10.0, 2)


def test_flatten_and_quarantine(spark):
    rows = [
        event("LCP", params=[param("metric_id", "a"), param("metric_value", 1.5)]),
        event("LCP", params=[param("metric_id", "b")]),
        event("lcp", params=[param("metric_id", "c"), param("metric_value", 1.5)]),
        event("CLS", params=[param("metric_value", 2)], device=None),
    ]
    flat = flatten_metric_events(events(spark, rows))
    valid, quarantine = split_quarantine(flat)
    assert [r["metric_id"] for r in valid.collect()] == ["a"]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["missing metric_id", "missing metric_value"]
    cls = flat.where("event_name = 'CLS'").collect()[0]
    assert cls["browser"] is None and cls["device"] is None


def test_parsing(spark):
    df = spark.createDataFrame(
        [("20240229", "12.5"), ("20240230", ""), ("(other)", "1e3"), ("2024081", "-.5"), ("20240801", "NaN"),
         ("20240801", "Infinity"), ("20240801", " 1"), ("20240801", "+3.")],
        "d string, m string",
    )
    got = df.select(parse_compact_date("d", lenient=True).alias("d"), parse_decimal_number("m").alias("m")).collect()
    assert [str(r["d"]) if r["d"] else None for r in got] == [
        "2024-02-29", None, None, None, "2024-08-01", "2024-08-01", "2024-08-01", "2024-08-01"]
    assert [r["m"] for r in got] == [12.5, None, 1000.0, -0.5, None, None, None, 3.0]


def test_strict_date_parsing_fails_on_bad_input(spark):
    df = spark.createDataFrame([("20240230",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_compact_date("d")).collect()


def test_scale_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(500.5,), (-500.5,), (1149.0,), (707.3,), (0.4999,), (None,)], "v double")
    got = [r[0] for r in df.select(scale_round("v")).collect()]
    assert got == [0.501, -0.501, 1.149, 0.707, 0.0, None]
    with pytest.raises(ValueError):
        scale_round("v", 3)


def test_exact_mean_is_order_independent(spark):
    values = [0.1, 0.2, 0.3, 1e-3, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    m1 = df.repartition(1).agg(exact_mean("v")).collect()[0][0]
    m5 = df.repartition(5).agg(exact_mean("v")).collect()[0][0]
    assert m1 == m5 == pytest.approx(3.276 / 5)
    empty = spark.createDataFrame([(None,)], "v double").agg(exact_mean("v")).collect()[0][0]
    assert empty is None


def test_rating_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(2.5,), (2.5001,), (4.0,), (4.01,), (None,)], "v double")
    got = [r[0] for r in df.select(rate("v", F.lit(2.5), F.lit(4.0))).collect()]
    assert got == ["GOOD", "NEEDS IMPROVEMENT", "NEEDS IMPROVEMENT", "POOR", None]
