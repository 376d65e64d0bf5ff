"""Table writes: contract checks, create-if-missing, full and per-day replace."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from pageperf.sinks.tables import conform_schema, create_if_missing, read_table, replace_partitions, replace_table, stage_profile

SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType(), nullable=False),
    T.StructField("metric_id", T.StringType(), nullable=False),
    T.StructField("metric_value", T.DoubleType()),
])


def _rows(spark, rows):
    return spark.createDataFrame(rows, "event_date date, metric_id string, metric_value double")


def test_conform_schema_orders_casts_and_checks(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 8, 1))], "metric_value int, metric_id string, event_date date")
    out = conform_schema(df, SCHEMA)
    assert out.columns == ["event_date", "metric_id", "metric_value"]
    assert out.collect()[0]["metric_value"] == 1.0
    bad = spark.createDataFrame([(1.0, None, dt.date(2024, 8, 1))], "metric_value double, metric_id string, event_date date")
    with pytest.raises(Exception, match="metric_id"):
        conform_schema(bad, SCHEMA).collect()


def test_create_if_missing_leaves_an_existing_table(spark, scratch):
    path = f"{scratch}/create_if_missing"
    create_if_missing(spark, path, SCHEMA)
    assert read_table(spark, path).count() == 0
    replace_table(_rows(spark, [(dt.date(2024, 8, 1), "a", 1.0)]), path)
    create_if_missing(spark, path, SCHEMA)
    assert read_table(spark, path).count() == 1


def test_replace_table_never_adds_rows(spark, scratch):
    path = f"{scratch}/replace"
    first = _rows(spark, [(dt.date(2024, 8, d), "a", 1.0) for d in range(1, 6)])
    second = _rows(spark, [(dt.date(2024, 8, 1), "b", 2.0)])
    replace_table(first, path)
    replace_table(second, path)
    replace_table(second, path)
    assert [r["metric_id"] for r in read_table(spark, path).collect()] == ["b"]


def test_replace_partitions_keeps_other_days(spark, scratch):
    path = f"{scratch}/by_day"
    replace_table(_rows(spark, [(dt.date(2024, 8, d), f"old{d}", 1.0) for d in (1, 2, 3)]), path, ["event_date"])
    replace_partitions(_rows(spark, [(dt.date(2024, 8, 3), "new3", 2.0), (dt.date(2024, 8, 4), "new4", 2.0)]), path, ["event_date"])
    got = sorted(r["metric_id"] for r in read_table(spark, path).collect())
    assert got == ["new3", "new4", "old1", "old2"]


def test_stage_profile(spark):
    df = spark.createDataFrame([(1.0, None), (None, "x"), (3.0, "y")], "a double, b string")
    got = {r["column_name"]: (r["data_type"], r["rows"], r["non_null"]) for r in stage_profile(df, "s").collect()}
    assert got == {"a": ("double", 3, 2), "b": ("string", 3, 2)}
