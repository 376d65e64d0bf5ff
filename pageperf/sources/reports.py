"""Reading flat analytics reports, saved report responses and rating bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageperf.specs import RATING_BOUNDS_SCHEMA, RESPONSE_SCHEMA, MetricSpec, report_schema


def read_report(spark: SparkSession, path: str, spec: MetricSpec) -> DataFrame:
    """A metric's flat report: one row per report line, every column text."""
    schema = report_schema(spec)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages of report-API responses, one row per fetched page."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path).select(*RESPONSE_SCHEMA.fieldNames())


def read_rating_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Rating thresholds per metric, in fact-table units (one row per metric)."""
    return spark.read.schema(RATING_BOUNDS_SCHEMA).parquet(path).select(*RATING_BOUNDS_SCHEMA.fieldNames())
