"""Hourly per-page report counts and mean values, on the stream.

Each micro-batch is reduced to one row per hour, metric and page, stored under
the batch id, so a replay after a failure writes the same rows again.  The
totals are the sums of these rows: a report counts however late it comes, and
no state has to be held for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageperf.functions.scalars import EXACT_SCALE
from pageperf.plans.flatten import flatten_metric_events, split_quarantine
from pageperf.sinks.tables import create_if_missing, read_table, replace_partitions
from pageperf.streaming.source import read_event_stream, run_batches, state_root

KEYS = ("window_start", "event_name", "page_location_clean")
PARTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("page_location_clean", T.StringType()),
    T.StructField("reports", T.LongType()),
    T.StructField("total", T.DecimalType(38, EXACT_SCALE)),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def hourly_parts(events: DataFrame, divisor: int = 1000) -> DataFrame:
    """Counts, sums and largest values of valid reports per hour, metric and page (values in seconds)."""
    flat = flatten_metric_events(events, columns=("event_timestamp", "event_name", "metric_id", "metric_value", "page_location_clean"))
    seconds = F.col("metric_value") / F.lit(float(divisor))
    return (
        split_quarantine(flat)[0]
        .groupBy(F.window("event_timestamp", "1 hour"), "event_name", "page_location_clean")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.sum(seconds.cast(f"decimal(38,{EXACT_SCALE})")).alias("total"),
            F.max(seconds).alias("max_value"),
        )
        .select(F.col("window.start").alias("window_start"), "event_name", "page_location_clean", "reports", "total", "max_value")
    )


def hourly_totals(parts: DataFrame) -> DataFrame:
    """Reports, mean and largest value of each hour, metric and page over all batches."""
    sums = parts.groupBy(*KEYS).agg(F.sum("reports").alias("reports"), F.sum("total").alias("total"), F.max("max_value").alias("max_value"))
    return sums.select(*KEYS, "reports", (F.col("total").cast("double") / F.col("reports")).alias("avg_value"), "max_value")


def run(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Fold every newly arrived event into the hourly totals; return the table."""
    base = state_root(root, events_path)
    parts = f"{base}/parts"
    create_if_missing(spark, parts, PARTS_SCHEMA, ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(hourly_parts(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), parts, ["batch_id"])

    run_batches(read_event_stream(spark, events_path), f"{base}/_checkpoint", handle)
    return hourly_totals(read_table(spark, parts, PARTS_SCHEMA))
