"""Running per-day report and measurement counts while events stream in.

Distinct counts cannot be kept by a streaming aggregation, and late events
(days late) must still count, so each micro-batch is reduced to one row per
``(event_date, event_name, metric_id)`` with its report count and appended
to a ledger partitioned by day and batch.  The result table is then
recomputed for the days the batch touched only, from the ledger partitions of
those days.  Both writes overwrite only their own partitions, so replaying a
batch after a failure gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.plans.flatten import flatten_metric_events
from pageperf.sinks.tables import read_table, replace_partitions
from pageperf.streaming.source import read_event_stream, run_batches, state_root

RESULT_COLUMNS = ("event_date", "event_name", "reports", "measurements")


def daily_counts(ledger: DataFrame) -> DataFrame:
    """Reports and distinct measurements per day and metric from ledger rows."""
    return ledger.groupBy("event_date", "event_name").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.count_distinct("metric_id").alias("measurements"),
    )


def run(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Process every newly arrived event and return the result table."""
    base = state_root(root, events_path)
    ledger_path, result_path = f"{base}/ledger", f"{base}/daily_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_metric_events(batch, columns=("event_date", "event_name", "metric_id"))
        part = flat.groupBy("event_date", "event_name", "metric_id").agg(F.count(F.lit(1)).alias("reports"))
        replace_partitions(part.withColumn("batch_id", F.lit(batch_id)), ledger_path, ["event_date", "batch_id"])
        days = part.select("event_date").distinct()
        ledger = batch.sparkSession.read.parquet(ledger_path).join(days, "event_date", "left_semi")
        replace_partitions(daily_counts(ledger), result_path, ["event_date"])

    run_batches(read_event_stream(spark, events_path), f"{base}/_checkpoint", handle)
    return read_table(spark, result_path).select(*RESULT_COLUMNS)
