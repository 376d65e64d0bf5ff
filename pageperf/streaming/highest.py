"""Each measurement's highest report, maintained as reports stream in.

Every micro-batch is reduced to its own winner and report count per
``(event_name, metric_id)`` and written to a change table under its batch
id.  The current table is the merge of all changes: per key, the winner of
the batch winners (the ordering is total, so this is the overall winner) and
the sum of the counts.  The merge is one aggregation that combines map-side,
and a replayed batch overwrites its own partition, so the result is exact
and restarts neither lose nor double reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.operators.ranking import highest_with_count
from pageperf.plans.export import CONTEXT, combined_tie_order, metric_rows
from pageperf.plans.measurements import MEASUREMENT_COLUMNS
from pageperf.sinks.tables import replace_partitions
from pageperf.specs import METRICS
from pageperf.streaming.source import read_event_stream, run_batches, state_root

_KEEP = [
    "event_date", "page_location_clean", "element", "element_url", "event_target", "largest_shift_target",
    *CONTEXT, "metric_value", "element_render_delay", "element_time_to_first_byte", "largest_shift_time",
]
_KEYS = ["event_name", "metric_id"]


def batch_winners(batch: DataFrame) -> DataFrame:
    """The highest valid report and the report count of each key in a batch."""
    rows = metric_rows(batch, METRICS).where(F.col("metric_id").isNotNull() & F.col("metric_value").isNotNull())
    return highest_with_count(rows, _KEYS, "metric_value", combined_tie_order(METRICS), _KEEP)


def merge_changes(changes: DataFrame, divisor: int = 1000) -> DataFrame:
    """The current highest report per key from all recorded batch winners."""
    merged = highest_with_count(changes, _KEYS, "metric_value", combined_tie_order(METRICS), _KEEP, "_n")
    counts = changes.groupBy(*_KEYS).agg(F.sum("reports").cast("bigint").alias("reports"))
    d = F.lit(float(divisor))
    out = merged.join(counts, _KEYS)
    return out.select(
        "event_name", "metric_id", "event_date", "page_location_clean",
        F.coalesce("element", "event_target", "largest_shift_target").alias("element"),
        *CONTEXT,
        (F.col("metric_value") / d).alias("value"),
        (F.col("element_render_delay") / d).alias("render_delay"),
        (F.col("element_time_to_first_byte") / d).alias("ttfb"),
        (F.col("largest_shift_time") / d).alias("shift_time"),
        "reports",
    ).select(*MEASUREMENT_COLUMNS)


def run(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Record the winners of every newly arrived batch; return the merged table."""
    base = state_root(root, events_path)
    changes_path = f"{base}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch_winners(batch).withColumn("batch_id", F.lit(batch_id)), changes_path, ["batch_id"])

    events = read_event_stream(spark, events_path)
    run_batches(events, f"{base}/_checkpoint", handle)
    # Batches without metric events write no files that would tell the columns.
    schema = batch_winners(spark.createDataFrame([], events.schema)).schema
    return merge_changes(spark.read.schema(schema).parquet(changes_path))
