"""Activity sessions of INP reports per browser.

Events are ingested into a raw table, exact repeats stored once however late
they come.  Sessions are assembled from all stored events: copies in intraday
shards count only for days whose daily shard hasn't arrived, so a daily shard
that comes in a later run replaces them.  Per browser, reports ordered by
time form one session until a gap of more than 30 minutes.

Streaming session windows emit a session only once the watermark has passed
its end, so sessions still open when the input stops would be missing; the
raw table plus a batch assembly gives the complete set at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.plans.flatten import flatten_events
from pageperf.sources.events import resolve_intraday_shards
from pageperf.streaming import ingest

RESULT_COLUMNS = ("user_pseudo_id", "session_start", "last_event", "reports", "worst_inp", "ids")
REPORT_COLUMNS = ("event_date", "event_timestamp", "user_pseudo_id", "metric_id", "metric_value")


def inp_reports(events: DataFrame) -> DataFrame:
    """Valid INP reports of browsers with an id."""
    inp = flatten_events(events.where(F.col("event_name") == "INP"), REPORT_COLUMNS)
    return inp.where(
        F.col("metric_id").isNotNull() & F.col("metric_value").isNotNull() & F.col("user_pseudo_id").isNotNull()
    )


def assemble_sessions(reports: DataFrame, gap: str = "30 minutes", divisor: int = 1000) -> DataFrame:
    """Per-browser sessions: reports separated by at most ``gap`` of idle time."""
    return (
        reports.groupBy("user_pseudo_id", F.session_window("event_timestamp", gap).alias("session"))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("reports"),
            (F.max("metric_value") / F.lit(float(divisor))).alias("worst_inp"),
            F.count_distinct("metric_id").alias("ids"),
        )
        .select(*RESULT_COLUMNS)
    )


def run(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Ingest every newly arrived event; return the sessions of all events so far."""
    events = ingest.run(spark, events_path, root)
    return assemble_sessions(inp_reports(resolve_intraday_shards(events)))
