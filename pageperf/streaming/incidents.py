"""Hours in which many visits are POOR, joined into incidents while events stream in.

Each micro-batch adds its distinct reports to a ledger, partitioned by day and
batch.  The hours of the days it touched are then counted again from the
ledger, so a report counts once however often and however late it comes, and a
late one may extend, split or withdraw an incident.  All writes overwrite
only their own partitions or a whole small table, so a batch can be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageperf.functions.ratings import with_bounds
from pageperf.plans.flatten import flatten_metric_events, split_quarantine
from pageperf.sinks.tables import create_if_missing, read_table, replace_partitions, replace_table
from pageperf.streaming.source import read_event_stream, run_batches, state_root

REPORT = ("event_name", "metric_id", "event_timestamp", "metric_value")
LEDGER_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("metric_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
_FIGURES = [T.StructField("reports", T.LongType()), T.StructField("poor_reports", T.LongType()), T.StructField("worst_value", T.DoubleType())]
HOURS_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    *_FIGURES,
    T.StructField("day", T.DateType()),
])
INCIDENTS_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("incident_start", T.TimestampType()),
    T.StructField("incident_end", T.TimestampType()),
    *_FIGURES,
])


def hour_of(time: str) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def hourly_poor_reports(reports: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per metric and hour: distinct reports, those that are POOR and the worst value, in seconds."""
    rated = with_bounds(reports.select(*REPORT, "day").distinct(), bounds).withColumn("value", F.col("metric_value") / 1000)
    return rated.groupBy("event_name", hour_of("event_timestamp").alias("hour"), "day").agg(
        F.count("*").alias("reports"), F.count_if(F.col("value") > F.col("poor_above")).alias("poor_reports"), F.max("value").alias("worst_value")
    ).select(*HOURS_SCHEMA.names)


def join_hours(hours: DataFrame, min_reports: int = 10) -> DataFrame:
    """The longest runs of slow hours of each metric.

    An hour is slow if it has ``min_reports`` or more and over a quarter are
    POOR, so that its 75th percentile is.  There is one row per metric and hour.
    """
    slow = hours.where((F.col("reports") >= min_reports) & (4 * F.col("poor_reports") > F.col("reports")))
    number = F.row_number().over(Window.partitionBy("event_name").orderBy("hour"))
    # Hours that directly follow each other are equally far ahead of their numbers.
    runs = slow.withColumn("run", F.expr("unix_seconds(hour) div 3600") - number)
    return runs.groupBy("event_name", "run").agg(
        F.min("hour").alias("incident_start"), (F.max("hour") + F.expr("interval 1 hour")).alias("incident_end"),
        F.sum("reports").alias("reports"), F.sum("poor_reports").alias("poor_reports"), F.max("worst_value").alias("worst_value"),
    ).select(*INCIDENTS_SCHEMA.names)


def run(spark: SparkSession, events_path: str, bounds: DataFrame, root: str) -> DataFrame:
    """Take in every newly arrived event and return the incidents so far."""
    base = state_root(root, events_path)
    ledger, hours, incidents = f"{base}/ledger", f"{base}/hours", f"{base}/incidents"
    create_if_missing(spark, ledger, LEDGER_SCHEMA, ["day", "batch_id"])
    create_if_missing(spark, hours, HOURS_SCHEMA, ["day"])
    create_if_missing(spark, incidents, INCIDENTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reports = split_quarantine(flatten_metric_events(batch, columns=REPORT))[0].distinct()
        part = reports.withColumn("day", F.to_date(hour_of("event_timestamp"))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(part, ledger, ["day", "batch_id"])
        known = read_table(session, ledger, LEDGER_SCHEMA)
        days = known.where(F.col("batch_id") == batch_id).select("day").distinct()
        replace_partitions(hourly_poor_reports(known.join(days, "day", "left_semi"), bounds), hours, ["day"])
        replace_table(join_hours(read_table(session, hours, HOURS_SCHEMA)), incidents)

    run_batches(read_event_stream(spark, events_path), f"{base}/_checkpoint", handle)
    return read_table(spark, incidents, INCIDENTS_SCHEMA)
