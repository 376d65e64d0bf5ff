"""Ingesting the event log into a raw table, exact repeats stored once.

Repeats are equal in every column, so also in day and arrival time.  A batch
is therefore compared with the stored rows of its days and arrival times
alone, however late or out of order its files come; no row is dropped for
being late.  Each batch has partitions of its own, which a replay after a
failure writes again, so every row is stored once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageperf.sinks.tables import create_if_missing, read_table, replace_partitions
from pageperf.specs import EVENT_SCHEMA
from pageperf.streaming.source import read_event_stream, run_batches, state_root

BATCH = "ingest_batch"
STORED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` that ``stored`` lacks.

    Digests and row numbers alone settle which rows these are, so whole rows
    are neither sorted nor held to compare them.  ``batch`` must give its rows in
    the same order whenever it is read, as files do.
    """
    columns = batch.columns
    # As text, times would lose their microseconds.
    times = {f.name for f in batch.schema if isinstance(f.dataType, T.TimestampType)}
    values = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns]
    same = F.sha2(F.to_json(F.struct(*values)).cast("binary"), 256)
    first, last = batch.agg(F.min("server_received_at"), F.max("server_received_at")).first()
    if first is not None:
        stored = stored.where(F.col("server_received_at").between(F.lit(first), F.lit(last)))
    keys = ["event_date", "server_received_at", "_same"]
    seen = stored.withColumn("_same", same).select(*keys)
    numbered = batch.withColumn("_row", F.monotonically_increasing_id())
    firsts = numbered.withColumn("_same", same).groupBy(*keys).agg(F.min("_row").alias("_row"))
    new = firsts.join(seen, keys, "left_anti").select("_row")
    return numbered.join(new.hint("shuffle_hash"), "_row", "left_semi").select(*columns)


def run(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Append every newly arrived distinct event to a raw table partitioned by
    ``event_date``; returns the table."""
    base = state_root(root, events_path)
    table = f"{base}/events"
    create_if_missing(spark, table, STORED_SCHEMA, partition_by=["event_date", BATCH])

    def store(batch: DataFrame, batch_id: int) -> None:
        stored = read_table(batch.sparkSession, table, STORED_SCHEMA).where(F.col(BATCH) < batch_id)
        rows = new_rows(batch, stored.drop(BATCH)).withColumn(BATCH, F.lit(batch_id).cast("long"))
        replace_partitions(rows, table, ["event_date", BATCH])

    run_batches(read_event_stream(spark, events_path), f"{base}/_checkpoint", store)
    return read_table(spark, table, STORED_SCHEMA).drop(BATCH)
