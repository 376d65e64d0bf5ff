"""Reading the nested event log.

The warehouse export delivers one shard per day (``table_suffix`` =
``YYYYMMDD``) plus ``intraday_YYYYMMDD`` shards for the latest days, which
are later superseded by the daily shard.  The log is read under its declared
schema -- never inferred -- so that ``event_date`` stays text and nested
fields keep their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageperf.specs import EVENT_SCHEMA

_DAILY_SHARD = r"^[0-9]{8}$"
_INTRADAY_PREFIX = "intraday_"


def scan_event_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every daily and intraday shard of the event log as one relation.

    ``path`` is a Parquet file or folder (a folder partitioned by
    ``event_date`` gets partition pruning for date filters).  Rows, repeats,
    nested values and parameter order are returned unchanged.
    """
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_SCHEMA.fieldNames())


def intraday_day(table_suffix: str = "table_suffix"):
    """The day an ``intraday_YYYYMMDD`` shard stands for; NULL for other shards."""
    c = F.col(table_suffix)
    return F.when(c.startswith(_INTRADAY_PREFIX), F.substring(c, len(_INTRADAY_PREFIX) + 1, 64))


def resolve_intraday_shards(events: DataFrame) -> DataFrame:
    """Drop intraday copies of days whose daily shard has arrived.

    Intraday rows of days without a daily shard stay, as do exact repeats
    within a shard.  The set of days with a daily shard has one row per
    calendar day, so it is broadcast; its size is bounded by the date span,
    not by the number of events.
    """
    daily_days = (
        events.where(F.col("table_suffix").rlike(_DAILY_SHARD))
        .select(F.col("table_suffix").alias("_daily_day"))
        .distinct()
    )
    cond = intraday_day() == F.col("_daily_day")
    return events.join(F.broadcast(daily_days), cond, "left_anti")
