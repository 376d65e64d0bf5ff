"""How responsive whole visits feel: activity sessions rated by their worst
interaction.

A session is a run of one browser's INP reports on one device category with
no gap of more than 30 minutes, taken from the resolved log (intraday copies
of days with a daily shard dropped) with exact repeats removed.  A session's
worst interaction is its highest INP report; rating it against the INP
bounds tells what share of visits had at least one sluggish interaction,
which a per-measurement view hides when a few visits produce many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.functions.ratings import rate_against
from pageperf.plans.flatten import flatten_events
from pageperf.sources.events import resolve_intraday_shards

SESSION_INPUT = ("event_date", "event_timestamp", "user_pseudo_id", "device", "metric_id", "metric_value")


def inp_session_reports(events: DataFrame) -> DataFrame:
    """Valid INP reports of browsers with an id, once per distinct event."""
    inp = resolve_intraday_shards(events).where(F.col("event_name") == "INP").dropDuplicates()
    rows = flatten_events(inp, SESSION_INPUT)
    return rows.where(
        F.col("metric_id").isNotNull() & F.col("metric_value").isNotNull() & F.col("user_pseudo_id").isNotNull()
    )


def inp_sessions(reports: DataFrame, gap: str = "30 minutes", divisor: int = 1000) -> DataFrame:
    """One row per session: its first day, device, size and worst INP (seconds)."""
    return (
        reports.groupBy("user_pseudo_id", "device", F.session_window("event_timestamp", gap).alias("_session"))
        .agg(
            F.min("event_date").alias("event_date"),
            F.count(F.lit(1)).alias("reports"),
            (F.max("metric_value") / F.lit(float(divisor))).alias("worst_inp"),
        )
        .drop("_session")
    )


def inp_session_rating_distribution(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per day (of a session's first report) and device: sessions by the
    rating of their worst interaction, and their share of that day's sessions on that device."""
    sessions = inp_sessions(inp_session_reports(events)).withColumn("event_name", F.lit("INP"))
    rated = rate_against(sessions, bounds, "worst_inp")
    counts = rated.groupBy("event_date", "device", "rating").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per day, device and rating: the window spans at most three rows.
    day = Window.partitionBy("event_date", "device")
    share = F.col("sessions") / F.sum("sessions").over(day)
    return counts.select("event_date", "device", "rating", "sessions", share.alias("share"))
