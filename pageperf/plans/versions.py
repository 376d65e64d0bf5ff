"""Weekly versions of the export route's fact tables, and how late events restate them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageperf.functions.scalars import exact_mean
from pageperf.operators.periods import holds_at
from pageperf.plans.export import RANK, as_all_metrics, facts_from_rows, metric_rows, select_export_columns
from pageperf.session import stage
from pageperf.sinks.published import read_all_versions, release_version, write_version
from pageperf.specs import METRICS, export_fact_schema

FACT_KEYS = ("event_name", "metric_id", RANK)


def first_version(received: str = "server_received_at") -> Column:
    """The first Monday, 00:00 UTC, after an event was received."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(received) / 86400).cast("int"))
    return F.next_day(day, "Mon")


def publish_weekly_facts(spark: SparkSession, events: DataFrame, tables: dict[str, str]) -> list[dt.date]:
    """Publish each metric's facts for every Monday that lies in the log's period.

    ``tables`` maps metric name to published table.  A version holds the facts
    of the events received before it.  One pass computes the facts of all
    versions: only measurements and page-days that later events change are
    computed again.  Versions are released for all metrics only when all are written.
    """
    first, last = events.agg(F.min(first_version()), F.max(first_version())).first()
    if first is None:
        return []
    period = {"since": first_version(), "until": F.lit(None).cast("date")}
    rows = stage(metric_rows(events, METRICS, more=period), "flat-metric-rows")
    facts = facts_from_rows(rows, over_time=True)
    # Every version reads its metric's table again, so each metric has one of its own.
    facts = {spec.name: stage(facts.where(F.col("event_name") == spec.name), f"{spec.name.lower()}-facts-over-time") for spec in METRICS}
    versions = [first + dt.timedelta(weeks=week) for week in range((last - first).days // 7 + 1)]
    for version in versions:
        publish_facts(spark, {name: rows.where(holds_at(version)) for name, rows in facts.items()}, tables, version)
    return versions


def publish_facts(spark: SparkSession, facts: dict[str, DataFrame], tables: dict[str, str], version: dt.date) -> None:
    """Publish one version of each metric's facts (``facts`` maps metric name to rows)."""
    folders = {spec.name: write_version(select_export_columns(facts[spec.name], spec), tables[spec.name], version) for spec in METRICS}
    for name, folder in folders.items():
        release_version(spark, tables[name], version, folder)


def all_versions(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The facts of all metrics in every version, in the combined column order."""
    out = None
    for spec in METRICS:
        part = read_all_versions(spark, tables[spec.name], export_fact_schema(spec))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    facts = as_all_metrics(out)
    return out.select("version", *facts.columns)


def restated_days(facts: DataFrame, versions: Sequence[dt.date]) -> DataFrame:
    """Per version, metric and day: its facts, and those added, removed and
    changed since the version before.

    ``facts`` holds the rows of all ``versions``.  A fact that moved to another
    day counts as removed from the one and added to the other.
    """
    others = [c for c in facts.columns if c not in ("version", "event_date", *FACT_KEYS)]
    rows = facts.select("version", *FACT_KEYS, "event_date", "metric_value", F.struct(*others).alias("fact"))
    # One row per version, so a map in the plan does for the step to the next one.
    steps = [F.lit(day) for pair in zip(versions, versions[1:]) for day in pair]
    following = F.create_map(*steps)[F.col("version")] if steps else F.lit(None).cast("date")
    rows = rows.withColumn("following", following)
    # A fact stands once in a version, so its versions are few rows, whatever the size of the log.
    history = Window.partitionBy(*FACT_KEYS).orderBy("version")
    rows = rows.withColumn("then", F.lag(F.struct("following", "event_date", "fact")).over(history))
    rows = rows.withColumn("next", F.lead(F.struct("version", "event_date")).over(history))
    same_day = F.col("event_date").eqNullSafe
    stayed = F.col("then.following").eqNullSafe(F.col("version")) & same_day(F.col("then.event_date"))
    stays = F.col("next.version").eqNullSafe(F.col("following")) & same_day(F.col("next.event_date"))
    differs = ~F.col("fact").eqNullSafe(F.col("then.fact"))

    def entry(version: str, value: Column, added: Column, removed: Column, changed: Column) -> Column:
        flags = [flag.cast("int").alias(name) for name, flag in (("added", added), ("removed", removed), ("changed", changed))]
        return F.struct(F.col(version).alias("version"), "event_date", value.alias("value"), *flags)

    no = F.lit(False)
    here = entry("version", F.col("metric_value"), ~stayed, no, stayed & differs)
    gone = F.when(F.col("following").isNotNull() & ~stays, entry("following", F.lit(None).cast("double"), no, ~no, no))
    entries = rows.select("event_name", F.explode(F.array_compact(F.array(here, gone))).alias("entry")).select("event_name", "entry.*")
    return entries.groupBy("version", "event_name", "event_date").agg(
        F.count(F.when(F.col("removed") == 0, 1)).alias("facts"), exact_mean("value").alias("avg_value"),
        *(F.sum(c).alias(c) for c in ("added", "removed", "changed")))
