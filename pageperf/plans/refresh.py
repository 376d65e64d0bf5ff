"""Keeping fact tables current: full replace, per-day replace, incremental refresh.

* Full replace: reruns write the whole table again, so they never add rows.
* Per-day replace: a load overwrites only the ``event_date`` partitions it
  contains; the other days of the target stay as they were.
* Incremental refresh: each run reads only the events that arrived since the
  last run and recomputes only the days those events change.  Of each
  measurement one report counts, the highest so far.  It is kept, and arriving
  reports are compared with it; only where one of them takes its place do the
  day it stood on and the new one need new facts.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageperf.operators.periods import highest_over_time, holds_at
from pageperf.plans.export import combined_tie_order, export_facts, metric_rows, select_export_columns, trimmed_facts
from pageperf.session import checkpoint_root, stage
from pageperf.sinks.tables import create_if_missing, read_table, replace_partitions, replace_table
from pageperf.sources.events import scan_event_shards
from pageperf.specs import CLS, LCP, MetricSpec, export_fact_schema

RUN_SCHEMA = "run_id string, n_events long"


def load_fact_days(facts: DataFrame, target: str) -> None:
    """Upsert fact rows by day: overwrite the days present in ``facts`` only."""
    replace_partitions(facts, target, ["event_date"])


def read_fact_days(spark: SparkSession, target: str, spec: MetricSpec) -> DataFrame:
    """A day-partitioned fact table in the metric's column order."""
    return read_table(spark, target, export_fact_schema(spec))


def rerun_replace(spark: SparkSession, events: DataFrame, target: str,
                  second_run_last_day: str = "20240901") -> DataFrame:
    """Create the CLS fact table if missing, then run twice: once over the
    whole log and once over days up to ``second_run_last_day``.  Each run
    replaces the table in full, so only the second run's rows remain, and
    repeating the second run changes nothing."""
    create_if_missing(spark, target, export_fact_schema(CLS))
    replace_table(select_export_columns(export_facts(events, [CLS]), CLS), target)
    second = select_export_columns(export_facts(events, [CLS], date_range=(None, second_run_last_day)), CLS)
    replace_table(second, target)
    return read_table(spark, target, export_fact_schema(CLS))


def replace_days_demo(spark: SparkSession, events: DataFrame, target: str,
                      first_cutoff: str = "2024-09-15 00:00:00+00:00", second_from: str = "20240901") -> DataFrame:
    """Two loads of LCP facts into a day-partitioned table.

    The first load is computed over events received before ``first_cutoff``
    (UTC) and replaces the table; the second is computed over every event,
    restricted to days from ``second_from`` on, and replaces only its days.
    """
    first_events = events.where(F.col("server_received_at") < F.to_timestamp(F.lit(first_cutoff)))
    first = select_export_columns(export_facts(first_events, [LCP]), LCP)
    replace_table(first, target, partition_by=["event_date"])
    second = select_export_columns(export_facts(events, [LCP]), LCP).where(
        F.col("event_date") >= F.to_date(F.lit(second_from), "yyyyMMdd")
    )
    load_fact_days(second, target)
    return read_fact_days(spark, target, LCP)


# --- incremental refresh ------------------------------------------------------


def _catalog_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> str:
    """Register the day-partitioned table at ``path`` in the session catalog so
    that single partitions can be overwritten with SQL."""
    name = "pageperf_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def clear_days(spark: SparkSession, path: str, spec: MetricSpec, days: list[date]) -> None:
    """Empty the given ``event_date`` partitions of a fact table (a static
    partition overwrite with no rows)."""
    schema = export_fact_schema(spec)
    name = _catalog_table(spark, path, schema, "event_date")
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != "event_date"
    )
    for day in days:
        partition = f"PARTITION (event_date = DATE'{day.isoformat()}')"
        spark.sql(f"INSERT OVERWRITE {name} {partition} SELECT {nothing} WHERE false")


def new_winners(arriving: DataFrame, winners: DataFrame, spec: MetricSpec) -> DataFrame:
    """Arriving reports that become the highest of their measurement, with the
    day that its highest report stood on before (``left_day``).

    ``since`` is the run that brings a report, and "" for the ``winners`` held before.
    """
    ids, ties = ["event_name", "metric_id"], combined_tie_order([spec])
    highest = highest_over_time(winners.select(arriving.columns).unionByName(arriving), ids, "metric_value", ties)
    order = Window.partitionBy(*ids).orderBy(F.desc("since"))
    return highest.withColumn("left_day", F.lead("event_date").over(order)).where("since != ''").drop("until")


def refresh_run(spark: SparkSession, arriving: DataFrame, root: str, run_id: str, spec: MetricSpec = CLS, n_events: int = 0) -> None:
    """Apply the flat rows of one run's events to the fact table (see ``refresh_runs``)."""
    refresh_runs(spark, arriving.withColumn("since", F.lit(run_id)), root, {run_id: n_events}, spec)


def refresh_runs(spark: SparkSession, arriving: DataFrame, root: str, runs: dict[str, int], spec: MetricSpec = CLS) -> None:
    """Apply the flat rows of newly arrived events to the fact table of a
    metric that counts one report of each measurement, run by run.

    ``runs`` maps the runs, in the order of their ids, to the events they
    cover; ``since`` is the run of an arriving row.  What each run changes is
    computed in one pass for all of them.

    State under ``root``: ``winners`` holds, partitioned by run, the reports
    that became the highest of their measurement in it; ``facts`` is the
    day-partitioned fact table; ``runs`` lists finished runs with the
    ``n_events`` they covered.  Rerunning a run rewrites its own winners and
    recomputes the days they touch, so a run stopped half-way can simply be
    repeated.
    """
    winners_path, facts_path, runs_path = f"{root}/winners", f"{root}/facts", f"{root}/runs"
    fields = [f for f in arriving.schema.fields if f.name != "since"]
    schema = T.StructType([*fields, T.StructField("left_day", T.DateType()), T.StructField("run_id", T.StringType())])
    create_if_missing(spark, winners_path, schema, partition_by=["run_id"])
    create_if_missing(spark, facts_path, export_fact_schema(spec), partition_by=["event_date"])
    # Winners of a run that stopped half-way count only once it is repeated.
    finished = [run for run in finished_runs(spark, root) if run not in runs]
    winners = read_table(spark, winners_path, schema)
    held = winners.where(F.col("run_id").isin(finished)).withColumn("since", F.lit(""))
    # A repeated run also recomputes the days that its first try may have changed.
    tried = winners.where(F.col("run_id").isin(list(runs))).select("run_id", "event_date", "left_day")
    found = stage(new_winners(arriving, held, spec).withColumnRenamed("since", "run_id"), "winners")
    touched = found.select("run_id", "event_date", "left_day").union(tried)
    touched = touched.select("run_id", F.explode(F.array("event_date", "left_day")).alias("day")).where("day is not null").distinct()
    days: dict[str, list[date]] = {run: [] for run in runs}
    # At most one entry for each run and calendar day.
    for run, day in touched.collect():
        days[run].append(day)
    replace_partitions(found.repartitionByRange("run_id", "metric_id"), winners_path, ["run_id"])
    winners = read_table(spark, winners_path, schema).where(F.col("run_id").isin([*finished, *runs]))
    since = F.when(F.col("run_id").isin(list(runs)), F.col("run_id")).otherwise("")
    facts = _facts_over_time(spark, winners.withColumn("since", since).drop("run_id"), {d for found in days.values() for d in found}, spec)
    for run in sorted(runs):
        if days[run]:
            _replace_days(spark, facts.where(F.col("event_date").isin(days[run]) & holds_at(run)), facts_path, days[run], spec)
        spark.createDataFrame([(run, runs[run])], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def _facts_over_time(spark: SparkSession, winners: DataFrame, days: set[date], spec: MetricSpec) -> DataFrame:
    """The facts of ``days`` with the runs from and until which they hold, filed by day.

    A measurement that left one of the days has a later winner that says so;
    the two are compared, and the day where it stands decides.
    """
    deciding = winners.where(F.col("event_date").isin(list(days)) | F.col("left_day").isin(list(days))).drop("left_day")
    standing = highest_over_time(deciding, ["event_name", "metric_id"], "metric_value", combined_tie_order([spec]))
    facts = trimmed_facts(standing.where(F.col("event_date").isin(list(days))), [spec], over_time=True)
    facts = facts.select(*spec.export_columns, "since", "until")
    filed = f"{checkpoint_root(spark)}/staged/facts-over-time-{uuid.uuid4().hex}"
    replace_table(facts.repartitionByRange("event_date", "metric_id"), filed, partition_by=["event_date"])
    return read_table(spark, filed, facts.schema)


def _replace_days(spark: SparkSession, facts: DataFrame, facts_path: str, days: list[date], spec: MetricSpec) -> None:
    """Replace ``days`` of the fact table with ``facts``."""
    written = Observation()
    facts = facts.select(*spec.export_columns).observe(written, F.collect_set("event_date").alias("days"))
    load_fact_days(facts, facts_path)
    # Days left without any fact must be emptied explicitly.
    missing = [day for day in days if day not in set(written.get["days"])]
    stale = read_fact_days(spark, facts_path, spec).where(F.col("event_date").isin(missing)).select("event_date").distinct() if missing else None
    if stale is not None and (found := [r["event_date"] for r in stale.collect()]):
        clear_days(spark, facts_path, spec, found)


def finished_runs(spark: SparkSession, root: str) -> dict[str, int]:
    """Events covered by each run already applied under ``root`` (one row per
    run, so the result is as long as the number of runs)."""
    runs_path = f"{root}/runs"
    spark.createDataFrame([], RUN_SCHEMA).write.mode("ignore").parquet(runs_path)
    runs = spark.read.schema(RUN_SCHEMA).parquet(runs_path).groupBy("run_id").agg(F.max("n_events").alias("n_events"))
    return {r["run_id"]: r["n_events"] for r in runs.collect()}


def incremental_cls_refresh(spark: SparkSession, events_path: str, root: str) -> DataFrame:
    """Deliver the log in daily runs (by UTC day of arrival) and apply the
    pending runs in order.  A run is skipped once it has covered all events of
    its day, so a restart resumes where the last run stopped, and a day that
    gains events after its run is applied again.  Returns the fact table."""
    events = scan_event_shards(spark, events_path)
    received = events.groupBy(F.to_date("server_received_at").alias("d")).count().where("d is not null").orderBy("d")
    days = [(r["d"], r["count"]) for r in received.collect()]
    done = finished_runs(spark, root)
    pending = [(day, n_events) for day, n_events in days if done.get(day.isoformat()) != n_events]
    if pending:
        # Each new event is read and flattened once.
        arrival = F.to_date("server_received_at")
        new = events.where(arrival.isin([day for day, _ in pending]))
        flat = metric_rows(new, [CLS], more={"since": arrival.cast("string")})
        refresh_runs(spark, flat, root, {day.isoformat(): n_events for day, n_events in pending})
    else:
        create_if_missing(spark, f"{root}/facts", export_fact_schema(CLS), partition_by=["event_date"])
    return read_fact_days(spark, f"{root}/facts", CLS)
