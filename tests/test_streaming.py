"""Streaming jobs: results after all input, across a restart mid-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import event, events, param
from compare import diff, rows_of_spark
from pageperf.plans.measurements import final_measurements
from pageperf.sources.events import scan_event_shards
from pageperf.streaming import counts, highest, hourly, incidents, ingest, sessions


@pytest.fixture(scope="module")
def arrivals(spark, small, scratch):
    """The small log split into three arrival files by ``server_received_at``;
    returns the folder and a function that makes the next file arrive."""
    log = scan_event_shards(spark, f"{small}/vitals_events.parquet")
    part = F.ntile(3).over(Window.orderBy("server_received_at"))
    tagged = log.withColumn("_part", part).cache()
    staging = f"{scratch}/arrivals_staging"
    tagged.write.mode("overwrite").partitionBy("_part").parquet(staging)
    folder = f"{scratch}/arrivals"
    state = {"next": 1}

    def arrive():
        i = state["next"]
        spark.read.parquet(f"{staging}/_part={i}").coalesce(1).write.mode("append").parquet(folder)
        state["next"] += 1

    return folder, arrive, log


def test_restarted_streams_match_batch_results(spark, arrivals, scratch):
    folder, arrive, log = arrivals
    root = f"{scratch}/streams"
    arrive()
    arrive()
    ingest.run(spark, folder, f"{root}/ingest")
    highest.run(spark, folder, f"{root}/highest")
    counts.run(spark, folder, f"{root}/counts")
    hourly.run(spark, folder, f"{root}/hourly")
    # The jobs stop here; the last file arrives and they start again from
    # their checkpoints.
    arrive()
    raw = ingest.run(spark, folder, f"{root}/ingest")
    assert raw.count() == log.distinct().count()
    assert raw.exceptAll(log.distinct()).count() == 0

    merged = highest.run(spark, folder, f"{root}/highest")
    assert not diff(rows_of_spark(merged), rows_of_spark(final_measurements(log)))

    daily = counts.run(spark, folder, f"{root}/counts")
    assert daily.agg(F.sum("reports")).collect()[0][0] == log.where(F.col("event_name").isin("LCP", "INP", "CLS")).count()

    totals = hourly.run(spark, folder, f"{root}/hourly")
    assert totals.where(F.col("reports") <= 0).count() == 0


def test_new_rows_are_found_without_sorting_whole_rows(spark):
    row, other = event("LCP", params=[param("a", 1)]), event("LCP", params=[param("a", None)])
    undated = (None, *row[1:7], None, row[8])  # equals no stored row, as its keys are NULL
    batch, stored = events(spark, [row, other, undated, row, other, undated]), events(spark, [row, undated])
    found = ingest.new_rows(batch, stored)
    assert found.columns == batch.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, events(spark, [other, undated]).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ShuffledHashJoin [_row" in plan
    assert ingest.new_rows(batch.where("false"), stored).count() == 0


def test_sessions_split_on_thirty_idle_minutes(spark):
    t0 = dt.datetime(2024, 8, 1, 10, 0, 0)
    # Made-up browser ids and measurements.
    rows = [
        ("u1", t0, "a", 100.0),
        ("u1", t0 + dt.timedelta(minutes=29), "a", 300.0),
        ("u1", t0 + dt.timedelta(minutes=59), "b", 50.0),
        ("u1", t0 + dt.timedelta(minutes=90), "c", 70.0),
        ("u2", t0, "d", 10.0),
    ]
    df = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp timestamp, metric_id string, metric_value double")
    got = sorted((r["user_pseudo_id"], r["reports"], r["ids"], r["worst_inp"]) for r in sessions.assemble_sessions(df).collect())
    assert got == [("u1", 1, 1, 0.07), ("u1", 3, 2, 0.3), ("u2", 1, 1, 0.01)]


@pytest.mark.parametrize("job", [highest, hourly])
def test_log_without_metric_events_gives_an_empty_table(spark, small, scratch, job):
    folder = f"{scratch}/no_metrics_{job.__name__}"
    log = scan_event_shards(spark, f"{small}/vitals_events.parquet")
    log.where("event_name not in ('LCP', 'INP', 'CLS')").limit(20).write.parquet(folder)
    assert job.run(spark, folder, f"{folder}_state").count() == 0


def test_late_reports_change_incidents_and_hours(spark, scratch):
    folder, root = f"{scratch}/slow", f"{scratch}/slow_state"
    bounds = spark.createDataFrame([("LCP", 2.5, 4.0, "s")], "metric string, good_max double, poor_above double, unit string")

    def arrive(hour, fast, slow):
        """Reports of one hour, each delivered twice, however long ago that hour is."""
        rows = [event("LCP", params=[param("metric_id", f"{hour}-{value}-{i}"), param("metric_value", value)], ts=dt.datetime(2024, 8, 1, hour, i))
                for value, n in ((1000.0, fast), (5000.0, slow)) for i in range(n)]
        events(spark, rows + rows).coalesce(1).write.mode("append").parquet(folder)

    def found():
        rows = incidents.run(spark, folder, bounds, root).collect()
        return sorted((r.incident_start.hour, r.incident_end.hour, r.reports, r.poor_reports, r.worst_value) for r in rows)

    arrive(8, 7, 3)
    arrive(10, 7, 3)
    arrive(12, 6, 2)  # too few
    arrive(14, 9, 3)  # a quarter exactly
    assert found() == [(8, 9, 10, 3, 5.0), (10, 11, 10, 3, 5.0)]
    arrive(9, 0, 10)
    assert found() == [(8, 11, 30, 16, 5.0)]
    arrive(10, 20, 3)  # with 13 fast reports that weren't there
    assert found() == [(8, 10, 20, 13, 5.0)]
    events(spark, [event("LCP", params=[param("metric_id", "new"), param("metric_value", 3000.0)], ts=dt.datetime(2025, 8, 1))]).write.mode("append").parquet(folder)
    hourly.run(spark, folder, f"{root}/hourly")
    arrive(14, 1, 0)  # a year late
    totals = {r.window_start: (r.reports, r.avg_value) for r in hourly.run(spark, folder, f"{root}/hourly").collect()}
    assert totals[dt.datetime(2024, 8, 1, 14)] == (26, (20 * 1.0 + 6 * 5.0) / 26)
