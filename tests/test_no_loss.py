"""No event or report line vanishes or counts twice because of when it arrives."""

from __future__ import annotations

import datetime as dt

from builders import event, events, metric_event, param
from compare import diff, rows_of_spark
from pageperf.plans.export import export_metric_facts
from pageperf.plans.refresh import incremental_cls_refresh
from pageperf.plans.report import type_report
from pageperf.specs import CLS
from pageperf.streaming import ingest, sessions


def _inp(metric_id, minute, received, suffix="20240801"):
    params = [param("metric_id", metric_id), param("metric_value", 40), param("page_location_clean", "/")]
    return event("INP", params=params, ts=dt.datetime(2024, 8, 1, 12, minute), received=received, suffix=suffix)


def test_report_lines_of_a_day_ahead_of_the_session_stay(spark):
    day = (dt.date.today() + dt.timedelta(days=1)).strftime("%Y%m%d")
    line = {c: "x" for c in CLS.report_dimensions} | {m: "1" for m in CLS.measures} | {"event_name": "CLS", "event_date": day}
    typed, quarantine = type_report(spark.createDataFrame([line]), CLS)
    assert (typed.count(), quarantine.count()) == (1, 0)


def test_a_day_that_gains_events_is_refreshed_again(spark, scratch):
    folder, root = f"{scratch}/same_day", f"{scratch}/same_day_state"
    morning = events(spark, [metric_event("CLS", "a", 100.0, "/x")])
    evening = events(spark, [metric_event("CLS", "b", 50.0, "/y")])
    morning.write.parquet(folder)
    assert incremental_cls_refresh(spark, folder, root).count() == 1
    evening.write.mode("append").parquet(folder)
    got = incremental_cls_refresh(spark, folder, root)
    assert not diff(rows_of_spark(got), rows_of_spark(export_metric_facts(morning.union(evening), CLS)))


def test_files_out_of_order_lose_no_event_and_repeats_count_once(spark, scratch):
    folder, root = f"{scratch}/unordered", f"{scratch}/unordered_state"
    late = _inp("a", 0, dt.datetime(2024, 8, 1, 12, 0))
    new = _inp("b", 5, dt.datetime(2024, 8, 4, 12, 0))
    events(spark, [new, new]).write.parquet(folder)
    assert ingest.run(spark, folder, root).count() == 1
    events(spark, [late, new]).write.mode("append").parquet(folder)
    assert ingest.run(spark, folder, root).count() == 2


def test_a_daily_shard_replaces_intraday_copies_that_came_before(spark, scratch):
    folder, root = f"{scratch}/intraday", f"{scratch}/intraday_state"
    received = dt.datetime(2024, 8, 1, 13)
    events(spark, [_inp("a", 0, received, "intraday_20240801")]).write.parquet(folder)
    assert [r["reports"] for r in sessions.run(spark, folder, root).collect()] == [1]
    events(spark, [_inp("a", 0, received)]).write.mode("append").parquet(folder)
    assert [r["reports"] for r in sessions.run(spark, folder, root).collect()] == [1]


def test_events_a_microsecond_apart_are_both_stored(spark, scratch):
    folder = f"{scratch}/microseconds"
    at = dt.datetime(2024, 8, 1, 12)
    first = _inp("a", 1, at)
    rows = [first, (first[0], first[1] + dt.timedelta(microseconds=1), *first[2:]), first]
    events(spark, rows).write.parquet(folder)
    assert ingest.run(spark, folder, f"{scratch}/microseconds_state").count() == 2
