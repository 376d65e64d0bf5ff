"""Incremental refresh equals a full rebuild after every run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import pytest

from builders import event, events, param
from compare import diff, rows_of_spark
from pageperf.plans.export import export_metric_facts, metric_rows
from pageperf.plans import refresh
from pageperf.plans.refresh import incremental_cls_refresh, read_fact_days, refresh_run
from pageperf.specs import CLS

UTC = dt.timezone.utc


def _cls(metric_id, value, page, day, received_day, hour=12):
    params = [param("metric_value", value), param("page_location_clean", page)]
    if metric_id is not None:
        params.insert(0, param("metric_id", metric_id))
    ts = dt.datetime(2024, 8, int(day[-2:]), hour)
    received = dt.datetime(2024, 8, received_day, hour, 30)
    return event("CLS", day, params, ts=ts, received=received)


def test_each_run_matches_a_full_rebuild(spark, scratch):
    # Made-up measurements: "a" first lands on 1 August, then a higher report
    # moves it to 2 August, which leaves 1 August without facts; a late lower
    # report of "a" and reports without an id follow.
    rows = [
        _cls("a", 100.0, "/x", "20240801", 1),
        _cls("a", 500.0, "/y", "20240802", 2),
        _cls("b", 50.0, "/y", "20240802", 2),
        _cls(None, 10.0, "/z", "20240803", 3),
        _cls(None, 30.0, "/z", "20240802", 3),
        _cls("a", 50.0, "/x", "20240801", 3),
        _cls("c", 70.0, "/y", "20240802", 3),
    ]
    log = events(spark, rows)
    root = f"{scratch}/incremental"
    for received_day in (1, 2, 3):
        start = dt.datetime(2024, 8, received_day, tzinfo=UTC)
        new = log.where(F.to_date("server_received_at") == start.date())
        refresh_run(spark, metric_rows(new, [CLS]), root, start.date().isoformat())
        delivered = log.where(F.col("server_received_at") < F.lit(start + dt.timedelta(days=1)))
        expected = rows_of_spark(export_metric_facts(delivered, CLS))
        got = rows_of_spark(read_fact_days(spark, f"{root}/facts", CLS))
        assert not diff(got, expected), (received_day, got, expected)
    days = {r["event_date"].isoformat() for r in read_fact_days(spark, f"{root}/facts", CLS).collect()}
    assert "2024-08-01" not in days


def test_waiting_runs_are_compared_in_one_pass_and_resume_after_a_stop(spark, scratch, monkeypatch):
    # Made-up measurements: "a" rises on each day and moves to another one, "b" comes late.
    log = events(spark, [
        _cls("a", 100.0, "/x", "20240801", 1), _cls("c", 90.0, "/x", "20240801", 1),
        _cls("a", 500.0, "/y", "20240802", 2), _cls("b", 600.0, "/y", "20240801", 3),
        _cls("a", 900.0, "/x", "20240803", 3), _cls("c", 90.0, "/x", "20240801", 3),
    ])
    folder, root = f"{scratch}/waiting", f"{scratch}/waiting_state"
    log.write.parquet(folder)
    passes, loads = [], []
    compare, load = refresh.new_winners, refresh.load_fact_days

    def stops_in_the_second_run(facts, target):
        loads.append(target)
        if len(loads) == 2:
            raise RuntimeError("stopped")
        load(facts, target)

    monkeypatch.setattr(refresh, "new_winners", lambda *args: passes.append(1) or compare(*args))
    monkeypatch.setattr(refresh, "load_fact_days", stops_in_the_second_run)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental_cls_refresh(spark, folder, root)
    first_day = log.where("server_received_at < timestamp'2024-08-02 00:00:00+00:00'")
    assert not diff(rows_of_spark(read_fact_days(spark, f"{root}/facts", CLS)), rows_of_spark(export_metric_facts(first_day, CLS)))
    got = rows_of_spark(incremental_cls_refresh(spark, folder, root))
    assert not diff(got, rows_of_spark(export_metric_facts(log, CLS)))
    assert len(passes) == 2 and len(loads) == 4
