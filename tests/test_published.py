"""Published tables and the weekly versions of the fact tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from builders import event, events, param
from pageperf import jobs
from pageperf.plans import versions as vs
from pageperf.sinks.published import published_versions, read_all_versions, read_published, release_version, write_version
from pageperf.specs import METRICS, export_fact_schema
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("page", T.StringType()), T.StructField("n", T.LongType())])


def test_readers_get_only_released_versions(spark, scratch):
    table = f"{scratch}/published"
    first, second = dt.date(2024, 8, 5), dt.date(2024, 8, 12)

    def rows(n):
        return spark.createDataFrame([("/", n)], SCHEMA)

    release_version(spark, table, first, write_version(rows(1), table, first))
    folder = write_version(rows(2), table, second)
    assert read_published(spark, table, SCHEMA).first().n == 1
    release_version(spark, table, second, folder)
    reader = read_published(spark, table, SCHEMA)
    assert reader.first().n == 2
    assert read_published(spark, table, SCHEMA, first).first().n == 1
    release_version(spark, table, second, write_version(rows(3), table, second))
    assert reader.first().n == 2  # one that started earlier
    assert read_published(spark, table, SCHEMA).first().n == 3
    assert list(published_versions(spark, table)) == [first, second]
    assert {tuple(r) for r in read_all_versions(spark, table, SCHEMA).collect()} == {(first, "/", 1), (second, "/", 3)}
    with pytest.raises(ValueError, match="2024-08-19"):
        read_published(spark, table, SCHEMA, dt.date(2024, 8, 19))


def _report(metric_id, value, received, day="20240802", page="/", browser="Chrome", metric="CLS"):
    params = [param("metric_id", metric_id), param("metric_value", value), param("page_location_clean", page)]
    return event(metric, day, params, device=("mobile", browser), received=received)


def test_late_reports_restate_published_days(spark, scratch):
    friday, monday, tuesday = dt.datetime(2024, 8, 2, 12), dt.datetime(2024, 8, 5), dt.datetime(2024, 8, 6)
    log = events(spark, [
        _report("a", 500.0, friday), _report("b", 500.0, friday), _report("c", 500.0, friday),
        _report("a", 1000.0, monday, day="20240804"),  # moves to another day
        _report("b", 500.0, tuesday, browser="Aloha"),  # wins the tie, so the browser changes
        _report("d", 500.0, tuesday),
    ])
    tables = {s.name: f"{scratch}/late/{s.name}" for s in METRICS}
    versions = vs.publish_weekly_facts(spark, log, tables)
    first, second = dt.date(2024, 8, 5), dt.date(2024, 8, 12)
    assert versions == [first, second]
    got = {tuple(r) for r in vs.restated_days(vs.all_versions(spark, tables), versions).collect()}
    day = dt.date(2024, 8, 2)
    assert got == {
        (first, "CLS", day, 3, 0.5, 3, 0, 0),
        (second, "CLS", day, 3, 0.5, 1, 1, 1),
        (second, "CLS", dt.date(2024, 8, 4), 1, 1.0, 1, 0, 0),
    }


def test_one_pass_computes_the_facts_of_all_versions(spark, scratch, monkeypatch):
    log = events(spark, [_report("a", 500.0, dt.datetime(2024, 8, day)) for day in (2, 9, 16)])
    passes, compute = [], vs.facts_from_rows
    monkeypatch.setattr(vs, "facts_from_rows", lambda *args, **options: passes.append(1) or compute(*args, **options))
    tables = {s.name: f"{scratch}/one_pass/{s.name}" for s in METRICS}
    assert len(vs.publish_weekly_facts(spark, log, tables)) == 3
    assert len(passes) == 1


def test_a_metrics_versions_read_no_other_metrics_rows(spark, scratch, monkeypatch):
    received = dt.datetime(2024, 8, 2, 12)
    log = events(spark, [_report("a", 500.0, received), _report("b", 500.0, received, metric="LCP"), _report(None, 500.0, received, metric="LCP")])
    read, write = {}, vs.write_version

    def watched(facts, table, version):
        read[table] = [r.event_name for r in spark.read.parquet(*facts.inputFiles()).collect()]
        return write(facts, table, version)

    monkeypatch.setattr(vs, "write_version", watched)
    tables = {s.name: f"{scratch}/own_rows/{s.name}" for s in METRICS}
    vs.publish_weekly_facts(spark, log, tables)
    assert read == {tables["LCP"]: ["LCP", "LCP"], tables["INP"]: [], tables["CLS"]: ["CLS"]}


def test_no_events_publish_nothing(spark, scratch):
    assert vs.publish_weekly_facts(spark, events(spark, []), {s.name: f"{scratch}/none/{s.name}" for s in METRICS}) == []


def test_versions_add_up_and_end_with_all_facts(spark, odd, scratch):
    tables = {s.name: f"{scratch}/weekly/{s.name}" for s in METRICS}
    versions = vs.publish_weekly_facts(spark, jobs.events_of(spark, odd), tables)
    newest = vs.all_versions(spark, tables).where(f"version = date'{versions[-1]}'").drop("version")
    expected = jobs.export_all_facts(spark, odd)
    assert newest.columns == expected.columns
    assert newest.exceptAll(expected).count() == expected.exceptAll(newest).count() == 0
    for spec in METRICS:
        assert read_published(spark, tables[spec.name], export_fact_schema(spec)).count() == newest.where(f"event_name = '{spec.name}'").count()
    facts = collections.Counter()
    for r in sorted(vs.restated_days(vs.all_versions(spark, tables), versions).collect(), key=lambda r: r.version):
        key = (r.event_name, r.event_date)
        assert r.facts == facts[key] + r.added - r.removed and r.added + r.changed <= r.facts
        facts[key] = r.facts
    assert sum(facts.values()) == expected.count()
