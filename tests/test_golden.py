"""A hand-made case that separates the export and report variants.

Eighteen reports of one metric on one day.  Ten measurements on page /a
(100 to 1000) plus a superseded lower report of the first; two on /b
(500.5, 9000); one on /c plus one without a value; one without a page; two
reports without an id on /d.  Ids and pages are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import events, metric_event
from pageperf.operators.ranking import keep_highest
from pageperf.operators.trim import trim_upper_tail
from pageperf.plans.export import export_metric_facts
from pageperf.specs import CLS, INP, LCP


def _rows(name):
    rows = [metric_event(name, f"m{i:02d}", float(i * 100), "/a") for i in range(1, 11)]
    rows += [
        metric_event(name, "m01", 50.0, "/a"),
        metric_event(name, "m11", 500.5, "/b"),
        metric_event(name, "m12", 9000.0, "/b"),
        metric_event(name, "m13", 7000.0, "/c"),
        metric_event(name, "m14", 300.0, None),
        metric_event(name, "m15", None, "/c"),
        metric_event(name, None, 10.0, "/d"),
        metric_event(name, None, 20.0, "/d"),
    ]
    return rows


@pytest.mark.parametrize("spec", [LCP, INP])
def test_export_keeps_every_rank(spark, spec):
    facts = export_metric_facts(events(spark, _rows(spec.name)), spec).collect()
    assert len(facts) == 15
    ids = sorted((r["metric_id"] or "-", r["metric_value"]) for r in facts)
    assert ("m01", 0.05) in ids and ("m01", 0.1) in ids
    assert ("m11", 0.501) in ids and ("m12", 9.0) in ids and ("m13", 7.0) in ids
    assert ("-", 0.01) in ids and ("-", 0.02) in ids
    assert not any(i in ("m10", "m14", "m15") for i, _ in ids)
    ranks = {(r["metric_id"], r["metric_value"]): r["is_last_received_value"] for r in facts}
    assert ranks[("m01", 0.1)] == 1 and ranks[("m01", 0.05)] == 2
    assert ranks[(None, 0.02)] == 1 and ranks[(None, 0.01)] == 2


def test_export_cls_keeps_the_highest_report(spark):
    facts = export_metric_facts(events(spark, _rows("CLS")), CLS).collect()
    assert len(facts) == 13
    ids = sorted((r["metric_id"] or "-", r["metric_value"]) for r in facts)
    assert ("m01", 0.1) in ids and ("m01", 0.05) not in ids
    assert ("-", 0.02) in ids and ("-", 0.01) not in ids
    assert "is_last_received_value" not in facts[0].asDict()


def test_report_variant_uses_the_linear_percentile(spark):
    # The same reports as typed report lines (the builder leaves out missing
    # parameters, so they are read back by key).
    rows = []
    for r in _rows("LCP"):
        params = {k: v for k, v in r[3]}
        metric_id = params.get("metric_id", (None,))[0]
        value = params.get("metric_value", (None, None, None))[2]
        page = params.get("page_location_clean", (None,))[0]
        rows.append(("2024-08-01", metric_id, value, page))
    flat = spark.createDataFrame(rows, "event_date string, metric_id string, metric_value double, page string")
    flat = flat.withColumn("event_date", F.to_date("event_date"))
    top = keep_highest(flat, ["metric_id"], "metric_value", ["event_date", "page"])
    kept = trim_upper_tail(top, ["event_date", "page"], "metric_value", 0.9, "linear", keep_helpers=True).collect()
    p90 = {r["page"]: r["p90"] for r in kept}
    assert p90["/a"] == pytest.approx(910.0)
    assert p90["/b"] == pytest.approx(8150.05)
    assert p90["/c"] == 7000.0 and p90["/d"] == 20.0
    assert len(kept) == 12
    assert "m12" not in {r["metric_id"] for r in kept}
