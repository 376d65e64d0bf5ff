"""Session ratings on hand-built INP reports."""

from __future__ import annotations

import datetime as dt

from builders import event, events, param
from pageperf.plans.sessions import inp_session_rating_distribution


def _inp(metric_id, value, user, ts, device=("mobile", "Chrome"), suffix=None):
    params = [param("metric_value", value)]
    if metric_id is not None:
        params.append(param("metric_id", metric_id))
    day = ts.strftime("%Y%m%d")
    return event("INP", day, params, device=device, user=user, ts=ts, suffix=suffix)


def test_sessions_rated_by_worst_interaction(spark):
    noon = dt.datetime(2024, 8, 1, 12, 0)
    next_noon = dt.datetime(2024, 8, 2, 12, 0)
    repeat = _inp("a2", 600, "A", noon + dt.timedelta(minutes=20))
    rows = [
        # Browser A: 20 minutes apart is one session (worst 0.6 s, POOR);
        # 40 minutes later a new one starts (GOOD).  The exact repeat changes nothing.
        _inp("a1", 100, "A", noon),
        repeat,
        repeat,
        _inp("a3", 150, "A", noon + dt.timedelta(minutes=60)),
        _inp(None, 900, "A", noon + dt.timedelta(minutes=61)),
        event("LCP", "20240801", [param("metric_id", "l1"), param("metric_value", 9000)], user="A", ts=noon),
        _inp("b1", 300, "B", noon, device=("desktop", "Firefox")),
        # Day two has a daily shard, so its intraday copy is dropped.
        _inp("c1", 100, "C", next_noon),
        _inp("c1", 900, "C", next_noon, suffix="intraday_20240802"),
    ]
    bounds = spark.createDataFrame([("INP", 0.2, 0.5, "seconds")],
                                   "metric string, good_max double, poor_above double, unit string")
    got = sorted(
        (str(r.event_date), r.device, r.rating, r.sessions, r.share)
        for r in inp_session_rating_distribution(events(spark, rows), bounds).collect()
    )
    assert got == [
        ("2024-08-01", "desktop", "NEEDS IMPROVEMENT", 1, 1.0),
        ("2024-08-01", "mobile", "GOOD", 1, 0.5),
        ("2024-08-01", "mobile", "POOR", 1, 0.5),
        ("2024-08-02", "mobile", "GOOD", 1, 1.0),
    ]
