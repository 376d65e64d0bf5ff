"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pageperf.specs import EVENT_SCHEMA


def param(key, value):
    """One parameter entry; ints go to the integer slot, floats to the double
    slot, text to the string slot."""
    if isinstance(value, bool) or value is None:
        slots = (None, None, None)
    elif isinstance(value, int):
        slots = (None, value, None)
    elif isinstance(value, float):
        slots = (None, None, value)
    else:
        slots = (value, None, None)
    return (key, slots)


def event(name, day="20240801", params=(), device=("mobile", "Chrome"), traffic=("organic", "search"),
          user="1.1", ts=None, received=None, suffix=None):
    """One row of the nested event log."""
    ts = ts or dt.datetime(int(day[:4]), int(day[4:6]), int(day[6:]), 12, 0, 0)
    received = received or ts + dt.timedelta(seconds=5)
    dev = None if device is None else (device[0], None if device[1] is None else (device[1],))
    return (day, ts, name, list(params), user, dev, traffic, received, suffix or day)


def events(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), EVENT_SCHEMA)


def metric_event(name, metric_id, value, page, day="20240801", **extra):
    """A metric event with the usual parameters; ``None`` leaves a parameter out."""
    params = []
    for key, v in [("metric_id", metric_id), ("metric_value", value), ("page_location_clean", page), *extra.items()]:
        if v is not None:
            params.append(param(key, v))
    return event(name, day, params)
