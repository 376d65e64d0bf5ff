"""Page profiles, trailing assessments, trends and period figures against plain Python; made-up events by hand."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import pytest

from builders import events
from pageperf import jobs

BOUNDS = "metric string, good_max double, poor_above double, unit string"


@pytest.fixture(scope="module")
def bounds(spark):
    return spark.createDataFrame([("LCP", 2.5, 4.0, "s"), ("INP", 0.2, 0.5, "s"), ("CLS", 0.1, 0.25, "score")], BOUNDS)


@pytest.fixture(scope="module")
def measurements(spark, small):
    return jobs._measurements(spark, small)


@pytest.fixture(scope="module")
def rows(measurements):
    return [r for r in measurements.collect() if r.page_location_clean is not None]


def nearest(values, share):
    return sorted(values)[max(1, math.ceil(share * len(values))) - 1] if values else None


def test_profile_agrees_with_the_trim_level(spark, small):
    keys = ["event_date", "event_name", "page_location_clean"]
    profile = jobs.page_day_quantile_profile(spark, small).select(*keys, "n", "p90")
    levels = jobs.page_day_p90_discrete(spark, small).select(*keys, "n", "p90")
    assert profile.count() == levels.count() and profile.exceptAll(levels).count() == 0
