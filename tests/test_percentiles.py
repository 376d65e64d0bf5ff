"""Group percentiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pageperf.operators.percentiles import group_percentile
from pageperf.operators.trim import trim_upper_tail


def _brute(values, p, method):
    v = sorted(values)
    n = len(v)
    if method == "nearest":
        return v[max(math.ceil(round(p * n, 12)), 1) - 1]
    h = p * (n - 1)
    lo, hi = math.floor(round(h, 12)), math.ceil(round(h, 12))
    return v[lo] + (round(h, 12) - lo) * (v[hi] - v[lo])


def _groups(seed, n_groups=30, max_size=40):
    rng = random.Random(seed)
    rows = []
    for g in range(n_groups):
        key = None if g == 0 else f"g{g}"
        size = rng.randint(1, max_size)
        for _ in range(size):
            # Few distinct values so that repeats and ties are common.
            rows.append((key, float(rng.randint(0, 25)) * 10.5))
        rows.append((key, None))
    return rows


@pytest.mark.parametrize("method", ["nearest", "linear"])
@pytest.mark.parametrize("p", [0.5, 0.75, 0.9, 0.99, 1.0, 0.0])
def test_exact_methods_match_brute_force(spark, method, p):
    rows = _groups(seed=int(p * 100) + len(method))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["p90"]) for r in group_percentile(df, ["k"], "v", p, method).collect()}
    by_key: dict = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, vals in by_key.items():
        n, value = got[k]
        assert n == len(vals)
        assert value == pytest.approx(_brute(vals, p, method), rel=1e-12), (k, vals)


@pytest.mark.parametrize("method", ["nearest", "linear"])
def test_large_group_is_narrowed_and_exact(spark, method):
    # 60,000 values in one group: above the size from which candidates are
    # narrowed by the sketch, so this exercises the narrowed path.
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(7.5, 0.6, 60_000), 1)
    rows = [("big", float(x)) for x in values] + [("small", 1.0), ("small", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(16)
    got = {r["k"]: r["p90"] for r in group_percentile(df, ["k"], "v", 0.9, method).collect()}
    assert got["big"] == pytest.approx(_brute(list(values), 0.9, method), rel=1e-12)
    assert got["small"] == pytest.approx(_brute([1.0, 2.0], 0.9, method), rel=1e-12)


def test_approx_stays_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(1000.0, 30_000)
    df = spark.createDataFrame([("g", float(x)) for x in values], "k string, v double")
    got = group_percentile(df, ["k"], "v", 0.9, "approx").collect()[0]["p90"]
    v = np.sort(values)
    n = len(v)
    assert v[math.ceil(0.89 * n) - 1] <= got <= v[math.ceil(0.91 * n) - 1]


def test_approx_is_exact_for_small_groups(spark):
    rows = [("a", float(x)) for x in [5, 1, 4, 2, 3, 9, 7]] + [("b", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["p90"] for r in group_percentile(df, ["k"], "v", 0.9, "approx").collect()}
    assert got == {"a": 9.0, "b": 3.0}


def test_trim_keeps_ceil_p_n_rows_for_distinct_values(spark):
    # For n distinct values, the nearest-rank trim keeps ceil(p n) rows and
    # the linear trim keeps floor(p (n - 1)) + 1.
    for n in (1, 2, 9, 10, 11, 37):
        df = spark.createDataFrame([("g", float(i)) for i in range(n)], "k string, v double")
        assert trim_upper_tail(df, ["k"], "v", 0.9, "nearest").count() == math.ceil(round(0.9 * n, 9))
        assert trim_upper_tail(df, ["k"], "v", 0.9, "linear").count() == math.floor(round(0.9 * (n - 1), 9)) + 1


def test_trim_keeps_all_equal_values(spark):
    df = spark.createDataFrame([("g", 5.0)] * 7, "k string, v double")
    assert trim_upper_tail(df, ["k"], "v", 0.9, "nearest").count() == 7


def test_result_does_not_depend_on_partitioning(spark):
    rows = _groups(seed=11)
    df = spark.createDataFrame(rows, "k string, v double")
    a = sorted(group_percentile(df.repartition(1), ["k"], "v", 0.9).collect(), key=lambda r: str(r["k"]))
    b = sorted(group_percentile(df.repartition(13), ["k"], "v", 0.9).collect(), key=lambda r: str(r["k"]))
    assert a == b
