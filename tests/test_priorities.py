"""Ranks of the confidence interval, in whole numbers."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import functions as F

from pageperf.plans.priorities import interval_rank


def test_interval_ranks_are_exact(spark):
    # Among them those for which the square root is a whole or half number.
    sizes = [*range(1, 400), 16_874, 16_875, 16_876, 30_000, 67_500, 120_000, 3 * 10**10, 3 * 10**10 + 1]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", interval_rank(F.col("n"), -1).alias("low"), interval_rank(F.col("n"), 1).alias("high"))
    for n, low, high in rows.collect():
        # 100 * (0.75 n -+ sqrt(0.7203 n)), where the root is rounded so that the rank stays the same.
        root = isqrt(7203 * n)
        up = root if root * root == 7203 * n else root + 1
        assert low == -(-(75 * n - root) // 100), n
        assert high == -(-(75 * n + up) // 100), n
