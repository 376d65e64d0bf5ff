"""Ranking reports: the distributed path for large groups equals the window."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pageperf.operators.ranking import highest_with_count, keep_highest, rank_by_value


def _reports(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        # One id without a name holds most rows, as reports without an id do.
        metric_id = None if i % 3 else f"id{i % 40}"
        value = None if i % 17 == 0 else float(rng.randint(0, 30))
        rows.append((metric_id, value, f"p{rng.randint(0, 4)}", rng.choice([None, "a", "b"])))
    return spark.createDataFrame(rows, "metric_id string, v double, page string, el string")


def test_large_groups_rank_like_the_window(spark):
    df = _reports(spark).repartition(7)
    ties = ["page", "el"]
    plain = rank_by_value(df, ["metric_id"], "v", ties, rank_col="r", hot_group_rows=None)
    spread = rank_by_value(df, ["metric_id"], "v", ties, rank_col="r", hot_group_rows=40, sample_fraction=1.0)
    assert spread.count() == plain.count() == 400
    assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0
    null_ranks = sorted(r["r"] for r in spread.where(F.col("metric_id").isNull()).collect())
    assert null_ranks == list(range(1, len(null_ranks) + 1))


def test_top_one_and_counts(spark):
    df = _reports(spark, seed=9)
    ties = ["page", "el"]
    top = {r["metric_id"]: (r["v"], r["page"], r["el"]) for r in keep_highest(df, ["metric_id"], "v", ties).collect()}
    both = {r["metric_id"]: (r["v"], r["page"], r["el"], r["n"])
            for r in highest_with_count(df, ["metric_id"], "v", ties, ["v", "page", "el"], "n").collect()}
    assert {k: v[:3] for k, v in both.items()} == top
    counts = {r["metric_id"]: r["count"] for r in df.groupBy("metric_id").count().collect()}
    assert {k: v[3] for k, v in both.items()} == counts
    ranked = rank_by_value(df, ["metric_id"], "v", ties, rank_col="r", hot_group_rows=None).where("r = 1")
    assert {r["metric_id"]: (r["v"], r["page"], r["el"]) for r in ranked.collect()} == top
