"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.session import stage


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least of them and ``a``:
    its smaller neighbours and itself if ``small``, else its larger ones."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("c", "m").alias("m"))
    joined = links.join(least, links["a"] == least["c"])
    if not small:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("c"), "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node
    that the links (``a``, ``b``, never NULL) join to a smaller one.

    Links are turned towards the least node round after round until each
    component is a star.  A round's links are at most as many as the round's
    before, so large components need no task or driver to hold them.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turned = _stars(both, small=False).where("a > b").distinct()
        links = stage(_stars(turned, small=True).where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
