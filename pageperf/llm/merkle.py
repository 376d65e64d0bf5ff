"""Merkle tree over a table: one digest for all rows, and for each row a proof that it belongs.

Rows are the leaves of one tree for each group, and the groups' roots those of
a last tree.  Two neighbouring nodes become their parent, a last one alone
too.  Every node is labelled with the interval of leaf ranks it covers, so
ancestors are the nodes whose intervals contain a leaf's, and a sibling covers
what its parent's interval has beyond the node's own.

Levels are taken in bands.  A bucket holds the nodes that one node at the top
of its band contains, ``2**band`` at most, so no task holds a whole tree.  On
the way up buckets yield their top nodes; on the way down each bucket is joined
with what was found for its top node, and attaches that to all it contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageperf.llm.text import with_fields
from pageperf.operators.ranking import rank_large_groups
from pageperf.session import stage

PROOF = "array<struct<digest: string, before: boolean>>"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: of each value's length in bytes and text, or ``-`` for NULL."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_above(digests: list[str], count: int) -> list[list[str]]:
    """Neighbouring nodes and ``count`` levels of their ancestors."""
    levels = [digests]
    for _ in range(count):
        below = levels[-1]
        levels.append([digest_of("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def height(size: int, level: int, band: int) -> int:
    """Levels that a tree of ``size`` leaves has above ``level``, at most ``band``."""
    return min(band, max(0, (size - 1).bit_length() - level))


def members(bucket: pa.StructScalar) -> pa.StructArray:
    """The nodes of a bucket in order."""
    nodes = bucket.values
    return nodes.take(pa.array(np.argsort(nodes.field("first").to_numpy(), kind="stable")))


def buckets(nodes: DataFrame, band: int) -> list[DataFrame]:
    """Each band's buckets, lowest first, with the digest of their top node.

    ``nodes`` are leaves: ``tree``, ``size`` (leaves of the tree), ``first``
    (rank in it, from 0), ``digest`` and ``row``, which is carried along.
    """
    tallest = nodes.agg(F.max("size")).first()[0] or 1
    bands: list[DataFrame] = []
    level = 0
    while not bands or tallest > 1 << level:

        def run(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tops = [levels_above(members(bucket).field("digest").to_pylist(), height(size, level, band))[-1][0]
                        for bucket, size in zip(batch.column("members"), batch.column("size").to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], [*batch.schema.names, "digest"])

        top = F.shiftleft(F.shiftright("first", level + band), level + band)
        grouped = nodes.groupBy("tree", "size", top.alias("first")).agg(F.collect_list(F.struct("first", "digest", "row")).alias("members"))
        bands.append(stage(grouped.mapInArrow(run, with_fields(grouped.schema, "digest string")), "buckets"))
        nodes = bands[-1].select("tree", "size", "first", "digest", F.lit(False).alias("row"))
        level += band
    return bands


def proofs(bands: list[DataFrame], above: DataFrame, band: int) -> DataFrame:
    """``tree``, ``first``, ``digest``, ``row``, ``roots`` and ``siblings`` of every leaf.

    ``above`` holds ``tree``, ``roots`` and ``siblings`` of each tree's root.
    Siblings go from the leaf to the root; ``before`` tells whether one stands
    left of the node on the way, and a node without a sibling has a NULL digest.
    """
    above = above.withColumn("first", F.lit(0).cast("long"))
    for level, rows in reversed([(i * band, rows) for i, rows in enumerate(bands)]):

        def run(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    nodes = members(batch.column("members")[i])
                    tree = levels_above(nodes.field("digest").to_pylist(), height(batch.column("size")[i].as_py(), level, band))
                    first = nodes.field("first").to_numpy()
                    higher = batch.column("siblings")[i].values
                    digests = np.full((len(first), len(tree) - 1 + len(higher)), None, object)
                    before = np.zeros(digests.shape, bool)
                    for step, line in enumerate(tree[:-1]):
                        width = 1 << level + step
                        own, parent = first - first % width, first - first % (2 * width)
                        sibling = np.where(own == parent, own + width, parent)
                        digests[:, step] = np.array([*line, None], object)[np.minimum((sibling - first[0]) // width, len(line))]
                        before[:, step] = sibling < own
                    digests[:, len(tree) - 1:] = higher.field("digest").to_pylist()
                    before[:, len(tree) - 1:] = higher.field("before").to_pylist()
                    steps = pa.StructArray.from_arrays([pa.array(digests.ravel(), pa.string()), pa.array(before.ravel())], ["digest", "before"])
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * digests.shape[1], pa.int32()), steps)
                    same = batch.slice(i, 1).take(pa.array(np.zeros(len(first), np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [same.column("tree"), nodes.field("first"), nodes.field("digest"), nodes.field("row"), same.column("roots"), lists],
                        ["tree", "first", "digest", "row", "roots", "siblings"])

        found = above.select(F.col("tree").alias("_tree"), F.col("first").alias("_first"), "roots", "siblings")
        joined = rows.drop("digest").join(found, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("first") == F.col("_first"))).drop("_tree", "_first")
        kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
        node = joined.schema["members"].dataType.elementType
        above = joined.mapInArrow(run, f"tree {kinds['tree']}, first long, digest string, row {node['row'].dataType.simpleString()}, roots {kinds['roots']}, siblings {PROOF}")
    return above


def ranked(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with their place in their ``tree`` (``first``, from 0) and its ``size``."""
    placed = rank_large_groups(rows, ["tree"], order, "_rank").withColumn("first", F.col("_rank") - 1).drop("_rank")
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size")).withColumnRenamed("tree", "_tree")
    return placed.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")


def manifest(rows: DataFrame, digest: str, group: str, order: str, keep: Sequence[str] = (), band: int = 10) -> DataFrame:
    """Prove every row's place in one tree over all groups.

    ``digest`` names the column with each row's digest (see ``row_digest``).
    Rows ascend by ``order`` within their ``group``, groups by name; NULL comes
    first in both.  Ties go by digest, so rows that repeat a whole row are
    leaves of their own and the root doesn't depend on how rows arrive.

    Returns the columns ``keep`` with ``leaf``, ``subroot`` (of the group),
    ``root`` and ``siblings``, from which ``folded`` finds the root again.  Other columns
    of ``rows`` play no part.  An empty table has no root and gives no rows.
    ``band`` levels are computed in one task, so it sees up to ``2**band`` rows at once.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("_order"), F.col(digest).alias("digest"), F.struct(F.lit(True).alias("_"), *keep).alias("row"))
    groups = buckets(ranked(leaves, [F.asc_nulls_first("_order"), F.asc("digest")]), band)
    subroots = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("_order"), "digest", F.col("tree").alias("row"))
    top = buckets(ranked(subroots, [F.asc_nulls_first("_order")]), band)
    start = top[-1].select("tree", F.col("digest").alias("roots"), F.array().cast(PROOF).alias("siblings"))
    above = proofs(top, start, band).select(F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"), "siblings")
    found = proofs(groups, stage(above, "subroots"), band)
    return found.select(*(F.col("row")[c].alias(c) for c in keep), F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its siblings."""

    def step(own: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["before"], F.concat(other, own)).otherwise(F.concat(own, other)).cast("binary"), 256)

    return F.aggregate(siblings, leaf, step)


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings, from the leaf to the root."""
    return F.sha2(F.array_join(siblings["digest"], "").cast("binary"), 256)
