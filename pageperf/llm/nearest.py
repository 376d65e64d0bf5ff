"""Exact search for the vectors with the highest inner products.

A vector is described at several resolutions by the mean and deviation of its
segments.  They bound the distance of two vectors from below, and with their
lengths the inner product from above, as
``sum over segments of length * (mean * mean + deviation * deviation)``.
Bounds are taken coarse to fine; whoever passes all of them gets an exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageperf.session import stage

VECTORS_PER_BLOCK = 1024
SEGMENTS = (4, 16)
SCALE = 256


def vector_blocks(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors as whole numbers ``floor(256 * x)``, up to 1024 in a row: ``ids`` and ``parts``, one after the other, of ``width`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[int, list] = {}
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name is None or not vector.is_valid or vector.values.null_count:
                    continue
                x = vector.values.to_numpy().astype(np.float64)
                if np.isfinite(x).all():
                    rows.setdefault(len(x), []).append((name, np.floor(SCALE * x)))
            for width, found in rows.items():
                for i in range(0, len(found), VECTORS_PER_BLOCK):
                    ids, parts = zip(*found[i:i + VECTORS_PER_BLOCK])
                    yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                                                      pa.array([np.concatenate(parts)], pa.list_(pa.float64()))], ["width", "ids", "parts"])

    return vectors.select(id_column, vector_column).mapInArrow(run, "width int, ids array<long>, parts array<double>")


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the product of two summaries bounds that of the vectors."""
    out = []
    for part in np.array_split(x, min(segments, max(1, x.shape[1])), axis=1):
        size = np.sqrt(part.shape[1])
        out += [part.mean(axis=1) * size, part.std(axis=1) * size] if part.shape[1] else []
    return np.stack(out, axis=1) if out else np.zeros((len(x), 1))


def best_in_block(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vector id, product) of the candidates that can be among a query's ``k`` best: products under its floor can't."""
    passed = own[:, None] != ids[None, :]
    slack = 1e-6 * (1 + np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(x, axis=1)[None, :])
    for segments in SEGMENTS:
        passed &= summary(queries, segments) @ summary(x, segments).T + slack >= floors[:, None]
    for q in np.flatnonzero(passed.any(axis=1)).tolist():
        at = np.flatnonzero(passed[q])
        products = x[at] @ queries[q]  # whole numbers far below 2**53, so exact
        for i in np.lexsort([ids[at], -products])[:k].tolist():
            if products[i] >= floors[q]:
                yield q, int(ids[at[i]]), int(products[i])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, all if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Vectors
    are compared as whole numbers ``floor(256 * x)``; equal scores rank by the
    smaller id.  A query's own id is no candidate.  Vectors without an id, NULL
    or with NULL or non-finite parts take no part, and vectors of different
    lengths are not compared.  Of repeated query ids one is used.

    Blocks of queries meet blocks of vectors; the blocks of one query set are
    spread over all tasks.  A first block of vectors gives each query a floor.
    """
    spark = vectors.sparkSession
    blocks = stage(vector_blocks(vectors, id_column, vector_column), "vectors")
    pilots = {row["width"]: row for row in blocks.groupBy("width").agg(F.max_by(F.struct("ids", "parts"), F.size("ids")).alias("of")).select("width", "of.*").limit(64).toLocalIterator()}
    pilot = spark.sparkContext.broadcast({w: (np.array(r["ids"]), np.array(r["parts"]).reshape(len(r["ids"]), w)) for w, r in pilots.items()})

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch.column("width")[row].as_py()
                own, query = (batch.column(c)[row].values.to_numpy() for c in ("ids", "parts"))
                floors = np.full(len(own), -np.inf)
                if width in pilot.value and len(pilot.value[width][0]) >= k:
                    ids, x = pilot.value[width]
                    products = np.where(own[:, None] == ids[None, :], -np.inf, query.reshape(len(own), width) @ x.T)
                    floors = np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, pa.array([floors], pa.list_(pa.float64()))], ["width", "own", "query", "floors"])

    # Few partitions make full blocks, and every block of queries reads all vectors once.
    gathered = queries.repartition(queries.count() // (4 * VECTORS_PER_BLOCK) + 1, id_column).dropDuplicates([id_column])
    asked = vector_blocks(gathered, id_column, vector_column).mapInArrow(with_floors, "width int, own array<long>, query array<double>, floors array<double>")

    spread = 64
    left = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    right = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch.column("width")[row].as_py()
                own, query, floors, ids, x = (batch.column(c)[row].values.to_numpy() for c in ("own", "query", "floors", "ids", "parts"))
                found = list(best_in_block(query.reshape(len(own), width), own, floors, x.reshape(len(ids), width), ids, k))
                q, names, scores = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(own[list(q)] if q else [], pa.int64()), pa.array(names, pa.int64()), pa.array(scores, pa.int64())],
                                                 ["query_id", "vec_id", "score"])

    # The queries are repeated for each part, so they are shuffled: a broadcast would gather all copies on the driver.
    pairs = left.hint("merge").join(right, ["width", "part"])
    found = pairs.select("width", "own", "query", "floors", "ids", "parts").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
