"""Whitening of embeddings along their strongest principal components.

The components are found by Chebyshev-filtered subspace iteration.  The
covariance matrix is never formed: each pass over the vectors multiplies it with
a few columns, summed over blocks of centred rows.  A Chebyshev polynomial of
the matrix, evaluated by its recurrence, damps everything under the weakest
value that the columns have found so far and lifts the rest.  QR and a
Rayleigh-Ritz step then give eigenvalues and vectors, until their residuals
certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageperf.llm.text import with_fields
from pageperf.session import stage


@dataclass
class Whitening:
    """How ``size`` different vectors spread: their ``sums`` in each dimension,
    ``trace`` of the covariance, and unit eigenvectors (columns) with falling ``values``."""

    size: int
    sums: np.ndarray
    trace: float
    vectors: np.ndarray
    values: np.ndarray
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.size) @ (self.vectors / np.sqrt(self.values))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def quantised(embeddings: DataFrame, column: str = "embedding", steps: int = 256) -> DataFrame:
    """Usable rows with ``x``: each component in whole ``steps``, rounded down.

    Rows whose vector is NULL, empty or holds NULL or non-finite components are
    left out, and so are vectors of another length than most.
    """
    infinite = F.lit(float("inf"))
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite))
    rows = embeddings.where(usable & (F.size(column) > 0))
    usual = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (usual["length"] if usual else 0)).withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * steps)))


def summed(rows: DataFrame, function, shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all blocks of ``x`` of an array that ``function`` makes of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += function(matrix(batch.column("x")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(shape)
    cells = rows.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out.ravel()[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out


def filtered(multiply, block: np.ndarray, product: np.ndarray, damped: float, degree: int) -> np.ndarray:
    """Chebyshev polynomial of the matrix, applied to ``block``; it stays under 1 on values
    from 0 to ``damped`` and grows above.  ``product`` is the matrix times ``block``."""
    half = damped / 2
    before, now = block, product / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) / half - now) - before
    return now


def fit(rows: DataFrame, components: int = 4, guards: int = 12, degree: int = 8, tolerance: float = 1e-13, max_rounds: int = 60) -> Whitening | None:
    """Principal components of ``x`` over its different vectors, or None without any.

    ``guards`` further columns speed up convergence.  Iteration ends once the
    residual of every component is under ``tolerance`` times the largest
    eigenvalue, or no longer falls because it is down to rounding.  Components without any spread are left out.
    """
    distinct = stage(rows.select("x").distinct(), "vectors")
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    size, totals = sums[0]["n"], np.array([r["sum"] for r in sums])
    mean, width = totals / size, len(totals)
    trace = float(summed(distinct, lambda x: np.array([((x - mean) ** 2).sum()]), (1,))[0]) / size

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(distinct, part, block.shape) / size

    block = np.linalg.qr(np.random.default_rng(11).normal(size=(width, min(width, components + guards))))[0]
    best = np.inf
    for _ in range(max_rounds):
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:components].max()
        if residual <= tolerance * values[0] or (residual > best / 2 and best < 1e-11 * values[0]) or values[-1] <= 0:
            break
        best = min(best, residual)
        block = np.linalg.qr(filtered(multiply, block, product, values[-1], degree))[0]
    else:
        raise ArithmeticError(f"components not certified: residual {residual} of {values[0]}")
    solid = int((values[:components] > 1e-12 * max(trace, 1e-300)).sum())
    found = Whitening(size, totals, trace, block[:, :solid], values[:solid])

    def moments(x: np.ndarray) -> np.ndarray:
        z = found.project(x)
        return np.vstack([z.T @ z, z.sum(axis=0)])

    if solid:
        second = summed(distinct, moments, (solid + 1, solid)) / size
        found.identity_error = float(np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(solid)).max())
    return found


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` (with ``x``), and ``whitened``: ``x`` less its mean along each component, at unit variance.

    ``deviation`` is the exact sum over dimensions of ``(size * x - sums)**2``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            # Whole numbers of any size where 64 bits could overflow.
            largest = m.size * int(np.abs(x).max()) + int(np.abs(m.sums).max())
            kind = np.int64 if largest**2 * x.shape[1] < 2**63 else object
            spread = x.astype(kind) * m.size - m.sums.astype(kind)
            deviation = [str(d) for d in (spread * spread).sum(axis=1)]
            z = m.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32()), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(deviation), lists], [*batch.schema.names, "deviation", "whitened"])

    rows = rows.drop("deviation", "whitened")
    return rows.mapInArrow(run, with_fields(rows.schema, "deviation string, whitened array<double>")).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
