"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageperf.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<double>, deviation string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    return (rng.normal(size=(400, 24)) * np.linspace(3, 1, 24)) @ np.linalg.qr(rng.normal(size=(24, 24)))[0] + 5


def test_components_equal_a_full_decomposition(spark, vectors):
    jobs.prepare(spark)
    odd = [None, [None] * 24, [float("nan")] + [0.0] * 23, [float("inf")] * 24, [1.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist(), vectors[0].tolist()])]
    table = whitening.quantised(spark.createDataFrame(rows, SCHEMA).repartition(3))
    model = whitening.fit(table)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert set(got) == {*range(400), 405, 406}

    x = np.floor(256 * vectors).astype(int)
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(400)])
    np.testing.assert_allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(model.values / model.trace, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert model.size == 400 and model.identity_error < 1e-9
    assert [int(got[i].deviation) for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[405].whitened == got[0].whitened


def test_deviations_are_exact_beyond_64_bits(spark):
    jobs.prepare(spark)
    table = spark.createDataFrame([(1, [3_000_000_000, 7]), (2, [-1, 5])], "vec_id long, x array<long>")
    model = whitening.Whitening(10**6, np.array([10, 20]), 1.0, np.eye(2), np.ones(2))
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(table, model).collect()}
    assert got == {1: (3 * 10**15 - 10) ** 2 + (7 * 10**6 - 20) ** 2, 2: (10**6 + 10) ** 2 + (5 * 10**6 - 20) ** 2}


def test_few_vectors_have_fewer_components(spark):
    jobs.prepare(spark)
    table = whitening.quantised(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0]), (3, [2.0, 2.0, 3.0])], "vec_id long, embedding array<double>"))
    model = whitening.fit(table)
    assert model.vectors.shape == (3, 1)
    assert sorted(round(r.whitened[0] ** 2, 9) for r in whitening.whiten(table, model).collect()) == [1, 1, 1]
    assert whitening.whiten(table, whitening.fit(table.where("vec_id = 1"))).select(F.size("whitened")).distinct().collect() == [(0,)]
    assert whitening.fit(table.where("false")) is None
