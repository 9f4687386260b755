"""Whitening against the eigenvectors of the covariance matrix that numpy gives."""

from __future__ import annotations

import numpy as np
import pytest

from chainring.llm.whitening import fit_whitening, leading_eigenvectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, x string, component string"


def test_whitened_vectors_equal_the_dense_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10))
    x[300:] = x[0]  # copies count once
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(x)]
    rows += [(400, None, "x", "x"), (401, [float("nan")] * 10, "x", "x"), (402, [None] * 10, "x", "x"),
             (403, [], "x", "x"), (None, [1.0, 2.0], "x", "x")]  # the last two are filled up with zeros
    made = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_whitening(made)
    whole = np.floor(256 * np.vstack([x, np.zeros(10), [1, 2, *[0] * 8]])).astype(int)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert fitted.count == len(fit) and fitted.sums == fit.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, values[::-1][:4], rtol=1e-12)
    assert fitted.total_variance == pytest.approx(values.sum(), rel=1e-12) and fitted.identity_error < 1e-12
    assert np.allclose(np.abs((fitted.axes * axes[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-13)
    found = {(-1 if r.vec_id is None else r.vec_id, r.component): r for r in whiten(made, fitted).collect()}
    assert len(found) == 4 * len(whole)
    for vec_id, v in zip([*range(400), 403, -1], whole):
        for c, value in enumerate(fitted.apply(v[None])[0], 1):
            assert found[vec_id, c].whitened == pytest.approx(value, abs=1e-12)
            assert found[vec_id, c].deviation == ((len(fit) * v - fit.sum(axis=0)) ** 2).sum()


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0, 1.0], [3.0, 0.0], [1.0], [0.0] * 6,
                                    list(1 + np.arange(200) / 1e4), list(10.0 ** -np.arange(60))])
def test_eigenvectors_of_close_equal_and_missing_values(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    wanted = min(4, len(values))
    found, vectors = leading_eigenvectors(lambda v: matrix @ v, len(values), wanted)
    assert np.allclose(found, sorted(values, reverse=True)[:wanted], atol=1e-13 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-13)


def test_tables_without_variance(spark):
    made = spark.createDataFrame([(1, [1.0, 2.0], "x", "x"), (2, [1.0, 2.0], "x", "x"), (3, [], "x", "x")], SCHEMA)
    assert whiten(made, fit_whitening(made)).count() == 3  # two distinct vectors vary along one component
    for few in ("vec_id < 3", "vec_id = 3", "false"):
        assert whiten(made.where(few), fit_whitening(made.where(few))).count() == 0


def test_sums_beyond_64_bits_have_no_deviation(spark):
    made = spark.createDataFrame([(i, [i * 1e14, 0.0], "x", "x") for i in range(50)], SCHEMA)
    found = whiten(made, fit_whitening(made)).collect()
    assert len(found) == 50 and all(r.deviation is None and abs(r.whitened) < 2 for r in found)


def test_the_whole_table_is_whitened(spark, sf0001):
    rows = whitened_embeddings(spark, sf0001).collect()
    assert len(rows) == 4 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert max(r.identity_error for r in rows) < 1e-12 and 0 < min(r.explained for r in rows) < 1
