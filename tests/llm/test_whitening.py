"""Whitened embeddings against the eigenvectors of the covariance of small random vectors."""

from __future__ import annotations

import numpy as np

from wasteline.llm.whitening import fit_whitening, identity_error, whitened, whole_steps

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", "clash") for i, v in enumerate(vectors)]
    return whole_steps(spark.createDataFrame(rows, SCHEMA))


def test_components_match_the_covariance_of_distinct_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [9, 7, 5, 3, 1e-2, 1] + 50).astype(np.float32)
    vectors[10:60] = vectors[0]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    steps = table(spark, [*vectors, *odd])
    x = np.floor(256 * vectors.astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    expected = (x - sums / n) @ axes[:, order] / np.sqrt(values[order])

    fit_list = steps.select("x").distinct()
    fitted = fit_whitening(fit_list)
    got = np.full((300, 4), np.nan)
    for r in whitened(steps, fitted).collect():
        got[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.explained - values[order][r.component - 1] / values.sum()) < 1e-12
    assert fitted.rows == n and np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert identity_error(fit_list, fitted) < 1e-12


def test_vectors_without_full_rank(spark):
    line = table(spark, [[k, 2 * k, 5] for k in range(20)])
    rows = {(r.vec_id, r.component): r for r in whitened(line, fit_whitening(line.select("x"))).collect()}
    assert len(rows) == 60 and abs(rows[0, 1].explained - 1) < 1e-9
    assert abs(abs(rows[0, 1].whitened) - 9.5 / np.sqrt(33.25)) < 1e-6
    assert rows[0, 2].whitened is None and rows[0, 3].whitened is None

    single = table(spark, [[1, 2], [1, 2]])
    assert [(int(r.deviation), r.whitened, r.explained) for r in whitened(single, fit_whitening(single.select("x").distinct())).collect()] == [(0, None, None)] * 4
    assert fit_whitening(table(spark, []).select("x")) is None


def test_deviations_stay_exact_beyond_sixty_four_bits(spark):
    far = table(spark, [[2.0**40], [0.0], [-(2.0**39)]])
    x = [2**48, 0, -(2**47)]
    assert {r.vec_id: int(r.deviation) for r in whitened(far, fit_whitening(far.select("x"))).collect()} == {i: (3 * v - sum(x)) ** 2 for i, v in enumerate(x)}
