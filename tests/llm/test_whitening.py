"""Whitening, against numpy's own decomposition."""

import numpy as np

from quayside.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_factor_and_rotation_give_the_eigenvectors():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (20, 7)):
        half = draw.normal(size=(size, rank)) * 10.0 ** draw.integers(-3, 3, rank)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        axes = whitening.rotated(factor)
        values = (axes**2).sum(axis=0)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank])
        assert np.allclose(matrix @ axes, axes * values)


def test_whitened_vectors_have_unit_covariance(spark):
    """NULLs, entries that are no numbers, other lengths, repeated rows and large ids."""
    draw = np.random.default_rng(2)
    good = draw.normal(size=(300, 40)).astype(np.float32) @ draw.normal(size=(40, 40)).astype(np.float32)
    good[5] = good[4]
    odd = [None, [], [1.0], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39]
    ids = [2**60 + i for i in range(300)] + [None, 1, 2, 3, 4, 5]
    found = whitening.whitened_components(table(spark, [*good, *odd], ids)).toPandas()
    x = np.floor(64 * good.astype(float)).astype(np.int64) + 10**6
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    expected = (x - x.sum(axis=0) / 300) @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.index.tolist() == ids[:300] and wide.columns.tolist() == list(range(1, 33))
    signs = np.sign((wide.to_numpy() * expected).sum(axis=0))
    assert np.allclose(wide.to_numpy() * signs, expected, atol=1e-7)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {300}
    deviation = dict(zip(ids, ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert all(deviation[r.vec_id] == r.deviation for r in found.itertuples())
    shares = found.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[::-1][:32] / values.sum())


def test_fewer_dimensions_give_fewer_components(spark):
    flat = [[i, 2 * i, 1.0] for i in range(10)]
    assert {r.component for r in whitening.whitened_components(table(spark, flat)).collect()} == {1}


def test_vectors_that_span_nothing_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        assert whitening.whitened_components(table(spark, vectors)).count() == 0


def test_deviations_too_large_for_a_long_are_null(spark):
    vectors = table(spark, [[1e9, 0.0], [-1e9, 1.0], [0.0, 0.0]])
    fit = whitening.fit_whitening(vectors)
    found = {r.vec_id: r.deviation for r in whitening.whiten(vectors, fit).collect()}
    assert found[0] is None and found[1] is None and found[2] is not None
