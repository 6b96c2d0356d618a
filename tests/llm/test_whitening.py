"""Whitened embeddings against plain linear algebra in exact arithmetic."""

import numpy as np
import pytest

from cardwatch.llm.whitening import refined_eigenvectors, whitened_components

SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(
    "values",
    [np.arange(1, 13) ** 2.0, [5, 5, 5, 3, 3 + 1e-9, 1, 1e-3, 1e-3], [1e8 + 1, 1e8, 2, 2, 1, 0, 0], np.ones(9), [7.0], np.zeros(3)],
    ids=["apart", "clusters", "wide", "all equal", "one", "none"],
)
def test_refined_eigenvectors(values):
    values, rng = np.sort(np.array(values, np.longdouble))[::-1], np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):  # orthonormal to long-double precision
        basis = basis @ (1.5 * np.eye(len(values)) - 0.5 * basis.T @ basis)
    matrix = basis * values @ basis.T
    found, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    scale = float(values[0]) or 1.0
    assert np.abs(found - values).max() <= 1e-17 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * scale


def test_components_of_a_table_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 10 + 3).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [1.0, float("inf")] * 6), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA + ", component int")
    found = whitened_components(table, 8).collect()
    assert len(found) == 301 * 8 and {r.component for r in found} == set(range(1, 9))

    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    off = len(x) * x - x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    expected = (off / len(x)) @ basis / np.sqrt(values)
    deviation = {i: int((off[k].astype(object) ** 2).sum()) for k, (i, _) in enumerate(rows)}
    ids = [i for i, _ in rows]
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.n == 301 and int(r.deviation) == deviation[r.vec_id]
        assert abs(r.whitened * signs[r.component] - expected[ids.index(r.vec_id), r.component - 1]) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])] * 3])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
