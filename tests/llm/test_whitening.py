"""Whitening against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from harborline.llm.eigen import count_above, leading_pairs
from harborline.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


@pytest.mark.parametrize("size, spread", [(1, 1), (5, 3), (40, 1.0), (40, 1.5), (90, 1.05)])
def test_leading_pairs(size, spread):
    rng = np.random.default_rng(size)
    turned, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = spread ** -np.arange(size, dtype=float)
    matrix = turned * values @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_pairs(matrix, 8)
    assert len(found) == min(8, size)
    np.testing.assert_allclose(found, values[:8], rtol=1e-10)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert count_above(matrix, values[-1] * 0.5) == size


def test_matrices_with_little_to_find():
    assert len(leading_pairs(np.zeros((4, 4)), 8)[0]) == 0
    np.testing.assert_allclose(leading_pairs(np.ones((4, 4)), 8)[0], [4.0])


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(2)
    data = np.floor(rng.standard_normal((600, 12)) * np.linspace(900, 100, 12) + 100_000).astype(int)
    data[300:] = np.where(np.arange(300)[:, None] % 2, data[300:], data[0])  # a quarter are copies
    rows = [(i % 590, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(700, None, ""), (701, [1, 2], ""), (702, [None] * 12, ""), (703, [], ""), (704, [2 ** 50] * 12, "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(found) == 600 * 8 and set(found["n"]) == {600}
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 600)
    sums = data.sum(axis=0)
    exact = sorted(int((((600 * v.astype(object)) - sums) ** 2).sum()) for v in data)
    for component in range(1, 9):
        own = found[found["component"] == component]
        wanted = np.sort(centred @ vectors[:, -component] / np.sqrt(values[-component]))
        got = np.sort(own["whitened"])
        assert min(np.abs(got - wanted).max(), np.abs(np.sort(-got) - wanted).max()) < 1e-8
        assert abs(own["explained"].iloc[0] - values[-component] / values.sum()) < 1e-10
        assert sorted(own["deviation"]) == exact
    assert 0 <= found["identity_error"].iloc[0] < 1e-9


def test_no_variance(spark):
    rows = [(i, [5, 6, 7], "x") for i in range(4)]
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
