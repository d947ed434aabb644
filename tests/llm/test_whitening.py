import math
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.whitening import eigenvectors, squared_deviation, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string"


def rotated(values, seed=2):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))
    matrix = turn * np.asarray(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.geomspace(1e3, 1e-3, 40),
    [5, 5, 5, 2, 2, 1, 0, 0],
    [3, 3 + 1e-9, 3 - 1e-9, 1, 1 + 1e-12, 0.5],
    [7.0], [0, 0, 0],
])
def test_eigenvectors_to_double_precision(values):
    matrix = rotated(values)
    found, vectors = eigenvectors(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * size + 1e-300)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 3e-15 * size * len(matrix)


def test_exact_deviation_of_many_rows():
    steps, sums, count = np.array([[3.0, -2.0], [2e5, 1.0]]), np.array([10.0, 7.0]), 10 ** 9
    assert squared_deviation(steps, count, sums) == [None if d >= 2 ** 63 else d for d in (
        sum((count * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in steps)]
    assert squared_deviation(steps, 7, sums) == [(21 - 10) ** 2 + (-14 - 7) ** 2, (1400000 - 10) ** 2]


def test_whitened_table(spark):
    rng = np.random.default_rng(4)
    vectors = np.float32(rng.normal(size=(300, 6)) * [4, 4, 2, 1, 1, 0.5] + 100)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [
        (400, None, "x"), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (402, [math.nan] * 6, "x"),
        (403, [1.0], "x"), (404, [], "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(300)) and {r.n for r in got} == {300}
    white = np.array([r.whitened for r in got])
    assert np.abs(white.T @ white / 300 - np.eye(4)).max() < 1e-12 and got[0].identity_error < 1e-12
    steps = np.floor(vectors.astype(float) * 64)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    direct = (steps - steps.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(direct), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    sums = [sum(map(int, column)) for column in steps.T]
    assert got[7].deviation == sum((300 * int(x) - s) ** 2 for x, s in zip(steps[7], sums))


def test_tables_without_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(2, 0, [])] * 2


def test_every_embedding_has_its_components(spark, sf_small):
    rows = whitened_embeddings(spark, sf_small).collect()
    assert {r.component for r in rows} == set(range(1, 33)) and rows[0].n * 32 == len(rows)
    assert rows[0].identity_error < 1e-4 and Fraction(rows[0].deviation) > 0
