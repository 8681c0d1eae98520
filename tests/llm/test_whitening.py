import random

import numpy as np

from lagoon.llm import whitening


def test_polynomial_and_roots_are_exact(spark):
    vectors = np.array([[random.Random(i * 9 + j).randrange(-50, 50) for j in range(6)] for i in range(4)], object)
    matrix = vectors.T @ vectors  # rank 4
    found = whitening.characteristic_polynomial(spark, matrix)
    # Faddeev-LeVerrier in whole numbers
    expected, power = [1], np.zeros((6, 6), int).astype(object)
    one = np.eye(6, dtype=int).astype(object)
    for k in range(1, 7):
        power = matrix @ power + expected[-1] * one
        expected.append(-int(np.trace(matrix @ power)) // k)
    assert found == expected and found[-2:] == [0, 0]
    roots = whitening.largest_roots(found, 8)
    assert len(roots) == 4
    assert np.allclose(sorted(np.linalg.eigvalsh(matrix.astype(float)))[:1:-1], roots, atol=1)


def test_repeated_roots_count_as_often():
    coefficients = [1, -12, 45, -50]  # (x - 2)(x - 5)(x - 5)
    assert [whitening.roots_above(coefficients, p) for p in (0, 1, 2, 4, 5)] == [3, 3, 2, 2, 0]
    assert [r + 1 for r in whitening.largest_roots(coefficients, 3)] == [5, 5, 2]


def plain(vectors, most):
    """Whitening in floating point, from centred vectors."""
    x = np.floor(1024 * np.array(vectors, float)) + 100_000
    away = x - x.mean(axis=0)
    values, components = np.linalg.eigh(away.T @ away / len(x))
    values, components = values[::-1][:most], components.T[::-1][:most]
    return ((len(x) * away) ** 2).sum(axis=1), away @ components.T / np.sqrt(values), values / (away**2).sum() * len(x)


def test_whitened_vectors_equal_the_floating_point_ones(spark):
    numbers = np.random.default_rng(2)
    vectors = (numbers.normal(size=(400, 5)) @ numbers.normal(size=(5, 5))).tolist()
    odd = [None, [], [0.1, None, 0.2, 0.3, 0.4], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "id long, v array<float>, n string")
    rows = whitening.whiten(table, "v", 4).collect()
    vectors = [r.v for r in table.where("id < 400").orderBy("id").collect()]  # as 32-bit numbers
    deviation, white, explained = plain(vectors, 4)
    assert len(rows) == 1600 and {r.n for r in rows} == {400} and rows[0].identity_error < 1e-9
    found = np.zeros((400, 4))
    for row in rows:
        found[row.id, row.component - 1] = row.whitened
        assert np.isclose(row.explained, explained[row.component - 1], rtol=1e-9) and np.isclose(row.deviation, deviation[row.id])
    signs = np.sign((found * white).sum(axis=0))
    assert np.allclose(found, white * signs, atol=1e-9)


def test_directions_without_variance_are_no_components(spark):
    # a square: two equal eigenvalues, and a third direction that never changes
    square = [[1.0, 0.0, 7.0], [-1.0, 0.0, 7.0], [0.0, 1.0, 7.0], [0.0, -1.0, 7.0]]
    rows = whitening.whiten(spark.createDataFrame([(v,) for v in square * 2], "v array<double>"), "v").collect()
    assert len(rows) == 16 and {r.component for r in rows} == {1, 2} and rows[0].identity_error < 1e-9
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    assert whitening.whiten(same, "v").count() == 0 and whitening.whiten(same.limit(0), "v").count() == 0


def test_large_entries_stay_exact(spark):
    vectors = [[1e14, 1.0], [-3e14, 2.0], [5.0, 4.0]]
    n, sums, both = whitening.scatter(spark.createDataFrame([(v,) for v in vectors], "vector array<double>"))
    whole = [[int(1024 * x) for x in v] for v in vectors]
    assert (n, list(sums)) == (3, [sum(c) for c in zip(*whole)])
    assert both.tolist() == [[sum(v[i] * v[j] for v in whole) for j in range(2)] for i in range(2)]
