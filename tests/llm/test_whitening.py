"""Whitened vectors against numpy's eigenvectors and exact whole numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutover.llm import whitening as W


def vectors(n, size, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) * 50).astype(int) + 100_000


def whitened(spark, rows, **options):
    table = spark.createDataFrame([(at, None if row is None else [int(v) for v in row], "x", "y") for at, row in rows], "vec_id long, x array<long>, n string, id string")
    return W.whiten(table, "vec_id", F.col("x"), **options).collect()


@pytest.mark.parametrize("n,size", [(300, 12), (40, 3), (5, 9), (2, 2)])
def test_equals_eigenvectors(spark, n, size):
    x = vectors(n, size)
    rows = whitened(spark, [*enumerate(x), (-1, None), (-2, [1]), (-3, [])])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    count = min(8, size, n - 1)
    assert len(rows) == n * count
    found = np.zeros((n, count))
    for row in rows:
        found[row["vec_id"], row["component"] - 1] = row["whitened"]
    known = (x - x.mean(0)) @ directions[:, :count] / np.sqrt(values[:count])
    assert np.allclose(np.abs(found), np.abs(known), atol=1e-7)
    assert np.allclose(found.T @ found / n, np.eye(count), atol=1e-9)
    deviation = ((n * x.astype(object) - x.sum(0).astype(object)) ** 2).sum(1)
    for row in rows:
        assert row["deviation"] == deviation[row["vec_id"]] and row["n"] == n
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_small_eigenvalues_stay_accurate():
    scales = 10.0 ** -np.arange(7)
    graded = scales[:, None] * (np.eye(7) + 0.1) * scales  # eigenvalues from 1 down to 1e-12
    rotated = W.rotate_columns(W.pivoted_cholesky(graded))
    inverse = np.linalg.inv(np.eye(7) + 0.1) / scales[:, None] / scales
    assert (rotated * rotated).sum(0)[-1] == pytest.approx(1 / np.linalg.eigvalsh(inverse)[-1], rel=1e-12)
    assert np.allclose(rotated @ rotated.T, graded, rtol=1e-9, atol=0)


def test_no_variance_gives_no_rows(spark):
    assert whitened(spark, [(1, [5, 5]), (2, [5, 5])]) == []
    assert whitened(spark, []) == [] and whitened(spark, [(1, None)]) == [] and whitened(spark, [(1, [])]) == []


def test_constant_dimensions_and_repeated_vectors(spark):
    rows = whitened(spark, [(1, [1, 7]), (1, [1, 7]), (None, [3, 7])])
    assert sorted(round(abs(row["whitened"]), 6) for row in rows) == [0.707107, 0.707107, 1.414214]


def test_deviation_beyond_64_bits_is_null(spark):
    rows = whitened(spark, [(1, [0, 0]), (2, [10**10, 1])], most=1)
    assert [row["deviation"] for row in rows] == [None, None]


def test_unusable_vectors(spark):
    bad = [None, [1.0, None], [float("nan")], [float("inf")], [float("-inf"), 1.0], [1.0, 2.0], []]
    table = spark.createDataFrame([(vector,) for vector in bad], "v array<float>")
    assert [row[0] for row in table.select(W.usable(F.col("v"))).collect()] == [False] * 5 + [True] * 2
