"""Whitening against numpy's own eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from mailspark.llm import whitening

SCHEMA = "vec_id long, x array<long>, n string, component string"


def plain(rows, wanted=16):
    """(n, deviation, whitened, explained) of each row, from the covariance matrix itself."""
    fit = np.unique(np.array(rows), axis=0)
    n, sums = len(fit), fit.sum(0)
    c = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(c.T @ c / n)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    exact = n * np.array(rows) - sums
    return n, (exact**2).sum(1), exact / n @ vectors / np.sqrt(values), values / np.trace(c.T @ c / n)


@pytest.mark.parametrize("size, wanted", [(3, 16), (40, 5), (64, 16)])
def test_components_equal_those_of_the_whole_matrix(spark, size, wanted):
    rng = np.random.default_rng(size)
    x = (rng.standard_normal((400, size)) * np.linspace(20, 8, size)).astype(np.int64) + 1_000_000
    x[100:200] = x[0]  # copies count once
    rows = spark.createDataFrame([*((i, v, "n", "c") for i, v in enumerate(x.tolist())), (None, None, "", ""), (7, [], "", ""), (8, [1, None], "", ""), (9, [1], "", "")], SCHEMA)
    found = whitening.whiten(rows, wanted).toPandas().sort_values(["vec_id", "component"])
    n, deviation, whitened, explained = plain(x.tolist(), wanted)
    k = min(size, wanted)
    assert found["component"].tolist() == list(range(1, k + 1)) * 400
    assert set(found["n"]) == {n} and found["deviation"].tolist() == np.repeat(deviation, k).tolist()
    mine = found["whitened"].to_numpy().reshape(400, k)
    sign = np.sign((mine * whitened).sum(0))
    assert abs(mine * sign - whitened).max() < 1e-9
    assert np.allclose(found["explained"].to_numpy().reshape(400, k), explained, rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_tables_without_variance_are_empty(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [5, 6], "", ""), (2, [5, 6], "", "")], SCHEMA)).collect() == []


def test_components_with_no_variance_have_no_rows(spark):
    rows = spark.createDataFrame([(i, [i, 2 * i, 7], "", "") for i in range(5)], SCHEMA)
    found = whitening.whiten(rows).collect()
    assert [r.component for r in found] == [1] * 5 and abs(found[0].explained - 1) < 1e-12


@pytest.mark.parametrize("size, wanted", [(200, 6), (30, 30), (90, 4)])
def test_pairs_converge_after_restarts(size, wanted):
    rng = np.random.default_rng(size)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(rng.uniform(1, 2, size))[::-1]
    values[1] = values[0]  # a repeated eigenvalue
    matrix = q * values @ q.T
    found, vectors = whitening.leading_pairs(lambda x: matrix @ x, size, wanted)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-11
    assert abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12
