"""Whitening of integer vectors by the leading eigenvectors of their covariance.

The covariance matrix is never formed. A block Jacobi-Davidson search asks only for its
product with a few vectors, which is one pass over the table: each task centres its rows
(exactly, in integers), multiplies, and Spark adds up the parts. Every outer step takes
the Ritz pairs of the subspace, locks those whose residual has reached double precision,
and widens the subspace by corrections: MINRES solves the projected correction equations
of all open pairs side by side, so that an inner step is one pass as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.session import materialize

EPS = np.finfo(float).eps
INNER_STEPS = 4


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` (a fixed number of values) over blocks of the table's vectors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = None
        for batch in batches:
            if len(batch):
                new = np.ravel(part(_matrix(batch.column(0))))
                parts = new if parts is None else parts + new
        if parts is not None:
            yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array(parts)], ["place", "value"])

    rows = table.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.orderBy("place").toPandas()["value"].to_numpy()  # as many rows as ``part`` has values


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions, one for each column of ``right``, of a symmetric system each."""
    size = np.linalg.norm(right, axis=0)
    divide = lambda x, by: np.divide(x, by, out=np.zeros_like(x), where=by > 0)
    before, v, beta = np.zeros_like(right), divide(right, size), np.zeros_like(size)
    x, d1, d2 = (np.zeros_like(right) for _ in range(3))
    cosine, sine, left, epsilon, rest = -np.ones_like(size), np.zeros_like(size), np.zeros_like(size), np.zeros_like(size), size
    for _ in range(steps):
        p = product(v) - beta * before
        alpha = (v * p).sum(0)
        p -= alpha * v
        beta = np.linalg.norm(p, axis=0)
        across, bottom = cosine * left + sine * alpha, sine * left - cosine * alpha
        next_epsilon, left = sine * beta, -cosine * beta
        pivot = np.hypot(bottom, beta)
        cosine, sine = divide(bottom, pivot), divide(beta, pivot)
        d1, d2 = divide(v - across * d1 - epsilon * d2, pivot), d1
        x += cosine * rest * d1
        rest, epsilon = sine * rest, next_epsilon
        before, v = v, divide(p, beta)
    return x


def _beside(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the span of the orthonormal ``basis``."""
    for _ in range(2):
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive matrix of ``size`` rows, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix with a few columns. A pair is locked when its residual is
    below rounding: ``4 * size`` units of double precision of the largest eigenvalue.
    """
    wanted = min(wanted, size)
    block, widest = min(size, wanted + 8), min(size, 5 * wanted + 16)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, block)))[0]
    image = product(basis)
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn[:, :block], image @ turn[:, :block]
        residual = ritz_image - ritz * values[:block]
        open_ = np.linalg.norm(residual, axis=0)[:wanted] > 4 * size * EPS * abs(values[0])
        if not open_.any() or basis.shape[1] == size:
            return values[:wanted], ritz[:, :wanted]
        if basis.shape[1] + open_.sum() > widest:
            kept = min(2 * block, basis.shape[1])
            basis, image = basis @ turn[:, :kept], image @ turn[:, :kept]
        shifts = values[:wanted][open_]
        off = lambda x: x - ritz @ (ritz.T @ x)
        new = _minres(lambda x: off(product(off(x)) - shifts * off(x)), -off(residual[:, :wanted][:, open_]), INNER_STEPS)
        new = _beside(new, basis)
        if not new.shape[1]:
            new = _beside(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), basis)
        basis, image = np.concatenate([basis, new], axis=1), np.concatenate([image, product(new)], axis=1)


def whiten(vectors: DataFrame, wanted: int = 16) -> DataFrame:
    """Leading principal components of each row of ``vectors`` (vec_id, x array<long>), scaled to unit variance.

    The components are fitted on each distinct vector once, ``n`` in all with sums S. One row for each vector and
    component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation`` (the exact sum of squares of n*x-S),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the results is from the identity at most).

    Vectors that are null, empty or hold null entries take no part; of several lengths the most frequent one counts
    (of equally frequent ones, the longer). Components without variance have no rows, so that equal vectors and an
    empty table give an empty result. Repeated rows give repeated results. Other columns are not read.
    """
    whole = vectors.select("vec_id", "x").where("size(x) > 0 AND forall(x, c -> c IS NOT NULL)")
    lengths = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    size = lengths["size"]
    whole = whole.where(F.size("x") == size)
    fit = materialize(whole.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    sums = _total(fit, lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - sums) / n
    spread = _total(fit, lambda x: np.square(centred(x)).sum(keepdims=True))[0] / n

    def product(columns: np.ndarray) -> np.ndarray:
        part = lambda x: (c := centred(x)).T @ (c @ columns)
        return _total(fit, part).reshape(size, -1) / n

    values, components = leading_pairs(product, size, wanted) if spread else (np.empty(0), np.empty((size, 0)))
    real = values > size * EPS * spread
    values, scaled = values[real], components[:, real] / np.sqrt(values[real])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    square = _total(fit, lambda x: (z := centred(x) @ scaled).T @ z).reshape(len(values), -1) / n
    error = float(abs(square - np.eye(len(values))).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = n * _matrix(batch.column(1)) - sums
            if np.square(exact.astype(float)).sum(1).max(initial=0) > 2.0**63:
                raise OverflowError("a sum of squares is beyond 64 bits")
            rows, k = len(batch), len(values)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(np.repeat(np.square(exact).sum(1), k)),
                pa.array(((exact / n) @ scaled).reshape(-1)),
                pa.array(np.tile(values / spread, rows)),
                pa.array(np.full(rows * k, error)),
            ]
            yield pa.record_batch(columns, [c.split()[0] for c in result.split(", ")])

    return whole.mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """``whiten`` for the ``embeddings`` table, in steps of 1/64; vectors with entries that are not finite take no part."""
    finite = "forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    return whiten(spark.read.parquet(f"{base}/embeddings.parquet").where(finite).select("vec_id", steps.alias("x")))
