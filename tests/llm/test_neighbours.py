"""Graph search against a comparison with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailspark.llm import neighbours

SCHEMA = "vec_id long, vector array<float>, rank string, shard string"


def plain(vectors, query, k=10):
    """(id, distance) of the nearest other rows, ties to the smaller id."""
    far = [(float(np.sqrt(np.square(v - vectors[query]).sum())), i) for i, v in vectors.items() if i != query]
    return [(i, d) for d, i in sorted(far)[:k]]


def found(spark, rows, **more):
    table = spark.createDataFrame([(i, v, "r", "s") for i, v in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 5 == 0, **more).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("clusters", [1, 30])
def test_most_true_neighbours_are_found(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.standard_normal((clusters, 24)) * 30
    points = (centres[rng.integers(0, clusters, 3000)] + rng.standard_normal((3000, 24))).astype(np.float32)
    vectors = {i: v.astype(float) for i, v in enumerate(points)}
    result = found(spark, [(i, v.tolist()) for i, v in enumerate(points)], shard_rows=1000, width=100)
    assert set(result) == set(range(0, 3000, 5))
    hits = sum(len({i for i, _ in plain(vectors, q)} & {i for i, _ in near}) for q, near in result.items())
    assert hits >= 0.95 * 10 * len(result)
    for q, near in result.items():
        for i, score in near:
            assert abs(score - np.sqrt(np.square(vectors[i] - vectors[q]).sum())) < 1e-12


def test_small_tables_are_exact_with_copies_ties_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.integers(-2, 3, 3).astype(float) for i in range(1, 60)}
    vectors |= {i: np.array([1.0, 2.0, 2.0]) for i in range(60, 160)}  # more copies than are asked for
    vectors = {i: v for i, v in vectors.items() if v.any()}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(200, None), (205, []), (210, [0.0, 0.0, 0.0]), (215, [1.0, None, 1.0]), (220, [1.0, float("nan"), 1.0]), (225, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (230, [1.0]), (231, [3.0])]
    result = found(spark, rows + rows[:20] + odd)
    assert result.pop(230) == [(231, 2.0)]
    assert result == {i: plain(vectors, i) for i in vectors if i % 5 == 0}


def test_empty_table_and_single_row(spark):
    assert found(spark, []) == {}
    assert found(spark, [(5, [1.0, 2.0])]) == {}
