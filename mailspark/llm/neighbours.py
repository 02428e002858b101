"""Nearest neighbours by hierarchical navigable small-world graphs, one for each shard of the vectors.

A shard's graph lies in flat neighbour arrays: its nodes are ordered by level, so that every
layer is a prefix of them and needs no numbering of its own. A node is linked to near nodes
inserted before it that are not nearer to each other than to it, and they are linked back.
Since a shard is bounded, its insertions find the earlier nodes by blocks of matrix products.

Queries search many at a time: greedily down the upper layers, then with a beam in the lowest.
Each shard answers all queries, and the best answers over all shards are kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailspark.llm.flat import gather
from mailspark.session import materialize

LINKS = 16  # of a node in the upper layers; twice as many in the lowest
NEAR = 64  # candidates for a node's links
BLOCK = 512


class Graph(NamedTuple):
    vectors: np.ndarray
    layers: list[np.ndarray]  # of each layer, lowest first: a row of neighbours for each node, -1 where there are fewer


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * (a @ b.T), 0)


def _spread_out(vectors: np.ndarray, near: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's nodes ``near`` (nearest first, at distances ``far``).

    A node comes in if it is nearer to the row's own node than to all that came in before it; places left go to the nearest others.
    """
    kept = np.zeros(near.shape, bool)
    for lo in range(0, len(near), BLOCK):
        ids, to_own, inside = near[lo : lo + BLOCK], far[lo : lo + BLOCK], kept[lo : lo + BLOCK]
        points = vectors[ids]
        norms = np.square(points).sum(2)
        between = norms[:, :, None] + norms[:, None] - 2 * (points @ points.transpose(0, 2, 1))
        for k in range(ids.shape[1]):
            hidden = (inside & (between[:, k] < to_own[:, k, None])).any(1)
            inside[:, k] = (ids[:, k] >= 0) & ~hidden & (inside.sum(1) < most)
    order = np.argsort(np.where(near < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def _layer(vectors: np.ndarray, links: int, most: int) -> np.ndarray:
    """Insert all nodes one after the other: links to earlier nodes, and back."""
    n = len(vectors)
    near, far = np.full((n, NEAR), -1), np.full((n, NEAR), np.inf)
    for lo in range(0, n, BLOCK):
        hi = min(lo + BLOCK, n)
        square = _squares(vectors[lo:hi], vectors[:hi])
        square[:, lo:hi][np.triu_indices(hi - lo)] = np.inf
        best = np.argpartition(square, NEAR - 1, axis=1)[:, :NEAR] if hi > NEAR else np.tile(np.arange(hi), (hi - lo, 1))
        held = np.take_along_axis(square, best, axis=1)
        order = np.argsort(held, axis=1)
        far[lo:hi, : best.shape[1]] = np.take_along_axis(held, order, axis=1)
        near[lo:hi, : best.shape[1]] = np.take_along_axis(best, order, axis=1)
    near[np.isinf(far)] = -1
    forward = _spread_out(vectors, near, far, links)
    node, other = np.repeat(np.arange(n), forward.shape[1]), forward.reshape(-1)
    node, other = node[other >= 0], other[other >= 0]
    square = np.square(vectors[node] - vectors[other]).sum(1)
    node, other, square = np.append(node, other), np.append(other, node), np.append(square, square)
    order = np.lexsort((other, square, node))
    node, other, square = node[order], other[order], square[order]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    fits = place < NEAR
    near, far = np.full((n, NEAR), -1), np.full((n, NEAR), np.inf)
    near[node[fits], place[fits]], far[node[fits], place[fits]] = other[fits], square[fits]
    return _spread_out(vectors, near, far, most).astype(np.int32)


def build(vectors: np.ndarray) -> tuple[Graph, np.ndarray]:
    """The graph of ``vectors``, and the order in which they stand in it."""
    levels = np.floor(-np.log(1 - np.random.default_rng(len(vectors)).random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    placed = vectors[order]
    layers = [_layer(placed[: (levels >= k).sum()], LINKS, LINKS if k else 2 * LINKS) for k in range(levels.max() + 1)]
    return Graph(placed, layers), order


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that each query finds from its ``start``, nearest first, and their squared distances.

    Each round follows the links of the nearest ``steps`` nodes that a query has not yet followed; it ends when none is left in its beam.
    """
    n = len(queries)
    seen = np.full((n, len(links)), -1, np.int32)
    rows = np.arange(n)
    seen[rows, start] = 0
    near, far, done = np.full((n, width), -1), np.full((n, width), np.inf), np.ones((n, width), bool)
    near[:, 0], far[:, 0], done[:, 0] = start, np.square(vectors[start] - queries).sum(1), False
    while (open_ := np.flatnonzero(~done.all(1))).size:
        next_ = np.argsort(done[open_], axis=1, kind="stable")[:, :steps]
        live = ~np.take_along_axis(done[open_], next_, axis=1)
        nodes = np.where(live, near[open_[:, None], next_], 0)
        done[open_[:, None], next_] = True
        found = np.where(live[:, :, None], links[nodes], -1).reshape(len(open_), -1)
        row, column = np.nonzero((found >= 0) & (seen[open_[:, None], found] < 0))
        ids = found[row, column]
        # Of a node met twice in a round, the last place that was written counts.
        seen[open_[row], ids] = column
        once = seen[open_[row], ids] == column
        row, column, ids = row[once], column[once], ids[once]
        square = np.full(found.shape, np.inf)
        square[row, column] = np.square(vectors[ids] - queries[open_[row]]).sum(1)
        all_far = np.concatenate([far[open_], square], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[open_] = np.take_along_axis(all_far, best, axis=1)
        near[open_] = np.take_along_axis(np.concatenate([near[open_], found], axis=1), best, axis=1)
        done[open_] = np.take_along_axis(np.concatenate([done[open_], np.isinf(square)], axis=1), best, axis=1)
    return np.where(np.isinf(far), -1, near), far


def search(graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query, ``width`` near nodes of the graph, nearest first (-1 where it finds fewer)."""
    out = []
    for lo in range(0, len(queries), BLOCK):
        part = queries[lo : lo + BLOCK]
        start = np.zeros(len(part), np.int64)
        for links in graph.layers[:0:-1]:
            start = _beam(graph.vectors, links, part, start, 8)[0][:, 0]
        out.append(_beam(graph.vectors, graph.layers[0], part, start, width)[0])
    return np.concatenate(out) if out else np.empty((0, width), np.int64)


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _index_shard(key: tuple, rows: pa.Table, element: pa.DataType) -> pa.Table:
    graph, order = build(_rows(rows["vector"]))
    rows = rows.take(pa.array(order))
    layers = [links.reshape(-1) for links in graph.layers]
    columns = [
        *(pa.array([k.as_py()], pa.int32()) for k in key),
        pa.array([rows["vector"].combine_chunks().flatten()], pa.list_(element)),
        pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        pa.array([layers], pa.list_(pa.list_(pa.int32()))),
    ]
    return pa.table(columns, ["size", "shard", "vectors", "ids", "layers"])


def index(vectors: DataFrame, ids_each: int, shard_rows: int = 16384) -> DataFrame:
    """One row for each shard of about ``shard_rows`` distinct vectors (vec_id, vector): its graph as flat arrays.

    Equal vectors are one node, which stands for all of them and names the ``ids_each`` smallest ids. Vectors of different
    lengths are in different shards. ``layers`` holds the neighbours, ``2 * LINKS`` for each node in the lowest layer and
    ``LINKS`` in the others.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = vectors.withColumn("place", first).where(F.col("place") <= ids_each).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = materialize(nodes, "distinct_vectors")
    shards = -(-nodes.count() // shard_rows)
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    shard = F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1))).cast("int")
    element = pa.float32() if kind == "float" else pa.float64()
    dealt = nodes.select(F.size("vector").alias("size"), shard.alias("shard"), "vector", "ids").groupBy("size", "shard")
    built = dealt.applyInArrow(lambda key, rows: _index_shard(key, rows, element), f"size int, shard int, vectors array<{kind}>, ids array<array<bigint>>, layers array<array<int>>")
    return materialize(built, "neighbour_graphs")


def _search_shard(key: tuple, graphs: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(graphs) or not len(queries):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
    ids = graphs["ids"].combine_chunks().flatten()
    vectors = graphs["vectors"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
    flat = graphs["layers"].combine_chunks().flatten()
    layers = [flat[i].values.to_numpy().reshape(-1, LINKS if i else 2 * LINKS) for i in range(len(flat))]
    wanted, own = _rows(queries["vector"]), queries["vec_id"].to_numpy()
    near = search(Graph(vectors, layers), wanted, width)[:, : k + 1]
    # A node's ids, less the query's own; one node more than wanted makes up for it.
    sizes, starts, every = np.diff(ids.offsets.to_numpy()), ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py(), ids.flatten().to_numpy()
    query, place = np.nonzero(near >= 0)
    node = near[query, place]
    score = np.sqrt(np.square(vectors[node] - wanted[query]).sum(1))
    query, score = np.repeat(query, sizes[node]), np.repeat(score, sizes[node])
    found = gather(every, starts[node], sizes[node])
    other = found != own[query]
    query, found, score = query[other], found[other], score[other]
    order = np.lexsort((found, score, query))
    query, found, score = query[order], found[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table([pa.array(own[query[best]]), pa.array(found[best]), pa.array(score[best])], names)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, width: int = 256, shard_rows: int = 16384) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` (vec_id, vector) that meets the condition ``queries``.

    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go to
    the smaller ``vec_id``, and there are fewer rows if there are fewer candidates. A larger ``width`` finds more of the
    true neighbours and takes longer.

    Rows without ``vec_id`` and vectors that are null, empty, all zero or hold null or non-finite entries take no part.
    Rows that repeat an id count once, with the smallest of their vectors. Only vectors of equal length are compared.
    Other columns are not read; an empty table gives an empty result.
    """
    sound = "vec_id IS NOT NULL AND exists(vector, c -> c <> 0) AND forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"
    unique = materialize(vectors.where(sound).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    graphs = index(unique, k + 1, shard_rows)
    wanted = unique.where(queries)
    blocks = max(-(-wanted.count() // shard_rows), 1)
    # Every block of queries meets every shard: the queries are a stated part of the rows, and each pair is one bounded task.
    shards = graphs.select(F.col("size").alias("length"), F.col("shard").alias("part"))
    dealt = wanted.withColumn("length", F.size("vector")).withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).join(shards, "length")
    every = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = every.groupBy("size", "shard", "block").cogroup(dealt.groupBy("length", "part", "piece")).applyInArrow(lambda key, left, right: _search_shard(key, left, right, k, width), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest rows of the ``embeddings`` table for every row whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
