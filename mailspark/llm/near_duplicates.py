"""Near-duplicate groups of documents by min-max hashing.

A document is its set of distinct shingles, runs of a few words. Each hash permutation gives
two signature values, the smallest and the largest hash, so half the hashing buys
the same signature. Documents that agree on a band of values meet in a bucket; links
are confirmed on the full sets.

Copies form large groups, and a common text fills its buckets with them. So equal
sets count once, and a bucket is never expanded into all of its pairs: members are
compared with the bucket's most central members first, and whoever is connected
by then needs no further comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators.components import components
from mailspark.llm.flat import mix, of_texts
from mailspark.session import fresh_path, materialize

# At a similarity of 0.8, 36 bands of 6 values miss a pair twice in 100,000.
BANDS, ROWS = 36, 6
# One bit of each signature value. Sets that share 80% agree on nine tenths of these bits;
# with fewer than LEAST_BITS, six standard deviations off, a pair is not compared further.
SAMPLED = [f"sampled_{i}" for i in range(4)]
# Each shingle flips one of these bits. Where two sets' bits differ, so do the sets, and sets
# that share 80% differ in a ninth of their summed sizes at most. This filter loses nothing.
FLIPPED = [f"flipped_{i}" for i in range(8)]
SKETCH = SAMPLED + FLIPPED
LEAST_BITS = int(0.9 * BANDS * ROWS - 6 * (0.09 * BANDS * ROWS) ** 0.5)
_FACTORS = mix(np.arange(1000, 1000 + BANDS * ROWS // 2, dtype=np.uint64)) | np.uint64(1)


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words of a text; a shorter text is one shingle."""
    n = max(len(hashes) - width + 1, 1)
    joined = hashes[:n]
    for k in range(1, min(width, len(hashes))):
        joined = mix(joined * np.uint64(3) + hashes[k : k + n])
    return np.unique(joined)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for lo, hi, hashes, first in of_texts(column):
        yield lo, hi, [_shingles(hashes[a:b], width) for a, b in zip(first[:-1], first[1:], strict=True)]


def _signatures(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, two checksums of the set, the bit sketches, and the key of each band."""
    names = ["doc_id", "n_shingles", "sum_a", "sum_b", *SKETCH, "bands"]
    for batch in batches:
        for lo, hi, sets in _sets(batch.column(1), width):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            sums, keys = np.zeros((2, hi - lo), np.uint64), np.zeros((hi - lo, BANDS), np.uint64)
            sketch = np.zeros((hi - lo, 8 * len(SKETCH)), np.uint8)
            if len(full):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                sums[0, full], sums[1, full] = np.add.reduceat(flat, starts), np.add.reduceat(mix(flat), starts)
                values = np.empty((len(_FACTORS), 2, len(full)), np.uint64)
                hashed = np.empty_like(flat)
                for k, factor in enumerate(_FACTORS):
                    np.multiply(flat, factor, out=hashed)
                    values[k, 0], values[k, 1] = np.minimum.reduceat(hashed, starts), np.maximum.reduceat(hashed, starts)
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], (BANDS, len(full)))
                for part in values.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
                    band = mix(band ^ part)
                keys[full] = band.T
                bits = np.packbits((values.reshape(BANDS * ROWS, -1) >> np.uint64(9) & np.uint64(1)).astype(bool), axis=0)
                sketch[full, : len(bits)] = bits.T
                wide = 64 * len(FLIPPED)
                place = np.repeat(np.arange(hi - lo), sizes) * wide + (flat % np.uint64(wide)).astype(np.int64)
                odd = np.bincount(place, minlength=(hi - lo) * wide) % 2 == 1
                sketch[:, 8 * len(SAMPLED) :] = np.packbits(odd.reshape(-1, wide), axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            columns = [batch.column(0).slice(lo, hi - lo), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), *map(pa.array, sketch.view(np.int64).T), lists]
            yield pa.record_batch(columns, names)


def _full_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, sets in _sets(batch.column(1), width):
            lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), lists], ["doc_id", "shingles"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets share at least 80% of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(100 * shared >= 80 * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _connect(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) over all links between members (bucket, id, weight) of a bucket.

    The first round compares one centre of each bucket with all members, later rounds up
    to 8, 64, ... further ones with those that are not connected to them yet and whose size
    and sketches do not rule out that they share 80%. A centre leaves its bucket, since every link that
    it has there is known; a bucket ends when one component is left.
    """
    spark = members.sparkSession
    roots = spark.range(0).select(F.col("id").alias("node"), F.col("id").alias("root"))
    salts = 1
    while True:
        placed = members.join(roots, members["id"] == roots["node"], "left")
        placed = placed.select("bucket", "id", "size", *SKETCH, "weight", F.coalesce("root", "id").alias("root"))
        spread = placed.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("bucket")
        live = materialize(placed.join(spread, "bucket").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts))), "members")
        if live.isEmpty():
            return roots
        best = live.groupBy("bucket", "salt").agg(F.max(F.struct("weight", "id", "root", "size", *SKETCH)).alias("c"))
        centres = best.select("bucket", F.col("c.id").alias("centre"), *[F.col(f"c.{c}").alias(f"centre_{c}") for c in ["root", "size", *SKETCH]])
        centres = materialize(centres, "centres")
        sampled, flipped = (" + ".join(f"bit_count({c} ^ centre_{c})" for c in names) for names in (SAMPLED, FLIPPED))
        near = f"100 * least(size, centre_size) >= 80 * greatest(size, centre_size) AND {sampled} <= {BANDS * ROWS - LEAST_BITS}"
        met = (live["bucket"] == centres["bucket"]) & F.expr(f"root <> centre_root AND {near} AND 9 * ({flipped}) <= size + centre_size")
        pairs = live.join(centres, met).select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
        links = _links(pairs, sets).union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(links)
        members = live.join(centres, (live["bucket"] == centres["bucket"]) & (live["id"] == centres["centre"]), "left_anti").select("bucket", "id", "size", *SKETCH, "weight")
        salts *= 8


def group(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (doc_id, text).

    Documents are linked if they share 80% of their shingles of ``width`` words.
    The component is named by its smallest ``doc_id``. Texts without words, null ones
    included, are alone. Rows that repeat a ``doc_id`` count as one document and
    share their component; a row without ``doc_id`` is in none (null). Other columns
    are not read. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    rows = materialize(texts.mapInArrow(partial(_signatures, width=width), "doc_id long, n_shingles long, sum_a long, sum_b long, " + " long, ".join(SKETCH) + " long, bands array<long>"), "signatures")
    full = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["n_shingles", "sum_a", "sum_b"]
    first = materialize(full.groupBy(*key).agg(F.min("doc_id").alias("first")), "first_copies")
    copies = full.select("doc_id", *key).join(first, key).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # One row for each distinct set, under its smallest id.
    alone = full.join(first, [*(full[k] == first[k] for k in key), full["doc_id"] == first["first"]], "left_semi")
    banded = alone.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(banded.join(shared, "bucket"), "buckets")
    weights = met.groupBy("id").agg(F.sum("n").alias("weight"))
    wanted = texts.join(weights.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    found = wanted.mapInArrow(partial(_full_sets, width=width), "doc_id long, shingles array<long>")
    sets = materialize(found.dropDuplicates(["doc_id"]), "shingles")
    traits = alone.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), *SKETCH).join(weights, "id")
    near = _connect(materialize(met.join(traits, "id").select("bucket", "id", "size", *SKETCH, "weight"), "members"), sets)
    roots = components(near.select(F.col("node").alias("a"), F.col("root").alias("b")).union(copies))
    return rows.join(roots, rows["doc_id"] == roots["node"], "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def is_first() -> Column:
    """Whether a row of ``group`` is the one that its group keeps; rows without an id stay."""
    return F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))


def keep_first(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    Each row is a document of its own, even where rows repeat a ``doc_id``: a row goes only if
    its own text resembles that of a row before it. Rows without ``doc_id`` stay.

    The texts are dealt out once, into a table in buckets; the comparison and the removal both
    read it bucket by bucket and move only row numbers.
    """
    spark = docs.sparkSession
    row = max(docs.columns, key=len) + "_"  # longer than any other name, so it is none of them
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"texts_{uuid.uuid4().hex}"
    numbered = docs.withColumn(row, F.monotonically_increasing_id()).repartition(buckets, row)
    numbered.write.bucketBy(buckets, row).option("path", fresh_path(spark, "texts")).saveAsTable(table)
    numbered = spark.table(table)
    groups = group(numbered.where("doc_id IS NOT NULL").select(F.col(row).alias("doc_id"), "text"), width)
    copies = materialize(groups.where(~is_first()).select(F.col("doc_id").alias(row)), "copies")
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table, by two-word shingles."""
    return group(spark.read.parquet(f"{base}/documents.parquet"), width=2).withColumn("kept", is_first())
