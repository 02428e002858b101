"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Few texts are labelled, and a text without a toxic label may still be toxic. The
classifier therefore never sees a negative label: it minimises the risk of
non-negative positive-unlabelled learning, in which the share of toxic texts
(the class prior) corrects the loss on unlabelled text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mailspark.llm.flat import MARKS, of_texts

SLOTS = np.int64(1 << 20)


class Model(NamedTuple):
    words: np.ndarray  # hashes of the telling words, in order
    weights: np.ndarray
    bias: float


def _hashed(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for lo, hi, hashes, first in of_texts(column, MARKS):
        yield lo, hi, (hashes >> np.uint64(1)).astype(np.int64), first


def _word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, as hashes."""
    for batch in batches:
        for lo, hi, hashes, first in _hashed(batch.column(1)):
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(sets, pa.list_(pa.int64()))], ["toxic", "words"])


def _risk_step(z: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Gradient of the non-negative risk by each text's logit, under the logistic loss."""
    up = 1 / (1 + np.exp(-z))
    n_toxic, n_rest = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    as_clean = np.logaddexp(0, z)
    clean_risk = as_clean[~toxic].sum() / n_rest - prior * as_clean[toxic].sum() / n_toxic
    clean_step = np.where(toxic, -prior * up / n_toxic, up / n_rest)
    if clean_risk < 0:  # the model has begun to memorise: step back
        return -clean_step
    return np.where(toxic, prior * (up - 1) / n_toxic, 0) + clean_step


def fit(words: list[np.ndarray], toxic: np.ndarray, prior: float, surprise: float = 5.0, steps: int = 400, decay: float = 1e-5) -> Model:
    """Fit one weight for each telling word by Adam.

    A word tells when its share of confirmed toxic texts exceeds its share of the
    unlabelled ones by ``surprise`` standard errors, and when by the prior at least
    a quarter of the texts that hold it are toxic. With a million rare words and many
    common ones to choose from, the others would only let the model memorise its sample.
    """
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    known, word = np.unique(np.concatenate([np.empty(0, np.int64), *words]), return_inverse=True)
    n_toxic, n_rest = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    in_toxic = np.bincount(word[toxic[row]], minlength=len(known))
    in_rest = np.bincount(word[~toxic[row]], minlength=len(known))
    share = (in_toxic + in_rest + 1) / (n_toxic + n_rest)
    error = np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / n_toxic + 1 / n_rest))
    of_toxic, of_rest = in_toxic / n_toxic, in_rest / n_rest
    used = np.flatnonzero((in_toxic >= 3) & (of_toxic - of_rest > surprise * error) & (4 * prior * of_toxic > of_rest))
    place = np.full(len(known), -1)
    place[used] = np.arange(len(used))
    held = place[word] >= 0
    row, column = row[held], place[word[held]]
    values, m, v = np.zeros(len(used) + 1), 0.0, 0.0
    values[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        z = np.bincount(row, values[column], minlength=len(words)) + values[-1]
        g = _risk_step(z, toxic, prior)
        g = np.append(np.bincount(column, g[row], minlength=len(used)), g.sum())
        g[:-1] += decay * values[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        values -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return Model(known[used], values[:-1], float(values[-1]))


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2_000, plain_rows: int = 6_000) -> Model:
    """Fit on a bounded sample: at most ``toxic_rows`` confirmed texts and ``plain_rows`` unlabelled ones.

    The prior is the toxic share of all labelled rows. The samples are the
    ids of smallest hash; their number bounds both the join's small side and
    what the driver receives. Without any confirmed text, every score is the prior's.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    prior = min(max(share or 0.0, 1e-3), 0.5)
    chosen = lambda ids, n: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    confirmed = chosen(known.where("toxic = 1"), toxic_rows).withColumn("toxic", F.lit(1))
    # The risk needs unlabelled text as it comes, so confirmed texts may be drawn here again.
    rest = chosen(docs.where("doc_id IS NOT NULL"), plain_rows)
    sample = confirmed.unionByName(rest.withColumn("toxic", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    table = texts.mapInArrow(_word_sets, "toxic int, words array<long>").toArrow()
    sets = table.column("words").combine_chunks()
    at, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
    toxic = table.column("toxic").to_numpy() == 1
    if not toxic.any():
        return Model(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    return fit([flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], toxic, prior)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), read from the words of the whole text.

    A null or empty text gets the score of the bias alone. Every other column
    passes through; one already named ``toxicity`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "toxicity"]
    text = next(i for i, c in enumerate(kept) if c == "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(SLOTS, bool)
        maybe[model.words % SLOTS] = True
        for batch in batches:
            out = np.zeros(len(batch))
            for lo, hi, hashes, first in _hashed(batch.column(text)):
                row = np.repeat(np.arange(lo, hi), np.diff(first))
                hit = np.flatnonzero(maybe[hashes % SLOTS])
                at = np.searchsorted(model.words, hashes[hit])
                same = model.words[np.minimum(at, len(model.words) - 1)] == hashes[hit] if len(hit) else hit
                pairs = np.unique(row[hit[same]] * len(model.words) + at[same]) if len(hit) else hit
                np.add.at(out, pairs // max(len(model.words), 1), model.weights[pairs % max(len(model.words), 1)])
            out = 1 / (1 + np.exp(-np.clip(out + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "toxicity"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` with a toxicity under one half, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score(rows, model).where("toxicity < 0.5").select("row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def table_model(spark: SparkSession, base: str) -> Model:
    """The model that the labelled rows outside the held-out fifth give."""
    docs = spark.read.parquet(f"{base}/documents.parquet").where(~held_out())
    return train(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out()))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, and which rows are held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = score(docs, table_model(spark, base))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
