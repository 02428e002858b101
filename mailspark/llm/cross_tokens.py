"""Alignment of two tokenizers' tokens over the same texts, and how often id pairs meet.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the same
byte, a group ends; two tokens are linked if their byte ranges overlap. The ends are
intersected by galloping: each end of the shorter list searches the longer one in
steps of 1, 2, 4, ... bytes' places and then by halving.

Neither vocabulary joins text across a single space between two words, so a word is
encoded and aligned once for all its occurrences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailspark.llm.bpe import byte_symbols
from mailspark.llm.flat import gather, ranges, utf8
from mailspark.session import materialize

# A pair of linked ids is one number: the first id in the upper bits, the second in the lower.
SECOND = 20
# Pairs whose counts are sent to every task: the most frequent ones, at most so many.
FREQUENT = 1_000_000
# The split of byte-level vocabularies into words, numbers, marks and white space.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNEVEN = re.compile(r"\s\s|^\s|\s$")
WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, the place of the first of the sorted ``ends`` that is not below it.

    The search begins at ``start``, doubles its step until it has passed the value, and
    halves what lies between. No wanted value is above the last end.
    """
    low, high = start.copy(), np.empty_like(start)
    open_, step = np.arange(len(wanted)), 1
    while len(open_):
        high[open_] = np.minimum(low[open_] + step - 1, len(ends) - 1)
        open_ = open_[ends[high[open_]] < wanted[open_]]
        low[open_] = high[open_] + 1
        step *= 2
    while (apart := np.flatnonzero(low < high)).size:
        middle = (low[apart] + high[apart]) // 2
        below = ends[middle] < wanted[apart]
        low[apart[below]], high[apart[~below]] = middle[below] + 1, middle[~below]
    return low


class Alignment(NamedTuple):
    a_group: np.ndarray  # group of each token of the first tokenizer
    b_group: np.ndarray
    a: np.ndarray  # linked tokens, by their places
    b: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray, a_text: np.ndarray | None = None, b_text: np.ndarray | None = None) -> Alignment:
    """Groups and links of two token lists over the same bytes, given the byte at which each token ends.

    Several texts may stand one after the other; ``a_text`` and ``b_text`` then number each token's text.
    """
    if len(a_ends) > len(b_ends):
        other = align(b_ends, a_ends, b_text, a_text)
        return Alignment(other.b_group, other.a_group, other.b, other.a)
    start = np.zeros(len(a_ends), np.int64) if a_text is None else np.searchsorted(b_text, a_text)
    rank = gallop(b_ends, a_ends, start)
    common = b_ends[rank] == a_ends if len(a_ends) else np.empty(0, bool)
    first = np.append(0, rank + common)[:-1]
    lengths = rank - first + 1
    closes = np.zeros(len(b_ends), bool)
    closes[rank[common]] = True
    group = lambda ends: np.cumsum(ends) - ends
    return Alignment(group(common), group(closes), np.repeat(np.arange(len(a_ends)), lengths), gather(np.arange(len(b_ends)), first, lengths))


class Tokens(NamedTuple):
    """The bytes of each id, and its number as text before each mark that may follow."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    labels: dict[str, np.ndarray]

    @classmethod
    def of(cls, tokens: list[bytes], marks: str) -> Tokens:
        lengths = np.array([len(t) for t in tokens])
        labels = {m: np.array([f"{i}{m}" for i in range(len(tokens))], object) for m in marks}
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths, labels)


class Pair:
    """A byte-level vocabulary and a sentence-piece model, with a memory of the words seen."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        as_byte = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["id"] for t in spec["added_tokens"]}
        known = {i: bytes(as_byte[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
        self.words_first = tiktoken.Encoding("words", pat_str=PARTS, mergeable_ranks={t: i for i, t in known.items()}, special_tokens={})
        self.whole_first = Tokenizer.from_file(byte_vocabulary)
        self.whole_first.encode_special_tokens = True
        self.whole_first.no_truncation()
        self.whole_first.no_padding()
        self.first = Tokens.of([known.get(i, b"") for i in range(max(known) + 1)], ",|")
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        raw = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.second = Tokens.of(raw, ",;\n")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.links, self.facts = np.empty(0, np.int64), np.empty((0, 5), np.int64)

    def _first_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the first vocabulary for all words (each after a space), and each id's word.

        Even words are encoded in one call; white space that meets white space depends on
        what follows, and such a word goes through the ``tokenizers`` library by itself.
        """
        sizes = np.array([len(w.encode()) + 1 for w in words])
        odd = np.array([not w or UNEVEN.search(w) is not None for w in words])
        even = np.flatnonzero(~odd)
        ids = np.array(self.words_first.encode_ordinary("".join(f" {words[i]}" for i in even)), np.int64)
        word = even[np.searchsorted(np.cumsum(sizes[even]), np.cumsum(self.first.lengths[ids]), "left")]
        alone = [self.whole_first.encode(f" {words[i]}", add_special_tokens=False).ids for i in np.flatnonzero(odd)]
        ids = np.concatenate([ids, *(np.array(x, np.int64) for x in alone)])
        word = np.append(word, np.repeat(np.flatnonzero(odd), [len(x) for x in alone]))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def _learn(self, words: list[str]) -> None:
        """Encode and align new words; a word that the second tokenizer does not give back is marked."""
        a, a_word = self._first_ids(words)
        lists = self.model.encode(words, num_threads=1)
        counts = np.array([len(x) for x in lists])
        b, b_word = np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), np.repeat(np.arange(len(words)), counts)
        n = len(words)
        given = np.bincount(a_word, self.first.lengths[a], n).astype(np.int64)
        whole = np.bincount(b_word, self.second.lengths[b], n).astype(np.int64) == given
        a, a_word, b, b_word = a[whole[a_word]], a_word[whole[a_word]], b[whole[b_word]], b_word[whole[b_word]]
        same = gather(self.first.data, self.first.starts[a], self.first.lengths[a]) == gather(self.second.data, self.second.starts[b], self.second.lengths[b])
        changed = np.repeat(np.arange(n), given * whole)[~same]
        if len(changed):
            whole[changed] = False
            a, a_word, b, b_word = a[whole[a_word]], a_word[whole[a_word]], b[whole[b_word]], b_word[whole[b_word]]
        found = align(np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b]), a_word, b_word)
        link_word = a_word[found.a]
        n_a, n_b, n_links = (np.bincount(x, minlength=n) for x in (a_word, b_word, link_word))
        last_a, last_b = np.append(np.diff(found.a_group), 1) > 0, np.append(np.diff(found.b_group), 1) > 0
        n_groups = np.bincount(a_word[last_a[: len(a)]], minlength=n)
        # Text of the groups: a group's first ids stand before its second ones.
        text = np.empty(len(a) + len(b), object)
        b_before = np.append(0, np.flatnonzero(last_b[: len(b)]) + 1)
        a_before = np.flatnonzero(last_a[: len(a)]) + 1
        text[np.arange(len(a)) + b_before[found.a_group]] = np.where(last_a[: len(a)], self.first.labels["|"][a], self.first.labels[","][a])
        ends = np.append(b_word[1:] != b_word[:-1], True)[: len(b)]
        marks = np.where(ends, self.second.labels["\n"][b], np.where(last_b[: len(b)], self.second.labels[";"][b], self.second.labels[","][b]))
        text[np.arange(len(b)) + a_before[found.b_group]] = marks
        lines = iter("".join(text).split("\n"))
        self.groups += [next(lines) if w else "" for w in n_a > 0]
        starts = len(self.links) + np.cumsum(n_links) - n_links
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, n_groups, n_links, np.where(whole, starts, -1)], axis=1)])
        self.links = np.append(self.links, a[found.a] << SECOND | b[found.b])

    def texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: token, group and link counts, its groups as text, and its number of distinct linked pairs.

        Then the distinct pairs of all texts in one array, and how many links each has.
        """
        if len(self.numbers) > 300_000 or len(self.links) > 5_000_000:
            self.forget()
        numbers, known, used = self.numbers, len(self.numbers), []
        for text in texts:
            words = text.split(" ") if text and UNEVEN.search(text) is None else [w[1:] for w in WORD_STARTS.split(f" {text}")] if text else []
            used.append([numbers.setdefault(w, len(numbers)) for w in words])
        if new := list(islice(numbers, known, None)):
            self._learn(new)
        sizes = np.array([len(u) for u in used])
        text_of = np.repeat(np.arange(len(texts)), sizes)
        flat = np.fromiter(chain.from_iterable(used), np.int64, sizes.sum())
        lost = np.zeros(len(texts), bool)
        lost[text_of[self.facts[flat, 4] < 0]] = True
        flat, text_of = flat[~lost[text_of]], text_of[~lost[text_of]]
        facts = self.facts[flat]
        before = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(facts[:, :4], axis=0)])
        ends = np.cumsum(np.where(lost, 0, sizes))
        totals = before[ends] - before[np.append(0, ends)[:-1]]
        groups = [";".join([self.groups[w] for w in u]) if not x else "" for u, x in zip(used, lost, strict=True)]
        keys = gather(self.links, facts[:, 4], facts[:, 3]) | np.repeat(text_of, facts[:, 3]) << 2 * SECOND
        pairs, times = np.unique(keys, return_counts=True)
        return totals, groups, np.bincount(pairs >> 2 * SECOND, minlength=len(texts)), pairs & (1 << 2 * SECOND) - 1, times


@lru_cache(maxsize=2)
def _load(byte_vocabulary: str, piece_model: str) -> Pair:
    return Pair(byte_vocabulary, piece_model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def aligned(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Tokens of both vocabularies, aligned, for each row of ``docs`` (doc_id, text).

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links; ``groups``
    holds the ids as ``a1,a2|b1;a3|b2,b3``; ``pairs`` and ``times`` list the distinct linked
    id pairs and their links. ``row`` numbers the rows, since ids may repeat. Texts that are
    null or empty, or that a tokenizer does not give back byte for byte, have no tokens.
    Other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = _load(byte_vocabulary, piece_model), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for lo, hi in ranges(utf8(texts)[1]):
                totals, groups, sizes, pairs, times = both.texts(texts.slice(lo, hi - lo).to_pylist())
                columns = [pa.array(np.arange(row, row + hi - lo)), batch.column(0).slice(lo, hi - lo), *map(pa.array, totals.T.copy()), pa.array(groups, pa.string())]
                yield pa.record_batch([*columns, _lists(sizes, pa.array(pairs)), _lists(sizes, pa.array(times, pa.int32()))], ["row", "doc_id", *COUNTS, "groups", "pairs", "times"])
                row += hi - lo

    return docs.select("doc_id", "text").mapInArrow(run, f"row long, doc_id long, {' long, '.join(COUNTS)} long, groups string, pairs array<long>, times array<int>")


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, documents = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.record_batch([pa.array(pairs), pa.array(documents)], ["pair", "documents"])


def pair_counts(rows: DataFrame) -> DataFrame:
    """``pair``, and the number of ``documents`` (rows of ``aligned``) that hold it linked."""
    return rows.select("pairs").mapInArrow(_distinct, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent pairs, down to the lowest power of two at which they are at most ``FREQUENT``."""
    steps = counts.groupBy(F.floor(F.log2("documents")).alias("step")).count().collect()  # at most 63 rows
    least, total = 62, 0
    for step, n in sorted(steps, reverse=True):
        total += n
        if total > FREQUENT:
            break
        least = step
    return counts.where(F.col("documents") >= 2**least)


def _look_up(batches: Iterable[pa.RecordBatch], frequent, best) -> Iterator[pa.RecordBatch]:
    (keys, documents), best_of = frequent.value, best.value
    for batch in batches:
        lists = batch.column(1)
        sizes, pairs, times = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1) if len(keys) else np.zeros(len(pairs), np.int64)
        known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
        held = np.where(known, documents[at], 0) if len(keys) else at
        ends = np.append(0, np.cumsum(sizes))
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[ends])
        rare = pa.StructArray.from_arrays([pa.array(pairs[~known]), pa.array(times[~known])], ["pair", "times"])
        columns = [pa.array(total(known * times * (held == best_of[pairs >> SECOND]))), pa.array(total(held * times)), _lists(total(~known), rare)]
        yield pa.record_batch([batch.column(0), *columns], ["row", "n_best", "count_sum", "rare"])


def pair_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """For each row of ``aligned``: ``n_best``, its links whose pair is the most frequent one of the first id, and
    ``count_sum``, the sum of its links' counts.

    Counts of the most frequent pairs, ``FREQUENT`` at most, go to every task; rarer pairs are joined with their counts.
    The best count of each id of the first vocabulary is as bounded as that vocabulary.
    """
    sc = rows.sparkSession.sparkContext
    table = _frequent(counts).orderBy("pair").toPandas()
    top = counts.groupBy(F.shiftright("pair", SECOND).alias("a")).agg(F.max("documents").alias("best"))
    tops = top.toPandas()
    best = np.zeros(1 << SECOND, np.int64)
    best[tops["a"].to_numpy(np.int64)] = tops["best"]
    frequent = (table["pair"].to_numpy(np.int64), table["documents"].to_numpy(np.int64))
    found = rows.select("row", "pairs", "times").mapInArrow(
        partial(_look_up, frequent=sc.broadcast(frequent), best=sc.broadcast(best)), "row long, n_best long, count_sum long, rare array<struct<pair: long, times: int>>"
    )
    found = materialize(found, "pair_scores")
    rare = found.select("row", F.inline("rare")).join(counts, "pair").withColumn("a", F.shiftright("pair", SECOND))
    hit = F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)
    rest = rare.join(F.broadcast(top), "a").select("row", hit.cast("long").alias("n_best"), (F.col("documents") * F.col("times")).alias("count_sum"))
    return found.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_digests(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Counts of each row of ``docs``, a digest of its groups (none without tokens), and its ``pair_scores``."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned(docs, byte_vocabulary, piece_model)
    rows = materialize(rows.select("row", "doc_id", *COUNTS, digest.alias("groups_sha256"), "pairs", "times"), "aligned")
    counts = materialize(pair_counts(rows), "pair_counts")
    return rows.join(pair_scores(rows, counts), "row").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """``alignment_digests`` of the ``documents`` table for the two vocabularies in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return alignment_digests(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
