"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Merging runs in rounds over many words at once: the symbols of all distinct
words of a row range lie in one flat array, every neighbouring pair is looked
up by binary search over the sorted merge keys, and each word merges its
lowest-ranked pair. Words that have no pair left drop out of the array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.llm.flat import ranges, utf8

NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary whose last symbol of each word carries an end mark.

    Texts are composed (NFC) and lower-cased, white space is dropped, and
    special tokens written out in a text stand for themselves, as in the
    ``tokenizers`` library without added special tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges, end = spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = vocab | self.special
        self.pieces = np.empty(max(ids.values()) + 1, object)
        for token, i in ids.items():
            self.pieces[i] = token
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        # Unicode white space; the control characters 0x1C-0x1F are not part of it.
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def words(self, text: str) -> list[str]:
        if "<|" in text:
            out = []
            for i, part in enumerate(self.marks.split(text)):
                out += [part] if i % 2 else self._plain(part)
            return out
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # Each letter is lowered by itself: a closing sigma has no form of its own here.
        return self.split.findall(normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word.

        Special tokens are recognised by their text; a split word never equals one.
        """
        data, offsets = utf8(pa.array(words, pa.string()))
        sizes = np.diff(offsets)
        symbols = self.inner[data[offsets[0] : offsets[-1]]]
        symbols[np.cumsum(sizes) - 1] = self.last[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = best < NO_RANK
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hit = np.flatnonzero(open_ & (rank == best))
            # In a run of overlapping pairs, such as in "aaa", the first, third, ... merge.
            first = np.append(True, np.diff(hit) > 1)[: len(hit)]
            run = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0)) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            open_[hit + 1] = False
            symbols, word = symbols[open_], word[open_]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        numbers: dict[str, int] = {}
        found, counts = [], []
        for text in texts:
            words = self.words(text)
            found += [numbers.setdefault(w, len(numbers)) for w in words]
            counts.append(len(words))
        if not numbers:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        words = list(numbers)
        ids, sizes = self.merge(words)
        at = np.cumsum(sizes) - sizes
        for mark, i in self.special.items():
            if mark in numbers:
                k = numbers[mark]
                ids[at[k]], sizes[k] = i, 1
        use = np.array(found, np.int64)
        length = sizes[use]
        ends = np.cumsum(length)
        flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[use] - ends + length, length)]
        total = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return flat.astype(np.int32), np.diff(total)

    def decode(self, ids: np.ndarray) -> str:
        """The ids' tokens joined by one space, which is what this vocabulary's missing decoder means."""
        return " ".join(self.pieces[ids])


@lru_cache(maxsize=4)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the token ids (array<int>) of each whole text.

    A null or empty text has no ids. Rows are encoded one by one, so repeated
    rows and ids give repeated results; other columns are not read.
    ``vocabulary`` is a path that every executor can open.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for lo, hi in ranges(utf8(texts)[1], 4 << 20):
                ids, sizes = bpe.encode(texts.slice(lo, hi - lo).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the text that the ids stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            lists = batch.column(1)
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            for lo, hi in ranges(at.astype(np.int64), 1 << 20):
                texts = [bpe.decode(ids[a:b]) for a, b in zip(at[lo:hi], at[lo + 1 : hi + 1], strict=True)]
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), lists.slice(lo, hi - lo), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``encode`` and ``decode`` in one pass, so that a task needs one Python worker for both."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for lo, hi in ranges(utf8(texts)[1]):
                ids, sizes = bpe.encode(texts.slice(lo, hi - lo).to_pylist())
                ends = np.append(0, np.cumsum(sizes))
                decoded = [bpe.decode(ids[a:b]) for a, b in pairwise(ends)]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(docs, vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_bpe_digests(spark: SparkSession, base: str) -> DataFrame:
    """``digests`` of the ``documents`` table under the word vocabulary in ``TOKENIZER_DIR``."""
    return digests(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
