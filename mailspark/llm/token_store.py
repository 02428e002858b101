"""Token ids of a corpus in grammar-compressed Parquet files with random access.

Documents are tokenized in ascending ``doc_id`` order, each closed by an end id.
The ids of a few hundred documents make a block. Re-Pair shortens it: rounds that
replace frequent pairs of neighbouring ids by new symbols. A block row holds the
pair behind every new symbol and the length that each symbol expands to, so any
document can be read without expanding the others.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from mailspark.llm.bpe import byte_symbols
from mailspark.llm.flat import gather, ranges, utf8
from mailspark.session import checkpoint_dir

END = 0
BLOCK_IDS = 1 << 20
FIRST_SYMBOL = 1 << 20  # new symbols are numbered from here, above any vocabulary's ids
BLOCK = "part int, before long, doc_ids array<long>, lengths array<int>, pairs array<int>, spans array<int>, symbols array<int>"

STOP = "\ud800"  # closes a text; no text can hold it
CLOSE, GAP, BLANK, LETTER, NUMBER, OTHER, UNKNOWN = range(7)  # kinds of characters, white space first
SYMBOLS = np.array([ord(s) for s in byte_symbols()], np.uint16)  # of each byte in byte-level vocabularies


class Grammar(NamedTuple):
    pairs: np.ndarray  # left and right part of each new symbol
    spans: np.ndarray  # ids that each new symbol expands to
    symbols: np.ndarray


def compress(ids: np.ndarray, least: int = 16) -> Grammar:
    """Re-Pair in rounds, until no pair occurs ``least`` times: each takes every pair at least a sixteenth as frequent as the most frequent one."""
    symbols, pairs, spans = ids.astype("<i4"), [np.empty((0, 2), np.int32)], np.empty(0, np.int32)
    slot = lambda k: (k * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).view(np.int64)
    table = np.full(1 << 20, -1, np.int32)
    # Where a pair may be frequent. Old pairs only get rarer, so a rare one is not counted again.
    live = np.arange(len(symbols) - 1)
    while len(live) >= least:
        # A symbol and the one after it, read as one number.
        keys = np.ndarray(len(symbols) - 1, "<u8", symbols, strides=(4,))[live]
        ranked = np.sort(keys)
        often = ranked[least - 1 :][ranked[least - 1 :] == ranked[: len(ranked) - least + 1]]
        if not len(often):
            break
        edges = np.flatnonzero(np.append(True, often[1:] != often[:-1]))
        known, counts = often[edges], np.diff(edges, append=len(often)) + least - 1
        order = np.argsort(counts >= counts.max() // 16, kind="stable")
        known, first = known[order], np.count_nonzero(counts < counts.max() // 16)
        slots = slot(known)
        table[slots] = np.arange(len(known))  # of pairs in one slot, the others wait for a later round
        at = table[slot(keys)]
        table[slots] = -1
        again = np.zeros(len(symbols), bool)
        again[live] = at >= 0
        hit = np.flatnonzero(at >= first)
        hit = hit[known[at[hit]] == keys[hit]]
        at, hit = at[hit], live[hit]
        # Of overlapping pairs, the first, third, ... are replaced.
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, hit, 0))
        odd = (hit - run) % 2 == 0
        at, hit = at[odd], hit[odd]
        used = np.zeros(len(known), bool)
        used[at] = True
        pair = known[used].view("<i4").reshape(-1, 2)
        span = np.where(pair < FIRST_SYMBOL, 1, np.append(spans, 1)[np.maximum(pair - FIRST_SYMBOL, -1)]).sum(1)
        symbols[hit] = (FIRST_SYMBOL + len(spans) - 1 + np.cumsum(used))[at]
        again[hit] = again[np.maximum(hit - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[hit + 1] = False
        symbols, spans = symbols[kept], np.append(spans, span)
        live = np.flatnonzero(again[kept][:-1])
        pairs.append(pair)
    return Grammar(np.concatenate(pairs).reshape(-1), spans.astype(np.int32), symbols)


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of the block that ``grammar`` stands for."""
    lengths = np.ones(len(grammar.symbols), np.int64)
    new = grammar.symbols >= FIRST_SYMBOL
    lengths[new] = grammar.spans[grammar.symbols[new] - FIRST_SYMBOL]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.int32)
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    # What the new symbols stand for, one after the other.
    pairs, parts = grammar.pairs.reshape(-1, 2), np.arange(FIRST_SYMBOL, FIRST_SYMBOL + len(grammar.spans), dtype=np.int32)
    while (wide := parts >= FIRST_SYMBOL).any():
        at = np.flatnonzero(wide) + np.arange(wide.sum())
        left, right = pairs[parts[wide] - FIRST_SYMBOL].T
        parts = np.repeat(parts, 1 + wide)
        parts[at], parts[at + 1] = left, right
    begin, new, lengths = int(ends[lo] - lengths[lo]), grammar.symbols[lo:hi][new[lo:hi]] - FIRST_SYMBOL, lengths[lo:hi]
    ids = np.repeat(grammar.symbols[lo:hi], lengths)
    at = np.flatnonzero(ids >= FIRST_SYMBOL)
    ids[at] = gather(parts, (np.cumsum(grammar.spans) - grammar.spans)[new], grammar.spans[new])
    return ids[start - begin : stop - begin]


class Encoder:
    """The ``tokenizers`` library with a memory for words.

    Byte-level vocabularies part a text by the kinds of its characters: words are runs of
    letters, of numbers or of other characters, each with a space before it, and white space.
    That is done here for many texts at once; each new word then goes to the library's merges.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.part = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.kinds[[ord(STOP), ord(" ")]] = CLOSE, BLANK
        # The same model, for words that are parted and written in byte symbols already.
        spec = json.loads(self.tokenizer.to_str())["model"]
        merges = [tuple(pair) for pair in spec["merges"]]
        # It seldom meets a word twice, so the library's own cache would only cost time.
        self.model = Tokenizer(BPE(spec["vocab"], merges, cache_capacity=0, ignore_merges=spec["ignore_merges"]))
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.model.get_vocab().items():
            self.widths[i] = len(token)
        self.forget()

    def forget(self) -> None:
        # A word that is asked for the first time gets the next number.
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.starts, self.lengths = np.array([END], np.int32), np.array([self.numbers[STOP.encode("utf-8", "surrogatepass")]]), np.ones(1, np.int64)

    def _kind(self, character: str) -> int:
        """What the library takes a character for: it joins those of its kind."""
        return next((kind for kind, like in ((LETTER, "a"), (NUMBER, "1"), (OTHER, ".")) if len(self.part(like + character)) == 1), GAP)

    def _words(self, text: str) -> pa.Array:
        """The words of texts that each end in ``STOP``, which is a word of its own."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[points]
        if kinds.max() == UNKNOWN:
            for point in np.unique(points[kinds == UNKNOWN]):
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        first = np.ones(len(points), bool)
        np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
        first[1:] &= kinds[:-1] != BLANK
        # Of white space before a word, the last character stands apart from the others.
        white = kinds <= BLANK
        inner = np.flatnonzero(white[1:] & white[:-1]) + 1
        first[inner] = ~white.take(inner + 1, mode="clip")
        stops = np.flatnonzero(kinds == CLOSE)
        first[stops] = first[stops[:-1] + 1] = True
        # An apostrophe that begins a word takes one of these endings and no more.
        marks = np.flatnonzero(points == ord("'"))
        marks = marks[first[marks]]
        one, two = points[marks + 1], points.take(marks + 2, mode="clip")
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            at = marks[(one == ord(ending[0])) & ((len(ending) == 1) | (two == ord(ending[-1])))]
            first[at + 1], first[at + 1 + len(ending)] = False, True
        data = text.encode("utf-8", "surrogatepass")
        begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[first]
        offsets = np.append(begins, len(data)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def _learn(self, words: pa.Array) -> None:
        """Encode new words and keep their ids."""
        data, offsets = utf8(words)
        symbols = np.insert(SYMBOLS[data[offsets[0] : offsets[-1]]], offsets[1:-1] - offsets[0], ord(" "))
        ids = np.array(self.model.encode_batch_fast([symbols.tobytes().decode("utf-16-le")], add_special_tokens=False)[0].ids, np.int32)
        # The ids of a word are those that fill its bytes.
        stops = np.searchsorted(np.cumsum(self.widths[ids]), offsets[1:] - offsets[0]) + 1
        lengths = np.diff(stops, prepend=0)
        self.starts, self.lengths = np.append(self.starts, len(self.ids) + stops - lengths), np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text closed by the end id, and each text's number of ids."""
        if len(self.numbers) > 1_600_000:
            self.forget()
        joined, whole = STOP.join([*texts, ""]), []
        if any(s in joined for s in self.special):
            whole = [i for i, text in enumerate(texts) if any(s in text for s in self.special)]
            joined = STOP.join([*("" if any(s in text for s in self.special) else text for text in texts), ""])
        words, known = self._words(joined).dictionary_encode(), len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words.dictionary.to_numpy(zero_copy_only=False).tolist()), np.int64, len(words.dictionary))
        if len(self.numbers) > known:
            self._learn(words.dictionary.filter(pa.array(numbers >= known)))
        places = numbers[words.indices.to_numpy()]
        lengths = self.lengths[places]
        ids, sizes = gather(self.ids, self.starts[places], lengths), np.diff(np.cumsum(lengths)[places == 0], prepend=0)
        if whole:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in whole:
                parts[i] = np.array([*self.tokenizer.encode(texts[i], add_special_tokens=False).ids, END], np.int32)
                sizes[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, sizes


@lru_cache(maxsize=4)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``path``, one part per range of ``doc_id``.

    A null or empty text has the end id alone. Rows without ``doc_id`` come first, rows
    that repeat one stand together, in the order of their texts' hashes. Other columns are
    not read; an empty table gives an empty store.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal before
            doc_ids, ids, sizes = [i for h in held for i in h[0]], np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            held.clear()
            row = [part, before, doc_ids, sizes, *(x.reshape(-1) for x in compress(ids))]
            before += len(ids)
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4]
            names = [c.split()[0] for c in BLOCK.split(", ")]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            texts = batch.column(1).fill_null("")
            for lo, hi in ranges(utf8(texts)[1], 1 << 20):
                held.append((batch.column(0).slice(lo, hi - lo).to_pylist(), *encoder.encode(texts.slice(lo, hi - lo).to_pylist())))
                if sum(len(h[1]) for h in held) >= BLOCK_IDS:
                    yield block()
        if held:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    # The row number only parts rows that repeat both, so that no range outgrows the others.
    ranged = docs.select("doc_id", "text").repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    ranged.mapInArrow(run, BLOCK).write.option("compression", "zstd").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its
    ``ids`` as little-endian unsigned 32-bit integers, the end id included."""
    store = spark.read.parquet(path)
    # One number for each part of the store.
    counts = dict(store.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).collect())
    starts, total = {}, 0
    for part in sorted(counts):
        starts[part], total = total, total + counts[part]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                part, before = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                lengths, *grammar = (c[k].values.to_numpy() for c in batch.columns[3:])
                ends = np.cumsum(lengths, dtype=np.int64)
                data = pa.py_buffer(expand(Grammar(*grammar)).astype("<u4"))
                at = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(lengths), [None, at, data])
                columns = [batch.column(2)[k].values, pa.array(starts[part] + before + ends - lengths), pa.array(lengths, pa.int64()), ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    return store.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the ``documents`` table as a token store, read it back, and give place and checksum of each document."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex}"
    write(spark.read.parquet(f"{base}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
