"""Find benchmark items, also slightly edited ones, inside documents.

Edit distance is hard to index, Hamming distance is not. The CGK embedding walks
over a window's words: each step writes the current word down and moves on or
stays, by a random bit that the step and the word decide. Windows a few edits
apart soon walk in step again, so their walks agree in most places. A few sampled
places make a hash key; repeated walks raise the recall, and the exact edit
distance between item and document decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from mailspark.llm.flat import MARKS, mix, of_texts

PLACES = 4  # sampled places of a walk that make one key
STIR = np.int64(0x1E3779B97F4A7C15)
WALKS = 9  # repeated walks at least; more if the edits allowed call for them
WINDOW = 8  # words of a window at most; of an item's short windows, some hold few of its edits
LEAK = StructType([StructField("item_id", LongType()), StructField("edits", IntegerType()), StructField("word", IntegerType())])


def window_keys(words: np.ndarray, size: int, turn: int) -> np.ndarray:
    """The key of the window of ``size`` words that begins at each word, in the repeated walk number ``turn``.

    All windows walk at once, from the last step to the first: what a walk will
    have sampled from a step on depends on its word alone, so one step for all
    words is a choice between each word's value and the next word's.
    """
    steps = size * 3 // 2  # half of them move on, so nearly every walk stays in its window
    parts = steps / min(PLACES, max(1, steps // 2))  # over one step long, so that each word is left out at times
    places = {int(a + parts * np.random.default_rng([turn, int(a)]).random()) for a in np.arange(0, steps - 0.5, parts)}
    drawn = mix(words ^ mix(np.array([turn + 1], np.uint64))).view(np.int64)
    keys = np.zeros(len(words) + 1, np.int64)
    here, after, move, swap = keys[:-1], keys[1:], np.empty_like(drawn), np.empty_like(drawn)
    for step in range(steps - 1, -1, -1):
        # All bits of ``move`` are the word's bit for this step; ``here`` takes ``after`` where it is set.
        np.left_shift(drawn, 63 - step, out=move)
        np.right_shift(move, 63, out=move)
        np.bitwise_xor(here, after, out=swap)
        np.bitwise_and(swap, move, out=swap)
        np.bitwise_xor(here, swap, out=here)
        if step in places:
            np.bitwise_xor(here, drawn, out=here)
            np.multiply(here, STIR, out=here)
    return here.view(np.uint64) ^ (here.view(np.uint64) >> np.uint64(32))


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """``words`` after random edits: words changed, added or dropped."""
    out = list(words)
    for at in sorted(rng.choice(len(words), edits, replace=False), reverse=True):
        drop, add = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        out[at : at + drop] = rng.integers(1 << 62, size=add)
    return np.array(out, np.uint64)


def offsets(length: int, size: int) -> list[int]:
    """Where the windows of an item begin: side by side, and one flush with its end."""
    return sorted({*range(0, length - size, size), length - size})


@cache
def repeats(size: int, most: float, recall: float) -> int:
    """Walks needed until items with the most edits allowed share a key with probability ``recall``.

    Tried on random words, at each length from which one more edit is allowed; the
    hardest length decides. Items of four windows and more are easier than these.
    """
    if not 0 <= most <= 0.5:
        raise ValueError("items can be found with edits in up to half of their words")
    rng, trials = np.random.default_rng(size), 1000
    lengths = [n for n in range(size, 4 * size) if n == size or int(most * n) > int(most * (n - 1))]
    items = [rng.integers(1 << 62, size=n).astype(np.uint64) for n in lengths for _ in range(trials)]
    after = lambda w: np.append(w, rng.integers(1 << 62, size=size).astype(np.uint64))
    copies = [after(edited(w, int(most * len(w)), rng)) for w in items]
    items = [after(w) for w in items]
    begins = np.cumsum([0, *map(len, items)])
    at, pair = np.array([(begins[i] + s, i) for i, w in enumerate(items) for s in offsets(len(w) - size, size)]).T
    tag = mix(np.arange(len(items), dtype=np.uint64))
    tags, found = np.repeat(tag, [len(w) for w in copies]), np.zeros(len(items), bool)
    items, copies, turn = np.concatenate(items), np.concatenate(copies), 0
    while turn < WALKS or found.reshape(-1, trials).mean(axis=1).min() < recall:
        found[pair[np.isin(window_keys(items, size, turn)[at] ^ tag[pair], window_keys(copies, size, turn) ^ tags)]] = True
        turn += 1
    return turn


class Index:
    """Keys of the benchmark's windows, for every repeated walk.

    Every window has ``size`` words, as many as the shortest item (``WINDOW`` at most);
    a longer item is a row of such windows, side by side and flush with both ends.
    """

    def __init__(self, item_ids: list[int], items: list[np.ndarray], most: float, recall: float):
        self.item_ids, self.items, self.most = item_ids, items, most
        self.size = min(WINDOW, *map(len, items))
        at = [(i, s) for i, w in enumerate(items) for s in offsets(len(w), self.size)]
        self.item, self.offset = np.array(at).T
        self.distinct = [set(w.tolist()) for w in items]
        self.tables = []
        for turn in range(repeats(self.size, most, recall)):
            keys = np.concatenate([window_keys(w, self.size, turn)[offsets(len(w), self.size)] for w in items])
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[keys & np.uint64(0xFFFFF)] = True
            self.tables.append((keys[order], order, maybe))

    def find(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, word) for the best place of each item in each text, within the edits allowed.

        ``first`` holds the first word of each text and the number of all words.
        """
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        places = set()
        for turn, (known, order, maybe) in enumerate(self.tables):
            keys = window_keys(words, self.size, turn)
            hit = np.flatnonzero(maybe[keys & np.uint64(0xFFFFF)])
            lo, hi = np.searchsorted(known, keys[hit], "left"), np.searchsorted(known, keys[hit], "right")
            for h, a, b in zip(hit[hi > lo], lo[hi > lo], hi[hi > lo], strict=True):
                for k in order[a:b]:
                    places.add((int(self.item[k]), int(h - self.offset[k]), int(text[h])))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        listed = words.tolist()
        for i, at, t in sorted(places):
            item = self.items[i]
            allowed = int(self.most * len(item))
            if (i, t) in best and best[i, t][0] == 0:
                continue
            lo, hi = max(first[t], at - allowed), min(first[t + 1], at + len(item) + allowed)
            if len(self.distinct[i].difference(listed[lo:hi])) > allowed:  # each word that is not there costs an edit
                continue
            edits = distance(item, words[lo:hi])
            if edits <= allowed:
                best[i, t] = min(best.get((i, t), (edits, at)), (edits, at))
        return [(t, i, edits, max(0, at - int(first[t]))) for (i, t), (edits, at) in best.items()]


class Phrases:
    """Short items by a hash of all their words; they are found word for word."""

    def __init__(self, item_ids: list[int], items: list[np.ndarray]):
        self.item_ids, self.tables = item_ids, {}
        for size in {*map(len, items)}:
            which = np.array([i for i, w in enumerate(items) if len(w) == size])
            keys = np.concatenate([self.keys(items[i], size) for i in which])
            order = np.argsort(keys, kind="stable")
            self.tables[size] = keys[order], which[order]

    @staticmethod
    def keys(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        n = max(0, len(words) - size + 1)
        keys = words[:n]
        for k in range(1, size):
            keys = mix(keys * np.uint64(3) + words[k : k + n])
        return keys

    def find(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, word) for the first place of each item in each text, as ``Index.find`` has them."""
        text, found = np.repeat(np.arange(len(first) - 1), np.diff(first)), []
        for size, (known, items) in self.tables.items():
            keys = self.keys(words, size)
            hit = np.flatnonzero(np.isin(keys, known) & (text[: len(keys)] == text[size - 1 :][: len(keys)]))
            hit = hit[np.unique(keys[hit] ^ mix(text[hit].astype(np.uint64)), return_index=True)[1]]
            lo, hi = np.searchsorted(known, keys[hit], "left"), np.searchsorted(known, keys[hit], "right")
            for h, a, b in zip(hit, lo, hi, strict=True):
                found += [(int(text[h]), int(i), 0, int(h - first[text[h]])) for i in items[a:b]]
        return found


def distance(item: np.ndarray, words: np.ndarray) -> int:
    """Word edits that turn ``item`` into the part of ``words`` that is closest to it."""
    row = np.zeros(len(words) + 1, np.int64)
    steps = np.arange(len(words) + 1)
    for n, word in enumerate(item, 1):
        changed = np.append(n, np.minimum(row[:-1] + (words != word), row[1:] + 1))
        row = np.minimum.accumulate(changed - steps) + steps
    return int(row.min())


def _indexes(block: DataFrame, least: int, most: float, recall: float) -> list[Index | Phrases]:
    table = block.toArrow()
    long, short = ([], []), ([], [])
    for lo, hi, hashes, first in of_texts(table.column("text").combine_chunks(), MARKS):
        for i in range(lo, hi):
            words = hashes[first[i - lo] : first[i - lo + 1]]
            if len(words):
                ids, items = long if len(words) >= least else short
                ids.append(table.column("item_id")[i].as_py())
                items.append(words)
    indexes: list[Index | Phrases] = [Index(*long, most, recall)] if long[0] else []
    return [*indexes, Phrases(*short)] if short[0] else indexes


def leaks(docs: DataFrame, benchmark: DataFrame, most: float = 0.2, recall: float = 0.9, least: int = 8, block_chars: int = 4_000_000) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each whole text holds.

    A leak has the ``item_id``, the word edits between item and text (``most`` times
    the item's words, at most) and the ``word`` of the text where it begins. Case and
    punctuation do not count. Null and empty texts hold none. Items under ``least``
    words match word for word only; items with equal texts all match.
    The benchmark goes to every task in blocks of about ``block_chars`` characters,
    one pass over ``docs`` for each. Every other column of ``docs`` passes through;
    one already named ``leaks`` is replaced.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaks"], F.array().cast(ArrayType(LEAK)).alias("leaks"))
    text, schema = docs.columns.index("text"), docs.schema
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    for n in range(blocks):
        indexes = _indexes(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n), least, most, recall)

        def run(batches: Iterable[pa.RecordBatch], indexes: list[Index | Phrases] = indexes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = batch.column(batch.num_columns - 1).to_pylist()
                for lo, _, hashes, first in of_texts(batch.column(text), MARKS, 1 << 18):
                    for index in indexes:
                        for t, i, edits, word in index.find(hashes, first):
                            found[lo + t].append({"item_id": index.item_ids[i], "edits": edits, "word": word})
                kind = batch.schema.field("leaks").type
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], batch.schema.names)

        if indexes:
            docs = docs.mapInArrow(run, schema)
    return docs


def keep_unleaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return leaks(rows, benchmark).where(F.size("leaks") == 0).select("row.*")


def leak_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the ``documents`` table: its leaked benchmark item with the fewest edits, and whether it is kept."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    best = F.array_min(F.transform("leaks", lambda x: F.struct(x["edits"], x["item_id"], x["word"])))
    return found.select("doc_id", (F.size("leaks") == 0).alias("kept"), F.size("leaks").alias("n_items"), best["item_id"].alias("item_id"), best["edits"].alias("edits"))
