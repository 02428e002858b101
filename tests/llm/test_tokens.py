"""Encoding and stores against the tokenizers library; odd texts are made up."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailspark.llm import bpe, token_store

TEXTS = [
    "", "aaa aaaa aaaaa", "ΑΣ Σ ΌΣΟΣ", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "it's I'LL 123 ½", "é é", "İI", "日本語 テスト", "😀👍🏽!!",
    "\x00", "a\x00 b", "x" * 5000, "ab" * 3000 + "c", "a  b", "a   b c", " a", "a ", "\n\na", "a\n b", "a\tb \tc", "c\xa0\xa0d", "\r\n a\r\nb", "one, two. Three!",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_decoded_text_equal_the_library(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    table = docs([*enumerate(TEXTS), (99, None)])
    rows = {r.doc_id: r for r in bpe.encode_and_decode(table, path).collect()}
    assert bpe.decode(bpe.encode(table, path), path).orderBy("doc_id").collect() == [rows[i] for i in sorted(rows)]
    for i, text in [*enumerate(TEXTS), (99, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == ids, text[:40]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_store_gives_back_every_document(spark, docs):
    path, store = vocabulary("byte_bpe_50k.json"), os.path.join(tempfile.mkdtemp(), "store")
    library = Tokenizer.from_file(path)
    rows = list(enumerate(TEXTS * 3))
    token_store.write(docs([*rows[::-1], (99, None)]), store, path)
    start = 0
    for row, (i, text) in zip(token_store.read(spark, store).orderBy("doc_id").collect(), [*rows, (99, "")], strict=True):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [token_store.END], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_words_are_parted_where_the_library_parts_them():
    path = vocabulary("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), token_store.Encoder(path)
    marks = ["it's 'tis a'b we'll", "x<|endoftext|>y <|endoftext|>", "a1b2,,c 3d! é½²٣", "Ελλάδα, Москва12."]
    texts = marks + [f"a{c}b 1{c}2 .{c}, {c}a {c}1 {c}. {c}" for c in map(chr, range(1, 0x600))]
    ids, sizes = encoder.encode(texts)
    want = [[*library.encode(t, add_special_tokens=False).ids, token_store.END] for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_plain_words_go_straight_to_the_merges():
    path = vocabulary("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), token_store.Encoder(path)
    encoder.tokenizer = None  # parts words by a slow pattern
    text = "Plain words, 12 of them.\nGrüße!"
    assert encoder.encode([text])[0].tolist() == [*library.encode(text, add_special_tokens=False).ids, token_store.END]


def test_all_scripts_and_white_space_go_straight_to_the_merges():
    path = vocabulary("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), token_store.Encoder(path)
    encoder.tokenizer = None  # parts words by a slow pattern
    draw = random.Random(9)
    # Made-up texts of characters on which the parting depends.
    pieces = [*"''''    \n\t\r\xa0\u2003\u3000\x85\x1c\0strevmldSLaé1½٣.,!日本語한क्ष\u0301😀👍🏽\U0010ffff", "'s", "'re", "'ll", " '", "it's", "  ", "\n\n", " \n "]
    texts = ["", "'", " ", "'l", "x'", "s", *("".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(20_000))]
    ids, sizes = encoder.encode(texts)
    want = [[*e.ids, token_store.END] for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_empty_table_gives_an_empty_store(spark, docs):
    store = os.path.join(tempfile.mkdtemp(), "store")
    token_store.write(docs([]), store, vocabulary("byte_bpe_50k.json"))
    assert token_store.read(spark, store).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 1001, [1, 2] * 500, [random.Random(6).randrange(9) for _ in range(20_000)]])
def test_grammar_expands_to_the_ids_from_any_place(ids):
    grammar = token_store.compress(np.array(ids, np.int32))
    assert token_store.expand(grammar).tolist() == ids
    for start, stop in ((0, 1), (3, 17), (len(ids) // 2, len(ids)), (len(ids), len(ids) + 5)):
        assert token_store.expand(grammar, start, stop).tolist() == ids[start:stop]
    if len(ids) > 100:
        assert len(grammar.symbols) < len(ids) / 2
        pairs = np.stack([grammar.symbols[:-1], grammar.symbols[1:]])
        assert np.unique(pairs, axis=1, return_counts=True)[1].max(initial=0) < 16
