"""Token alignment against a plain comparison of byte ranges; odd texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from mailspark.llm import cross_tokens

TEXTS = [
    "", " ", "  ", "a", "the cat sat on the mat", "the the the", "a  b", "a   b c", " a", "a ", "\n\na", "a\n b", "a\n  b", "a\tb \tc", "c\xa0\xa0d \xa0e",
    "<|endoftext|> x<|endoftext|>", "▁ word", "x ▁", "<0x41> é ﬁ ①", "日本語 テスト", "😀👍🏽!!", "\x00 a\x00", "x" * 3000, "ab1" * 2000 + " c", " " * 5000, "it's I'LL 123 ½",
]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(text, first, second, names):
    """Groups and links of one text, by comparing every two byte ranges; None if a tokenizer changes it."""
    if not text:
        return None
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    raw = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for p, i in zip(pieces, b, strict=True)]
    if b"".join(raw) != (" " + text).encode():
        return None
    a_ends = np.cumsum([len(names[i]) for i in a]).tolist()
    b_ends = np.cumsum([len(r) for r in raw]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        i, j = x, y
    spans = [list(zip([0, *e[:-1]], e, strict=True)) for e in (a_ends, b_ends)]
    links = [(x, y) for x, (s, e) in zip(a, spans[0], strict=True) for y, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
    return len(a), len(b), len(groups), links, ";".join(groups)


def test_alignment_equals_a_comparison_of_all_ranges(docs):
    rng = random.Random(7)
    words = ["the", "of", "Überraschung", "x9", "internationalisation", "日本", "qzxv", "a\nb", "don't", "...", "\n"]
    texts = [t for t in TEXTS if len(t) < 3000] + [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)]
    first, second = Tokenizer.from_file(folder("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    names = {i: t for t, i in first.get_vocab().items()}
    expected = [plain(t, first, second, names) for t in texts]
    held, best = Counter(), defaultdict(int)
    for e in expected:
        held.update(set(e[3]) if e else ())
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    table = docs([*enumerate(texts), (None, None)])
    rows = cross_tokens.alignment_digests(table, folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        e = expected[r.doc_id] if r.doc_id is not None else None
        want = (*e[:3], len(e[3]), sum(held[x] == best[x[0]] for x in e[3]), sum(held[x] for x in e[3]), hashlib.sha256(e[4].encode()).hexdigest()) if e else (0, 0, 0, 0, 0, 0, "")
        assert tuple(r[1:]) == want, repr(texts[r.doc_id])[:80]


def test_rare_pairs_are_joined(docs, monkeypatch):
    """With no room for frequent pairs, all counts come from the join, and nothing changes."""
    table = docs([(i, t) for i, t in enumerate(TEXTS)] * 2)
    paths = folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")
    usual = sorted(map(tuple, cross_tokens.alignment_digests(table, *paths).collect()))
    monkeypatch.setattr(cross_tokens, "FREQUENT", 3)
    assert sorted(map(tuple, cross_tokens.alignment_digests(table, *paths).collect())) == usual
    assert len(usual) == 2 * len(TEXTS)


def test_empty_table_and_long_texts(docs):
    paths = folder("byte_bpe_50k.json"), folder("piece_bpe_32k.model")
    assert cross_tokens.alignment_digests(docs([]), *paths).collect() == []
    [row] = cross_tokens.alignment_digests(docs([(1, "word " * 400_000 + " " * 300_000)]), *paths).collect()
    assert row.n_groups > 400_000


def test_galloping_finds_the_first_end_not_below():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 400):
        ends = np.unique(rng.integers(1, 1000, n))
        wanted = np.sort(rng.integers(0, ends[-1] + 1, 70))
        assert (cross_tokens.gallop(ends, wanted, np.zeros(70, np.int64)) == np.searchsorted(ends, wanted)).all()
