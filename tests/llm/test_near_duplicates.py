"""Near-duplicate groups against a direct comparison of all pairs; texts are made up."""

import random

import corpus_pipeline
from mailspark.llm import near_duplicates


def grouped(rows, width):
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in sets}


def test_groups_match_all_pairs(docs):
    rng = random.Random(5)
    word = lambda: rng.choice("the of and".split()) if rng.random() < 0.2 else f"w{rng.randrange(5000)}"
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(30, 150))]
        for _ in range(rng.randrange(1, 15)):
            base = base if rng.random() < 0.7 else [word() if rng.random() < 0.04 else w for w in base]
            rows.append((len(rows), " ".join(word() if rng.random() < 0.03 else w for w in base)))
    rows += [(900, "One"), (901, "one"), (902, None), (903, ""), (904, "a b"), (905, "A  B"), (906, "long " * 50_000)]
    for width in (2, 5):
        got = {r.doc_id: r.component_id for r in near_duplicates.group(docs(rows), width).collect()}
        assert got == grouped(rows, width)


def test_corpus_keeps_texts_that_share_pairs_of_words_only(spark, docs):
    words = [f"w{i}" for i in range(100)]
    edited = ["new" if i % 20 == 10 else w for i, w in enumerate(words)]  # shares 89 of 109 pairs, but 71 of 121 runs of five
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[:99]))]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs(rows), "").collect()) == [1, 2]


def test_rows_without_or_with_repeated_ids(docs):
    rows = [(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c"), (8, "A b c"), (9, None)]
    groups = near_duplicates.group(docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 0), (7, 7), (7, 7), (8, 7), (9, 9)]
    kept = near_duplicates.keep_first(docs(rows))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 7, 9] and kept.columns == docs(rows).columns
    assert near_duplicates.group(docs([])).count() == 0


def test_an_id_with_two_texts_loses_only_the_copy(docs):
    rows = [(1, "the first text of all"), (2, "the first text of all"), (2, "another text that nothing resembles")]
    assert [tuple(r)[:2] for r in near_duplicates.keep_first(docs(rows)).orderBy("text").collect()] == [rows[2], rows[0]]
