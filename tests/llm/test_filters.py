"""Quality rules, toxicity and benchmark leaks; all texts are made up for these tests."""

import random
import re

import numpy as np
import pytest

from mailspark.llm import decontaminate, quality, toxicity, url_filter

ODD = [(1, None), (None, ""), (2, " \t\n"), (3, "one"), (3, "one")]


def repeat_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), len(covered)


def test_quality_counts_match_a_direct_count(docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 16, 40, 200)]
    texts += ["x y z # $ " * 30, "A line\nA line\n\n\nother\nA line", "w" * 50_000]
    rows = {r.doc_id: r for r in quality.score(docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].n_repeat_words) == repeat_words(text)
        assert rows[i].word_chars == len("".join(text.split()))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert rows[7].n_dup_lines == 2


def test_quality_verdicts(docs):
    good = "The garden of the house is open to all who walk with care on the paths, and it was planted by a few people from here."
    rows = quality.score(docs([*ODD, (10, good), (11, good.upper() + "!!"), (12, " ".join(w + "###" for w in good.split()))]))
    kept = {r.doc_id: (r.base_failed, r.kept) for r in rows.collect()}
    assert rows.count() == 8 and kept[10] == (False, True)
    assert kept[11] == kept[12] == (False, False) and kept[1] == kept[3] == (True, False)
    assert quality.keep_good(docs([*ODD, (10, good)])).collect() == docs([(10, good)]).collect()
    assert quality.score(docs([])).count() == 0


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(5, 80))
        if toxic := i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(["vile,", "Vile", "rotten."])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_texts_it_has_not_seen(spark, docs, corpus):
    labels = spark.createDataFrame([(i, t) for i, _, t in corpus if i < 400], "doc_id long, toxic int")
    model = toxicity.train(docs([(i, x) for i, x, _ in corpus if i < 400]), labels)
    unseen = docs([(i, x) for i, x, _ in corpus if i >= 400])
    scores = {r.doc_id: r.toxicity for r in toxicity.score(unseen, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in corpus if i >= 400]) > 0.97
    odd = toxicity.score(docs([*ODD, (9, "vile " * 100_000)]), model)
    assert odd.columns[:-1] == unseen.columns and all(0 <= r.toxicity <= 1 for r in odd.collect())
    assert toxicity.keep_clean(docs([*ODD, (9, "so vile")]), model).count() == 5


def test_toxicity_without_any_label(spark, docs):
    model = toxicity.train(docs(ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.5 for r in toxicity.score(docs(ODD), model).collect())


def test_edit_distance_to_the_closest_part():
    def slow(a, b):
        rows = [[0] * (len(b) + 1)]
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(rows[-1][j - 1] + (x != y), rows[-1][j] + 1, row[-1] + 1))
            rows.append(row)
        return min(rows[-1])

    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        assert decontaminate.distance(np.array(a), np.array(b)) == slow(a, b)


def test_leaks_are_found_despite_edits(spark, docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(40)]
    bench = spark.createDataFrame([*[(i, " ".join(w)) for i, w in enumerate(items)], (98, None), (99, "too short")], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        edited = [word() if rng.random() < 0.06 else w for w in item]
        rows.append((i, " ".join([word() for _ in range(30)] + edited + [word() for _ in range(30)])))
        rows.append((100 + i, " ".join([word() for _ in range(30)] + item[: len(item) // 2])))
    rows.append((200, f"({' '.join(items[0]).upper()}!) " * 3))
    for block_chars in (4_000_000, 3_000):
        found = decontaminate.leaks(docs([*ODD, *rows]), bench, block_chars=block_chars).collect()
        hits = {(r.doc_id, x.item_id) for r in found for x in r.leaks}
        assert len(found) == len(rows) + len(ODD)
        assert len(hits & {(i, i) for i in range(40)}) >= 36 and (200, 0) in hits
        assert all(d < 100 or d == 200 for d, _ in hits)
    assert decontaminate.keep_unleaked(docs(ODD), bench).count() == len(ODD)
    assert decontaminate.leaks(docs(rows), bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_with_the_most_edits_allowed(spark, docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    for length, edits in ((8, 1), (16, 3), (32, 6)):
        items = [[word() for _ in range(length)] for _ in range(400)]
        rows = []
        for i, item in enumerate(items):
            changed = rng.sample(range(length), edits)
            copy = [word() if k in changed else w for k, w in enumerate(item)]
            rows.append((i, " ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)])))
        bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
        found = decontaminate.leaks(docs(rows), bench).collect()
        assert sum(any(x.item_id == r.doc_id for x in r.leaks) for r in found) >= 0.9 * len(items), length


def test_short_items_are_found_word_for_word(spark, docs):
    bench = spark.createDataFrame([(1, "What is rain?"), (2, "what is rain"), (3, "Why"), (4, "?"), (5, "one two three four five six seven")], "item_id long, text string")
    rows = [(1, "so what is rain, what is rain"), (2, "what is"), (3, "rain why"), (4, "one two three four five six 7"), (5, "One two three four five six seven."), (6, None)]
    found = {r.doc_id: sorted((x.item_id, x.edits, x.word) for x in r.leaks) for r in decontaminate.leaks(docs(rows), bench).collect()}
    assert found == {1: [(1, 0, 1), (2, 0, 1)], 2: [], 3: [(3, 0, 1)], 4: [], 5: [(5, 0, 0)], 6: []}


def test_sites_under_a_shared_suffix_have_reputations_of_their_own(spark):
    hosts = [("good.co.uk", 40, 0), *((f"bad{i}.co.uk", 400, 400) for i in range(20)), ("a.good.com", 40, 0), ("good.com", 40, 0)]
    judged = url_filter.reputation(spark.createDataFrame(hosts, "host string, n long, bad long"))
    blocked = {r.host: r.blocked for r in judged.collect()}
    assert blocked == {h: h.startswith("bad") for h, _, _ in hosts}
