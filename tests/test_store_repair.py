"""Folder repair and the text index. All stores and mail are made up for the test."""

import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

from mailspark.operators import repair, text_index
from mailspark.sources.mailstore import Store

FOLDER = "mailbox string, folder_id long, parent_id long"
MESSAGE = "mailbox string, message_id long, parent_fid long, is_deleted int"


def repair_of(spark, folders, messages):
    empty = spark.createDataFrame([], "mailbox string, folder_id long, message_id long, proptag long")
    return repair.store_repair(Store.from_tables(spark.createDataFrame(folders, FOLDER), empty, spark.createDataFrame(messages, MESSAGE), empty))


def lost_one_by_one(parents):
    """Folders from which no walk leads to 1, and those to hang below it."""
    lost, astray = set(), set()
    for start in parents:
        seen, at = [], start
        while at in parents and at not in seen and at != 1:
            seen.append(at)
            at = parents[at]
        if at != 1:
            lost.add(start)
            astray.add(min(seen[seen.index(at):]) if at in seen else seen[-1])
    return lost, astray


def test_lost_folders_and_messages_come_back(spark):
    rng = random.Random(3)
    boxes = {"chain": {i: i - 1 for i in range(2, 80)}, "cut": {i: i - 1 for i in range(3, 80)}, "ring": {i: i - 1 for i in range(21, 60)} | {20: 59, 5: 40, 6: 5, 7: 7, 1: 7}}
    boxes |= {f"r{n}": {i: rng.choice([None, *range(1, 16)]) for i in rng.sample(range(1, 16), 12)} for n in range(30)}
    folders = [(b, f, p) for b, parents in boxes.items() for f, p in parents.items()]
    messages = [(b, m, m, m % 2) for b in [*boxes, "none"] for m in range(1, 16)]
    tables = repair_of(spark, folders, messages * 2)
    got = {r.mailbox: (r.lost_folders, r.rehung_folders, r.moved_messages) for r in tables["report"].collect()}
    want = {"none": (0, 0, 14)}
    for b, parents in boxes.items():
        lost, astray = lost_one_by_one({f: p for f, p in parents.items() if f != 1})
        want[b] = (len(lost), len(astray), sum(m != 1 and m not in parents for m in range(1, 16)))
    assert got == want
    assert want["chain"][:2] == (0, 0) and want["cut"][:2] == (77, 1) and want["ring"][:2] == (43, 2)

    mended = [tuple(r) for r in tables["folders"].select("mailbox", "folder_id", "parent_id").collect()]
    moved = [tuple(r) for r in tables["messages"].select("mailbox", "message_id", "parent_fid", "is_deleted").collect()]
    assert len(moved) == len(messages)
    again = repair_of(spark, mended, moved)["report"]
    assert again.where("lost_folders + rehung_folders + moved_messages > 0").isEmpty() and again.count() == len(want)


def test_repair_of_empty_stores(spark):
    assert repair_of(spark, [], [])["report"].count() == 0


def test_index_leads_from_words_to_mail(spark, scratch):
    texts = [
        ("a", 1, "Offer: café Café", "two\x00words, x1² end", "<p>unused"),
        ("a", 2, None, "", "<b>off</b>er 3 < 4<br\n/>ΟΔΟΣ.Α é"),
        ("a", 1, "offer", None, None), ("A", 7, "offer", "the the THE", None), ("b", 3, None, None, None), ("b", 4, "", "x" * 5000, None),
    ]
    mail = spark.createDataFrame(texts, "mailbox string, message_id long, subject string, text string, html string")
    want = defaultdict(Counter)
    for box, message, subject, text, html in texts:
        body = text or re.sub("<[^>]*>", " ", html or "")
        plain = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in f"{subject or ''}\n{body}")
        for word in plain.split():
            want[box, word.lower()][message] += 1
    text_index.write_index(text_index.build_index(mail), f"{scratch}/index")
    index = text_index.read_index(spark, f"{scratch}/index")
    assert {(r.mailbox, r.word): (r.occurrences, r.message_ids) for r in index.collect()} == {k: (sum(v.values()), sorted(v)) for k, v in want.items()}
    assert {d for d in os.listdir(f"{scratch}/index") if d[0] not in "._"} == {"mailbox=a", "mailbox=A", "mailbox=b"}
    found = lambda box, words: sorted(r.message_id for r in text_index.find_mail(index, box, words).collect())
    assert found("a", "OFFER, café") == [1] and found("a", "offer") == [1] and found("A", "the offer") == [7] and found("b", "offer") == []


def test_index_counts_rows_without_a_message_or_mailbox(spark):
    rows = [("a", None, "offer offer", None, None), ("a", 2, "offer", None, None), ("a", 2, "offer", None, None), ("a", None, "note", None, None), (None, 1, "offer", None, None)]
    index = text_index.build_index(spark.createDataFrame(rows, "mailbox string, message_id long, subject string, text string, html string"))
    assert {tuple(r[:3]): r.message_ids for r in index.collect()} == {("a", "offer", 4): [2], ("a", "note", 1): [], (None, "offer", 1): [1]}


def test_words_are_dealt_out_once_before_any_are_counted(spark):
    mail = spark.createDataFrame([("a", 1, "offer", None, None)], "mailbox string, message_id long, subject string, text string, html string")
    plan = text_index.build_index(mail)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]
