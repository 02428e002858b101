"""Cleanup, quotas and the mail index on small stores. All rows are made up for the test."""

import datetime as dt
import os

import pytest

from mailspark.operators import mail_index, quotas
from mailspark.operators.landing import write_snapshot
from mailspark.operators.retention import hard_delete_learned
from mailspark.sources.mailstore import TAG_CONTAINER_CLASS, TAG_LAST_MODIFIED, Store, timestamp_to_filetime

MESSAGES = "mailbox string, message_id long, parent_fid long, message_size long, is_deleted int, read_state int, mid_string string"
PROPERTY = "proptag long, propval_str string, propval_long long"


def store_of(spark, messages, modified=()):
    boxes = sorted({m[0] for m in messages})
    folders = [(b, f, p) for b in boxes for f, p in [(1, None), (9, 1), (11, 9), (12, 9), (13, 9), (15, 9)]]
    notes = [(b, f, TAG_CONTAINER_CLASS, "IPF.Note" if f != 15 else "IPF.Appointment", None) for b, f, _ in folders if f > 9]
    properties = [(b, i, TAG_LAST_MODIFIED, None, timestamp_to_filetime(t)) for b, i, t in modified]
    return Store.from_tables(
        spark.createDataFrame(folders, "mailbox string, folder_id long, parent_id long"),
        spark.createDataFrame(notes, f"mailbox string, folder_id long, {PROPERTY}"),
        spark.createDataFrame(messages, MESSAGES),
        spark.createDataFrame(properties, f"mailbox string, message_id long, {PROPERTY}"),
    )


def test_a_failed_write_leaves_no_part_of_a_snapshot(spark, scratch):
    good = spark.range(5)
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot({"first": good, "second": good.selectExpr("raise_error('made to fail') AS x")}, scratch, "night")
    assert not os.path.exists(f"{scratch}/night")
    path = write_snapshot({"first": good, "second": good}, scratch, "night")
    assert spark.read.parquet(f"{path}/second").count() == 5


def test_quota_counts_the_last_block_and_the_last_of_repeated_names(spark):
    lines = [
        "exmdb a@x store get", "tag  value", "ProhibitSendQuota 1", "normalmessagesizeextended 999", "", "exmdb b@x store get", "0x12 5", "normalmessagesizeextended many",
        "exmdb a@x store get", "normalmessagesizeextended 3000", "prohibitsendquota 9", "prohibitsendquota 2", "prohibitreceivequota 4", "exmdb c@x store get", "prohibitreceivequota 0", "prohibitsendquota 5", "prohibitsendquota",
    ]
    dump = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "seq long, file string, value string")
    messages = spark.createDataFrame([("a@x", 1, 13, 2048, 0, 0, ""), ("a@x", 2, 13, None, 1, 0, "")], MESSAGES)
    assert sorted(map(tuple, quotas.quota_report(dump, messages).collect())) == [
        ("a@x", 3000, 2048, 952, 2, 4, "send_blocked"), ("b@x", None, 0, None, None, None, "ok"), ("c@x", None, 0, None, None, 0, "receive_blocked"),
    ]


def test_index_keeps_uids_numbers_new_mail_and_settles(spark):
    new = [("a", 100 + i, 13, 1, 0, i % 2, "") for i in range(500)]
    store = store_of(spark, [("a", 1, 13, 1, 0, 1, ""), ("a", 2, 13, 1, 0, 0, ""), ("a", 3, 11, 1, 0, 0, ""), ("a", 4, 13, 1, 1, 0, ""), ("a", 5, 15, 1, 0, 0, ""), ("a", 6, 12, 1, 0, 1, ""), ("b", 1, 13, 1, 0, 0, ""), *new])
    columns = "mailbox string, folder_id long, uid long, message_id long, seen boolean"
    mail = [("a", 13, 4, 1, True), ("a", 13, 2, 1, True), ("a", 13, 3, 2, None), ("a", 13, 5, 3, False), ("a", 13, 9, 4, False), ("a", 15, 1, 5, False), ("b", 13, 1, 9, False)]
    users = spark.createDataFrame([("a", True), ("b", False)], "username string, pop3_imap boolean")
    first = mail_index.imap_index_sync(store, spark.createDataFrame(mail, columns), users)
    rows = sorted(map(tuple, first.collect()))
    added = [("a", 13, 10 + i, 100 + i, i % 2 == 1, "add") for i in range(500)]
    assert rows == sorted([
        ("a", 11, 1, 3, False, "add"), ("a", 12, 1, 6, True, "add"), ("a", 13, 2, 1, True, "keep"), ("a", 13, 3, 2, False, "update"),
        ("a", 13, 4, 1, True, "drop"), ("a", 13, 5, 3, False, "drop"), ("a", 13, 9, 4, False, "drop"), ("a", 15, 1, 5, False, "drop"), *added,
    ])
    again = mail_index.imap_index_sync(store, first.where("action <> 'drop'").drop("action"), users)
    assert {r.action for r in again.collect()} == {"keep"}


def test_learned_spam_goes_for_good_with_its_traces(spark):
    store = store_of(spark, [("a", i, 13, 1, 0, 0, "") for i in range(1, 5)], [("a", i, dt.datetime(2024, 1, 1)) for i in (1, 2, 9)])
    store.headers = spark.createDataFrame([("a", i, "X-Spam", "yes") for i in (1, 2, 9)], "mailbox string, message_id long, name string, value string")
    ids = lambda *i: spark.createDataFrame([("a", x) for x in i], "mailbox string, message_id long")
    left = hard_delete_learned(store, ids(1, 4), ids(1, 2))
    assert sorted((r.message_id, r.read_state) for r in left["messages"].collect()) == [(2, 1), (3, 0)]
    for name in ("message_properties", "headers"):
        assert sorted(r.message_id for r in left[name].collect()) == [2, 9]
