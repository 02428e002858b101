"""Dump and list parsers, forward fill and settings updates (inputs made up for the test)."""

import datetime as dt
import json

from mailspark.operators import retention


def test_stale_flags_go_by_whole_days(spark):
    schema = "mailbox string, folder_id long, uid long, flagged boolean, seen boolean, received timestamp_ntz, subject string, text string, html string"
    day = lambda *a: dt.datetime(*a)
    rows = [
        ("a", 13, 1, True, False, day(2023, 1, 30, 23, 59), "s" * 40, "", "<p>"), ("a", 13, 2, True, False, day(2023, 1, 31), "x", "t", None),
        ("a", 13, 3, False, False, day(2020, 1, 1), None, None, None), ("a", 13, 4, True, None, None, "x", "t", None), ("a", 13, 5, True, True, day(2022, 1, 1), None, "text", "<p>"),
    ]
    mail = spark.createDataFrame(rows, schema)
    found = retention.stale_flagged_messages(mail).orderBy("uid").collect()
    assert [tuple(r)[2:] for r in found] == [(1, dt.date(2023, 1, 30), "s" * 30, 3), (5, dt.date(2022, 1, 1), "", 4)]
    assert len(retention.stale_flagged_messages(mail, limit=1).collect()) == 1
    state = {r.uid: (r.flagged, r.seen, r.changed) for r in retention.unflag_messages(mail).collect()}
    assert state == {1: (False, True, True), 2: (True, False, False), 3: (False, False, False), 4: (True, None, False), 5: (False, True, True)}
