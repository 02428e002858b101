"""Delivery traces and login bans against step-by-step models. All log rows are made up for the test."""

import datetime as dt
import random
from collections import deque

from mailspark.operators import bans, trace

EVENTS = "seq long, ts timestamp_ntz, qid string, kind string, relay string, recipient string, status_text string, payload string"
T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def event(seq, seconds, qid, kind="sent", text="(250 ok)", recipient="a@b.test", relay="mx"):
    return (seq, at(seconds), qid, kind, relay, recipient, text, "")


def test_trace_follows_hand_overs_forwards_and_circles(spark):
    rows = [
        (1, at(0), "A", "received", None, None, None, ""),
        event(2, 1, "A", text="(250 2.0.0 Ok: queued as B)"),
        event(3, 2, "B", "forwarded", "(forwarded as C)"),
        event(4, 3, "B", "deferred", "(connection timed out)", "Late@b.test"),
        event(5, 9, "C", "bounced", "(no such user)", "gone@b.test"),
        event(6, 4, "A", text="(250 ok: queued as C)"),  # a shorter way to C
        event(7, 5, "A", text="(250 ok: queued as elsewhere)"),  # a server whose log is not here
        event(8, 0, "X", text="(250 ok: queued as Y)"),
        event(9, 0, "Y", text="(250 ok: queued as X)"),  # only circles
        event(10, 0, "L", text="(250 ok: queued as L)"),
        event(11, 20, "S", text="(250 ok: queued as T)"),
        event(12, 21, "T", text="(250 ok: queued as U)"),
        event(13, 22, "U", text="(250 ok: queued as T)"),  # circles, but also ends
        event(14, 23, "U", text="(delivered)"),
        event(15, 5, "N", relay=None),
    ]
    found = trace.delivery_trace(spark.createDataFrame(rows, EVENTS))
    assert sorted(map(tuple, found.collect())) == [
        ("A", 4, "Late@b.test", "deferred", 2, 3), ("A", 5, "gone@b.test", "bounced", 2, 9), ("A", 7, "a@b.test", "sent", 1, 5), ("S", 14, "a@b.test", "sent", 3, 3),
    ]


def test_trace_equals_a_walk_from_each_start(spark):
    rng = random.Random(4)
    ids = [f"Q{i}" for i in range(60)]
    hops = [(seq, rng.choice(ids), rng.choice([*ids, None, None])) for seq in range(90)]
    rows = [event(s, s, q, text=f"(queued as {n})" if n else "(ok)") for s, q, n in hops]
    known, targets = {q for _, q, _ in hops}, {n for _, _, n in hops}
    expected = set()
    for start in known - targets:
        seen, line = {start: 1}, deque([start])
        while line:
            q = line.popleft()
            for s, a, n in hops:
                if a == q and n in known and n not in seen:
                    seen[n] = seen[q] + 1
                    line.append(n)
        expected |= {(start, s, seen[q]) for s, q, n in hops if q in seen and n not in known}
    found = trace.delivery_trace(spark.createDataFrame(rows, EVENTS)).collect()
    assert {(r.start_qid, r.end_seq, r.hops) for r in found} == expected and len(found) == len(expected)


def plain_bans(times):
    """One failure after the other, by the rule as it reads."""
    out, open_, end = [], [], None
    for t in sorted(times):
        if end is not None and t < end:
            out[-1][1] += 1
            continue
        open_.append(t)
        if len(open_) >= 5 and open_[-5] >= t - 600:
            out.append([t, 0])
            open_, end = [], t + 600
    return [tuple(x) for x in out]


def test_bans_equal_a_pass_over_single_failures(spark):
    rng, rows, expected = random.Random(9), [], set()
    for n, pace in enumerate([1, 30, 119, 120, 121, 150, 400, 2000]):
        now, times = 0, []
        for _ in range(150):
            now += rng.choice([0, 0, pace, pace, rng.randint(0, 2 * pace), 600 if rng.random() < 0.1 else pace])
            times.append(now)
        address = f"198.51.100.{n}"
        expected |= {(address, at(s), at(s + 600), b) for s, b in plain_bans(times)}
        rows += [(0, at(t), None, "warning", None, None, None, f"warning: host.test[{address}]: SASL LOGIN authentication failed: x") for t in times]
    own = [(0, at(1), None, "warning", None, None, None, f"warning: localhost[{a}]: SASL PLAIN authentication failed: x") for a in ("127.0.0.1", "::1") for _ in range(9)]
    found = bans.login_ban_list(spark.createDataFrame(rows + own, EVENTS)).collect()
    assert len(expected) > 20 and {tuple(r) for r in found} == expected and len(found) == len(expected)
