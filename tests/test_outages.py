"""Outages of destinations and refused senders. All log lines are made up for the test."""

import datetime as dt
import random

from mailspark.operators import outages, problems
from mailspark.sources import maillog

EVENT = "seq long, ts timestamp_ntz, host string, qid string, kind string, recipient string"


def test_outages_equal_a_walk_through_each_domain(spark):
    rng, rows = random.Random(5), []
    for seq in range(3000):
        to = rng.choice(["a@busy.test"] * 6 + ["x@y@Calm.test", "b@calm.test", "c@never.test", "postmaster", None])
        kind = rng.choice(["sent", "deferred", "deferred", "bounced", "forwarded"]) if to != "c@never.test" else "deferred"
        rows.append((seq, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq // 3 + rng.randrange(5)), rng.choice("hi"), f"Q{rng.randrange(4)}", kind, to))
    want, open_ = [], {}
    for seq, ts, host, qid, kind, to in sorted((r for r in rows if r[5] and "@" in r[5]), key=lambda r: (r[1], r[0])):
        domain = to.rsplit("@")[-1].lower()
        if kind == "deferred":
            run = open_.setdefault(domain, [domain, seq, ts, None, 0, set()])
            run[4] += 1
            run[5].add((host, qid))
        elif kind == "sent" and domain in open_:
            run = open_.pop(domain)
            run[3] = ts
            want.append(run)
    want = [(*r[:5], len(r[5])) for r in [*want, *open_.values()]]
    got = outages.delivery_outages(spark.createDataFrame(rows, EVENT))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
    assert outages.delivery_outages(spark.createDataFrame([], EVENT)).count() == 0


def test_rejects_count_for_the_sender_behind_tags_and_forwarders(spark):
    line = "Jan  5 10:00:{:02} mx1 {}[1]: NOQUEUE: {}: RCPT from {}: {} 5.7.1 <x>: denied; from=<{}> to=<{}> proto=ESMTP"
    cases = [
        ("postfix/smtpd", "reject", "a.test[192.0.2.1]", 554, "Bounce-12-345@Lists.test", "Ann@one.test"),
        ("postfix/smtpd", "reject", "b.test[192.0.2.1]", 450, "bounce-9-1@lists.test", "ann@ONE.test"),
        ("postfix/submission/smtpd", "reject", "unknown[2001:db8::1]", 550, "SRS0=h=TT=Two.test=Bo=x@fwd.test", "cy@one.test"),
        ("postfix/smtpd", "reject", "unknown[2001:db8::2]", 550, "srs1+h=fwd.test==h=TT=two.test=bo=x@other.test", "dee@one.test"),
        ("postfix/smtpd", "reject", "c.test[192.0.2.3]", 450, "", "ann@one.test"),
        ("postfix/smtpd", "reject_warning", "c.test[192.0.2.3]", 550, "w@one.test", "ann@one.test"),
        ("postfix/smtpd", "hold", "c.test[192.0.2.3]", 550, "w@one.test", "ann@one.test"),
        ("postfix/cleanup", "reject", "c.test[192.0.2.3]", 550, "w@one.test", "ann@one.test"),
    ]
    rows = [(i, line.format(i, *case)) for i, case in enumerate(cases)] + [(20, "Jan  5 10:01:00 mx1 postfix/smtpd[1]: NOQUEUE: reject: CONNECT from c.test[192.0.2.3]: 554 5.7.1 no; proto=SMTP")]
    events = maillog.mail_events(spark.createDataFrame(rows + rows[:2], "seq long, value string"), "2024-01-31")
    assert sorted(map(tuple, problems.rejected_senders(events).collect())) == [("<>", 1, 1, 1, 0), ("bo=x@two.test", 2, 2, 2, 2), ("bounce-id@lists.test", 2, 1, 1, 1)]
