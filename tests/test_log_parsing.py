"""Rule-by-rule checks of the log ingest on hand-made lines.

Every log line here is made up for the test.
"""

import datetime as dt

import pytest

from mailspark.sources import maillog

AS_OF = "2024-01-31"

LINES = [
    # (seq, line, expected kind, expected service, expected qid)
    (1, "Jan  5 10:00:01 mx1 postfix/smtpd[100]: connect from unknown[192.0.2.1]", "connect", "smtpd", None),
    (2, "Jan  5 10:00:02 mx1 postfix/smtpd[100]: ABC123: client=mail.example.com[192.0.2.1]", "received", "smtpd",
     "ABC123"),
    (3, "2024-01-05T10:00:03.123456+01:00 mx1 postfix/cleanup[200]: ABC123: message-id=<x@y>", None, "cleanup",
     "ABC123"),
    (4, "Jan  5 10:00:04 mx1 postfix/qmgr[20]: [ID 123 mail.info] ABC123: from=<A@B.example>, size=100, nrcpt=1",
     "sized", "qmgr", "ABC123"),
    (5, "Jan  5 10:00:05 mx1 postfix/smtp[300]: ABC123: to=<u@d.example>, relay=mx.d.example[192.0.2.9]:25, "
        "delay=1.5, delays=0/0/0/1.5, dsn=2.0.0, status=sent (250 ok)", "sent", "smtp", "ABC123"),
    (6, "Jan  5 10:00:06 mx1 postfix/qmgr[20]: ABC123: removed", "removed", "qmgr", "ABC123"),
    (7, "Jan  5 10:00:07 mx1 postfix/smtpd[100]: disconnect from unknown[192.0.2.1] ehlo=1 quit=1 commands=2",
     "disconnect", "smtpd", None),
    (8, "Jan  5 10:00:08 mx1 postfix/smtpd[101]: NOQUEUE: reject: RCPT from x[192.0.2.2]: 554 5.7.1 <a@b>: "
        "Relay access denied; from=<s@t> to=<a@b> proto=ESMTP", "smtpd_action", "smtpd", "NOQUEUE"),
    (9, "Jan  5 10:00:09 mx1 postfix/postscreen[50]: CONNECT from [192.0.2.3]:4000 to [192.0.2.25]:25",
     "postscreen", "postscreen", None),
    (10, "Jan  5 10:00:10 mx1 postfix/postscreen[50]: HANGUP after 2.3 from [192.0.2.3]:4000", "postscreen",
     "postscreen", None),
    (11, "Jan  5 10:00:11 mx1 postfix/smtpd[102]: warning: hostname h.example does not resolve to address 192.0.2.4",
     "warning", "smtpd", None),
    (12, "Jan  5 10:00:12 mx1 postfix/master[1]: reload -- version 3.8, configuration /etc/postfix", "master",
     "master", None),
    (13, "Jan  5 10:00:13 mx1 postfix/cleanup[200]: DEF456: milter-reject: END-OF-MESSAGE from x[192.0.2.5]: "
         "5.7.1 spam; from=<a@b> to=<c@d>", "content_action", "cleanup", "DEF456"),
    (14, "Jan  5 10:00:14 mx1 postfix/smtp[301]: connect to mx.gone.example[192.0.2.6]:25: Connection timed out",
     "smtp_exception", "smtp", None),
    (15, "Jan  5 10:00:15 mx1 postfix/smtpd[103]: SSL_accept error from h.example[192.0.2.7]: lost connection",
     "tls_error", "smtpd", None),
    (16, "Jan  5 10:00:16 mx1 postfix/pickup[40]: C0FFEE7: uid=0 from=<root>", "received", "pickup", "C0FFEE7"),
    (17, "Jan  5 10:00:17 mx1 postfix/local[400]: C0FFEE7: to=<x@y>, orig_to=<z@y>, relay=local, delay=0.1, "
         "delays=0/0/0/0.1, dsn=2.0.0, status=sent (forwarded as JKL)", "forwarded", "local", "C0FFEE7"),
    (18, "Jan  5 10:00:18 mx1 postfix/qmgr[20]: 0A1B2C3: from=<a@b>, status=expired, returned to sender", "expired",
     "qmgr", "0A1B2C3"),
    (19, "Jan  5 10:00:19 mx1 postfix/submission/smtpd[104]: connect from h[192.0.2.8]", "connect", "smtpd", None),
    (20, "Dec 30 23:59:59 mx1 postfix/smtpd[105]: connect from h[192.0.2.9]", "connect", "smtpd", None),
    (21, "Jan  5 10:00:21 mx1 dovecot: imap-login: Login: user=<a>", "skip", None, None),
    (22, "postfix/smtpd[1]: connect from x", "skip", None, None),
    (23, "", "skip", None, None),
    (24, "Jan  5 10:00:24 mx1 postfix/qmgr[20]: 4XjQ5F0Sy7zBcdfg: removed", "removed", "qmgr", "4XjQ5F0Sy7zBcdfg"),
    (25, "Jan  5 10:00:25 mx1 postfix/smtp[302]: 00FF11: to=<u@d>, relay=none, delay=9, status=deferred "
         "(connect to d[1.2.3.4]:25: Connection refused)", "deferred", "smtp", "00FF11"),
    (26, "Jan  5 10:00:26 mx1 postfix/smtp[302]: 00FF11: to=<u@d>, relay=r[1.2.3.4]:25, delay=9, status=bounced "
         "(host r said: 550 no such user (in reply to RCPT TO))", "bounced", "smtp", "00FF11"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(s, "/var/log/mx1/mail.log", v) for s, v, *_ in LINES]
    # A re-shipped copy of line 2 (same seq) must count once.
    rows.append((2, "/var/log/mx1/mail.log", LINES[1][1]))
    df = spark.createDataFrame(rows, "seq bigint, file string, value string")
    return {r["seq"]: r for r in maillog.mail_events(df, AS_OF).collect()}


def test_kinds_services_and_queue_ids(events):
    for seq, _, kind, service, qid in LINES:
        if kind == "skip":
            assert seq not in events
            continue
        e = events[seq]
        assert (e["kind"], e["service"], e["qid"]) == (kind, service, qid), seq


def test_one_row_per_seq(events):
    assert len(events) == sum(1 for x in LINES if x[2] != "skip")


def test_timestamps_and_year(events):
    assert events[1]["ts"] == dt.datetime(2024, 1, 5, 10, 0, 1)
    # RFC 3339: fraction and offset dropped, wall clock kept.
    assert events[3]["ts"] == dt.datetime(2024, 1, 5, 10, 0, 3)
    # A December line in a January report belongs to the year before.
    assert events[20]["ts"] == dt.datetime(2023, 12, 30, 23, 59, 59)
    assert events[20]["day"] == dt.date(2023, 12, 30)


def test_fields(events):
    assert events[4]["sender"] == "A@B.example" and events[4]["size"] == 100
    assert events[5]["relay"] == "mx.d.example[192.0.2.9]" and float(events[5]["delay"]) == 1.5
    assert events[5]["recipient"] == "u@d.example"
    assert events[8]["action"] == "reject" and events[8]["stage"] == "RCPT"
    assert events[9]["action"] == "CONNECT" and events[9]["ip"] == "192.0.2.3" and events[9]["port"] == 4000
    assert events[10]["action"] == "HANGUP"
    assert events[13]["action"] == "milter-reject" and events[13]["stage"] == "END-OF-MESSAGE"
    assert events[14]["reason"] == "Connection timed out"
    assert events[15]["reason"] == "SSL_accept error: lost connection"
    assert events[17]["orig_to"] == "z@y"


def test_unparsed_lines_have_a_stage(spark, events):
    df = spark.createDataFrame([(3, "x", LINES[2][1])], "seq bigint, file string, value string")
    un = maillog.unparsed_lines(maillog.mail_events(df, AS_OF)).collect()
    assert len(un) == 1 and un[0]["payload"] == "message-id=<x@y>" and un[0]["stage"]


def test_custom_syslog_name(spark):
    df = spark.createDataFrame([(1, "x", "Jan  5 10:00:01 mx1 mta2/smtpd[9]: connect from h[192.0.2.1]")],
                               "seq bigint, file string, value string")
    assert maillog.mail_events(df, AS_OF).count() == 0
    assert maillog.mail_events(df, AS_OF, syslog_name="mta2").collect()[0]["kind"] == "connect"


def test_days_and_blanks_of_traditional_lines(spark):
    rest = "mx1 postfix/smtpd[9]: connect from h[192.0.2.1]  twice"
    df = spark.createDataFrame([(i, f"{day} {rest}") for i, day in enumerate(["Jan  5 10:00:01", "Jan 15 10:00:01", "Jan   5   10:00:01"])], "seq bigint, value string")
    got = [(r.ts.day, r.host, r.rest) for r in maillog.dated_lines(df, AS_OF).orderBy("seq").collect()]
    assert got == [(day, "mx1", rest[4:]) for day in (5, 15, 5)]


def test_every_step_of_the_parser_can_be_compiled(spark):
    """The JVM interprets methods of 8,000 bytes and more, several times slower."""
    df = spark.createDataFrame([(1, LINES[0][1])], "seq bigint, value string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = maillog.mail_events(df, AS_OF)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    assert 0 < max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 8000
