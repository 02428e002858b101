"""Log jobs against short sequential models run in Python over the same events."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailspark.functions.hosts import fold_domain, host_sort_key, resolve_host
from mailspark.operators import analytics, sessions, traffic
from mailspark.plans import logs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ev(spark, request):
    return logs.events(spark, data_dir(request.param))


def _closing(r):
    return (r.kind == "content_action" or (r.kind == "smtpd_action" and r.action == "reject")
            or r.kind in ("forwarded", "removed"))


def test_smtpd_sessions_match_sequential_model(ev):
    rows = ev.where((F.col("service") == "smtpd") & F.col("kind").isin("connect", "disconnect")).collect()
    last = {}
    want = {}
    for r in sorted(rows, key=lambda x: x.seq):
        key = (r.host, r.pid)
        if r.kind == "disconnect" and key in last and last[key][0] == "connect":
            want[r.seq] = int((r.ts - last[key][1]).total_seconds())
        last[key] = (r.kind, r.ts)
    got = {r.close_seq: r.seconds for r in sessions.smtpd_sessions(ev).collect()}
    assert got == want


def test_traffic_per_day_matches_counts(ev):
    want = defaultdict(Counter)
    for r in ev.select("day", "kind").collect():
        c = want[r.day]
        c["received"] += r.kind == "received"
        c["delivered"] += r.kind == "sent"
        c["deferred"] += r.kind == "deferred"
        c["bounced"] += r.kind == "bounced"
        c["rejected"] += r.kind in ("smtpd_action", "content_action")
    want = {d: c for d, c in want.items() if sum(c.values())}
    got = {r.day: Counter({k: r[k] for k in ("received", "delivered", "deferred", "bounced", "rejected")})
           for r in traffic.traffic_per_day(ev).collect()}
    assert {d: +c for d, c in got.items()} == {d: +c for d, c in want.items()}


def test_grand_totals_line_counts(ev, spark):
    kinds = Counter(r.kind for r in ev.select("kind").collect())
    base = data_dir("sf0.001")
    dated = logs.maillog.dated_lines(logs.log_lines(spark, base), logs.AS_OF)
    g = traffic.grand_totals(ev, dated).collect()[0]
    assert g.delivered == kinds["sent"] and g.forwarded == kinds["forwarded"]
    assert g.bounced == kinds["bounced"] and g.deferrals == kinds["deferred"]
    assert g.expired == kinds["expired"]


HOSTS = [
    # (text, full host, folded domain)
    ("mail.example.com[192.0.2.1]", "mail.example.com", "example.com"),
    ("unknown[192.0.2.1]", "192.0.2.1", "192.0.2.1"),
    ("a.b.c.example.co.uk[192.0.2.2]:25", "a.b.c.example.co.uk", "b.c.example.co.uk"),
    ("1.2.0.192.in-addr.arpa[192.0.2.1]", "192.0.2.1", "192.0.2.1"),
    ("none", "none", "none"),
    ("local", "unknown", "unknown"),
    ("[2001:db8::1]", "2001:db8::1", "2001:db8::1"),
    ("Mail.Example.ORG[198.51.100.7]", "Mail.Example.ORG", "example.org"),
    ("x.y.example/192.0.2.3", "x.y.example", "x.y.example"),
]


def test_host_resolution(spark):
    df = spark.createDataFrame([(h,) for h, _, _ in HOSTS], "t string")
    got = df.select("t", resolve_host(F.col("t"), fqdn=True).alias("full"), resolve_host(F.col("t")).alias("dom"))
    res = {r.t: (r.full, r.dom) for r in got.collect()}
    for text, full, dom in HOSTS:
        assert res[text] == (full, dom), text


def test_fold_domain_and_sort_key(spark):
    df = spark.createDataFrame([("User@Mail.Example.COM",), ("<a@x.y.z.example>",), ("host.",)], "t string")
    got = [r[0] for r in df.select(fold_domain(F.col("t"))).collect()]
    assert got == ["example.com", "y.z.example", "host"]
    keys = spark.createDataFrame([("b.example",), ("10.0.0.1",), ("9.0.0.1",), ("2001:db8::1",)], "t string")
    order = [r.t for r in keys.orderBy(host_sort_key(F.col("t"))).collect()]
    assert order == ["b.example", "9.0.0.1", "10.0.0.1", "2001:db8::1"]


def test_summary_report_sorts_only_once(spark):
    df = spark.createDataFrame([("b", 2), ("a", 10)], "name string, n bigint").orderBy("n")
    report = analytics.summary_report([("Names", df, ["name"], ["n"]), ("Again", df, ["name"], ["n"])])
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Sort [") == 1
    assert [(r.section_no, r.key, r.value) for r in report.collect()] == [(1, "a", "10"), (1, "b", "2"), (2, "a", "10"), (2, "b", "2")]
