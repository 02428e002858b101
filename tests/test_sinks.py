"""Written outputs: partition layout, idempotent snapshot, JSON documents."""

import json
import os

from mailspark.plans import directory, logs, store
from mailspark.sources import maillog
from tests.conftest import data_dir


def test_ingest_resumes_behind_the_last_committed_line(spark, scratch):
    base = data_dir("sf0.001")
    lines = logs.log_lines(spark, base)
    half = lines.agg({"seq": "avg"}).head()[0]
    maillog.ingest_lines(lines.where(f"seq <= {half}"), scratch, logs.AS_OF)
    # A run that stopped before its commit leaves lines that no reader sees.
    maillog.write_parts(maillog.unparsed_lines(logs.events(spark, base)), f"{scratch}/unparsed/upto=999999999", "stage")
    rows = sorted(map(tuple, logs.mail_log_ingest(spark, base, folder=scratch).collect()), key=lambda r: r[0])
    assert rows == sorted(map(tuple, maillog.ingest_view(logs.events(spark, base)).collect()), key=lambda r: r[0])
    commits = sorted(os.listdir(f"{scratch}/events"))
    assert len(commits) == 2
    logs.mail_log_ingest(spark, base, folder=scratch)
    assert sorted(os.listdir(f"{scratch}/events")) == commits
    assert all(d.startswith(("day=", "_", ".")) for d in os.listdir(f"{scratch}/events/{commits[0]}"))
    unparsed = [r.seq for r in logs.unprocessed_lines(spark, base, folder=scratch).collect()]
    assert sorted(unparsed) == [r[0] for r in rows if r[7] is None]


def test_a_date_range_reads_only_its_days(spark):
    week = logs.date_range_filter(spark, data_dir("sf0.001"))
    plan = week._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert {r.day.isoformat() for r in week.select("day").distinct().collect()} <= {f"2024-01-{d:02}" for d in range(7, 14)}


def test_snapshot_rewrite_is_idempotent(spark, scratch):
    base = data_dir("sf0.001")
    first = store.rewrite_snapshot(spark, base, scratch)
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{first}/messages").collect())
    second = store.rewrite_snapshot(spark, base, scratch)
    assert first == second
    assert sorted(tuple(r) for r in spark.read.parquet(f"{second}/messages").collect()) == rows
    assert len(rows) == store.store_snapshot_rewrite(spark, base).count()
    assert [d for d in os.listdir(scratch) if d.startswith("_staging")] == []


def test_json_export_and_manifest(spark, scratch):
    base = data_dir("sf0.001")
    store.export_mailbox_json(spark, base, os.path.join(scratch, "json"))
    docs = [json.loads(line) for f in os.listdir(os.path.join(scratch, "json")) if f.endswith(".json")
            for line in open(os.path.join(scratch, "json", f))]
    assert docs and all(isinstance(d["result"], list) for d in docs)
    store.write_backup_manifest(spark, base, os.path.join(scratch, "manifest"))
    assert any(d.startswith("label=") for d in os.listdir(os.path.join(scratch, "manifest")))
    directory.write_account_dimension(spark, base, os.path.join(scratch, "accounts"))
    assert spark.read.parquet(os.path.join(scratch, "accounts")).count() > 0
