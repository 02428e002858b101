"""Mailbox-store jobs over the shipped fleet tables.

Each job takes ``(spark, base)`` and returns a DataFrame; parameters default
to the everyday settings (Inbox for subtrees, 30-day trash retention, a
7-day spam-training window) and ``as_of`` to the end of the shipped period.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators import cleanup, mail_index, migration, quotas, repair, text_index
from mailspark.operators import folders as fo
from mailspark.operators import landing as ld
from mailspark.operators import retention as rt
from mailspark.session import fresh_path, input_state, materialize
from mailspark.sources.mailstore import FOLDER_DELETED, FOLDER_JUNK, FOLDER_TOP, load_store
from mailspark.sources.tables import read_table

AS_OF = "2024-01-31"


def _store(spark: SparkSession, base: str, headers: bool = False):
    return load_store(spark, base, with_permissions=True, with_headers=headers)


def store_mailboxes(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that own a store: a non-empty maildir and an id other than 0."""
    u = read_table(spark, base, "users")
    return u.where(F.col("maildir").isNotNull() & (F.col("maildir") != "") & (F.col("id") != 0)).select(
        F.col("username").alias("mailbox")
    )


def typed_properties(spark, base):
    return fo.typed_properties(_store(spark, base))


def folder_list(spark, base):
    return fo.folder_list(_store(spark, base))


def folders_with_permissions(spark, base):
    return fo.folders_with_permissions(_store(spark, base))


def folder_permissions(spark, base):
    return fo.folder_permissions(_store(spark, base))


def permission_search(spark, base, grantee="default", name_pattern="inbox", min_mask=2):
    return fo.permission_search(_store(spark, base), grantee, name_pattern, min_mask)


def folder_subtree(spark, base, root=13):
    return fo.folder_subtree(_store(spark, base), root)


def folder_tree_paths(spark, base):
    return fo.folder_tree_paths(_store(spark, base))


def folder_message_counts(spark, base):
    return fo.folder_message_counts(_store(spark, base))


def mailbox_totals(spark, base):
    return fo.mailbox_totals(_store(spark, base))


def retention_candidates(spark, base, folder=FOLDER_DELETED, days=30, as_of=AS_OF):
    return rt.retention_candidates(_store(spark, base), folder, days, as_of)


def retention_counts(spark, base, as_of=AS_OF):
    policies = {"JUNK": (FOLDER_JUNK, 30), "all": (FOLDER_TOP, 180)}
    return rt.retention_counts(_store(spark, base), store_mailboxes(spark, base), policies, as_of)


def purge_messages(spark, base, folder=FOLDER_JUNK, days=30, as_of=AS_OF):
    """Write a snapshot without the purged messages, and return its message properties."""
    path = rewrite_snapshot(spark, base, fresh_path(spark, "purged-store"), folder, days, as_of)
    return spark.read.parquet(f"{path}/message_properties")


def cleanup_plan(spark, base, as_of=AS_OF):
    return rt.cleanup_plan(_store(spark, base), as_of)


def orphan_datafiles(spark, base):
    return rt.orphan_datafiles(read_table(spark, base, "files"), read_table(spark, base, "messages"))


def move_messages(spark, base, src=FOLDER_JUNK, dst=FOLDER_DELETED):
    return rt.move_messages(read_table(spark, base, "messages"), src, dst)


def junk_training_set(spark, base, days=7, as_of=AS_OF):
    return rt.junk_training_set(_store(spark, base), days, as_of)


def ham_training_set(spark, base):
    return rt.ham_training_set(_store(spark, base))


def spam_feedback_set(spark, base, days=7, as_of=AS_OF):
    return rt.spam_feedback_set(_store(spark, base), days, as_of)


def apply_training_actions(spark, base, days=7, as_of=AS_OF):
    st = _store(spark, base)
    return rt.apply_training_actions(st.messages, rt.junk_training_set(st, days, as_of), rt.ham_training_set(st))


def hard_delete_learned(spark, base, days=7, as_of=AS_OF, out_dir: str | None = None):
    """Write a snapshot without the learned spam, and return its messages."""
    st = _store(spark, base, headers=True)
    tables = rt.hard_delete_learned(st, rt.junk_training_set(st, days, as_of), rt.ham_training_set(st))
    path = ld.write_snapshot(tables, out_dir or fresh_path(spark, "learned-store"), f"learned-{str(as_of)[:10]}")
    return spark.read.parquet(f"{path}/messages")


def spam_header_routing(spark, base):
    return rt.spam_header_routing(read_table(spark, base, "messages"), read_table(spark, base, "headers"))


def backup_manifest(spark, base):
    """The backup manifest, written partitioned by label and read back."""
    path = fresh_path(spark, "backup-manifest")
    write_backup_manifest(spark, base, path)
    return spark.read.parquet(path).select("mailbox", "message_id", F.col("label").cast("string").alias("label"), "path", "per_mailbox")


def stale_flagged_messages(spark, base, years=1, as_of=AS_OF):
    return rt.stale_flagged_messages(read_table(spark, base, "mail"), years, as_of=as_of)


def unflag_messages(spark, base, years=1, as_of=AS_OF):
    """The new state of every entry of the mail index, without its texts."""
    mail = read_table(spark, base, "mail").select("mailbox", "folder_id", "uid", "message_id", "flagged", "seen", "received")
    return rt.unflag_messages(mail, years, as_of)


STORE_TABLES = ["folders", "messages", "folder_properties", "message_properties", "permissions", "headers"]


def mailstore_landing(spark, base):
    """Land the raw store tables (copies and broken keys included), and count rows kept and quarantined."""
    tables = {t: read_table(spark, base, t) for t in STORE_TABLES}
    folder = fresh_path(spark, "landed-store")
    ld.land_store(tables, folder)
    return ld.landing_counts(tables, folder)


def fleet_sql(spark, base, sql: str = "SELECT mailbox, id, folder, count, foldersize FROM messagecount",
              mailbox: str | None = None):
    return ld.fleet_sql(spark, _store(spark, base), sql, mailbox)


def mailbox_json_export(spark, base):
    """One JSON document per mailbox with its folder counts, written and read back."""
    path = fresh_path(spark, "mailbox-json")
    export_mailbox_json(spark, base, path)
    documents = "mailbox string, maildir string, result array<struct<folder_id:bigint,foldername:string,messages:bigint,bytes:bigint>>"
    return spark.read.schema(documents).json(path)


def nightly_cleanup(spark, base, as_of=AS_OF, out_dir: str | None = None):
    """Clean up the fleet and report per mailbox.

    The new messages, their properties, the list of files to delete and the report are one
    snapshot under ``out_dir``: they appear together or not at all, and a second run on the
    same store changes nothing.
    """
    out_dir = out_dir or fresh_path(spark, "cleanup")
    inputs = ("folders", "folder_properties", "messages", "message_properties", "files")
    state = [base, str(as_of), *(input_state(spark, f"{base}/{t}.parquet") for t in inputs)]
    tables = cleanup.nightly_cleanup(_store(spark, base), read_table(spark, base, "files"), as_of)
    path = ld.write_snapshot(tables, out_dir, f"cleanup-{crc32(repr(state).encode()):08x}")
    return spark.read.parquet(f"{path}/report")


def imap_index_sync(spark, base, path: str | None = None):
    """What happens to each entry of the mail index; the new index is written to ``path``."""
    path = path or fresh_path(spark, "mail-index")
    entries = mail_index.imap_index_sync(_store(spark, base), read_table(spark, base, "mail"), read_table(spark, base, "users"))
    entries = materialize(entries, "index-changes")
    entries.where("action <> 'drop'").drop("action").write.parquet(path)
    return entries


def store_repair(spark, base, out_dir: str | None = None):
    """Repair every folder tree, and report per mailbox; the new folders and messages are one snapshot under ``out_dir``."""
    state = [base, *(input_state(spark, f"{base}/{t}.parquet") for t in ("folders", "messages"))]
    tables = repair.store_repair(_store(spark, base))
    path = ld.write_snapshot(tables, out_dir or fresh_path(spark, "repaired-store"), f"repair-{crc32(repr(state).encode()):08x}")
    return spark.read.parquet(f"{path}/report")


def mail_search_index(spark, base, path: str | None = None):
    """The full-text index of all mail, written to ``path`` with a folder for each mailbox and read back."""
    path = path or fresh_path(spark, "text-index")
    text_index.write_index(text_index.build_index(read_table(spark, base, "mail")), path)
    return text_index.read_index(spark, path)


def migration_groups(spark, base):
    return migration.migration_groups(*(read_table(spark, base, t) for t in ("users", "permissions", "messages")))


def quota_report(spark, base):
    lines = read_table(spark, base, "dump_lines").where("kind = 'store'")
    return quotas.quota_report(lines, _store(spark, base).messages)


def store_snapshot_rewrite(spark, base, folder=FOLDER_DELETED, days=30, as_of=AS_OF):
    """Write a snapshot without the retention candidates, and return its messages."""
    path = rewrite_snapshot(spark, base, fresh_path(spark, "store-snapshot"), folder, days, as_of)
    return spark.read.parquet(f"{path}/messages")


def spam_model_training(spark, base, days=7, as_of=AS_OF):
    """Held-out predictions of a spam model trained on the junk and ham training sets."""
    from mailspark.operators import training

    st = _store(spark, base)
    frame = training.training_frame(st, read_table(spark, base, "headers"), rt.junk_training_set(st, days, as_of),
                                     rt.ham_training_set(st))
    return training.train_spam_model(frame)[1]


def rewrite_snapshot(spark, base, out_dir: str, folder=FOLDER_DELETED, days=30, as_of=AS_OF) -> str:
    """Write a new store snapshot without the retention candidates; rerunning is a no-op.

    The snapshot id names the parameters and the state of the input files, so the
    same request on the same store lands in the same folder, and a changed store in a new one.
    """
    msgs, props = rt.purge_messages(_store(spark, base), folder, days, as_of)
    state = [input_state(spark, f"{base}/{t}.parquet") for t in ("messages", "message_properties", "folders", "folder_properties")]
    snapshot_id = f"purge-folder{folder}-days{days}-asof{str(as_of)[:10]}-{crc32(repr(state).encode()):08x}"
    return ld.write_snapshot({"messages": msgs, "message_properties": props}, out_dir, snapshot_id)


def write_backup_manifest(spark, base, path: str) -> None:
    """The backup manifest written partitioned by label."""
    rt.backup_manifest(_store(spark, base)).write.mode("overwrite").partitionBy("label").parquet(path)


def export_mailbox_json(spark, base, path: str) -> None:
    """One JSON document per mailbox."""
    accounts = read_table(spark, base, "users").where("maildir <> ''").select(F.col("username").alias("mailbox"), "maildir")
    ld.write_json_documents(ld.mailbox_json_export(fo.folder_message_counts(_store(spark, base)), accounts), path)
