"""Retention, cleanup, spam training and message rewrites on mailbox stores.

Every rule is a set of equi-joins on ``(mailbox, id)`` plus filters; the
clock enters only through ``as_of``.  Rewrites return new DataFrames (a new
snapshot), never changing the input tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailspark.operators.folders import (
    folder_class,
    folder_names,
    message_class,
    message_delivered,
    message_modified,
    message_tag,
    subtrees,
)
from mailspark.sources.mailstore import (
    FOLDER_DELETED,
    FOLDER_DRAFTS,
    FOLDER_INBOX,
    FOLDER_JUNK,
    FOLDER_OUTBOX,
    FOLDER_TOP,
    FOLDERS_SYNC_ISSUES,
    TAG_SPAM_FLAG,
    Store,
)

MESSAGE_COLUMNS = ["mailbox", "message_id", "parent_fid", "message_size", "is_deleted", "read_state", "mid_string"]


def as_of_ts(as_of) -> _dt.datetime:
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of))


def _ts_lit(t: _dt.datetime):
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def retention_candidates_multi(store: Store, policies: list[tuple[int, int]], as_of) -> DataFrame:
    """Candidates of several (folder, days) policies in one pass.

    A candidate sits directly in a folder of the policy folder's subtree
    whose class is ``IPF.Note`` and was last modified strictly before
    ``as_of - days``.  Messages directly in Drafts are skipped unless Drafts
    is the policy folder; soft-deleted messages count.
    """
    t0 = as_of_ts(as_of)
    roots = sorted({f for f, _ in policies})
    sub = subtrees(store, roots)
    notes = folder_class(store).where(F.col("folder_class") == "IPF.Note").select("mailbox", "folder_id")
    folders = sub.join(notes, ["mailbox", "folder_id"], "left_semi")
    folders = folders.where((F.col("folder_id") != FOLDER_DRAFTS) | (F.col("root_id") == FOLDER_DRAFTS))
    # Several policies may name one folder: each gives its own rows.
    rules = [F.struct(F.lit(f).alias("folder"), _ts_lit(t0 - _dt.timedelta(days=d)).alias("cut"), F.lit(d).alias("days")) for f, d in dict.fromkeys(policies)]
    msgs = store.messages.select("mailbox", "message_id", F.col("parent_fid"))
    j = msgs.join(
        folders.select("mailbox", F.col("folder_id").alias("parent_fid"), "root_id"), ["mailbox", "parent_fid"]
    ).join(message_modified(store), ["mailbox", "message_id"])
    due = F.filter(F.array(*rules), lambda r: (r["folder"] == F.col("root_id")) & (F.col("modified") < r["cut"]))
    return j.select("mailbox", "message_id", "parent_fid", "modified", "root_id", F.explode(F.transform(due, lambda r: r["days"])).alias("days"))


def retention_candidates(store: Store, folder: int = FOLDER_DELETED, days: int = 30, as_of="2024-01-31") -> DataFrame:
    """Mail in a folder subtree last modified before the cutoff."""
    return retention_candidates_multi(store, [(folder, days)], as_of).select(
        "mailbox", "message_id", "parent_fid", "modified"
    )


def retention_counts(store: Store, mailboxes: DataFrame, policies: dict[str, tuple[int, int]], as_of) -> DataFrame:
    """Dry-run purge counts per mailbox and policy, zeros included.

    ``mailboxes`` has one ``mailbox`` column; the policy table has one row
    per policy, so the cross product is mailboxes x policies.
    """
    spark = store.messages.sparkSession
    pol = spark.createDataFrame(
        [(name, f, d) for name, (f, d) in policies.items()], "policy string, root_id int, days int"
    )
    cand = retention_candidates_multi(store, list(policies.values()), as_of)
    counts = cand.groupBy("mailbox", "root_id", "days").agg(F.count(F.lit(1)).cast("bigint").alias("candidates"))
    # The policy table is a handful of rows, named by the caller.
    grid = mailboxes.select("mailbox").distinct().crossJoin(F.broadcast(pol))
    return grid.join(counts, ["mailbox", "root_id", "days"], "left").select(
        "mailbox", "policy", F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates")
    )


def purge_messages(store: Store, folder: int = FOLDER_JUNK, days: int = 30, as_of="2024-01-31") -> tuple[DataFrame, DataFrame]:
    """(messages, message_properties) of the store less the retention candidates."""
    cand = retention_candidates(store, folder, days, as_of).select("mailbox", "message_id")
    msgs = store.messages.join(cand, ["mailbox", "message_id"], "left_anti")
    props = store.message_properties.join(cand, ["mailbox", "message_id"], "left_anti")
    return msgs.select(*MESSAGE_COLUMNS), props.select(
        "mailbox", "message_id", "proptag", "propval_str", "propval_long"
    )


def cleanup_plan(store: Store, as_of="2024-01-31", trash_cleanup: bool = True) -> DataFrame:
    """Label each message keep, soft_delete or purge; the first rule wins.

    purge: in a sync-issues folder; in the Outbox subtree past 10 minutes;
    soft-deleted under the top of store past 70 days 20 hours.
    soft_delete: live in the Deleted Items subtree past 300 days 10 hours.
    A message without a modification time is never old.
    """
    t0 = as_of_ts(as_of)
    sub = subtrees(store, [FOLDER_OUTBOX, FOLDER_TOP, FOLDER_DELETED])
    flags = sub.groupBy("mailbox", "folder_id").agg(
        F.max(F.col("root_id") == FOLDER_OUTBOX).alias("in_outbox"),
        F.max(F.col("root_id") == FOLDER_TOP).alias("in_top"),
        F.max(F.col("root_id") == FOLDER_DELETED).alias("in_deleted"),
    ).withColumnRenamed("folder_id", "parent_fid")
    m = (
        store.messages.select("mailbox", "message_id", "parent_fid", "is_deleted")
        .join(flags, ["mailbox", "parent_fid"], "left")
        .join(message_modified(store), ["mailbox", "message_id"], "left")
    )
    mod = F.col("modified")

    def older(delta):
        return mod.isNotNull() & (mod < _ts_lit(t0 - delta))

    def yes(c):
        return F.coalesce(F.col(c), F.lit(False))

    action = (
        F.when(F.col("parent_fid").isin(FOLDERS_SYNC_ISSUES), F.lit("purge"))
        .when(yes("in_outbox") & older(_dt.timedelta(minutes=10)), F.lit("purge"))
        .when((F.col("is_deleted") == 1) & yes("in_top") & older(_dt.timedelta(days=70, hours=20)), F.lit("purge"))
    )
    if trash_cleanup:
        action = action.when(
            yes("in_deleted") & (F.col("is_deleted") == 0) & older(_dt.timedelta(days=300, hours=10)),
            F.lit("soft_delete"),
        )
    return m.select("mailbox", "message_id", action.otherwise(F.lit("keep")).alias("action"))


def orphan_datafiles(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Message files under ``eml/`` that no message of the mailbox names."""
    f = files.where(F.col("mailbox").isNotNull() & F.col("path").contains("/eml/")).select(
        "mailbox", "path", "length", F.substring_index("path", "/", -1).alias("name")
    )
    refs = messages.where(F.col("mid_string").isNotNull()).select("mailbox", F.col("mid_string").alias("name"))
    orphans = f.join(refs, ["mailbox", "name"], "left_anti")
    return orphans.groupBy("mailbox", "path").agg(F.max("length").cast("bigint").alias("bytes"))


def move_messages(messages: DataFrame, src: int = FOLDER_JUNK, dst: int = FOLDER_DELETED) -> DataFrame:
    """Every message of folder ``src`` moved to ``dst``; others unchanged."""
    m = messages.dropDuplicates(["mailbox", "message_id"])
    return m.withColumn(
        "parent_fid", F.when(F.col("parent_fid") == src, F.lit(dst).cast("bigint")).otherwise(F.col("parent_fid"))
    ).select(*MESSAGE_COLUMNS)


def junk_training_set(store: Store, days: int | None = 7, as_of="2024-01-31") -> DataFrame:
    """Live messages directly in Junk delivered before ``as_of - days``."""
    m = store.messages.where((F.col("parent_fid") == FOLDER_JUNK) & (F.col("is_deleted") == 0))
    if days is not None:
        cut = _ts_lit(as_of_ts(as_of) - _dt.timedelta(days=days))
        m = m.join(message_delivered(store), ["mailbox", "message_id"]).where(F.col("delivered") < cut)
    return m.select("mailbox", "message_id", F.coalesce(F.col("mid_string"), F.lit("")).alias("mid_string"))


def ham_training_set(store: Store, folder: str = "TRAIN-HAM") -> DataFrame:
    """Live messages directly in the top-level folder named ``folder`` (any case)."""
    top = store.folders.where(F.col("parent_id") == FOLDER_TOP).select("mailbox", "folder_id")
    named = folder_names(store).where(F.lower(F.col("foldername")) == folder.lower()).select("mailbox", "folder_id")
    ham_folders = top.join(named, ["mailbox", "folder_id"], "left_semi").withColumnRenamed("folder_id", "parent_fid")
    m = store.messages.where(F.col("is_deleted") == 0).join(ham_folders, ["mailbox", "parent_fid"], "left_semi")
    return m.select("mailbox", "message_id", F.coalesce(F.col("mid_string"), F.lit("")).alias("mid_string"))


def spam_feedback_set(store: Store, days: int = 7, as_of="2024-01-31") -> DataFrame:
    """Recently modified misfiled mail: flagged under Inbox is ham, unflagged under Junk is spam."""
    cut = _ts_lit(as_of_ts(as_of) - _dt.timedelta(days=days))
    sub = subtrees(store, [FOLDER_INBOX, FOLDER_JUNK])
    notes = folder_class(store).where(F.col("folder_class") == "IPF.Note").select("mailbox", "folder_id")
    where = sub.join(notes, ["mailbox", "folder_id"], "left_semi").select(
        "mailbox", F.col("folder_id").alias("parent_fid"), "root_id"
    )
    flag = message_tag(store, TAG_SPAM_FLAG, "propval_long", "spam")
    m = (
        store.messages.select("mailbox", "message_id", "parent_fid", "mid_string")
        .join(message_modified(store).where(F.col("modified") > cut), ["mailbox", "message_id"])
        .join(where, ["mailbox", "parent_fid"])
        .join(flag, ["mailbox", "message_id"], "left")
    )
    s = F.coalesce(F.col("spam"), F.lit(0))
    label = (
        F.when((F.col("root_id") == FOLDER_INBOX) & (s == 1), F.lit("ham"))
        .when((F.col("root_id") == FOLDER_JUNK) & (s == 0), F.lit("spam"))
    )
    out = m.select("mailbox", "message_id", label.alias("label"),
                   F.coalesce(F.col("mid_string"), F.lit("")).alias("mid_string"))
    return out.where(F.col("label").isNotNull()).dropDuplicates(["mailbox", "message_id"])


def apply_training_actions(messages: DataFrame, spam: DataFrame, ham: DataFrame) -> DataFrame:
    """Soft-delete learned spam and mark learned ham read; others unchanged."""
    learned = spam.select("mailbox", "message_id", F.lit("spam").alias("_l")).unionByName(
        ham.select("mailbox", "message_id", F.lit("ham").alias("_l"))
    ).groupBy("mailbox", "message_id").agg(F.max("_l").alias("_l"))
    m = messages.dropDuplicates(["mailbox", "message_id"]).join(learned, ["mailbox", "message_id"], "left")
    return m.select(
        "mailbox", "message_id", "parent_fid",
        F.when(F.col("_l") == "spam", F.lit(1)).otherwise(F.col("is_deleted")).cast("int").alias("is_deleted"),
        F.when(F.col("_l") == "ham", F.lit(1)).otherwise(F.col("read_state")).cast("int").alias("read_state"),
    )


def hard_delete_learned(store: Store, spam: DataFrame, ham: DataFrame) -> dict[str, DataFrame]:
    """``messages``, ``message_properties`` and ``headers`` without learned spam; learned ham is marked read.

    A message that was learned as both is deleted. Properties and headers of other ids stay,
    also where they have no message.
    """
    key = ["mailbox", "message_id"]
    gone = spam.select(*key).distinct()
    messages = store.messages.join(gone, key, "left_anti").join(ham.select(*key).distinct().withColumn("ham", F.lit(True)), key, "left")
    read = F.when(F.col("ham"), 1).otherwise(F.col("read_state")).cast("int")
    return {
        "messages": messages.withColumn("read_state", read).select(*MESSAGE_COLUMNS),
        "message_properties": store.message_properties.join(gone, key, "left_anti"),
        "headers": store.headers.join(gone, key, "left_anti"),
    }


def spam_header_routing(messages: DataFrame, headers: DataFrame) -> DataFrame:
    """Junk when an X-Spam or X-Spam-Flag header says yes (any case), else Inbox."""
    says_yes = (F.lower(F.col("name")).isin("x-spam", "x-spam-flag")) & (F.lower(F.col("value")) == "yes")
    verdict = headers.groupBy("mailbox", "message_id").agg(F.bool_or(F.coalesce(says_yes, F.lit(False))).alias("spam"))
    m = messages.select("mailbox", "message_id").distinct().join(verdict, ["mailbox", "message_id"], "left")
    spam = F.coalesce(F.col("spam"), F.lit(False))
    return m.select("mailbox", "message_id", spam.alias("spam"),
                    F.when(spam, F.lit("Junk")).otherwise(F.lit("Inbox")).alias("target"))


BACKUP_FOLDER_LABELS = {
    "IPF.Appointment": "Calendar",
    "IPF.Contact": "Contacts",
    "IPF.Journal": "Journal",
    "IPF.StickyNote": "StickyNotes",
    "IPF.Task": "Tasks",
}
BACKUP_MESSAGE_CLASSES = ["IPM.Appointment", "IPM.Contact", "IPM.Activity", "IPM.StickyNote", "IPM.Task"]


def backup_manifest(store: Store) -> DataFrame:
    """Groupware items to export, with their export path and per-mailbox count."""
    labels = F.create_map(*[x for k, v in BACKUP_FOLDER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    fc = folder_class(store).where(F.col("folder_class").isin(*BACKUP_FOLDER_LABELS))
    named = folder_names(store).select("mailbox", "folder_id").distinct()
    folders = fc.join(named, ["mailbox", "folder_id"], "left_semi").where(
        ~F.col("folder_id").isin(FOLDER_DELETED, FOLDER_DRAFTS, FOLDER_JUNK)
    ).select("mailbox", F.col("folder_id").alias("parent_fid"), "folder_class")
    mc = message_class(store).where(F.col("message_class").isin(*BACKUP_MESSAGE_CLASSES))
    m = store.messages.select("mailbox", "message_id", "parent_fid").join(folders, ["mailbox", "parent_fid"]).join(
        mc, ["mailbox", "message_id"], "left_semi"
    )
    label = labels[F.col("folder_class")]
    ext = (
        F.when(F.col("folder_class") == "IPF.Appointment", F.lit("ics"))
        .when(F.col("folder_class") == "IPF.Contact", F.lit("vcf"))
        .otherwise(F.lit("eml"))
    )
    user = F.substring_index(F.col("mailbox"), "@", 1)
    domain = F.substring_index(F.col("mailbox"), "@", -1)
    out = m.select(
        "mailbox", "message_id", label.alias("label"),
        F.concat_ws("/", domain, user, label, F.concat(F.col("message_id").cast("string"), F.lit("."), ext)).alias("path"),
    )
    per = out.groupBy("mailbox").agg(F.count(F.lit(1)).cast("bigint").alias("per_mailbox"))
    return out.join(per, "mailbox")


def _stale(years: int, as_of) -> Column:
    """Whether mail was received before the day ``years`` before ``as_of``."""
    return F.col("received") < F.add_months(F.lit(as_of_ts(as_of).date()), -12 * years).cast("timestamp_ntz")


def stale_flagged_messages(mail: DataFrame, years: int = 1, flagged: bool = True, limit: int | None = None, as_of="2024-01-31") -> DataFrame:
    """Per folder of the mail index, old messages with (or without) the follow-up flag.

    Gives the date, the first 30 characters of the subject and the length of the text, or of
    the HTML where there is no text. With ``limit`` each folder lists its first messages only.
    """
    old = mail.where((F.col("flagged") == flagged) & _stale(years, as_of))
    body = F.coalesce(F.nullif("text", F.lit("")), "html", F.lit(""))
    subject = F.substring(F.coalesce("subject", F.lit("")), 1, 30)
    if limit is not None:
        place = F.row_number().over(Window.partitionBy("mailbox", "folder_id").orderBy("uid"))
        old = old.withColumn("place", place).where(F.col("place") <= limit)
    return old.select("mailbox", "folder_id", "uid", F.to_date("received").alias("date"), subject.alias("subject"), F.length(body).alias("text_length"))


def unflag_messages(mail: DataFrame, years: int = 1, as_of="2024-01-31") -> DataFrame:
    """The mail index with every stale flagged message marked seen and unflagged (no limit)."""
    hit = F.coalesce(F.col("flagged") & _stale(years, as_of), F.lit(False))
    return mail.withColumns({"seen": F.col("seen") | hit, "flagged": F.col("flagged") & ~hit, "changed": hit})


# Reference SQL (DuckDB) with the default parameters, over the raw tables by name.

MODIFIED_SQL = """
SELECT mailbox, message_id,
       make_timestamp((max(propval_long) // 10000000 - 11644473600) * 1000000) AS modified
FROM message_properties WHERE proptag = 805830720 AND propval_long IS NOT NULL GROUP BY mailbox, message_id
"""

RETENTION_CANDIDATES_SQL = f"""
WITH RECURSIVE f AS (SELECT DISTINCT mailbox, folder_id, parent_id FROM folders),
t(mailbox, folder_id) AS (
    SELECT mailbox, folder_id FROM f WHERE folder_id = 11
    UNION
    SELECT f.mailbox, f.folder_id FROM t JOIN f ON f.mailbox = t.mailbox AND f.parent_id = t.folder_id
    WHERE f.folder_id <> 11
),
notes AS (SELECT DISTINCT mailbox, folder_id FROM folder_properties
          WHERE proptag = 907214879 AND propval_str = 'IPF.Note'),
m AS (SELECT DISTINCT mailbox, message_id, parent_fid FROM messages)
SELECT m.mailbox, m.message_id, m.parent_fid, md.modified
FROM m
JOIN t ON t.mailbox = m.mailbox AND t.folder_id = m.parent_fid
JOIN notes n ON n.mailbox = m.mailbox AND n.folder_id = m.parent_fid
JOIN ({MODIFIED_SQL}) md ON md.mailbox = m.mailbox AND md.message_id = m.message_id
WHERE m.parent_fid <> 14 AND md.modified < TIMESTAMP '2024-01-01 00:00:00'
"""

JUNK_TRAINING_SET_SQL = """
WITH m AS (SELECT DISTINCT mailbox, message_id, parent_fid, is_deleted, mid_string FROM messages),
d AS (SELECT mailbox, message_id,
             make_timestamp((max(propval_long) // 10000000 - 11644473600) * 1000000) AS delivered
      FROM message_properties WHERE proptag = 235274304 AND propval_long IS NOT NULL GROUP BY mailbox, message_id)
SELECT m.mailbox, m.message_id, coalesce(m.mid_string, '') AS mid_string
FROM m JOIN d ON d.mailbox = m.mailbox AND d.message_id = m.message_id
WHERE m.parent_fid = 23 AND m.is_deleted = 0 AND d.delivered < TIMESTAMP '2024-01-24 00:00:00'
"""

HAM_TRAINING_SET_SQL = """
WITH m AS (SELECT DISTINCT mailbox, message_id, parent_fid, is_deleted, mid_string FROM messages),
hf AS (SELECT DISTINCT f.mailbox, f.folder_id FROM folders f
       JOIN folder_properties p ON p.mailbox = f.mailbox AND p.folder_id = f.folder_id AND p.proptag = 805371935
       WHERE f.parent_id = 9 AND lower(p.propval_str) = 'train-ham')
SELECT m.mailbox, m.message_id, coalesce(m.mid_string, '') AS mid_string
FROM m JOIN hf ON hf.mailbox = m.mailbox AND hf.folder_id = m.parent_fid
WHERE m.is_deleted = 0
"""

SPAM_HEADER_ROUTING_SQL = """
WITH m AS (SELECT DISTINCT mailbox, message_id FROM messages),
v AS (SELECT mailbox, message_id,
             bool_or(coalesce(lower(name) IN ('x-spam', 'x-spam-flag') AND lower(value) = 'yes', false)) AS spam
      FROM headers GROUP BY mailbox, message_id)
SELECT m.mailbox, m.message_id, coalesce(v.spam, false) AS spam,
       CASE WHEN coalesce(v.spam, false) THEN 'Junk' ELSE 'Inbox' END AS target
FROM m LEFT JOIN v ON v.mailbox = m.mailbox AND v.message_id = m.message_id
"""

MOVE_MESSAGES_SQL = """
SELECT DISTINCT mailbox, message_id, CASE WHEN parent_fid = 23 THEN 11 ELSE parent_fid END AS parent_fid,
       message_size, is_deleted, read_state, mid_string
FROM messages
"""

ORPHAN_DATAFILES_SQL = """
SELECT f.mailbox, f.path, max(f.length) AS bytes
FROM files f
WHERE f.mailbox IS NOT NULL AND contains(f.path, '/eml/')
  AND NOT EXISTS (SELECT 1 FROM messages m
                  WHERE m.mailbox = f.mailbox AND m.mid_string = regexp_extract(f.path, '[^/]*$'))
GROUP BY f.mailbox, f.path
"""
