"""The mail index that mail clients see, brought in line with the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.running import running_total
from mailspark.operators.folders import folder_class
from mailspark.session import materialize
from mailspark.sources.mailstore import Store


def imap_index_sync(store: Store, mail: DataFrame, users: DataFrame) -> DataFrame:
    """Every entry of the index with what happens to it: ``keep``, ``update``, ``add`` or ``drop``.

    Covers mailboxes whose account may use IMAP, and their live messages in mail folders.
    Mail that is still in its folder keeps its uid (the smallest, if it is indexed twice);
    new mail gets the uids above the folder's highest one so far, in order of ``message_id``.
    All but the dropped entries form the new index, on which a second run changes nothing.
    """
    allowed = users.where("pop3_imap").select(F.col("username").alias("mailbox")).distinct()
    folders = folder_class(store).where("folder_class = 'IPF.Note'").select("mailbox", "folder_id")
    key = ["mailbox", "folder_id", "message_id"]
    live = store.messages.where("is_deleted = 0").select("mailbox", F.col("parent_fid").alias("folder_id"), "message_id", (F.col("read_state") == 1).alias("read"))
    wanted = live.join(folders, ["mailbox", "folder_id"], "left_semi").join(allowed, "mailbox", "left_semi")
    entries = mail.join(allowed, "mailbox", "left_semi").select(*key, "uid", "seen")
    kept = entries.groupBy(*key).agg(F.min("uid").alias("kept_uid"))
    both = materialize(wanted.join(kept, key, "full").withColumn("wanted", F.col("read").isNotNull()), "index_pairs")
    old = entries.join(both, key)
    stays = F.col("wanted") & (F.col("uid") == F.col("kept_uid"))
    action = F.when(~stays, "drop").when(F.col("seen").eqNullSafe(F.col("read")), "keep").otherwise("update")
    columns = ["mailbox", "folder_id", "uid", "message_id", "seen", "action"]
    old = old.withColumn("action", action).withColumn("seen", F.when(stays, F.col("read")).otherwise(F.col("seen"))).select(columns)
    highest = entries.groupBy("mailbox", "folder_id").agg(F.max("uid").alias("highest"))
    new = running_total(both.where("kept_uid IS NULL").select(*key, F.col("read").alias("seen")), key[:2], ["message_id"], F.lit(1), "place")
    new = new.join(highest, ["mailbox", "folder_id"], "left").withColumn("uid", F.coalesce("highest", F.lit(0)) + F.col("place"))
    return old.unionByName(new.withColumn("action", F.lit("add")).select(columns))
