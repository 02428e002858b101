"""Repair of folder trees in which folders or messages are out of reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.session import materialize
from mailspark.sources.mailstore import FOLDER_INBOX, FOLDER_ROOT, Store


def trace_folders(folders: DataFrame) -> DataFrame:
    """Where each folder but the root leads to, as (mailbox, folder_id, state, astray).

    ``state`` is ``rooted``, ``cut`` (its ancestors end at a missing folder) or ``circle``.
    ``astray`` marks the folders to hang below the root: those whose own parent is missing,
    and the smallest of each circle.

    Each pass doubles the number of ancestors that a folder has looked at. What is still under
    way after as many steps as its mailbox has folders runs in a circle; by then every such folder
    points at one of a circle, and every folder of a circle is pointed at.
    """
    key = ["mailbox", "folder_id"]
    own = folders.where(F.col("folder_id") != FOLDER_ROOT).select(*key, F.col("parent_id").alias("up"))
    known = own.select("mailbox", F.col("folder_id").alias("up"), F.lit(True).alias("known"))
    state = F.when(F.col("up") == FOLDER_ROOT, "rooted").when(F.col("known").isNull(), "cut").otherwise("circle")
    start = own.join(known, ["mailbox", "up"], "left").select(*key, "up", state.alias("state"), F.col("folder_id").alias("least"))
    at = materialize(start.withColumn("astray", F.col("state") == "cut"), "folder-walk")
    steps, circling = 1, F.col("state") == "circle"
    while True:
        sizes = at.groupBy("mailbox").agg(F.count("*").alias("folders"), F.count_if(circling).alias("under_way"))
        most = sizes.where("under_way > 0").agg(F.max("folders")).head()[0]
        if most is None or steps > most:
            break
        ahead = at.select("mailbox", F.col("folder_id").alias("up"), F.struct("up", "state", "least").alias("next"))
        moved = at.where(circling).join(ahead, ["mailbox", "up"]).select(*key, "next.up", "next.state", F.least("least", "next.least").alias("least"), "astray")
        at, steps = materialize(at.where(~circling).unionByName(moved), "folder-walk"), steps * 2
    pointed_at = at.where(circling).select("mailbox", F.col("up").alias("folder_id"), F.lit(True).alias("pointed_at")).distinct()
    first = circling & F.col("pointed_at").isNotNull() & (F.col("least") == F.col("folder_id"))
    found = at.join(pointed_at, key, "left").withColumn("astray", F.col("astray") | first)
    return found.select(*key, "state", "astray")


def store_repair(store: Store) -> dict[str, DataFrame]:
    """The repaired ``folders`` and ``messages``, and a ``report`` with a row for each mailbox.

    Folders that lead nowhere are hung below the root, as few as will do, so that what lies
    below them keeps its place. Then messages in no folder go to the Inbox, which is made
    where it is missing. A second repair finds nothing to do.
    """
    key = ["mailbox", "folder_id"]
    traced = materialize(trace_folders(store.folders), "folder-states")
    astray = traced.where("astray").select(*key, "astray")
    parent = F.when(F.col("astray"), F.lit(FOLDER_ROOT)).otherwise(F.col("parent_id")).cast("bigint")
    folders = store.folders.join(astray, key, "left").withColumn("parent_id", parent).drop("astray")

    # Places are few, so messages meet the list of missing ones instead of all folders.
    places = store.messages.groupBy("mailbox", "parent_fid").agg(F.count("*").alias("messages"))
    places = places.where(~F.col("parent_fid").eqNullSafe(FOLDER_ROOT))
    there = store.folders.select("mailbox", F.col("folder_id").alias("parent_fid"))
    missing = materialize(places.join(there, ["mailbox", "parent_fid"], "left_anti"), "missing-folders")
    gone = missing.select(F.col("mailbox").alias("_mailbox"), F.col("parent_fid").alias("_fid"))
    same = (F.col("mailbox") == F.col("_mailbox")) & F.col("parent_fid").eqNullSafe(F.col("_fid"))
    target = F.when(F.col("_mailbox").isNotNull(), F.lit(FOLDER_INBOX)).otherwise(F.col("parent_fid")).cast("bigint")
    messages = store.messages.join(gone, same, "left").withColumn("parent_fid", target).drop("_mailbox", "_fid")
    inbox = missing.select("mailbox", F.lit(FOLDER_INBOX).cast("bigint").alias("folder_id"), F.lit(FOLDER_ROOT).cast("bigint").alias("parent_id")).distinct()
    folders = folders.unionByName(inbox.join(store.folders, key, "left_anti"), allowMissingColumns=True)

    zero = F.lit(0).cast("bigint")
    tally = traced.groupBy("mailbox").agg(F.count_if(F.col("state") != "rooted").alias("lost"), F.count_if("astray").alias("rehung")).withColumn("moved", zero)
    tally = tally.union(missing.select("mailbox", zero, zero, "messages"))
    for table in (store.folders, store.messages):
        tally = tally.union(table.select("mailbox", zero, zero, zero).distinct())
    report = tally.groupBy("mailbox").agg(F.sum("lost").alias("lost_folders"), F.sum("rehung").alias("rehung_folders"), F.sum("moved").alias("moved_messages"))
    return {"folders": folders, "messages": messages, "report": report}
