"""Moving mailboxes to a new server: what to do with each, and which ones belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.operators.components import components
from mailspark.operators.directory import has_store
from mailspark.operators.dumps import migration_manifest


def store_names(details: DataFrame) -> DataFrame:
    """(login, store_id) of each detail file of the old mail system (file, value) that names a store."""
    name, value = F.trim(F.substring_index("value", ":", 1)), F.regexp_replace("value", r"^[^:]*:\s*|\s+$", "")
    field = lambda heading: F.max(F.when((name == heading) & (value != ""), value))
    return details.groupBy("file").agg(field("Username").alias("login"), F.lower(field("Store GUID")).alias("store_id")).where("store_id IS NOT NULL").drop("file")


def migration_plan(lines: DataFrame, details: DataFrame, users: DataFrame) -> DataFrame:
    """Source store and next step of every line of a migration list.

    Steps, the first that applies: ``repeat`` (an earlier line has the mailbox), ``import`` (a
    public store), ``no_source`` (the old system has no such store), ``create`` (no account
    with a store has that name yet), ``import``. Mailboxes are compared without case, logins exactly.
    """
    listed = migration_manifest(lines).withColumn("name", F.lower("mailbox"))
    kind = F.when(F.col("public_store"), "public").when(F.col("is_guid") == 0, "login").otherwise("guid")
    stores = store_names(details)
    by_login = stores.where("login IS NOT NULL").groupBy(F.col("login").alias("source")).agg(F.min("store_id").alias("found"))
    store_id = F.when(F.col("source_kind") == "login", F.col("found")).otherwise(F.lower("source"))
    rows = listed.withColumn("source_kind", kind).join(by_login, "source", "left").withColumn("store_id", store_id)
    firsts = listed.groupBy("name").agg(F.min("seq").alias("first_seq"))
    known = stores.select("store_id", F.lit(True).alias("known")).distinct()
    accounts = has_store(users).select(F.lower("username").alias("name"), F.lit(True).alias("account")).distinct()
    rows = rows.join(firsts, "name").join(known, "store_id", "left").join(accounts, "name", "left")
    action = (
        F.when(F.col("seq") > F.col("first_seq"), "repeat").when(F.col("public_store"), "import")
        .when(F.col("known").isNull(), "no_source").when(F.col("account").isNull(), "create").otherwise("import")
    )
    return rows.select("seq", "mailbox", "source_kind", "store_id", action.alias("action"))


def migration_groups(users: DataFrame, permissions: DataFrame, messages: DataFrame) -> DataFrame:
    """Each mailbox with its group: all mailboxes that grants on folders link, directly or through others.

    A group is named after its first mailbox and comes with its number of mailboxes and bytes.
    Names are compared without case; grants to or on anything else, such as ``default``, link nothing.
    """
    boxes = has_store(users).where("id <> 0").select(F.lower("username").alias("mailbox")).distinct()
    grants = permissions.where("permission > 0").select(F.lower("mailbox").alias("a"), F.lower("username").alias("b")).distinct()
    links = grants.join(boxes.select(F.col("mailbox").alias("a")), "a", "left_semi").join(boxes.select(F.col("mailbox").alias("b")), "b", "left_semi")
    roots = components(links.select("a", "b")).withColumnsRenamed({"node": "mailbox", "root": "group_name"})
    distinct = messages.select(F.lower("mailbox").alias("mailbox"), "message_id", "message_size").dropDuplicates(["mailbox", "message_id"])
    sizes = distinct.groupBy("mailbox").agg(F.sum("message_size").alias("size"))
    grouped = boxes.join(roots, "mailbox", "left").withColumn("group_name", F.coalesce("group_name", "mailbox"))
    totals = grouped.join(sizes, "mailbox", "left").groupBy("group_name").agg(F.count("*").alias("mailboxes"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    return grouped.join(totals, "group_name").select("mailbox", "group_name", "mailboxes", "bytes")
