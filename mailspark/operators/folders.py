"""Folder views of a fleet of mailbox stores.

Folder trees are adjacency lists (``parent_id``) local to each mailbox.
Subtrees and paths are found by walking down one level per step: each
step is an equi-join of the current frontier with the folder edges on
``(mailbox, parent_id)``.  The walk stops when a frontier is empty; the
loop runs once per tree level, never once per row.  Because a folder has
exactly one parent, a walk down from a folder can only come back to that
same folder (through a corrupt cycle), and that is excluded, so the walk
always ends.  Each level is written to the shared checkpoint folder, which
keeps each step's plan short and makes a lost executor cost one level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.session import materialize
from mailspark.sources.mailstore import (
    TAG_CONTAINER_CLASS,
    TAG_DISPLAY_NAME,
    TAG_LAST_MODIFIED,
    TAG_MESSAGE_CLASS,
    TAG_SPAM_FLAG,
    TAG_SUBJECT,
    TAG_DELIVERY_TIME,
    Store,
    filetime_to_timestamp,
)

# Folder permission rights by mask, in mask order (two composite masks last).
PERMISSION_NAMES = [
    (1, "readany"),
    (2, "create"),
    (4, "sendas"),
    (8, "editowned"),
    (16, "deleteowned"),
    (32, "editany"),
    (64, "deleteany"),
    (128, "createsubfolder"),
    (256, "folderowner"),
    (512, "foldercontact"),
    (1024, "foldervisible"),
    (2048, "freebusysimple"),
    (4096, "freebusydetailed"),
    (8192, "storeowner"),
    (10240, "storeowner"),
    (16383, "all"),
]


def _cut(df: DataFrame) -> DataFrame:
    """Write one walk level to the shared checkpoint folder, cutting the lineage."""
    return materialize(df, "folder-level")


def folder_names(store: Store) -> DataFrame:
    """(mailbox, folder_id, foldername) from the display-name property."""
    fp = store.folder_properties
    return fp.where(F.col("proptag") == TAG_DISPLAY_NAME).select(
        "mailbox", "folder_id", F.col("propval_str").alias("foldername")
    )


def folder_class(store: Store) -> DataFrame:
    """(mailbox, folder_id, folder_class) from the container-class property."""
    fp = store.folder_properties
    return fp.where(F.col("proptag") == TAG_CONTAINER_CLASS).groupBy("mailbox", "folder_id").agg(
        F.max("propval_str").alias("folder_class")
    )


def message_tag(store: Store, tag: int, value: str, alias: str) -> DataFrame:
    """(mailbox, message_id, alias): one message property, the largest if repeated."""
    mp = store.message_properties
    return mp.where(F.col("proptag") == tag).groupBy("mailbox", "message_id").agg(F.max(value).alias(alias))


def message_modified(store: Store) -> DataFrame:
    """Last-modification time of each message that has one."""
    t = message_tag(store, TAG_LAST_MODIFIED, "propval_long", "_ticks")
    return t.select("mailbox", "message_id", filetime_to_timestamp("_ticks").alias("modified")).where(
        F.col("modified").isNotNull()
    )


def message_delivered(store: Store) -> DataFrame:
    t = message_tag(store, TAG_DELIVERY_TIME, "propval_long", "_ticks")
    return t.select("mailbox", "message_id", filetime_to_timestamp("_ticks").alias("delivered")).where(
        F.col("delivered").isNotNull()
    )


def folder_list(store: Store) -> DataFrame:
    """Distinct named folders with their parent, in every mailbox."""
    f = store.folders.select("mailbox", "folder_id", "parent_id")
    return f.join(folder_names(store), ["mailbox", "folder_id"]).select(
        "mailbox", "folder_id", "parent_id", "foldername"
    ).distinct()


def folders_with_permissions(store: Store) -> DataFrame:
    """Named folders with at least one permission row."""
    granted = store.permissions.select("mailbox", "folder_id")
    return folder_list(store).join(granted, ["mailbox", "folder_id"], "left_semi")


def _hex(c: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


def folder_permissions(store: Store) -> DataFrame:
    """Each grant with its folder, hex ids and decoded right names.

    ``permissions`` lists every right name whose mask overlaps the grant, in
    mask order; ``permission`` is the name of an exactly matching mask (or
    null); ``rights`` lists only the single-bit rights that are set.
    """
    p = F.col("permission")
    exact = F.create_map(*[x for m, n in PERMISSION_NAMES for x in (F.lit(m).cast("bigint"), F.lit(n))])
    fl = folder_list(store)
    perms = store.permissions.select("mailbox", "folder_id", "username", "permission")
    j = perms.join(fl, ["mailbox", "folder_id"])
    overlap = F.array_compact(F.array(*[F.when(p.bitwiseAND(F.lit(m)) > 0, F.lit(n)) for m, n in PERMISSION_NAMES]))
    single = F.array_compact(
        F.array(*[F.when(p.bitwiseAND(F.lit(m)) > 0, F.lit(n)) for m, n in PERMISSION_NAMES if m & (m - 1) == 0])
    )
    return j.select(
        "mailbox",
        "folder_id",
        "parent_id",
        _hex(F.col("folder_id")).alias("folder_hex"),
        F.when(F.col("parent_id").isNull(), F.lit("0x0")).otherwise(_hex(F.col("parent_id"))).alias("parent_hex"),
        "foldername",
        "username",
        F.array_join(overlap, ",").alias("permissions"),
        F.element_at(exact, p).alias("permission"),
        p.alias("permission_dec"),
        _hex(p).alias("permission_hex"),
        single.alias("rights"),
    )


def permission_search(store: Store, grantee: str | None = None, name_pattern: str | None = None,
                      min_mask: int | None = None) -> DataFrame:
    """Grants filtered by exact grantee, folder-name pattern and minimum mask.

    The name pattern matches anywhere, ignoring case.
    """
    fl = folder_list(store).select("mailbox", "folder_id", "foldername")
    perms = store.permissions.select("mailbox", "folder_id", "username", "permission")
    if grantee is not None:
        perms = perms.where(F.col("username") == grantee)
    if min_mask is not None:
        perms = perms.where(F.col("permission") >= min_mask)
    if name_pattern is not None:
        fl = fl.where(F.col("foldername").rlike("(?i)" + name_pattern))
    return perms.join(fl, ["mailbox", "folder_id"]).select(
        "mailbox", "folder_id", "foldername", "username", "permission"
    ).distinct()


def ancestor_chains(store: Store) -> DataFrame:
    """(mailbox, folder_id, chain, rooted): each folder's line of ancestors.

    ``chain`` is an array of ``(id, name)`` structs from the folder itself up
    to the furthest ancestor found; ``rooted`` says the chain ends at a root
    (a folder without parent).  A chain also ends at a parent with no folder
    row, or where the next folder is already in it (a cycle).

    Pointer doubling: each round joins every unfinished chain with the chain
    of the folder it points at, so chains double in length and a tree of
    depth d takes about log2(d) rounds (one join and one written table each)
    instead of one round per level.  Every round is a hash join on
    ``(mailbox, folder_id)``; no folder's chain is ever longer than its depth
    plus the length of a cycle above it.
    """
    names = folder_names(store).groupBy("mailbox", "folder_id").agg(F.max("foldername").alias("name"))
    f = store.folders.select("mailbox", "folder_id", "parent_id").distinct().join(
        names, ["mailbox", "folder_id"], "left"
    )
    top = F.col("parent_id").isNull()
    cur = _cut(f.select(
        "mailbox", "folder_id", F.col("parent_id").alias("up"),
        F.array(F.struct(F.col("folder_id").alias("id"), F.col("name").alias("name"))).alias("chain"),
        top.alias("rooted"), top.alias("done"),
    ))
    while not cur.where(~F.col("done")).isEmpty():
        target = cur.select(
            "mailbox", F.col("folder_id").alias("_at"), F.col("up").alias("_up"),
            F.col("chain").alias("_chain"), F.col("rooted").alias("_rooted"), F.col("done").alias("_done"),
        )
        open_ = cur.where(~F.col("done"))
        j = open_.join(target, (open_.mailbox == target.mailbox) & (open_.up == target._at), "left")
        found = F.col("_at").isNotNull()
        chain = F.when(found, F.concat(F.col("chain"), F.col("_chain"))).otherwise(F.col("chain"))
        up = F.when(found, F.col("_up")).otherwise(F.col("up"))
        grown = j.select(
            open_.mailbox, "folder_id", up.alias("up"), chain.alias("chain"),
            F.coalesce(F.col("_rooted"), F.lit(False)).alias("rooted"),
            (~found | F.col("_done") | F.array_contains(chain.getField("id"), up)).alias("done"),
        )
        cur = _cut(cur.where(F.col("done")).unionByName(grown))
    return cur.select("mailbox", "folder_id", "chain", "rooted")


def subtrees(store: Store, roots: list[int]) -> DataFrame:
    """(mailbox, root_id, folder_id, depth) for every folder under each root.

    A folder is under a root when the root is in its ancestor chain; the
    depth is the root's first position in it.  A root that a mailbox lacks
    gives no rows for that mailbox.
    """
    ids = F.col("chain").getField("id")
    per_root = F.array(*[
        F.struct(F.lit(r).cast("bigint").alias("root_id"), (F.array_position(ids, F.lit(r).cast("bigint")) - 1)
                 .cast("int").alias("depth"))
        for r in roots
    ])
    x = ancestor_chains(store).select("mailbox", "folder_id", F.explode(per_root).alias("x"))
    return x.where(F.col("x.depth") >= 0).select("mailbox", "x.root_id", "folder_id", "x.depth")


def folder_subtree(store: Store, root: int = 13) -> DataFrame:
    """A folder and all its descendants in every mailbox, with their depth."""
    return subtrees(store, [root]).select("mailbox", "folder_id", F.col("depth").cast("int").alias("depth"))


def folder_tree_paths(store: Store) -> DataFrame:
    """Slash-joined display names from the root's child down to each folder.

    The root has path ''; a folder below an unnamed folder, or whose chain
    never reaches a root, has a null path.
    """
    c = ancestor_chains(store)
    # Names from the root's child down to the folder: the chain less its last
    # element (the root), reversed.
    below_root = F.reverse(F.slice(F.col("chain"), 1, F.size("chain") - 1)).getField("name")
    path = F.aggregate(
        below_root, F.lit(""),
        lambda acc, name: F.when(acc == "", name).otherwise(F.concat(acc, F.lit("/"), name)),
    )
    return c.select("mailbox", "folder_id", F.when(F.col("rooted"), path).alias("path"))


def folder_message_counts(store: Store) -> DataFrame:
    """Live message count and bytes per folder below the top level.

    Empty folders are kept with count 0 and null bytes.
    """
    fl = folder_list(store).where(F.col("parent_id") > 1).select("mailbox", "folder_id", "foldername")
    live = store.messages.where(F.col("is_deleted") == 0).groupBy(
        "mailbox", F.col("parent_fid").alias("folder_id")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("messages"), F.sum("message_size").cast("bigint").alias("bytes"))
    j = fl.join(live, ["mailbox", "folder_id"], "left")
    return j.select(
        "mailbox", "folder_id", "foldername",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"), "bytes",
    )


def mailbox_totals(store: Store) -> DataFrame:
    """Per mailbox sums of the folder counts, plus a fleet row (mailbox null)."""
    c = folder_message_counts(store)
    return c.rollup("mailbox").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    ).select("mailbox", "messages", "bytes")


def typed_properties(store: Store) -> DataFrame:
    """Property rows pivoted to typed columns, for folders and messages."""

    def pivot(df: DataFrame, idcol: str, entity: str, class_tag: int) -> DataFrame:
        t = F.col("proptag")
        return df.groupBy("mailbox", F.col(idcol).alias("id")).agg(
            F.max(F.when(t == TAG_DISPLAY_NAME, F.col("propval_str"))).alias("name"),
            F.max(F.when(t == class_tag, F.col("propval_str"))).alias("class"),
            F.max(F.when(t == TAG_SUBJECT, F.col("propval_str"))).alias("subject"),
            F.max(F.when(t == TAG_LAST_MODIFIED, F.col("propval_long"))).alias("_ticks"),
            F.max(F.when(t == TAG_SPAM_FLAG, F.col("propval_long"))).alias("spam"),
        ).select(
            "mailbox", F.lit(entity).alias("entity"), "id", "name", "class", "subject",
            filetime_to_timestamp("_ticks").alias("modified"), "spam",
        )

    return pivot(store.folder_properties, "folder_id", "folder", TAG_CONTAINER_CLASS).unionByName(
        pivot(store.message_properties, "message_id", "message", TAG_MESSAGE_CLASS)
    )


def message_class(store: Store) -> DataFrame:
    return message_tag(store, TAG_MESSAGE_CLASS, "propval_str", "message_class")


# Reference SQL (DuckDB) for the views above, over the raw tables by name.

FOLDER_LIST_SQL = """
SELECT DISTINCT f.mailbox, f.folder_id, f.parent_id, p.propval_str AS foldername
FROM folders f
JOIN folder_properties p
  ON p.mailbox = f.mailbox AND p.folder_id = f.folder_id AND p.proptag = 805371935
"""

FOLDERS_WITH_PERMISSIONS_SQL = f"""
SELECT fl.* FROM ({FOLDER_LIST_SQL}) fl
WHERE EXISTS (SELECT 1 FROM permissions p WHERE p.mailbox = fl.mailbox AND p.folder_id = fl.folder_id)
"""

PERMISSION_SEARCH_SQL = f"""
SELECT DISTINCT p.mailbox, p.folder_id, fl.foldername, p.username, p.permission
FROM permissions p
JOIN ({FOLDER_LIST_SQL}) fl ON fl.mailbox = p.mailbox AND fl.folder_id = p.folder_id
WHERE p.username = 'default' AND regexp_matches(fl.foldername, 'inbox', 'i') AND p.permission >= 2
"""

FOLDER_SUBTREE_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT mailbox, folder_id, parent_id FROM folders),
t(mailbox, folder_id, depth) AS (
    SELECT mailbox, folder_id, 0 FROM f WHERE folder_id = 13
    UNION
    SELECT f.mailbox, f.folder_id, t.depth + 1
    FROM t JOIN f ON f.mailbox = t.mailbox AND f.parent_id = t.folder_id
    WHERE f.folder_id <> 13
)
SELECT mailbox, folder_id, CAST(min(depth) AS INTEGER) AS depth FROM t GROUP BY mailbox, folder_id
"""

FOLDER_MESSAGE_COUNTS_SQL = f"""
WITH fl AS ({FOLDER_LIST_SQL}),
m AS (SELECT DISTINCT mailbox, message_id, parent_fid, message_size, is_deleted FROM messages)
SELECT fl.mailbox, fl.folder_id, fl.foldername,
       CAST(count(m.message_id) AS BIGINT) AS messages, CAST(sum(m.message_size) AS BIGINT) AS bytes
FROM fl LEFT JOIN m ON m.mailbox = fl.mailbox AND m.parent_fid = fl.folder_id AND m.is_deleted = 0
WHERE fl.parent_id > 1
GROUP BY fl.mailbox, fl.folder_id, fl.foldername
"""

MAILBOX_TOTALS_SQL = f"""
SELECT mailbox, CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({FOLDER_MESSAGE_COUNTS_SQL}) c
GROUP BY ROLLUP (mailbox)
"""

TYPED_PROPERTIES_SQL = """
WITH props AS (
    SELECT mailbox, 'folder' AS entity, folder_id AS id, proptag, propval_str, propval_long,
           907214879 AS class_tag FROM folder_properties
    UNION ALL
    SELECT mailbox, 'message', message_id, proptag, propval_str, propval_long, 1703967 FROM message_properties
)
SELECT mailbox, entity, id,
       max(CASE WHEN proptag = 805371935 THEN propval_str END) AS name,
       max(CASE WHEN proptag = class_tag THEN propval_str END) AS class,
       max(CASE WHEN proptag = 3604511 THEN propval_str END) AS subject,
       make_timestamp((max(CASE WHEN proptag = 805830720 THEN propval_long END) // 10000000 - 11644473600)
                      * 1000000) AS modified,
       max(CASE WHEN proptag = 1081540619 THEN propval_long END) AS spam
FROM props GROUP BY mailbox, entity, id
"""
