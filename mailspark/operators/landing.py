"""Landing, querying and rewriting a fleet of mailbox stores.

* ``mailstore_landing``: split each store table into kept rows (distinct,
  keys present, parent folder or message present in the same mailbox) and
  quarantined rows, with counts per table; ``land_store`` writes both.
* ``fleet_sql``: run a user's SQL against the standard store views over
  every mailbox at once (``mailbox`` is a column of every view).
* ``mailbox_json_export``: one JSON document per mailbox with its folder
  counts.
* ``write_snapshot``: write a new store snapshot and swap it in atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators.folders import folder_list, folder_message_counts, folder_permissions
from mailspark.sources.mailstore import Store

# For each store table: its id column and the table and column its rows must point into.
LANDING_RULES = {
    "folders": ("folder_id", None, None),
    "messages": ("message_id", "folders", "parent_fid"),
    "folder_properties": ("folder_id", "folders", "folder_id"),
    "message_properties": ("message_id", "messages", "message_id"),
    "permissions": ("folder_id", "folders", "folder_id"),
    "headers": ("message_id", "messages", "message_id"),
}
_PARENT_ID = {"folders": "folder_id", "messages": "message_id"}


def split_landing(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(kept, quarantined) rows of each table.

    A row is quarantined when ``mailbox`` or its id is null, or when the
    folder or message it refers to does not exist in the same mailbox.
    Kept rows are distinct; quarantined rows keep their repeats.
    """
    out = {}
    for name, (idcol, parent, ref) in LANDING_RULES.items():
        if name not in tables:
            continue
        t = tables[name]
        keys_ok = t["mailbox"].isNotNull() & t[idcol].isNotNull()
        if parent is None:
            flagged = t.withColumn("_ok", keys_ok)
        else:
            pid = _PARENT_ID[parent]
            known = tables[parent].where(F.col("mailbox").isNotNull() & F.col(pid).isNotNull()).select(
                F.col("mailbox").alias("_mb"), F.col(pid).alias("_ref")
            ).distinct().withColumn("_exists", F.lit(True))
            flagged = t.join(known, (t["mailbox"] == known["_mb"]) & (t[ref] == known["_ref"]), "left").select(
                t["*"], (keys_ok & F.coalesce(known["_exists"], F.lit(False))).alias("_ok")
            )
        kept = flagged.where(F.col("_ok")).drop("_ok").distinct()
        bad = flagged.where(~F.col("_ok")).drop("_ok")
        out[name] = (kept, bad)
    return out


def landing_counts(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per table: rows in, and rows kept and quarantined by ``land_store`` in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name in [n for n in LANDING_RULES if n in tables]:
        kept, bad = spark.read.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/_quarantine/{name}")
        rows_in = tables[name].agg(F.count(F.lit(1)).alias("rows_in"))
        k = kept.agg(F.count(F.lit(1)).alias("rows_kept"))
        b = bad.agg(F.count(F.lit(1)).alias("rows_quarantined"))
        # Three one-row aggregates.
        parts.append(rows_in.crossJoin(k).crossJoin(b).select(
            F.lit(name).alias("table_name"),
            F.col("rows_in").cast("bigint"), F.col("rows_kept").cast("bigint"),
            F.col("rows_quarantined").cast("bigint"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_store(tables: dict[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    """Write kept tables (in ranges of mailboxes; a large one spans several files) and quarantined rows with their table name."""
    for name, (kept, bad) in split_landing(tables).items():
        kept.repartitionByRange("mailbox", F.xxhash64(*kept.columns)).sortWithinPartitions("mailbox").write.mode(mode).parquet(f"{out_dir}/{name}")
        bad.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*bad.columns)).alias("row")).write.mode(
            "append" if mode == "append" else mode
        ).parquet(f"{out_dir}/_quarantine/{name}")


def register_store_views(spark: SparkSession, store: Store, mailbox: str | None = None) -> list[str]:
    """Register the standard store views, optionally narrowed to one mailbox.

    Views: ``folders``, ``messages``, ``folder_properties``, ``permissions``,
    ``folderlist``, ``folderpermissions``, ``messagecount``; each has
    ``mailbox``.
    """

    def narrow(df: DataFrame) -> DataFrame:
        return df if mailbox is None else df.where(F.col("mailbox") == mailbox)

    st = Store(
        folders=narrow(store.folders), folder_properties=narrow(store.folder_properties),
        messages=narrow(store.messages), message_properties=narrow(store.message_properties),
        permissions=narrow(store.permissions) if store.permissions is not None else None,
    )
    views = {
        "folders": st.folders,
        "messages": st.messages,
        "folder_properties": st.folder_properties,
        "folderlist": folder_list(st),
        "messagecount": folder_message_counts(st).select(
            "mailbox", F.col("folder_id").alias("id"), F.col("foldername").alias("folder"),
            F.col("bytes").alias("foldersize"), F.col("messages").alias("count"),
        ),
    }
    if st.permissions is not None:
        views["permissions"] = st.permissions
        views["folderpermissions"] = folder_permissions(st)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def fleet_sql(spark: SparkSession, store: Store, sql: str, mailbox: str | None = None) -> DataFrame:
    """A user's SQL over the standard views of every mailbox (or one)."""
    register_store_views(spark, store, mailbox)
    return spark.sql(sql)


def mailbox_json_export(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One document per account with a store: mailbox, maildir and its folder counts.

    ``counts`` are per-folder counts (one mailbox's folders form one bounded
    group); ``accounts`` has ``mailbox`` and ``maildir``.  A mailbox with no
    folders gets an empty array.
    """
    per = counts.groupBy("mailbox").agg(
        F.sort_array(F.collect_list(F.struct("folder_id", "foldername", "messages", "bytes"))).alias("result")
    )
    empty = F.array().cast("array<struct<folder_id:bigint,foldername:string,messages:bigint,bytes:bigint>>")
    return accounts.join(per, "mailbox", "left").select(
        "mailbox", "maildir", F.coalesce(F.col("result"), empty).alias("result")
    )


def write_json_documents(docs: DataFrame, path: str) -> None:
    """One JSON document (line) per mailbox."""
    docs.write.mode("overwrite").json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_parts(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write ``df`` partitioned by ``column``: a task writes few partitions, and a large one spans several files."""
    parts = df.repartitionByRange(column, F.xxhash64(*df.columns)).write.partitionBy(column) if column else df.write
    parts.mode("overwrite").parquet(path)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a finished folder into place in one step; if ``final`` is there already, that one stays."""
    fs, final_path, jvm = _fs(spark, final)
    fs.mkdirs(final_path.getParent())
    path = jvm.org.apache.hadoop.fs.Path(staged)
    if not fs.rename(path, final_path):
        if not fs.exists(final_path):
            raise RuntimeError(f"could not move {staged} to {final}")
        fs.delete(path, True)


def write_snapshot(tables: dict[str, DataFrame], out_dir: str, snapshot_id: str) -> str:
    """Write a new store snapshot under ``out_dir/snapshot_id`` and swap it in.

    The tables are written to a fresh staging folder, which is then renamed
    into place; a snapshot id that already exists is left as it is, so a
    rerun with the same inputs and id is a no-op and gives the same
    snapshot.  So all its tables appear together or, if one cannot be written,
    not at all.  Returns the snapshot path.
    """
    spark = next(iter(tables.values())).sparkSession
    final = f"{out_dir.rstrip('/')}/{snapshot_id}"
    fs, final_path, _ = _fs(spark, final)
    if not fs.exists(final_path):
        staging = f"{out_dir.rstrip('/')}/_staging-{snapshot_id}-{uuid.uuid4().hex}"
        for name, df in tables.items():
            write_parts(df, f"{staging}/{name}")
        publish(spark, staging, final)
    return final
