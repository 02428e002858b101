"""Recorded mailbox sizes against a recount, and who has reached a quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.operators.dumps import carry_forward

RECORDED, SEND, RECEIVE = "normalmessagesizeextended", "prohibitsendquota", "prohibitreceivequota"


def latest_store_values(lines: DataFrame, names: list[str]) -> DataFrame:
    """``mailbox`` and the integer values of ``names`` from its last block of store dump lines (seq, file, value).

    A line ``exmdb MAILBOX ...`` opens a block. Names are compared without case, and of
    repeated ones the last counts; a value that is missing or no integer is null.
    """
    words = F.split(F.trim("value"), r"\s+", 2)
    opens = F.col("value").startswith("exmdb ")
    heading = F.when(opens, F.struct(F.col("seq").alias("block"), F.get(F.split("value", r"\s+"), F.lit(1)).alias("mailbox")))
    cut = carry_forward(lines, heading, "heading", within="file").where("heading IS NOT NULL")
    rows = cut.select("heading.*", "seq", F.when(~opens, F.lower(F.get(words, F.lit(0)))).alias("name"), F.get(words, F.lit(1)).alias("text"))
    last = lambda name: F.max_by("text", F.when(F.col("name") == name, F.col("seq"))).alias(name)
    # An empty value still counts as the last one.
    blocks = rows.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("mailbox", "block").agg(*map(last, names))
    latest = blocks.groupBy("mailbox").agg(F.max_by(F.struct(*names), "block").alias("v")).select("mailbox", "v.*")
    whole = lambda name: F.when(F.trim(name).rlike(r"^[+-]?\d+$"), F.trim(name).try_cast("bigint")).alias(name)
    return latest.select("mailbox", *map(whole, names))


def quota_report(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """For each mailbox in the dump: its recorded and recounted bytes, its quotas in KiB, and whether it may send and receive.

    A quota that is not set never limits.
    """
    sizes = messages.groupBy("mailbox").agg(F.coalesce(F.sum("message_size"), F.lit(0)).alias("counted"))
    values = latest_store_values(lines, [RECORDED, SEND, RECEIVE]).join(sizes, "mailbox", "left").na.fill(0, ["counted"])
    reached = lambda quota: F.col("counted") >= F.col(quota) * 1024
    state = F.when(reached(RECEIVE), "receive_blocked").when(reached(SEND), "send_blocked").otherwise("ok")
    return values.select(
        "mailbox", F.col(RECORDED).alias("recorded"), "counted", (F.col(RECORDED) - F.col("counted")).alias("drift"),
        F.col(SEND).alias("send_quota"), F.col(RECEIVE).alias("receive_quota"), state.alias("state"),
    )
