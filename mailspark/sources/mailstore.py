"""Mailbox-store tables of a whole fleet, keyed by mailbox.

Every store table carries ``mailbox`` in its key: folder and message ids are
local to one mailbox, so any join on them must also match the mailbox.
Re-landed copies are dropped on each table's declared key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.sources.tables import read_table

# Property tags (MAPI property ids with their type in the low word).
TAG_DISPLAY_NAME = 805371935
TAG_CONTAINER_CLASS = 907214879
TAG_LAST_MODIFIED = 805830720
TAG_DELIVERY_TIME = 235274304
TAG_MESSAGE_CLASS = 1703967
TAG_SUBJECT = 3604511
TAG_SPAM_FLAG = 1081540619
TAG_FLAG_STATUS = 277872643

# Standard folder ids of a private store.
FOLDER_ROOT = 1
FOLDER_TOP = 9
FOLDER_SENT = 10
FOLDER_DELETED = 11
FOLDER_OUTBOX = 12
FOLDER_INBOX = 13
FOLDER_DRAFTS = 14
FOLDER_JUNK = 23
FOLDERS_SYNC_ISSUES = [25, 26, 27, 28]

# 100 ns ticks between 1601-01-01 and 1970-01-01.
FILETIME_EPOCH_SECONDS = 11644473600


def filetime_to_timestamp(col: Column | str) -> Column:
    """100 ns ticks since 1601 to a whole-second ``timestamp_ntz``.

    Integer division keeps the seconds exact; the result does not depend on
    the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Decimal division is exact; floor keeps pre-1970 ticks on the right second.
    secs = F.floor(c.cast("decimal(38,0)") / F.lit(10_000_000)).cast("bigint") - F.lit(FILETIME_EPOCH_SECONDS)
    days = F.floor(secs / F.lit(86400)).cast("int")
    rem = (secs - days.cast("bigint") * 86400).cast("decimal(18,6)")
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(c.isNotNull(), base + F.make_dt_interval(days, F.lit(0), F.lit(0), rem))


def timestamp_to_filetime(ts) -> int:
    """A Python datetime (naive, UTC) as 100 ns ticks since 1601."""
    import datetime as _dt

    delta = ts - _dt.datetime(1601, 1, 1)
    return (delta.days * 86400 + delta.seconds) * 10_000_000 + delta.microseconds * 10


@dataclass
class Store:
    """The store tables of every mailbox, de-duplicated on their keys."""

    folders: DataFrame
    folder_properties: DataFrame
    messages: DataFrame
    message_properties: DataFrame
    permissions: DataFrame | None = None
    headers: DataFrame | None = None

    @classmethod
    def from_tables(cls, folders, folder_properties, messages, message_properties,
                    permissions=None, headers=None) -> "Store":
        return cls(
            folders=folders.dropDuplicates(["mailbox", "folder_id"]),
            folder_properties=folder_properties.dropDuplicates(["mailbox", "folder_id", "proptag"]),
            messages=messages.dropDuplicates(["mailbox", "message_id"]),
            message_properties=message_properties.dropDuplicates(["mailbox", "message_id", "proptag"]),
            permissions=permissions,
            headers=headers,
        )


def load_store(spark: SparkSession, base: str, with_permissions: bool = True, with_headers: bool = False) -> Store:
    """The fleet's store tables from Parquet under ``base``."""
    return Store.from_tables(
        read_table(spark, base, "folders"),
        read_table(spark, base, "folder_properties"),
        read_table(spark, base, "messages"),
        read_table(spark, base, "message_properties"),
        read_table(spark, base, "permissions") if with_permissions else None,
        read_table(spark, base, "headers") if with_headers else None,
    )
