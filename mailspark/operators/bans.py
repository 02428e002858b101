"""Addresses that guess passwords, and when each is to be banned."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCAL = ["127.0.0.1", "::1"]


def find_bans(seconds: np.ndarray, failures: np.ndarray, tries: int, within: int, lasting: int) -> list[tuple[int, int]]:
    """(start, failures blocked) of each ban of one address, from its failures in each second, rising."""
    before = np.append(0, np.cumsum(failures))
    latest: deque[int] = deque(maxlen=tries)
    bans, i = [], 0
    while i < len(seconds):
        now = int(seconds[i])
        for nth in range(1, min(int(failures[i]), tries) + 1):
            latest.append(now)
            if len(latest) == tries and latest[0] >= now - within:
                end = int(np.searchsorted(seconds, now + lasting))
                bans.append((now, int(before[end] - before[i]) - nth))
                latest.clear()
                i = end - 1
                break
        i += 1
    return bans


def login_ban_list(events: DataFrame, tries: int = 5, within: int = 600, lasting: int = 600) -> DataFrame:
    """Each ban: the address, its start and end, and how many failed logins it blocked.

    An address is banned for ``lasting`` seconds at its ``tries``-th failure inside ``within``
    seconds; blocked failures count towards no further ban. Addresses of the server itself are never banned.

    Failures are first counted per address and second. A pause longer than both times ends
    everything that an address has open, so a busy address is cut there and spreads over tasks.
    """
    address = F.regexp_extract("payload", r"\[([^\[\]]*)\][^\[\]]*\bSASL \S+ authentication failed", 1)
    failed = events.where(F.col("payload").contains("authentication failed")).select(address.alias("address"), "ts").where((F.col("address") != "") & ~F.col("address").isin(LOCAL))
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    counted = failed.groupBy("address", second.alias("second")).agg(F.count("*").alias("failures"))
    order = Window.partitionBy("address").orderBy("second")
    pause = F.coalesce(F.col("second") - F.lag("second").over(order) > max(within, lasting), F.lit(True))
    bouts = counted.withColumn("bout", F.sum(pause.cast("int")).over(order))

    def ban(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("second")
        bans = find_bans(rows["second"].to_numpy(), rows["failures"].to_numpy(), tries, within, lasting)
        starts, blocked = zip(*bans, strict=True) if bans else ((), ())
        return pa.table({"address": pa.array([key[0].as_py()] * len(bans), pa.string()), "start": pa.array(starts, pa.int64()), "blocked": pa.array(blocked, pa.int64())})

    bans = bouts.groupBy("address", "bout").applyInArrow(ban, "address string, start long, blocked long")
    at = lambda s: F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=s)
    return bans.select("address", at(F.col("start").cast("decimal(18,6)")).alias("ban_start"), at((F.col("start") + lasting).cast("decimal(18,6)")).alias("ban_end"), "blocked")
