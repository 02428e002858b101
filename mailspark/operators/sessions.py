"""SMTP and postscreen connection sessions and their statistics.

A session is an opening event followed, as the very next open/close event
of the same key, by a closing one; a second opening replaces the first.
That is one ``lag`` over a window keyed by ``(host, pid)`` for smtpd and
``(host, ip, port)`` for postscreen, ordered by ``seq``.  Keys are small
groups (one process or one client port), so the window partitions spread
evenly even when one host carries most of the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailspark.functions.hosts import resolve_host
from mailspark.sources.maillog import POSTSCREEN_CLOSERS


def _seconds(start, end):
    return F.timestamp_diff("SECOND", start, end).cast("bigint")


def smtpd_sessions(ev: DataFrame) -> DataFrame:
    """One row per smtpd disconnect that closes a session, with its duration."""
    e = ev.where((F.col("service") == "smtpd") & F.col("kind").isin("connect", "disconnect"))
    w = Window.partitionBy("pid", "host").orderBy("seq")
    e = e.select(
        "seq", "host", "pid", "ts", "day", "kind", "client",
        F.lag("kind").over(w).alias("_pk"), F.lag("ts").over(w).alias("_pts"),
    )
    closes = e.where((F.col("kind") == "disconnect") & (F.col("_pk") == "connect"))
    return closes.select(
        F.col("seq").alias("close_seq"), "host", "pid", "day",
        F.hour("ts").cast("int").alias("hour"),
        resolve_host(F.col("client")).alias("client"),
        _seconds(F.col("_pts"), F.col("ts")).alias("seconds"),
    )


def postscreen_sessions(ev: DataFrame) -> DataFrame:
    """One row per postscreen close (DISCONNECT, HANGUP, PASS NEW/OLD) after a CONNECT."""
    e = ev.where((F.col("kind") == "postscreen") & F.col("action").isin("CONNECT", *POSTSCREEN_CLOSERS))
    w = Window.partitionBy("ip", "port", "host").orderBy("seq")
    e = e.select(
        "seq", "host", "ip", "port", "ts", "day", "action",
        F.lag("action").over(w).alias("_pa"), F.lag("ts").over(w).alias("_pts"),
    )
    closes = e.where(F.col("action").isin(*POSTSCREEN_CLOSERS) & (F.col("_pa") == "CONNECT"))
    return closes.select(
        F.col("seq").alias("close_seq"), "host", "ip", F.col("port").cast("int").alias("port"), "action", "day",
        F.hour("ts").cast("int").alias("hour"), _seconds(F.col("_pts"), F.col("ts")).alias("seconds"),
    )


def _half_up(num, den):
    return F.floor(num / den + F.lit(0.5)).cast("bigint")


def connection_stats(sessions: DataFrame, days: DataFrame, key: str, key_level: str) -> DataFrame:
    """Connections and seconds overall, per day, per hour and per ``key``.

    One pass with grouping sets.  Hourly figures are divided by ``days``
    (one row, column ``days``: distinct dates with any mail-system line),
    rounding half up; averages round half up.
    """
    s = sessions.select(
        F.col("day").cast("string").alias("_day"), F.col("hour").cast("string").alias("_hour"),
        F.col(key).cast("string").alias("_key"), "seconds",
    )
    g = s.groupingSets(
        [[], ["_day"], ["_hour"], ["_key"]], "_day", "_hour", "_key"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("seconds").cast("bigint").alias("total"),
        F.max("seconds").cast("bigint").alias("mx"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits (day, hour, key): 1 where the column is rolled up.
    level = (
        F.when(F.col("_gid") == 3, F.lit("day"))
        .when(F.col("_gid") == 5, F.lit("hour"))
        .when(F.col("_gid") == 6, F.lit(key_level))
        .otherwise(F.lit("all"))
    )
    g = g.withColumn("level", level)
    # One row of day count.
    g = g.crossJoin(F.broadcast(days))
    is_hour = F.col("level") == "hour"
    d = F.greatest(F.col("days"), F.lit(1))
    return g.select(
        "level",
        F.when(F.col("_gid") == 3, F.col("_day")).when(F.col("_gid") == 5, F.col("_hour"))
        .when(F.col("_gid") == 6, F.col("_key")).otherwise(F.lit("")).alias("group"),
        F.when(is_hour, _half_up(F.col("n"), d)).otherwise(F.col("n")).alias("connections"),
        F.when(is_hour, _half_up(F.col("total"), d)).otherwise(F.col("total")).alias("total_seconds"),
        _half_up(F.col("total"), F.col("n")).alias("avg_seconds"),
        F.col("mx").alias("max_seconds"),
    )


def mail_days(ev: DataFrame) -> DataFrame:
    """One row: the number of distinct dates with any mail-system line."""
    return ev.agg(F.countDistinct("day").cast("bigint").alias("days"))


def smtpd_connection_stats(ev: DataFrame) -> DataFrame:
    return connection_stats(smtpd_sessions(ev), mail_days(ev), "client", "domain")


def postscreen_stats(ev: DataFrame) -> DataFrame:
    return connection_stats(postscreen_sessions(ev), mail_days(ev), "ip", "ip")


PSC_SUFFIX_ACTIONS = ["ENFORCE", "DROP", "FAIL", "SKIP", "UNFAIL", "UNPASS"]


def postscreen_actions(ev: DataFrame) -> DataFrame:
    """Screening actions counted by action and client address.

    Connects, disconnects and hang-ups are not listed; PASS NEW and PASS OLD
    only when they close a session.  Actions that carry a
    ``PSC_CLIENT_ADDR_PORT...;`` detail keep it in the action.
    """
    p = ev.where(F.col("kind") == "postscreen")
    w = Window.partitionBy("ip", "port", "host").orderBy("seq")
    tracked = F.col("action").isin("CONNECT", *POSTSCREEN_CLOSERS)
    prev_open = F.last(F.when(tracked, F.col("action")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    p = p.select("action", "ip", "reason", prev_open.alias("_prev"))
    is_pass = F.col("action").isin("PASS NEW", "PASS OLD")
    keep = (~F.col("action").isin("CONNECT", "DISCONNECT", "HANGUP")) & (~is_pass | (F.col("_prev") == "CONNECT"))
    base_action = F.col("action")
    with_detail = F.when(
        (base_action.isin(*PSC_SUFFIX_ACTIONS) | base_action.startswith("PASS ")) & F.col("reason").isNotNull(),
        F.concat(base_action, F.lit(" "), F.col("reason")),
    ).otherwise(base_action)
    rows = p.where(keep).select(with_detail.alias("action"), "ip")
    return rows.groupBy("action", "ip").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
