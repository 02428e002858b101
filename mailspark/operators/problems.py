"""Problem reports: deferrals, bounces, rejects, warnings, daemon messages,
outbound connection failures and TLS.

Free-text reasons name hosts, addresses and numbers that scatter one problem over
many rows. ``condense`` masks them before grouping; the rest of the text stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailspark.functions.addresses import normalize_address
from mailspark.functions.hosts import resolve_host

# What varies between reports of one problem, and the mark that takes its place, in this order.
MASKS = [
    (r"<[^>]*>", "<>"),  # addresses and names in angle brackets
    (r"\S+@\S+", "ADDRESS"),
    (r"[\w.-]*\[[0-9a-fA-F.:]+\](:\d+)?", "HOST"),  # name[address]:port
    (r"\b\d{1,3}(\.\d{1,3}){3}\b|\b[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{0,4}){2,7}\b", "HOST"),
    (r"\b([\w-]+\.)+[a-zA-Z][\w-]+\b", "HOST"),
    (r"\b(?=[A-F]*\d)[0-9A-F]{6,}\b", "ID"),
    (r"\b(id|pid) \d+", "$1 N"),
]
REPLY_CODE = r"\b[245]\d\d[ -]([245]\.\d+\.\d+ )?"


def condense(text: Column) -> Column:
    """``text`` with hosts, addresses and ids masked and white space evened out."""
    for pattern, mark in MASKS:
        text = F.regexp_replace(text, pattern, mark)
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def reply_reason(text: Column) -> Column:
    """A server's reply as a reason: what follows the last ``said:``, without codes and the command it answers."""
    reply = F.substring_index(text, " said: ", -1)
    return condense(F.regexp_replace(F.regexp_replace(reply, r"\(in reply to [^)]*\)", ""), REPLY_CODE, ""))


def cut(text: Column, most: int) -> Column:
    """``text`` in at most ``most`` characters, the last three being dots when it is longer."""
    return F.when(F.length(text) > most, F.concat(F.substring(text, 1, most - 3), F.lit("..."))).otherwise(text)


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def _status_reason(ev: DataFrame) -> Column:
    """The text in the brackets behind a delivery's status."""
    return F.regexp_replace(F.trim(F.substring_index("payload", " status=", -1)), r"^\w+ \(|\)$", "")


def deferral_detail(ev: DataFrame, verbose: bool = False) -> DataFrame:
    """Deferrals counted by service, remote host and condensed reason.

    The host is the one that the reason names first, else the relay. ``verbose`` counts raw texts.
    """
    d = ev.where(F.col("kind") == "deferred").select("service", "relay", _status_reason(ev).alias("text"))
    if verbose:
        return _count(d.select("service", F.col("text").alias("reason")), "service", "reason")
    named = F.regexp_extract("text", r"([\w.-]*\[[0-9a-fA-F.:]+\])", 1)
    host = resolve_host(F.when(named != "", named).otherwise(F.col("relay")), fqdn=True)
    return _count(d.select("service", host.alias("host"), reply_reason(F.col("text")).alias("reason")), "service", "host", "reason")


def bounce_detail(ev: DataFrame, verbose: bool = False) -> DataFrame:
    """Bounces counted by relay host and condensed reason."""
    text = _status_reason(ev)
    b = ev.where(F.col("kind") == "bounced")
    rows = b.select(resolve_host(F.col("relay"), fqdn=True).alias("relay"), (text if verbose else reply_reason(text)).alias("reason"))
    return _count(rows, "relay", "reason")


def content_reject_detail(ev: DataFrame, verbose: bool = False, width: int = 64) -> DataFrame:
    """Header, body and milter rejects, holds and discards by matched text, cut to ``width`` characters.

    The client and what follows it are dropped; a milter's answer stands behind the client and stays.
    """
    c = ev.where(F.col("kind") == "content_action")
    action = F.when(F.col("action") == "milter-reject", "reject").otherwise(F.col("action"))
    text = F.col("reason")
    if not verbose:
        head = F.substring_index(text, "; from=<", 1)
        text = cut(F.trim(F.regexp_replace(head, r"(^| )from \S+\]$|^from \S+\]: *", "")), width)
    return _count(c.select(action.alias("action"), F.col("stage").alias("part"), text.alias("text")), "action", "part", "text")


def warning_summary(ev: DataFrame) -> DataFrame:
    """Warnings per service with their variable parts masked (cleanup warnings as written)."""
    text = F.when(F.col("service") == "cleanup", F.col("reason")).otherwise(condense(F.col("reason")))
    return _count(ev.where(F.col("kind") == "warning").select("service", text.alias("text")), "service", "text")


def daemon_messages(ev: DataFrame) -> DataFrame:
    """Fatal, panic and master messages counted verbatim per service."""
    d = ev.where(F.col("kind").isin("fatal", "panic", "master"))
    return _count(d.select("kind", "service", F.col("reason").alias("text")), "kind", "service", "text")


def smtp_exceptions(ev: DataFrame) -> DataFrame:
    """Outbound connection failures by lower-cased message and destination host."""
    s = ev.where(F.col("kind") == "smtp_exception")
    rows = s.select(
        F.lower(F.col("reason")).alias("message"), F.substring_index(F.col("relay"), "[", 1).alias("host")
    )
    return _count(rows, "message", "host")


def tls_levels(ev: DataFrame) -> DataFrame:
    """Delivery attempts by TLS level and full relay host; forwards excluded."""
    t = ev.where(F.col("kind").isin("sent", "deferred", "bounced") & F.col("tls").isNotNull())
    rows = t.select(
        F.substring_index(F.col("tls"), "/", 1).alias("level"),
        resolve_host(F.col("relay"), fqdn=True).alias("relay"),
    )
    return _count(rows, "level", "relay")


def inbound_tls_errors(ev: DataFrame) -> DataFrame:
    """Inbound SSL and STARTTLS failures by message and client domain."""
    t = ev.where(F.col("kind") == "tls_error")
    rows = t.select(F.col("reason").alias("message"), resolve_host(F.col("client")).alias("client"))
    return _count(rows, "message", "client")


def smtpd_reject_detail(ev: DataFrame, add_from: bool = False, add_to: bool = False, verbose: bool = False) -> DataFrame:
    """smtpd rejects, warnings, holds and discards by stage, reason and offender.

    The offender is the address that the reason is about, sender or recipient, and the
    client's domain for all others. ``add_from`` and ``add_to`` name the envelope beside it.
    """
    text = F.coalesce("reason", F.lit(""))
    said = F.regexp_replace(F.substring_index(text, "; from=<", 1), f"^{REPLY_CODE}|^<[^>]*>: *", "")
    reason = text if verbose else condense(F.regexp_replace(said, r"^<[^>]*>: *", ""))
    party = lambda name: F.concat(F.lit("<"), F.coalesce(name, F.lit("")), F.lit(">"))
    known = lambda name: F.when(F.coalesce(name, F.lit("")) == "", "<>").otherwise(F.col(name))
    offender = (
        F.when(text.contains("Sender address"), known("sender"))
        .when(text.contains("Recipient address") | text.contains("User unknown"), known("recipient"))
        .otherwise(resolve_host(F.col("client")))
    )
    beside = ([party("sender")] if add_from else []) + ([party("recipient")] if add_to else [])
    rows = ev.where(F.col("kind") == "smtpd_action").select(
        "action", F.upper("stage").alias("stage"), reason.alias("reason"), F.concat_ws(" ", offender, *beside).alias("offender")
    )
    return _count(rows, "action", "stage", "reason", "offender")


def rejected_senders(ev: DataFrame) -> DataFrame:
    """Refused mail per real sender: lines, recipients, client addresses and final refusals.

    Numbers that bulk mail puts into its bounce addresses and the rewriting of forwarders are
    undone, so one sender is one row. An empty sender is ``<>``.
    """
    rejects = ev.where("service = 'smtpd' AND kind = 'smtpd_action' AND action = 'reject' AND sender IS NOT NULL")
    sender = F.when(F.col("sender") == "", "<>").otherwise(F.lower(normalize_address("sender", verp=1, srs=True)))
    address = F.nullif(F.regexp_extract("client", r"\[([^\]]*)\]", 1), F.lit(""))
    rows = rejects.select(sender.alias("sender"), F.lower("recipient").alias("recipient"), address.alias("client"), F.col("reason").rlike(r"^5\d\d\b").alias("hard"))
    return rows.groupBy("sender").agg(
        F.count("*").alias("rejects"), F.countDistinct("recipient").alias("recipients"), F.countDistinct("client").alias("clients"), F.count_if("hard").alias("hard")
    )


def nested_top_k(counts: DataFrame, groups: list[str], leaf: str, top: int | None = 5,
                 count_col: str = "count") -> DataFrame:
    """Top leaves inside each group, with the group's total taken before the cut.

    Ranks by count descending, then leaf in binary order.  The row-number
    filter lets Spark keep only ``top`` rows per group in each partition
    before the shuffle; the group totals come from a separate aggregate.
    """
    totals = counts.groupBy(*groups).agg(F.sum(count_col).cast("bigint").alias("group_total"))
    w = Window.partitionBy(*groups).orderBy(F.desc(count_col), F.asc(leaf))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, groups).select(*groups, "rank", leaf, count_col, "group_total")
