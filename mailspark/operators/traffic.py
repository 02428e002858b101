"""Traffic reports over the event table and the message lifecycle.

All figures are exact counts and sums planned as partial plus final hash
aggregates, so a dominant key (one recipient domain taking a fifth of the
deliveries) is combined map-side before the shuffle.  Top-k lists use
``orderBy(...).limit(k)`` per list (a distributed take-ordered) instead of a
window over all keys, so no single task sees every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailspark.functions.addresses import normalize_address
from mailspark.functions.hosts import fold_domain, host_sort_key
from mailspark.operators.lifecycle import with_lifecycle
from mailspark.session import materialize


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def is_rejectish(kind: Column | None = None) -> Column:
    """Rejects, reject warnings, holds and discards of smtpd and cleanup."""
    k = F.col("kind") if kind is None else kind
    return k.isin("smtpd_action", "content_action")


def sender_key(sender: Column) -> Column:
    """Normalized sender; an empty sender is the literal ``from=<>``."""
    return F.when(sender == "", F.lit("from=<>")).otherwise(normalize_address(sender))


def sender_domain(sender: Column, origin: Column) -> Column:
    """Folded domain of a sender; an empty sender counts under its origin."""
    return F.when(sender == "", origin).otherwise(fold_domain(normalize_address(sender)))


def accepted_receipts(lc: DataFrame) -> DataFrame:
    """Accepted sized lines whose message already has an origin."""
    return lc.where(F.col("accepted") & F.col("origin").isNotNull())


def traffic_per_day(ev: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Received, delivered, deferred, bounced and rejected lines per day."""
    k = F.col("kind")
    traffic = k.isin("received", "sent", "deferred", "bounced") | is_rejectish(k)
    src = ev if zero_fill else ev.where(traffic)
    return src.groupBy("day").agg(
        _count_if(k == "received").alias("received"),
        _count_if(k == "sent").alias("delivered"),
        _count_if(k == "deferred").alias("deferred"),
        _count_if(k == "bounced").alias("bounced"),
        _count_if(is_rejectish(k)).alias("rejected"),
    )


def traffic_per_hour(ev: DataFrame) -> DataFrame:
    """The five traffic measures per hour of day, as rounded daily averages.

    ``floor(n / days + 0.5)`` with ``days`` the distinct dates that have any
    mail-system line; all 24 hours appear.
    """
    k = F.col("kind")
    spark = ev.sparkSession
    per_hour = ev.groupBy(F.hour("ts").alias("hour")).agg(
        _count_if(k == "received").alias("received"),
        _count_if(k == "sent").alias("delivered"),
        _count_if(k == "deferred").alias("deferred"),
        _count_if(k == "bounced").alias("bounced"),
        _count_if(is_rejectish(k)).alias("rejected"),
    )
    days = ev.agg(F.countDistinct("day").alias("days"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    # Both small sides are bounded: 24 hours and one row.
    joined = hours.join(F.broadcast(per_hour), "hour", "left").crossJoin(F.broadcast(days))
    measures = ["received", "delivered", "deferred", "bounced", "rejected"]

    def avg(c):
        n = F.coalesce(F.col(c), F.lit(0))
        return F.when(F.col("days") > 0, F.floor(n / F.col("days") + F.lit(0.5))).otherwise(F.lit(0)).cast("bigint")

    return joined.select("hour", *[avg(c).alias(c) for c in measures])


def recipient_domain_summary(lc: DataFrame, top: int | None = None) -> DataFrame:
    """Per recipient domain: deliveries, bytes, deferrals, average and max delay."""
    k = F.col("kind")
    rows = lc.where(k.isin("sent", "deferred")).select(
        fold_domain(normalize_address(F.col("recipient"))).alias("domain"),
        k.alias("kind"),
        F.col("known_size"),
        F.col("delay"),
    )
    agg = rows.groupBy("domain").agg(
        _count_if(k == "sent").alias("delivered"),
        F.coalesce(F.sum(F.when(k == "sent", F.coalesce(F.col("known_size"), F.lit(0)))), F.lit(0)).cast("bigint").alias("bytes"),
        _count_if(k == "deferred").alias("deferred"),
        F.coalesce(F.avg(F.when(k == "sent", F.coalesce(F.col("delay"), F.lit(0)))), F.lit(0)).cast("double").alias("avg_delay"),
        F.coalesce(F.max(F.col("delay")), F.lit(0)).cast("double").alias("max_delay"),
    )
    out = agg.orderBy(F.desc("delivered"), F.desc("bytes"), F.asc("domain"))
    return out.limit(top) if top is not None else out


def sender_domain_summary(lc: DataFrame, top: int | None = None) -> DataFrame:
    """Messages and bytes received per sender domain (empty sender: origin)."""
    rows = accepted_receipts(lc).select(
        sender_domain(F.col("sender"), F.col("origin")).alias("domain"), F.col("size")
    )
    agg = rows.groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    out = agg.orderBy(F.desc("messages"), F.desc("bytes"), F.asc("domain"))
    return out.limit(top) if top is not None else out


def global_rank(d: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``d`` plus ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  No task holds
    all rows: a range repartition gives each partition a consecutive stretch
    of the order, rows are numbered inside their partition, and each
    partition is offset by the row counts of the partitions before it (a
    table of one row per partition).
    """
    parts = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: a range partitioning computed twice could draw other bounds.
    r = materialize(d.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = r.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition.
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_part", "_local", "_off")


def _ranked(per_key: DataFrame, key: str, top: int | None) -> DataFrame:
    """Rank keys by count and by bytes; ties by host sort key, then key.

    With ``top`` only the first ``top`` rows of each ranking reach one task;
    without it every key is ranked by ``global_rank``.
    """
    parts = []
    for by, col in (("count", "n"), ("bytes", "b")):
        d = per_key.select(F.lit(by).alias("by"), F.col(key), F.col(col).alias("value"),
                           host_sort_key(F.col(key)).alias("_sk"))
        order = [F.desc("value"), F.asc("_sk"), F.asc(key)]
        if top is None:
            parts.append(global_rank(d, order).select("by", "rank", key, "value"))
            continue
        parts.append(d.orderBy(*order).limit(top))
    if top is None:
        return parts[0].unionByName(parts[1])
    both = parts[0].unionByName(parts[1])
    # At most 2 * top rows reach this window when top is set.
    w = Window.partitionBy("by").orderBy(F.desc("value"), F.asc("_sk"), F.asc(key))
    return both.select("by", F.row_number().over(w).cast("int").alias("rank"), key, "value")


def top_senders(lc: DataFrame, top: int | None = 20) -> DataFrame:
    """Senders ranked by messages and by bytes received."""
    rows = accepted_receipts(lc).select(sender_key(F.col("sender")).alias("sender"), "size")
    per = rows.groupBy("sender").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("b"),
    )
    return _ranked(per, "sender", top)


def top_recipients(lc: DataFrame, top: int | None = 20) -> DataFrame:
    """Recipients ranked by deliveries and by bytes delivered."""
    rows = lc.where(F.col("kind") == "sent").select(
        normalize_address(F.col("recipient")).alias("recipient"),
        F.coalesce(F.col("known_size"), F.lit(0)).alias("size"),
    )
    per = rows.groupBy("recipient").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("size").cast("bigint").alias("b"),
    )
    return _ranked(per, "recipient", top)


def messages_without_size(lc: DataFrame) -> DataFrame:
    """Deliveries with no known non-zero size, one row per message epoch."""
    rows = lc.where((F.col("kind") == "sent") & F.col("known_size").isNull())
    return (
        rows.groupBy("host", "qid", "epoch")
        .agg(F.max_by("recipient", "seq").alias("recipient"))
        .orderBy("qid", "host", "epoch")
    )


def expired_detail(lc: DataFrame, top: int | None = None) -> DataFrame:
    """Expired messages counted by the relay of their last deferral."""
    out = (
        lc.where(F.col("kind") == "expired")
        .groupBy(F.col("last_relay").alias("relay"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
        .orderBy(F.desc("messages"), F.asc_nulls_first("relay"))
    )
    return out.limit(top) if top is not None else out


def grand_totals(ev: DataFrame, dated: DataFrame, lc: DataFrame | None = None) -> DataFrame:
    """One-row totals of the log period.

    ``ev`` is the event table, ``dated`` every dated line of any program (for
    the period; copies of a line do not change it, so it need not be
    de-duplicated).  The message-level terms come from the lifecycle ``lc``
    (``with_lifecycle(ev)``, computed here when not given).
    """
    k = F.col("kind")
    a = F.col("action")
    real_qid = F.col("qid").isNotNull() & (F.col("qid") != "NOQUEUE")
    content_reject = (k == "content_action") & a.isin("reject", "milter-reject")
    smtpd = k == "smtpd_action"
    line_totals = ev.agg(
        _count_if(k == "received").alias("_received_lines"),
        _count_if(content_reject).alias("_content_rejects"),
        _count_if(smtpd & (a == "reject") & real_qid).alias("_late_rejects"),
        _count_if(k == "sized").alias("_sized_lines"),
        _count_if(k == "sent").alias("delivered"),
        _count_if(k == "forwarded").alias("forwarded"),
        F.countDistinct(F.when(k == "deferred", F.struct("host", "qid"))).cast("bigint").alias("deferred"),
        _count_if(k == "deferred").alias("deferrals"),
        _count_if(k == "bounced").alias("bounced"),
        _count_if(k == "expired").alias("expired"),
        _count_if((smtpd & (a == "reject")) | content_reject).alias("rejected"),
        _count_if(smtpd & (a == "reject_warning")).alias("warned"),
        _count_if(is_rejectish(k) & (a == "hold")).alias("held"),
        _count_if(is_rejectish(k) & (a == "discard")).alias("discarded"),
    )
    lc = with_lifecycle(ev) if lc is None else lc
    opener = k.isin("received", "sized", "sent", "expired")
    open_epochs = (
        lc.groupBy("host", "qid", "epoch")
        .agg(F.max("is_close").alias("c"), F.max(opener).alias("o"), F.max(k == "sized").alias("s"))
        .agg(_count_if(~F.col("c") & F.col("o") & ~F.col("s")).alias("_open_unsized"))
    )
    acc = accepted_receipts(lc)
    receipts = acc.agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes_received"),
        F.countDistinct(sender_key(F.col("sender"))).cast("bigint").alias("senders"),
        F.countDistinct(sender_domain(F.col("sender"), F.col("origin"))).cast("bigint").alias("sending_hosts"),
    )
    sent = lc.where(k == "sent")
    deliveries = sent.agg(
        F.coalesce(F.sum(F.coalesce(F.col("known_size"), F.lit(0))), F.lit(0)).cast("bigint").alias("bytes_delivered"),
        F.countDistinct(normalize_address(F.col("recipient"))).cast("bigint").alias("recipients"),
        F.countDistinct(fold_domain(normalize_address(F.col("recipient")))).cast("bigint").alias("recipient_hosts"),
    )
    period = dated.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # Every side is a one-row aggregate.
    t = period.crossJoin(line_totals).crossJoin(open_epochs).crossJoin(receipts).crossJoin(deliveries)
    total = F.col("delivered") + F.col("rejected") + F.col("discarded")

    def pct(c):
        # Integer division, exact for any count.
        return F.when(total > 0, F.expr(f"({c} * 100) div (delivered + rejected + discarded)")).otherwise(
            F.lit(0)).cast("int")

    received = (
        F.col("_received_lines") - F.col("_content_rejects") - F.col("_late_rejects")
        - F.when(F.col("_sized_lines") > 0, F.col("_open_unsized")).otherwise(F.lit(0))
    ).cast("bigint")
    return t.select(
        "first_ts", "last_ts", received.alias("received"), "delivered", "forwarded", "deferred", "deferrals",
        "bounced", "expired", "rejected", "warned", "held", "discarded",
        pct("rejected").alias("reject_pct"), pct("discarded").alias("discard_pct"),
        "bytes_received", "bytes_delivered", "senders", "sending_hosts", "recipients", "recipient_hosts",
    )
