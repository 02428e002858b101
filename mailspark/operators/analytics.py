"""Approximate and skew-aware traffic analytics, and the combined summary report.

* Distinct parties per day use HyperLogLog++ sketches (``approx_count_distinct``),
  merged map-side, so a day's state is a few KB however many parties it has.
* Delay percentiles use ``percentile_approx`` (a mergeable quantile sketch).
* Daily traffic per recipient domain pre-aggregates on a salted key before
  the final shuffle, so a domain that takes a large share of deliveries is
  spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.addresses import normalize_address
from mailspark.functions.hosts import fold_domain, resolve_host

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10000
# Salt buckets spread each (day, domain) key before the final aggregation.
SALT_BUCKETS = 64


def approx_distinct_parties_per_day(ev: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct senders, recipients and client domains per day."""
    k = F.col("kind")
    sender = F.when(k == "sized", normalize_address(F.col("sender")))
    recipient = F.when(k == "sent", normalize_address(F.col("recipient")))
    client = F.when((k == "received") & (F.col("service") != "pickup"), resolve_host(F.col("client")))
    rows = ev.select("day", sender.alias("s"), recipient.alias("r"), client.alias("c"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("s", rsd).cast("bigint").alias("senders"),
        F.approx_count_distinct("r", rsd).cast("bigint").alias("recipients"),
        F.approx_count_distinct("c", rsd).cast("bigint").alias("clients"),
    )


def delay_percentiles_by_domain(ev: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Deliveries and approximate median and 95th percentile delay per recipient domain."""
    s = ev.where(F.col("kind") == "sent").select(
        fold_domain(normalize_address(F.col("recipient"))).alias("domain"),
        F.coalesce(F.col("delay"), F.lit(0)).cast("double").alias("delay"),
    )
    return s.groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("_p"),
    ).select("domain", "deliveries", F.col("_p")[0].alias("p50_delay"), F.col("_p")[1].alias("p95_delay"))


def hot_domain_daily_traffic(lc: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Daily deliveries, bytes and deferrals per recipient domain.

    Two-stage aggregation: first on ``(day, domain, salt)`` with the salt
    taken from the line's ``seq``, then on ``(day, domain)`` over at most
    ``salt_buckets`` partial rows per key.
    """
    k = F.col("kind")
    rows = lc.where(k.isin("sent", "deferred")).select(
        "day",
        fold_domain(normalize_address(F.col("recipient"))).alias("domain"),
        F.pmod(F.xxhash64("seq"), F.lit(salt_buckets)).alias("salt"),
        k.alias("kind"),
        F.coalesce(F.col("known_size"), F.lit(0)).alias("size"),
    )
    partial = rows.groupBy("day", "domain", "salt").agg(
        F.count_if(k == "sent").alias("d"),
        F.sum(F.when(k == "sent", F.col("size")).otherwise(F.lit(0))).alias("b"),
        F.count_if(k == "deferred").alias("f"),
    )
    return partial.groupBy("day", "domain").agg(
        F.sum("d").cast("bigint").alias("delivered"),
        F.sum("b").cast("bigint").alias("bytes"),
        F.sum("f").cast("bigint").alias("deferred"),
    )


def _fmt_count(c):
    """Counts above 512k as k and above 512m as m (powers of 1024), truncated."""
    return (
        F.when(c > 536870912, F.concat(F.floor(c / (1024 * 1024)).cast("string"), F.lit("m")))
        .when(c > 524288, F.concat(F.floor(c / 1024).cast("string"), F.lit("k")))
        .otherwise(c.cast("string"))
    )


def _fmt_delay(c):
    """Delays above a minute as minutes, above an hour as hours."""
    return (
        F.when(c > 3600, F.concat(F.format_number(c / 3600, 1), F.lit(" h")))
        .when(c > 60, F.concat(F.format_number(c / 60, 1), F.lit(" m")))
        .otherwise(F.concat(F.format_number(c, 1), F.lit(" s")))
    )


def summary_report(sections: list[tuple[str, DataFrame, list[str], list[str]]]) -> DataFrame:
    """Several report tables as one ordered long table of readable text cells.

    Each section is ``(title, df, key_columns, value_columns)``; a row of
    the result is ``(section_no, section, key, measure, value)``, ordered by
    section, then key.
    Counts get k/m units; columns named like ``*delay*`` get s/m/h units.
    """
    out = None
    for i, (title, df, keys, values) in enumerate(sections):
        key = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys]) if keys else F.lit("")
        cells = []
        for v in values:
            c = F.col(v)
            if "delay" in v:
                txt = _fmt_delay(c.cast("double"))
            elif dict(df.dtypes)[v] in ("bigint", "int"):
                txt = _fmt_count(c)
            else:
                txt = c.cast("string")
            cells.append(F.struct(F.lit(v).alias("measure"), txt.alias("value")))
        # Numbers in a key, such as ranks, sort by value.
        numbers = [c for c in keys if dict(df.dtypes)[c] in ("bigint", "int")]
        place = F.concat_ws(" ", *[F.lpad(F.col(c).cast("string"), 20, "0") if c in numbers else F.col(c).cast("string") for c in keys])
        # Dealt by key: this drops the report's own order, and the sort below samples these rows instead of computing the report twice.
        dealt = df.repartition(*keys) if keys else df
        part = dealt.select(
            F.lit(i + 1).alias("section_no"), F.lit(title).alias("section"),
            key.alias("key"), place.alias("place"), F.explode(F.array(*cells)).alias("_c"),
        ).select("section_no", "section", "key", "place", "_c.measure", "_c.value")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("section_no", "place", "measure").drop("place")
