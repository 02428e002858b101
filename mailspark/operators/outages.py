"""Periods in which a destination took no mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.running import running_total


def delivery_outages(events: DataFrame) -> DataFrame:
    """Each unbroken run of deferrals of a recipient domain: its start, its end and the mail that it held up.

    A run ends with the next delivery to the domain from any host; ``ended`` is null if none
    follows. Numbering the deliveries of a domain in order gives a run and the delivery that
    ends it the same number, also where one domain holds most of the log.
    """
    tried = events.where("kind IN ('sent', 'deferred') AND contains(recipient, '@')")
    domain = F.lower(F.substring_index("recipient", "@", -1))
    sent = F.col("kind") == "sent"
    lines = tried.select(domain.alias("domain"), "ts", "seq", sent.alias("sent"), "host", "qid")
    runs = running_total(lines, ["domain"], ["ts", "seq"], F.col("sent").cast("int"), "run").withColumn("run", F.col("run") - F.col("sent").cast("int"))
    held = F.when(~F.col("sent"), F.struct("host", "qid"))
    # Lines of one message first, so that a long outage is counted in parts.
    messages = runs.groupBy("domain", "run", held.alias("message")).agg(
        F.min(F.struct("ts", "seq")).alias("first"), F.count("*").alias("lines")
    )
    waited = F.col("message").isNotNull()
    outages = messages.groupBy("domain", "run").agg(
        F.min(F.when(waited, F.col("first"))).alias("first"), F.max(F.when(~waited, F.col("first.ts"))).alias("ended"),
        F.sum(F.when(waited, F.col("lines"))).alias("attempts"), F.count_if(waited).alias("messages"),
    )
    return outages.where("first IS NOT NULL").select("domain", F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("started"), "ended", "attempts", "messages")
