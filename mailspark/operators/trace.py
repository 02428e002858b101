"""Following messages from server to server, through forwards and aliases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.session import materialize


def delivery_trace(events: DataFrame) -> DataFrame:
    """Every final delivery, bounce or deferral of every message, from its first queue id.

    A delivery that was queued or forwarded as another known queue id hands the mail on;
    all others are ends. Queue ids that nothing hands mail to are starts. A breadth-first
    walk follows all starts side by side, one join for each further server, so an end is
    reached by its shortest way first (``hops`` counts queue ids); mail that circles meets
    queue ids that were seen before and stops. ``seconds`` run from the start's first line.
    """
    lines = events.where("kind IN ('sent', 'forwarded', 'deferred', 'bounced') AND qid IS NOT NULL AND relay IS NOT NULL")
    first_seen = events.where("qid IS NOT NULL").groupBy("qid").agg(F.min("ts").alias("began"))
    first_seen = materialize(first_seen, "queue_ids")
    next_id = F.nullif(F.regexp_extract("status_text", r"\b(?:queued|forwarded) as (\w+)", 1), F.lit(""))
    known = first_seen.select(F.col("qid").alias("next"), F.lit(True).alias("known"))
    status = F.when(F.col("kind") == "forwarded", "sent").otherwise(F.col("kind"))
    steps = lines.select("seq", "ts", "qid", "recipient", status.alias("status"), next_id.alias("next")).join(known, "next", "left")
    steps = materialize(steps, "deliveries")
    edges = materialize(steps.where("known").select("qid", "next").distinct(), "hand_overs")
    starts = steps.select("qid").distinct().join(edges.select(F.col("next").alias("qid")), "qid", "left_anti")
    level = materialize(starts.select(F.col("qid").alias("start_qid"), "qid", F.lit(1).alias("hops")), "reached")
    reached = [level]
    while not level.isEmpty():
        further = level.join(edges, "qid").select("start_qid", F.col("next").alias("qid"), (F.col("hops") + 1).alias("hops")).distinct()
        before = reduce(DataFrame.union, reached).select("start_qid", "qid")
        level = materialize(further.join(before, ["start_qid", "qid"], "left_anti"), "reached")
        reached.append(level)
    ends = steps.where("known IS NULL").drop("next", "known")
    began = first_seen.select(F.col("qid").alias("start_qid"), "began")
    found = reduce(DataFrame.union, reached).join(ends, "qid").join(began, "start_qid")
    seconds = F.timestamp_diff("SECOND", F.col("began"), F.col("ts"))
    return found.select("start_qid", F.col("seq").alias("end_seq"), "recipient", "status", "hops", seconds.alias("seconds"))
