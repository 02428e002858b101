"""Full-text index of the mail of every mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators.landing import write_parts
from mailspark.session import materialize

NO_WORD = r"[^\p{L}\p{M}\p{N}]+"


def build_index(mail: DataFrame) -> DataFrame:
    """Each word of each mailbox: how often it occurs, and the ids of the messages that hold it, ascending.

    Words are runs of letters, marks and digits in the subject and the text, or without a text
    in the HTML body less its tags. Case is ignored, accents count, and no word is left out.
    """
    body = F.coalesce(F.nullif("text", F.lit("")), F.regexp_replace("html", "<[^>]*>", " "))
    words = F.explode(F.split(F.concat_ws("\n", "subject", body), NO_WORD))
    found = mail.select("mailbox", "message_id", words.alias("word")).where("word <> ''").withColumn("word", F.lower("word"))
    # Words are dealt out before they are counted: counting them first would hold nearly every word of a task's mail.
    # The number of partitions is given, since words take many times their shuffled size and joined partitions would spill.
    parts = int(mail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.sort_array(F.collect_set("message_id"))
    return found.repartition(parts, "mailbox", "word").groupBy("mailbox", "word").agg(F.count("*").alias("occurrences"), ids.alias("message_ids"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index with a folder for each mailbox, as the mail itself is stored."""
    # Written once before: dealing out by ranges reads its input twice.
    write_parts(materialize(index, "text_index"), path, "mailbox")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The written index; a filter on ``mailbox`` reads only that mailbox."""
    columns = "word string, occurrences bigint, message_ids array<bigint>, mailbox string"
    return spark.read.schema(columns).parquet(path).select("mailbox", "word", "occurrences", "message_ids")


def find_mail(index: DataFrame, mailbox: str, words: str) -> DataFrame:
    """``message_id`` of the messages of one mailbox that hold every word of ``words``."""
    wanted = F.filter(F.array_distinct(F.transform(F.split(F.lit(words), NO_WORD), F.lower)), lambda w: w != "")
    hits = index.where((F.col("mailbox") == mailbox) & F.array_contains(wanted, F.col("word")))
    return hits.select(F.explode("message_ids").alias("message_id")).groupBy("message_id").agg(F.count("*").alias("n")).where(F.col("n") == F.size(wanted)).select("message_id")
