"""Ranking every key without one task: equal to a sort, and to the top-k path with a large k."""

from pyspark.sql import functions as F

from mailspark.operators import traffic
from mailspark.plans import logs
from tests.conftest import data_dir


def test_global_rank_is_the_sorted_position(spark):
    d = spark.range(2000).select(F.col("id").alias("key"), (F.col("id") % 37).alias("value"))
    got = {r.key: r.rank for r in traffic.global_rank(d, [F.desc("value"), F.asc("key")]).collect()}
    want = sorted(range(2000), key=lambda k: (-(k % 37), k))
    assert got == {k: i + 1 for i, k in enumerate(want)}


def test_global_rank_of_nothing(spark):
    d = spark.range(0).select(F.col("id").alias("key"))
    assert traffic.global_rank(d, [F.asc("key")]).count() == 0


def test_full_ranking_equals_top_k_with_large_k(spark):
    lc = logs.lifecycle_events(spark, data_dir())
    everything = sorted(map(tuple, traffic.top_senders(lc, None).collect()))
    large_k = sorted(map(tuple, traffic.top_senders(lc, 100_000).collect()))
    assert everything == large_k and len(everything) > 20
