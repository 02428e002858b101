"""Sharding and preference pairs; conversations are made up."""

from math import comb

import pytest
from pyspark.sql import functions as F

from mailspark.llm import preference, sharding


@pytest.mark.parametrize(("good", "bad", "draws"), [(5, 7, 4), (3, 1, 3), (0, 4, 2), (6, 0, 6)])
def test_hypergeometric_inversion_follows_the_exact_law(spark, good, bad, draws):
    args = [F.lit(x).cast("long") for x in (good, bad, draws)]
    rows = spark.range(2000).select(sharding.hypergeometric(*args, (F.col("id") + 0.5) / 2000).alias("k")).groupBy("k").count().collect()
    counts = {r.k: r["count"] for r in rows}
    for k in range(draws + 1):
        assert abs(counts.get(k, 0) / 2000 - comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)) < 0.001


def test_matrix_keeps_all_row_and_column_sums(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 500, 3, 77, 12, 9])], "part long, n long")
    rows = {r.part: r.quotas for r in sharding.communication(counts, 5, 1).collect()}
    assert [sum(rows[i]) for i in range(7)] == [0, 1, 500, 3, 77, 12, 9]
    assert [sum(q) for q in zip(*rows.values(), strict=True)] == [121, 121, 120, 120, 120]


def test_shards_hold_every_row_once_in_equal_numbers(spark, docs):
    rows = [(i % 7 or None, "same" if i % 3 else None) for i in range(1003)]
    got = sharding.shuffle(docs(rows).withColumn("slot", F.lit("x")).repartition(5), 4, bin_rows=50).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    for shard, n in enumerate([251, 251, 251, 250]):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert sharding.shuffle(docs([]), 4).count() == 0


def test_common_turns_become_the_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    start = [turn("system", "Be kind."), turn("user", "Hi")]
    rows = [
        (1, [*start, turn("assistant", "Hello!"), turn("user", "Bye")], [*start, turn("assistant", "What?")]),
        (2, start, start),
        (3, start, None),
        (4, [turn("user", None), None], start[:1]),
        (5, start, [*start, turn("assistant", "x" * 100_000)]),
    ]
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {preference.TURNS}, rejected {preference.TURNS}").withColumn("prompt", F.lit(0))
    got = {r.pair_id: r for r in preference.format_pairs(pairs).collect()}
    prompt = "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n"
    assert (got[1].shared_turns, got[1].prompt) == (2, prompt)
    assert got[1].chosen == "<|assistant|>\nHello!<|end|>\n<|user|>\nBye<|end|>\n"
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_spans] == ["Hello!<|end|>\n"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_spans] == ["What?<|end|>\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == (prompt, "", "")
    assert (got[3].shared_turns, got[3].chosen, got[3].rejected) == (0, prompt, "")
    assert got[4].chosen == "<|user|>\n<|end|>\n" and got[4].rejected_spans == []
    assert (got[5].chosen, len(got[5].rejected)) == ("", 100_000 + len("<|assistant|>\n<|end|>\n"))
