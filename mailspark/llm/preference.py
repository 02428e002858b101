"""Preference pairs for training: one shared prompt and two masked completions.

The chosen and the rejected conversation of a pair begin alike. Their longest common
run of turns is rendered once, as the prompt; what follows is a completion each,
with the character spans that a loss may count: the assistant's words and end marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailspark.functions.patterns import with_lateral

TURNS = "array<struct<role:string,text:string>>"


def _clean(turns: Column | str) -> Column:
    """The turns without null ones; a missing role is a user's, a missing text empty."""
    whole = F.filter(F.coalesce(turns, F.array().cast(TURNS)), lambda t: t.isNotNull())
    return F.transform(whole, lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """Conversation turns as one text: each with its role in front and an end mark behind."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """Start and end, in characters of ``render``, of each assistant turn without its head."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(s: Column, t: Column) -> Column:
        begin = s["at"] + F.length(_head(t))
        end = begin + F.length(_body(t))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Render each row of ``pairs`` (pair_id, chosen, rejected: arrays of role and text).

    Returns ``pair_id``, ``shared_turns``, ``prompt``, and for both sides the completion and
    its trained ``*_spans``. Equal conversations leave both completions empty, as does a null
    or empty one on its side; without a common turn the prompt is empty. Turns are whole,
    however long. Repeated rows give repeated results, other columns are not read.
    """
    turns = with_lateral(pairs.select("pair_id", "chosen", "rejected"), good=_clean("chosen"), poor=_clean("rejected"))
    alike = F.zip_with("good", "poor", lambda a, b: a.eqNullSafe(b))
    # The shorter side is padded with nulls, so it differs from the longer one at its end.
    shared = F.when(F.array_position(alike, False) > 0, F.array_position(alike, False) - 1).otherwise(F.size("good")).cast("int")
    turns = with_lateral(turns, shared_turns=shared)
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    turns = with_lateral(turns, good_rest=rest("good"), poor_rest=rest("poor"))
    return turns.select(
        "pair_id",
        "shared_turns",
        render(F.slice("good", 1, F.col("shared_turns"))).alias("prompt"),
        render(F.col("good_rest")).alias("chosen"),
        trained_spans(F.col("good_rest")).alias("chosen_spans"),
        render(F.col("poor_rest")).alias("rejected"),
        trained_spans(F.col("poor_rest")).alias("rejected_spans"),
    )
