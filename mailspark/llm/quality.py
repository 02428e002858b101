"""Quality rules: one table of thresholds compiled into one Spark projection.

Every metric is a built-in Spark expression over the whole text, so the
rules run in the JVM next to the scan, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.functions.patterns import with_lateral

SPACE = r"[ \t-\r]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8  # a power of two: window hashes are built by doubling

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with was on be at by this are from or an not "
    "le la les de des du et un une est en que qui dans pour par sur au avec "
    "der die das und ist von mit den ein eine nicht zu auf sich im dem "
    "el los las y una por con para del se lo como su al es"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= metric <= high``; None leaves that side open."""

    metric: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.04, None),
    Rule("upper_share", None, 0.6),
    Rule("dup_line_share", None, 0.3),
    Rule("words_per_line", 2.0, None),
)


def _count(text: Column, kind: str) -> Column:
    """Characters of ``text`` in the character class ``kind``."""
    return F.size(F.split(text, kind, -1)) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text holds twice or more.

    Most texts repeat no window, which a distinct count tells. For the others,
    equal windows meet in a sort, and the sorted places give the words covered.
    """
    n = F.greatest(F.size(words) - WINDOW + 1, F.lit(0))
    distinct = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    wider = lambda h, step: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])
            return F.array_sort(F.transform(F.filter(p, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

        def total(at: Column) -> Column:
            gap = lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))
            return F.aggregate(F.transform(at, gap), F.lit(0), lambda a, b: a + b)

        return _bound(placed, lambda p: _bound(repeated(p), total))

    # A window can only repeat if its first half does, which few texts do.
    halves = _bound(wider(words, 1), lambda h: wider(h, 2))
    whole = lambda h: _bound(F.slice(wider(h, 4), 1, n), lambda w: F.when(distinct(w), 0).otherwise(covered(w)))
    return F.when(n < 2, 0).otherwise(_bound(halves, lambda h: F.when(distinct(h), 0).otherwise(whole(h))))


def score(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its metrics, the rules that it fails, and whether it is kept.

    A null text counts as empty. A text without words fails the base rule
    (``base_failed``: under 20 words, or over 30% of the words in repeated
    windows). Only ``doc_id``, of any type, and ``text`` are read, so other columns of
    the input, whatever their names, neither matter nor appear in the result. Repeated
    rows are judged one by one; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = lambda w: F.xxhash64(w)
    parts = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    stop = [F.xxhash64(F.lit(w)) for word in dict.fromkeys(STOP_WORDS) for w in (word, word.capitalize(), word.upper())]
    rows = with_lateral(
        docs.select("doc_id", text.alias("text")),
        parts=parts,
        lines=F.transform(lines, hashed),
        n_symbols=_count(text, SYMBOL).cast("long"),
        n_upper=_count(text, "[A-Z]").cast("long"),
    )
    rows = with_lateral(
        rows.drop("text"),
        words=F.transform("parts", hashed),
        word_chars=F.length(F.array_join("parts", "")).cast("long"),
    )
    rows = with_lateral(
        rows.drop("parts"),
        n_words=F.size("words").cast("long"),
        n_stop=F.size(F.filter("words", lambda w: w.isin(stop))),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=_repeat_words(F.col("words")).cast("long"),
        n_lines=F.size("lines").cast("long"),
    )
    words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    metrics = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop") / words,
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / n_lines,
        "words_per_line": F.col("n_words") / n_lines,
    }

    def broken(r: Rule) -> Column:
        m = metrics[r.metric]
        sides = ([m < r.low] if r.low is not None else []) + ([m > r.high] if r.high is not None else [])
        return F.when(sides[0] if len(sides) == 1 else sides[0] | sides[1], F.lit(r.metric))

    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = rows.select("doc_id", *counts, base.alias("base_failed"), F.array_compact(F.array(*[broken(r) for r in rules])).alias("failed_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score`` keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return score(rows).where("kept").select("doc_id.*")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Metrics and verdict of every document of the ``documents`` table."""
    return score(spark.read.parquet(f"{base}/documents.parquet"))
