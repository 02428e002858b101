"""Judge pages by URL: fixed rules first, then the reputation of the host.

A host's reputation is the share of its pages that fail the quality rules. Few
pages say little about a host, so its share shrinks towards that of its registered
domain, which shrinks towards its suffix, and that towards all pages: beta-binomial
priors, as strong as the spread between the groups of each level allows. A host is
blocked when even the lower bound of its posterior share is too high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.llm.quality import score
from mailspark.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_counts(pages: DataFrame) -> DataFrame:
    """Pages of each host, and how many of them fail the quality rules by their visible text."""
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    judged = score(pages.select(host_of(F.col("url")).alias("doc_id"), shown.alias("text")))
    return judged.groupBy(F.col("doc_id").alias("host")).agg(F.count("*").alias("n"), F.sum((~F.col("kept")).cast("long")).alias("bad"))


# Suffixes of two labels, under which registries give out names: a general label and a country.
SHARED_SUFFIX = r"^(ac|co|com|edu|go|gov|gob|mil|ne|net|or|org)\.[a-z]{2}$"


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """``groups`` (n, bad) with the pseudo-counts ``a`` and ``b`` of their posterior around ``prior``.

    The prior weighs as many pages as the spread between the groups, beyond what chance
    alone makes of groups of these sizes, tells (2 to 1000).
    """
    rows = groups.withColumn("prior", F.greatest(F.least(prior, F.lit(0.999)), F.lit(0.001)))
    part = F.col("bad") / F.col("n") - F.col("prior")
    noise = F.col("prior") * (1 - F.col("prior"))
    n, chance, spread = rows.agg(F.sum("n"), F.sum(noise), F.sum(F.col("n") * part * part)).first()
    between = ((spread or 0) - (chance or 0)) / (n or 1)
    mean = rows.agg(F.sum(F.col("n") * noise) / F.sum("n")).first()[0] or 0
    strength = min(max(mean / between - 1, 2.0), 1000.0) if between > 0 else 1000.0
    return rows.withColumns({"a": F.col("bad") + strength * F.col("prior"), "b": F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))})


def reputation(hosts: DataFrame, limit: float = 0.3, errors: float = 1.64) -> DataFrame:
    """``hosts`` (host, n, bad) with ``bad_share``, its lower bound ``bad_bound``, and whether the host is ``blocked``.

    The bound lies ``errors`` standard deviations under the posterior share; a host is
    blocked when it exceeds ``limit``. The registered domain is the last two labels of a
    host, the suffix the last one; under a suffix of two labels such as ``co.uk`` each has one label more.
    """
    two = F.substring_index("host", ".", -2).rlike(SHARED_SUFFIX)
    last = lambda n: F.when(two, F.substring_index("host", ".", -n - 1)).otherwise(F.substring_index("host", ".", -n))
    named = hosts.withColumn("domain", last(2)).withColumn("suffix", last(1))
    total = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = named.agg(F.sum("n"), F.sum("bad")).first()
    share = F.col("a") / (F.col("a") + F.col("b"))
    suffixes = _shrunk(total(named, "suffix"), F.lit((bad or 0) / (n or 1))).select("suffix", share.alias("of_suffix"))
    domains = _shrunk(total(named, "domain", "suffix").join(suffixes, "suffix"), F.col("of_suffix")).select("domain", share.alias("of_domain"))
    judged = _shrunk(named.join(domains, "domain"), F.col("of_domain")).withColumn("bad_share", share)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("a") + F.col("b") + 1))
    bound = F.col("bad_share") - errors * deviation
    return judged.select("host", "n", "bad", "bad_share", bound.alias("bad_bound"), (bound > limit).alias("blocked"))


def judge(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` for each row of ``pages`` (page_id, url, html).

    A URL that is null or has no ``://`` has an empty host and path; such pages share one
    reputation. Null html counts as an empty page. Repeated rows count and return as often as
    they come, other columns are not read, and an empty table gives an empty result.
    """
    known = materialize(host_counts(pages), "host_counts")
    verdicts = materialize(reputation(known).select("host", "blocked", "bad_share"), "host_reputation")
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = rows.join(verdicts, "host").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("blocked"), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "bad_share")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every row of the ``pages`` table."""
    return judge(spark.read.parquet(f"{base}/pages.parquet"))
