"""A uniform random shuffle of a table into shards of equal row counts.

How many rows each input partition sends to each shard is drawn first, from the
distribution that a uniform permutation of all rows would give (multivariate
hypergeometric). Then each partition permutes its own rows and deals them out by
these counts, the rows are exchanged once, and each shard permutes what it got.
Shard sizes are exact, and no step sorts the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailspark.functions.patterns import with_lateral
from mailspark.session import materialize


def _uniform(*keys: Column | str) -> Column:
    """A number in (0, 1) that depends on ``keys`` alone, so a repeated task draws it again."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def hypergeometric(good: Column, bad: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` rows taken from ``good + bad`` are good, by inversion at ``u``.

    The weights of neighbouring counts have a simple ratio, so one pass sums them and
    a second finds the count. Counts beyond 12 standard deviations, with a chance under
    1e-30, are left out.
    """
    g, b, d = good.cast("double"), bad.cast("double"), draws.cast("double")
    n = F.greatest(g + b, F.lit(1.0))
    mean = d * g / n
    reach = 12 * F.sqrt(F.greatest(mean * (b / n) * (n - d) / F.greatest(n - 1, F.lit(1.0)), F.lit(0.0))) + 12
    lo = F.greatest(F.lit(0.0), d - b, F.floor(mean - reach).cast("double")).cast("long")
    hi = F.least(g, d, F.ceil(mean + reach).cast("double")).cast("long")

    def walk(counts: Column, stop: Column) -> Column:
        def step(s: Column, k: Column) -> Column:
            ratio = (g - k) * (d - k) / ((k + 1) * F.greatest(b - d + k + 1, F.lit(1.0)))
            total = s["total"] + s["weight"]
            return F.struct((s["weight"] * ratio).alias("weight"), total.alias("total"), (s["passed"] + F.when(total < stop, 1).otherwise(0)).alias("passed"))

        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"), F.lit(0).alias("passed"))
        return F.aggregate(counts, start, step)

    whole = lambda counts: walk(counts, F.lit(0.0))["total"]
    found = F.transform(F.array(F.sequence(lo, hi)), lambda c: F.transform(F.array(whole(c)), lambda t: walk(c, u * t)["passed"])[0])[0]
    return F.least(lo + found, hi)


def _halves(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each row's partitions into two rows, and deal its shard quotas out to them."""
    n = F.size("parts")
    left = F.slice("parts", 1, F.greatest(F.floor(n / 2).cast("int"), F.lit(0)))
    nodes = with_lateral(nodes, left=left, right=F.slice("parts", F.floor(n / 2).cast("int") + 1, n))
    rows = F.aggregate("left", F.lit(0).cast("long"), lambda a, p: a + p["n"])
    every = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(F.array().cast("array<long>").alias("taken"), every.alias("rest"), rows.alias("wanted"))

    def deal(s: Column, quota: Column) -> Column:
        u = _uniform(F.lit(seed), F.col("right")[0]["part"], n, F.size(s["taken"]))
        x = hypergeometric(quota, s["rest"] - quota, s["wanted"], u)
        return F.transform(F.array(x), lambda x: F.struct(F.concat(s["taken"], F.array(x)).alias("taken"), (s["rest"] - quota).alias("rest"), (s["wanted"] - x).alias("wanted")))[0]

    nodes = with_lateral(nodes, taken=F.aggregate("quotas", start, deal)["taken"])
    kept = F.zip_with("quotas", "taken", lambda q, t: q - t)
    pair = F.array(F.struct(F.col("left").alias("parts"), F.col("taken").alias("quotas")), F.struct(F.col("right").alias("parts"), kept.alias("quotas")))
    return nodes.select(F.inline(pair)).where(F.size("parts") > 0)


def communication(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """(part, quotas): the rows that each partition of ``counts`` (part, n) sends to each shard.

    The table's halves share the shards' rows first, then their halves, down to single partitions.
    """
    parts = F.array_sort(F.collect_list(F.struct("part", "n")))
    rows = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"])
    quota = lambda j: F.floor(F.col("rows") / shards).cast("long") + F.when(j < F.col("rows") % shards, 1).otherwise(0)
    nodes = with_lateral(counts.agg(parts.alias("parts")), rows=rows)
    nodes = nodes.select("parts", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), quota).alias("quotas"))
    for _ in range(math.ceil(math.log2(max(counts.count(), 1)))):
        nodes = _halves(nodes, seed)
    return nodes.where(F.size("parts") > 0).select(F.get("parts", F.lit(0))["part"].alias("part"), "quotas")


def shuffle(docs: DataFrame, shards: int, seed: int = 0, bin_rows: int = 2_000) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Every permutation of the rows is equally likely, whatever they hold: nulls, repeated
    rows and very long texts are dealt like all others. Shard sizes differ by one row at
    most; an empty table gives an empty result. A shard is permuted in bins of about
    ``bin_rows`` rows. All columns pass through, but those already named ``shard`` or
    ``slot`` are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
    # The written table fixes each row's partition and its place in the local permutation.
    place = F.monotonically_increasing_id()
    local = docs.select(row.alias("row"), F.rand(seed).alias("luck")).sortWithinPartitions("luck").select("row", place.alias("id"))
    local = materialize(local, "local_permutation")
    part, at = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    counts = materialize(local.groupBy(part.alias("part")).agg(F.count("*").alias("n")), "partition_rows")
    matrix = materialize(communication(counts, shards, seed), "communication")
    bins = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // (shards * bin_rows))

    ends = F.transform("quotas", lambda q, i: F.aggregate(F.slice("quotas", 1, i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    deals = matrix.select("part", ends.alias("ends"))
    luck = F.xxhash64(F.lit(seed + 1), "id")
    dealt = local.withColumn("part", part).join(deals, "part").withColumn("shard", F.size(F.filter("ends", lambda e: e <= at)))
    dealt = dealt.select("row", "shard", luck.alias("luck"), F.pmod(F.shiftright(luck, 20), F.lit(bins)).alias("bin"))
    sizes = dealt.groupBy("shard", "bin").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bin")) - F.col("n")
    begins = materialize(sizes.select("shard", "bin", before.alias("begin")), "bins")
    order = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("luck"))
    placed = dealt.withColumn("order", order).join(begins, ["shard", "bin"])
    return placed.select("row.*", "shard", (F.col("begin") + F.col("order") - 1).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """Shard and place of every row of the ``documents`` table, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffle(spark.read.parquet(f"{base}/documents.parquet"), shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
