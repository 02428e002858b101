"""One-match group extraction equals per-group regexp_extract, odd text included."""

from pyspark.sql import functions as F

from mailspark.functions.patterns import SEP, match_groups, with_lateral

PATTERN = r"^(\d+) x ([a-z\x01]+)(?: \(([^)]*)\))? at (\S+)(.*)$"

# Made-up shopping lines: plain, with the optional remark, with the separator character
# inside groups, with a line break inside, with one at the end, and not matching.
ROWS = [
    ("3 x apple at 0.40 each",),
    ("1 x bread (sliced, dark) at 2.10",),
    (f"2 x pe{SEP}ar at 0{SEP}50 each",),
    ("5 x plum at 0.10 ripe\nor not",),
    ("4 x fig at 0.30 each\n",),
    ("no fruit today",),
    ("",),
    (None,),
]


def test_match_groups_equals_regexp_extract(spark):
    df = spark.createDataFrame(ROWS, "p string")
    p = F.col("p")
    none = F.array_repeat(F.lit(None).cast("string"), 5)
    want = F.when(p.isNull(), None).when(
        p.rlike(PATTERN), F.array(*[F.regexp_extract(p, PATTERN, i) for i in range(1, 6)])
    ).otherwise(none)
    rows = df.select(match_groups(p, PATTERN, 5).alias("got"), want.alias("want")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]
    assert rows[2].got[1] == f"pe{SEP}ar"
    assert rows[1].got[2] == "sliced, dark" and rows[0].got[2] == ""
    assert rows[5].got == [None] * 5 and rows[7].got is None


def test_filters_above_lateral_columns_read_them(spark):
    df = spark.createDataFrame(ROWS, "p string")
    out = with_lateral(df, g=match_groups(F.col("p"), PATTERN, 5)).where(F.col("g")[0].isNotNull())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() == 4  # the text with an inner break does not match
    assert plan.count("regexp_replace") == 1
