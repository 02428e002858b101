"""Derived tables are written once per input state and rebuilt when the input changes."""

import os

from mailspark.session import derived_table


def test_derived_table_reused_until_input_changes(spark, scratch):
    src = os.path.join(scratch, "lines.parquet")
    spark.range(5).write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src).selectExpr("id * 2 AS twice")

    first = derived_table(spark, "twice", [src], ("p",), build)
    again = derived_table(spark, "twice", [src], ("p",), build)
    assert sorted(r.twice for r in again.collect()) == [0, 2, 4, 6, 8]
    assert len(builds) == 1
    assert first.inputFiles() == again.inputFiles()

    other = derived_table(spark, "twice", [src], ("q",), build)
    assert len(builds) == 2 and other.inputFiles() != first.inputFiles()

    spark.range(5, 7).write.mode("append").parquet(src)
    grown = derived_table(spark, "twice", [src], ("p",), build)
    assert len(builds) == 3
    assert sorted(r.twice for r in grown.collect()) == [0, 2, 4, 6, 8, 10, 12]


def test_derived_table_rebuilt_when_copy_is_gone(spark, scratch):
    import shutil

    src = os.path.join(scratch, "lines.parquet")
    spark.range(3).write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src)

    t = derived_table(spark, "copy", [src], (), build)
    written = os.path.dirname(t.inputFiles()[0].replace("file://", ""))
    shutil.rmtree(written)  # the test removes the copy it had the library write
    assert derived_table(spark, "copy", [src], (), build).count() == 3
    assert len(builds) == 2
