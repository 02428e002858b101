"""Reading raw log files: every line comes back, in order. All lines are made up for the test."""

import os

import pytest

from mailspark.sources.maillog import scan_log_files


def lines_of(files, folder):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.writelines(f"{line}\n" for line in lines)


def test_all_lines_of_all_files_in_order(spark, scratch):
    files = {"new/b mail.log": ["b1", "", "b3"], "new/a.log": [f"a{i}" for i in range(2000)], "old/z.log": ["z1", "z1"]}
    lines_of(files, scratch)
    rows = scan_log_files(spark, [f"{scratch}/old", f"{scratch}/new"]).orderBy("seq").collect()
    assert [r.value for r in rows] == files["old/z.log"] + files["new/a.log"] + files["new/b mail.log"]
    assert len({r.seq for r in rows}) == len(rows)


@pytest.mark.parametrize("size", ["100", "1000000"])
def test_order_holds_across_splits_of_a_file(spark, scratch, size):
    files = {"long.log": [f"line {i} " + "x" * (i % 50) for i in range(500)]}
    lines_of(files, scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        rows = scan_log_files(spark, [scratch]).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.value for r in rows] == files["long.log"]
