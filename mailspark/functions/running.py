"""Running totals over ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailspark.session import materialize


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of its group up to and with this one.

    ``order`` must be unique in a group. A range partitioning cuts large groups into stretches;
    totals inside a stretch are offset by those of the group's earlier stretches, so no task
    holds a whole group.
    """
    # Written once: a range partitioning computed twice could draw other bounds.
    ranged = materialize(rows.withColumn("_value", value).repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    totals = ranged.groupBy(*keys, "_part").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn(name, F.sum("_value").over(here)).join(before, [*keys, "_part"])
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before", "_value")
