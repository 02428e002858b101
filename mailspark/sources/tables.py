"""Read the shipped Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame (columns pruned by the plan)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
