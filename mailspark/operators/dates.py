"""Keep log events inside a named report period (see ``functions.dates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.functions.dates import resolve_range


def date_range_filter(ev: DataFrame, range_text: str, as_of, monday_first: bool = False) -> DataFrame:
    """Events whose ``day`` lies in the range; a literal filter that prunes day partitions."""
    lo, hi = resolve_range(range_text, as_of, monday_first)
    return ev.where(F.col("day").between(F.lit(lo), F.lit(hi)))
