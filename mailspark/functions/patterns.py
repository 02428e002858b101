"""Regular-expression helpers as Column expressions.

``regexp_extract`` runs the whole pattern once per group it returns, so a
line read into seven fields is matched seven times.  ``match_groups``
matches once: the match is rewritten to its groups joined by a control
character and split.  On log-sized inputs this is the difference between
one and a dozen regex evaluations per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of the groups in the rewritten match (never expected in log text;
# text that holds it takes the per-group path, so results stay exact).
SEP = "\u0001"


def match_groups(col: Column, pattern: str, groups: int) -> Column:
    """Groups 1..``groups`` of ``pattern`` matched at the start of ``col``.

    Returns an array of ``groups`` strings (index 0 is group 1).  Where the
    pattern does not match, every element is null, so ``g[0].isNotNull()``
    tells a match; a group that took no part in a match is ``""``, as
    ``regexp_extract`` gives.  A null ``col`` gives a null array.
    ``pattern`` must be anchored with ``^``.
    """
    if not pattern.startswith("^"):
        raise ValueError("match_groups needs a pattern anchored with '^'")
    # The trailing (?s:.*) always matches, so it cannot change the groups the
    # pattern picks; it only makes the rewrite swallow the rest of the text.
    whole = f"^(?:{pattern})(?s:.*)"
    replacement = "".join(f"{SEP}${i}" for i in range(1, groups + 1))
    nulls = F.array_repeat(F.lit(None).cast("string"), groups)
    # A match splits into ["", g1, ..., gn]; other text into [text].  Padding
    # with nulls and dropping the head gives the groups or all nulls, reading
    # the rewritten text once.
    parts = F.split(F.regexp_replace(col, F.lit(whole), F.lit(replacement)), SEP)
    fast = F.slice(F.concat(parts, nulls), 2, groups)
    exact = F.when(
        col.rlike(pattern), F.array(*[F.regexp_extract(col, pattern, i) for i in range(1, groups + 1)])
    ).otherwise(nulls)
    return F.when(col.contains(SEP), exact).otherwise(fast)


def with_lateral(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, computed in a one-row lateral step.

    Filters are not pushed below a generator, so a later filter reads the
    computed columns instead of copying their (regex) expressions into
    itself once per reference; the copies are what make generated code
    outgrow the JVM method limit and fall back to interpreted evaluation.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))
