"""Host and domain column expressions.

Everything here builds a JVM-side Column, so it stays inside whole-stage
codegen and runs on executors; nothing is evaluated in Python.

* ``resolve_host``: reduce a ``name[ip]`` / ``name/ip`` / ``[ip]`` text to a
  host name (or to the address when the name is missing, ``unknown`` or a
  reverse-DNS name).  With ``fqdn=False`` the name is folded to its domain.
* ``fold_domain``: reduce an address or host name to the domain that owns it.
* ``host_sort_key``: a key that orders names first (labels reversed), then
  IPv4 addresses by value, then IPv6 addresses fully expanded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level domains under which only two labels are kept.
ORIGINAL_TLDS = ["com", "net", "org", "gov", "mil", "edu"]

def fold_domain(col: Column | str) -> Column:
    """Fold an address or host name down to its owning domain.

    Drops ``user@``, angle brackets, surrounding blanks and one final dot and
    lower-cases; under com/net/org/gov/mil/edu keeps two labels, otherwise
    drops the first label once when there are more than three.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = F.rtrim(F.lower(F.trim(F.substring_index(F.trim(c, F.lit(" <>")), "@", -1))), F.lit("."))
    parts = F.split(d, r"\.")
    n = F.size(parts)
    tld = F.element_at(parts, -1)
    sld = F.element_at(parts, F.lit(-2))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(~d.contains("."), d)
        .when(tld.isin(*ORIGINAL_TLDS), F.concat_ws(".", sld, tld))
        .when(n > 3, F.array_join(F.slice(parts, 2, n - 1), "."))
        .otherwise(d)
    )


def resolve_host(col: Column | str, fqdn: bool = False) -> Column:
    """Host of a ``name[ip]``-style text: the full name, or its folded domain.

    ``none`` (optionally with a port) stays ``none``; a missing, ``unknown``
    or reverse-DNS name gives the address; with neither, ``unknown``.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The name stands before the first bracket or slash, the address behind it.
    parts = F.split(c, r"[\[\]/]+")
    name, address = F.rtrim(F.get(parts, F.lit(0)), F.lit(".")), F.get(parts, F.lit(1))

    def pick(n: Column) -> Column:
        named = (n.contains(".") | (n == "localhost")) & ~n.endswith(".arpa") & address.isNotNull()
        is_address = address.rlike(r"^[0-9a-fA-F]*[.:][0-9a-fA-F.:]*$")
        return F.when(named, n if fqdn else fold_domain(n)).when(is_address, address).otherwise("unknown")

    return F.when(c.isNull(), None).when(F.substring_index(c, ":", 1) == "none", "none").otherwise(_once(name, pick))


def _once(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once per row.

    ``fn`` may refer to its argument many times (``fold_domain`` does); the
    optimizer does not share an expression across CASE branches, so a regex
    behind ``value`` would otherwise run once per reference.  Binding it as
    the element of a one-element array makes every reference a variable.
    """
    return F.transform(F.array(value), fn)[0]


def host_sort_key(col: Column | str) -> Column:
    """Order key for hosts and addresses: names by their labels from the last to the first, then IPv4, then IPv6."""
    c = F.substring_index(F.lower(F.col(col) if isinstance(col, str) else col), " ", 1)
    labels = F.split(c, "[.@]")
    octets = F.array_join(F.transform(labels, lambda x: F.lpad(x, 3, "0")), ".")
    # "::" stands for as many zero groups as make eight.
    sides = F.transform(F.split(c, "::", 2), lambda x: F.filter(F.split(x, ":"), lambda g: g != ""))
    head, tail = F.get(sides, F.lit(0)), F.coalesce(F.get(sides, F.lit(1)), F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(head) - F.size(tail), F.lit(0)))
    groups = F.array_join(F.transform(F.concat(head, zeros, tail), lambda x: F.lpad(x, 4, "0")), ":")
    return (
        F.when(c.rlike(r"^\d+(\.\d+){3}$"), F.concat(F.lit("2 "), octets))
        .when(c.rlike("^[0-9a-f]*:[0-9a-f:.]*$"), F.concat(F.lit("3 "), groups))
        .otherwise(F.concat(F.lit("1 "), F.array_join(F.reverse(labels), "")))
    )
