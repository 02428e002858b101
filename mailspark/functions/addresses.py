"""Address normalisation as Column expressions.

The default rule lower-cases only the part from the first ``@`` on, so
``Fenna.Zell@EXAMPLE.com`` and ``Fenna.Zell@example.com`` group together
while distinct local parts stay distinct.  The optional rewrites undo
address variants that would otherwise scatter one party over many keys:

* ``uucp``: ``host!user@relay`` (relay without a dot) to ``relay!user@host``.
* ``verp``: level 1 replaces a run of numbers after ``bounce``/``return``/...
  by ``-ID``; level 2 also drops the embedded recipient.
* ``srs``: restore ``user@domain`` from SRS0/SRS1 forwarding addresses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words and numbers in a sender's local part that announce a number for each recipient.
MARKERS = r"(?i)bounce|nolist|noreply|noresponse|return|sentto|\d+"
NUMBERS = r"([-+_.*]\d+\b)+"


def _from_bang_path(c: Column) -> Column:
    """``path!host!user@relay``, with an undotted relay, as ``relay!path!user@host``."""
    hops, relay = F.split(F.substring_index(c, "@", 1), "!"), F.substring_index(c, "@", -1)
    n = F.size(hops)
    path = F.concat(F.array(relay), F.slice(hops, 1, F.greatest(n - 2, F.lit(0))), F.slice(hops, n, 1))
    turned = F.concat(F.array_join(path, "!"), F.lit("@"), F.get(hops, n - 2))
    return F.when((n > 1) & c.contains("@") & ~relay.contains("."), turned).otherwise(c)


def _without_numbers(c: Column) -> Column:
    """The first run of separated numbers behind a marker, as ``-ID``."""
    marker = F.regexp_substr(c, F.lit(MARKERS))
    begin = F.instr(c, marker) + F.length(marker)
    parts = F.split(c.substr(begin, F.length(c)), NUMBERS, 2)
    return F.when(F.size(parts) == 2, F.concat(F.substr(c, F.lit(1), begin - 1), F.array_join(parts, "-ID"))).otherwise(c)


def _without_recipient(c: Column) -> Column:
    """``list-user=their.domain@host`` as ``list@host``."""
    local = F.substring_index(c, "@", 1)
    name = F.regexp_replace(F.substring_index(local, "=", 1), r"[-*+][^-*+]*$", "")
    return F.when(local.contains("="), F.concat(name, F.lit("@"), F.substring_index(c, "@", -1))).otherwise(c)


def _from_srs(c: Column) -> Column:
    """``SRS0=hash=time=domain=user@forwarder`` as ``user@domain``; SRS1 has a hash and a host before that."""
    field = "[^=@]*="
    rewritten = rf"(?i)^srs(?:0|1[-+=]{field}{field})[-+=]{field}{field}([^=@]+)=(.+)@[^@]*$"
    return F.regexp_replace(c, rewritten, "$2@$1")


def lower_domain_part(c: Column) -> Column:
    """Lower-case the part from the first '@' on; keep the local part."""
    at = F.instr(c, "@")
    local = c.substr(F.lit(1), at - 1)
    rest = F.lower(c.substr(at, F.length(c)))
    return F.when(at > 0, F.concat(local, rest)).otherwise(c)


def normalize_address(
    col: Column | str,
    *,
    ignore_case: bool = False,
    uucp: bool = False,
    verp: int = 0,
    srs: bool = False,
) -> Column:
    """Canonical form of one address column (senders pass ``verp``/``srs``)."""
    c = F.col(col) if isinstance(col, str) else col
    if uucp:
        c = _from_bang_path(c)
    c = F.lower(c) if ignore_case else lower_domain_part(c)
    if verp >= 1:
        c = _without_numbers(c)
    if verp > 1:
        c = _without_recipient(c)
    return _from_srs(c) if srs else c
