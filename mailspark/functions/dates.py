"""Named report periods resolved to an inclusive ``[first, last]`` day range.

The range is resolved once, while building the plan, so the filter on the
event table's ``day`` partition column is a literal and prunes partitions.

Accepted ranges: ``today``, ``yesterday``, ``this week``, ``last week``,
``this month``, ``last month``, ``YYYY-MM-DD``, ``YYYY-MM`` (the whole
month), and two of those joined by a space, ``to`` or ``-``.  Underscores
stand for spaces.  Weeks start on Sunday unless ``monday_first``.
"""

from __future__ import annotations

import datetime as _dt
import re

_DATE = r"\d{4}-\d{2}(?:-\d{2})?"


def _month_end(d: _dt.date) -> _dt.date:
    nxt = (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return nxt - _dt.timedelta(days=1)


def _one(text: str, today: _dt.date, monday_first: bool) -> tuple[_dt.date, _dt.date]:
    t = text.strip().lower()
    if t == "today":
        return today, today
    if t == "yesterday":
        y = today - _dt.timedelta(days=1)
        return y, y
    if t in ("this week", "last week"):
        offset = today.weekday() if monday_first else (today.weekday() + 1) % 7
        start = today - _dt.timedelta(days=offset)
        if t == "last week":
            start -= _dt.timedelta(days=7)
            return start, start + _dt.timedelta(days=6)
        return start, today
    if t in ("this month", "last month"):
        first = today.replace(day=1)
        if t == "last month":
            last = first - _dt.timedelta(days=1)
            return last.replace(day=1), last
        return first, today
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        d = _dt.date.fromisoformat(t)
        return d, d
    if re.fullmatch(r"\d{4}-\d{2}", t):
        first = _dt.date.fromisoformat(t + "-01")
        return first, _month_end(first)
    raise ValueError(f"unknown date range: {text!r}")


def resolve_range(text: str, as_of, monday_first: bool = False) -> tuple[_dt.date, _dt.date]:
    """Inclusive first and last day of a named range, relative to ``as_of``."""
    today = as_of if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime) else (
        as_of.date() if isinstance(as_of, _dt.datetime) else _dt.date.fromisoformat(str(as_of)[:10]))
    t = text.replace("_", " ").strip()
    m = re.fullmatch(rf"({_DATE})\s*(?:\s|to|-)\s*({_DATE})", t)
    if m:
        lo = _one(m.group(1), today, monday_first)[0]
        hi = _one(m.group(2), today, monday_first)[1]
    else:
        lo, hi = _one(t, today, monday_first)
    if lo > hi:
        raise ValueError(f"reversed date range: {text!r}")
    return lo, hi
