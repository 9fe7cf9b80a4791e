"""Ticker lists as typed by users: ``"AAPL, msft ,,AAPL,"``.

A list is split on commas; each piece is trimmed of spaces and upper-cased;
empty pieces are dropped. Deduplication keeps the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ticker_list(text: str | None) -> list[str]:
    """Parse a configured ticker list into distinct tickers in typed order."""
    seen: dict[str, None] = {}
    for piece in (text or "").split(","):
        t = piece.strip(" ").upper()
        if t:
            seen.setdefault(t, None)
    return list(seen)


def ticker_entries(text: Column) -> Column:
    """Array of the non-empty, trimmed, upper-cased entries of a list column,
    repeats kept, in typed order."""
    pieces = F.transform(F.split(text, ","), lambda p: F.upper(F.trim(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))
