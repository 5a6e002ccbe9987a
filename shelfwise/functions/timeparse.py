"""Strict timestamp parsing for order times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd HH:mm:ss and yyyy/MM/dd HH:mm:ss (one separator
# used throughout the date). Group 2 captures the date separator.
ORDER_TIME_PATTERN = r"^(\d{4})([-/])(\d{2})\2(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_order_timestamp(c) -> Column:
    """Parse a text order time to ``timestamp_ntz``; NULL when unreadable.

    The text must match one of the accepted layouts exactly and name a real
    calendar time (2025-02-30 or hour 24 give NULL). No time zone is involved.
    """
    col = F.col(c) if isinstance(c, str) else c
    pattern = F.lit(ORDER_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(col, ORDER_TIME_PATTERN, i).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1), part(3), part(4), part(5), part(6), part(7).cast("decimal(16,6)")
    )
    return F.when(col.isNotNull() & F.regexp_like(col, pattern), parsed)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime or text (no time-zone shift)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
