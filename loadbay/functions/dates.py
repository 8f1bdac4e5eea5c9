"""Date and time helpers that are independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import quoted

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Maximum number of months to express as date range predicates.
MAX_RANGES = 64


def month_key(date_column: Column | str) -> Column:
    """Format a date as a ``yyyyMM`` string. Null dates return null."""
    year_month = F.year(date_column) * 100 + F.month(date_column)
    year_month_str = year_month.cast("string")
    return F.when(
        year_month.between(0, 99_999), F.lpad(year_month_str, 6, "0")
    ).otherwise(year_month_str)


def in_months(date_column: str, months: Iterable[str]) -> str:
    """Build a SQL predicate matching dates in the given ``yyyyMM`` months.

    Wrapping a column in a function prevents predicate pushdown, so up to ``MAX_RANGES`` months are expressed as date
    ranges, which let scans skip files.
    """
    date_sql = quoted(date_column)
    month_keys = [int(month) for month in months]
    if len(month_keys) > MAX_RANGES:
        return f"year({date_sql}) * 100 + month({date_sql}) IN ({', '.join(map(str, month_keys))})"
    starts = [f"make_date({key // 100}, {key % 100}, 1)" for key in month_keys]
    return (
        " OR ".join(
            f"{date_sql} >= {start} AND {date_sql} < add_months({start}, 1)"
            for start in starts
        )
        or "false"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to seconds since the Unix epoch."""
    return seconds_between(F.expr(EPOCH), timestamp)


def utc_time(timestamp: Column) -> Column:
    """Convert a timestamp, such as a file's modification time, to a UTC ``timestamp_ntz``."""
    return F.expr(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
