"""Date and time Column expressions.

All calendar arithmetic assumes the session time zone is UTC, which
``lakemart.session.configure`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of ``ts``, as a DATE."""
    return F.trunc(ts.cast("date"), "month")


def year_month(ts: Column) -> Column:
    """``ts`` as ``yyyy-MM`` text, for example ``2025-01``."""
    return F.date_format(ts, "yyyy-MM")


def day_of(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return ts.cast("date")


def instant(text: str) -> Column:
    """A timestamp literal such as ``2025-01-01 00:00:00``, read in UTC."""
    return F.lit(text).cast("timestamp")


def in_range(ts: Column, start: str, end: str) -> Column:
    """``start <= ts < end``: a half-open range that Parquet min/max statistics can prune."""
    return (ts >= instant(start)) & (ts < instant(end))


def in_year(ts: Column, year: int) -> Column:
    """Rows of one calendar year, as a range on ``ts`` rather than ``year(ts) = y``.

    ``year(ts) = y`` hides the column inside a function, so no row group or file
    can be skipped; the equivalent range is pushed to the Parquet scan.
    """
    return in_range(ts, f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00")


# Accepted text forms of an order timestamp, tried in this order. Each entry is
# a whole-text pattern that gates the value and the Spark datetime pattern that
# reads it. The gate stops the parser from, say, reading a six-digit number as
# a year; the parser rejects impossible dates such as 2025-02-30.
TIMESTAMP_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}$", "M/d/yyyy HH:mm"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]

# Accepted text forms of a calendar date.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]


def parse_timestamp(text: Column, formats=TIMESTAMP_FORMATS) -> Column:
    """The UTC instant ``text`` denotes under the first matching format, else null."""
    branches = None
    for gate, pattern in formats:
        parsed = F.try_to_timestamp(text, F.lit(pattern))
        if branches is None:
            branches = F.when(text.rlike(gate), parsed)
        else:
            branches = branches.when(text.rlike(gate), parsed)
    return branches


def parse_date(text: Column, formats=DATE_FORMATS) -> Column:
    """The calendar date ``text`` denotes under the first matching format, else null."""
    branches = None
    for gate, pattern in formats:
        parsed = F.try_to_timestamp(text, F.lit(pattern)).cast("date")
        if branches is None:
            branches = F.when(text.rlike(gate), parsed)
        else:
            branches = branches.when(text.rlike(gate), parsed)
    return branches
