"""Strict parsing of time text and calendar helpers.

The tracking feed and the incident table carry times as text in the form
``yyyy-MM-dd HH:mm:ss`` with an optional 1 to 6 digit fraction.  Anything
else (a ``T`` separator, a bare date, ``N/A``, empty text) is unparseable;
Spark's lenient cast would accept some of those forms, so the shape is
checked with a regular expression first and the cast only validates the
calendar values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of time text: date, one space, time, optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Default reporting instant of the analysis.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def parse_time_text(text: Column) -> Column:
    """Time text to TIMESTAMP_NTZ; null for null or unparseable text."""
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def is_unparseable(text: Column) -> Column:
    """True for non-null text that does not parse as a time."""
    return text.isNotNull() & parse_time_text(text).isNull()


def as_of_literal(as_of: str | datetime | None) -> Column:
    """The reporting instant as a TIMESTAMP_NTZ literal."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Signed seconds from start to end, to the microsecond.

    The times have no zone and are subtracted as they stand, so a session in a
    zone with summer time gives the same result.
    """
    return (end - start).cast("interval second").cast("decimal(20,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Signed whole minutes from start to end, truncated toward zero."""
    return F.call_function("div", seconds_between(start, end), F.lit(60))


def report_month(ts: Column) -> Column:
    """Calendar month bucket as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. ``September``."""
    return F.date_format(ts, "MMMM")
