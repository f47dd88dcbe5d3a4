"""Strict date parsing and arithmetic on timezone-naive timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift values
around daylight-saving transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date and time formats: DD-MM-YYYY, YYYY-MM-DD and HH:mm. Year 0000 is rejected.
_DAY_FIRST_PATTERN = r"\d\d-\d\d-(?!0000)\d{4}"
_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"\d\d:\d\d"


def day_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def days_literal(days: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in days]).cast("array<date>")


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_year_first(text: Column) -> Column:
    return F.regexp_replace(text, r"\A(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1")


def parse_day(text: Column) -> Column:
    """Parse a DD-MM-YYYY date, returning null if invalid."""
    return F.when(
        _matches_format(text, _DAY_FIRST_PATTERN), _to_year_first(text).try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a YYYY-MM-DD HH:mm:ss timestamp, returning null if invalid."""
    pattern = rf"{_YEAR_FIRST_PATTERN} {_HOUR_MINUTE_PATTERN}:\d\d"
    return F.when(_matches_format(text, pattern), text.try_cast("timestamp_ntz"))


def parse_shift(text: Column) -> Column:
    """Parse a DD-MM-YYYY[ HH:mm] or YYYY-MM-DD HH:mm[:ss] timestamp, returning null if invalid."""
    pattern = rf"(?:{_DAY_FIRST_PATTERN}(?: {_HOUR_MINUTE_PATTERN})?|{_YEAR_FIRST_PATTERN} {_HOUR_MINUTE_PATTERN}(?::\d\d)?)"
    return F.when(
        _matches_format(text, pattern), _to_year_first(text).try_cast("timestamp_ntz")
    )


def start_of_day(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def truncate_to_hour(timestamp: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), start_of_day(timestamp.cast("date"))
    )


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed, e.g. 1 from 08:59 to 09:01."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 24 + F.hour(end) - F.hour(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600
