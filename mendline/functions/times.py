"""Timestamp parsing and formatting.

Timestamps are timezone-naive UTC. They are formatted by casting to string, because ``date_format`` converts through
the session time zone and would shift a timestamp that falls in one of its daylight-saving gaps.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    overlay,
    raise_error,
    rpad,
    when,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Spark's casts accept year 0, which is not a valid calendar year.
_NONZERO_YEAR_PATTERN = "(?!0000)"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def format_run_timestamp(dt: datetime) -> str:
    """Format a datetime as ``yyyyMMddHHmmss``, which identifies a run in paths and ids."""
    return f"{to_naive_utc(dt):%Y%m%d%H%M%S}"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def matches_crm_timestamp_format(text: Column) -> Column:
    """Check that the text has the exact format ``yyyy-MM-dd HH:mm:ss``, without validating the values."""
    return text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")


def crm_time(text: Column, strict: bool = False) -> Column:
    """Parse a CRM timestamp. Malformed input returns null, or fails the job if ``strict`` is set."""
    parsed = when(
        text.rlike(rf"\A{_NONZERO_YEAR_PATTERN}{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
    if not strict:
        return parsed
    parse_error = raise_error(format_string("Malformed CRM time '%s'", text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def crm_day(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``; return null otherwise."""
    return when(
        text.rlike(rf"\A{_NONZERO_YEAR_PATTERN}{_DATE_PATTERN}\z"),
        text.try_cast("date"),
    )


def zulu_time(text: Column) -> Column:
    """Parse a valid timestamp formatted like ``2024-01-02T03:04:05Z``; return null otherwise."""
    return when(
        text.rlike(rf"\A{_NONZERO_YEAR_PATTERN}{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.substr(1, 19).try_cast("timestamp_ntz"),
    )


def greatest_or_null(first: Column, second: Column) -> Column:
    """Return the later timestamp. Unlike ``greatest``, the result is null if either input is null."""
    return when(first >= second, first).when(first < second, second)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(19,6)")


def plain_text(time: Column) -> Column:
    """Format a timestamp like ``2024-01-02 03:04:05``, appending six-digit microseconds only if nonzero."""
    text = time.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def iso_text(time: Column) -> Column:
    """Format a timestamp like ``2024-01-02T03:04:05+00:00``, including six-digit microseconds only if nonzero."""
    return concat(overlay(plain_text(time), lit("T"), 11), lit("+00:00"))


def loader_text(time: Column) -> Column:
    """Format a timestamp for the CRM loader, truncated to whole seconds: ``2024-01-02T03:04:05.000+0000``."""
    return concat(
        overlay(time.cast("string").substr(1, 19), lit("T"), 11), lit(".000+0000")
    )
