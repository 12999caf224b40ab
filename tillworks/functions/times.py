"""Helpers for naive timestamps, independent of the session and system time zones."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, unix_date, when, window

from tillworks.functions.columns import ColumnOrName, column

# A date, optionally followed by a time of day with up to six fractional digits.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as ``timestamp_ntz``; null for any other input.

    The pattern is needed because Spark's cast also accepts a bare year, padding or a time zone.
    """
    text = column(text)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 string, preserving microseconds."""
    return replace(column(time).cast("string"), lit(" "), lit("T"))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a literal column; ``lit`` would use the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    return column(time).cast("date")


def day_number(time: ColumnOrName) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return unix_date(day_of(time))


def period_start(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Selecting it drops null-timestamp rows."""
    return window(time, f"{int(duration.total_seconds())} seconds")["start"]


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")
