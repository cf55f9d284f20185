"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column


def utc_time(text: str) -> Column:
    """Create a timestamp literal from a string such as ``2024-03-04`` or ``2024-03-04 12:30:00``."""
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return utc_time("1970-01-01")


def _epoch_seconds(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - _epoch()).cast("decimal(18,6)")


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return F.floor(_epoch_seconds(timestamp) * 1000).cast("bigint")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, truncating each to millisecond precision first."""
    return epoch_millis(end) - epoch_millis(start)


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_add("MILLISECOND", epoch_millis(timestamp), _epoch())


def format_with_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, appending any nonzero milliseconds without trailing zeros."""
    return truncate_to_millis(timestamp).cast("string")


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware ``timestamp``, as required for watermarks."""
    return F.timestamp_seconds(_epoch_seconds(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key whose ascending order puts the latest timestamp first."""
    return _epoch() - as_column(timestamp)
