"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp floored to the second, or null if out of range."""
    return F.when(
        F.abs(seconds) < _MAX_EPOCH_SECONDS, F.timestamp_seconds(F.floor(seconds))
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC, truncated to seconds, e.g. ``2023-05-10 07:08:09``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded toward negative infinity."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND)
