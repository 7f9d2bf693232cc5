"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from forecourt.functions.sql import literal


def is_before(timestamp: str, cutoff: str) -> str:
    """Check whether `timestamp` is non-null and earlier than `cutoff`, e.g. "2024-10-01"."""
    return (
        f"({timestamp} IS NOT NULL AND {timestamp} < TIMESTAMP_NTZ {literal(cutoff)})"
    )


def hours_interval(hours: int) -> str:
    """Build an interval literal for the given number of hours."""
    return f"INTERVAL {hours} HOURS"


def month_start(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"


def week_start(timestamp: str) -> str:
    """Truncate `timestamp` to the Monday of its week."""
    return f"trunc(date({timestamp}), 'WEEK')"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from `start` to `end`."""
    return f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND)"


def time_bucket(timestamp: str, bucket_hours: int) -> str:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {hours_interval(bucket_hours)})"
