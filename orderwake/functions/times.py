"""Timestamp parsing and formatting. Timestamps without a time zone are treated as UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    to_date,
    trunc,
    unix_micros,
    when,
)

# A fixed timestamp makes a run reproducible; None means the current time.
Clock = datetime | None

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ENVELOPE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def clock_timestamp(clock: Clock) -> Column:
    """Return `clock` as a timestamp literal, or the current timestamp if it is None."""
    if clock is None:
        return current_timestamp()
    return lit(clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc))


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and UTC offset; return null for anything else.

    The regex rejects partial values that a plain cast would accept, such as `2024` or `10:30`.
    """
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")
