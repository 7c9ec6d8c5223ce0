"""UTC timestamp, date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreflow.functions.numbers import floor_divide

# An ISO 8601 timestamp such as 2025-03-01T08:15:00.250Z or 2025-03-01T10:15:00.250+02:00.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"


def epoch_to_timestamp(epoch_seconds: float) -> Column:
    """Convert Unix epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.lit(round(epoch_seconds * 1_000_000)))


def parse_timestamp(text: Column) -> Column:
    """Parse a producer timestamp, returning null unless it is valid and has milliseconds and a UTC offset."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(f"unix_seconds({timestamp})", 86_400).cast("int")
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        floor_divide(f"unix_seconds({timestamp})", 3_600) * 3_600
    )
