"""Timestamp parsing and bucketing into batches and periods."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, unix_seconds, when

BATCH_SECONDS = 10

# CSV and JSON options that preserve timestamps to the microsecond, regardless of the session time zone.
ISO_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_iso_timestamp(name: str) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset. Return null for anything else, including naive times."""
    return when(
        col(name).rlike(_ISO_TIMESTAMP_PATTERN), col(name).try_cast("timestamp")
    )


def to_batch_id(timestamp_col: str | Column) -> Column:
    """Return the index of the ten-second interval containing the timestamp."""
    return floor(unix_seconds(timestamp_col) / BATCH_SECONDS)


def to_period_index(date_col: str, start_date: date, days: int) -> Column:
    """Return the index of the ``days``-day period containing the date. Period 0 begins on ``start_date``."""
    return floor(datediff(date_col, lit(start_date)) / days)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
