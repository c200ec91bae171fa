"""Column expressions for event timestamps, dates and time buckets.

All calculations use epoch time, so results are in UTC regardless of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# A Monday at midnight, so weekly buckets start on Mondays and shorter ones align with days.
BUCKET_ORIGIN = datetime(1970, 1, 5, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)

TimestampLike = Column | datetime


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


def parse_iso_timestamp(col_name: str = "event_timestamp") -> Column:
    """Parse an ISO 8601 timestamp with date, time and offset; return null for any other string.

    A cast alone is too lenient: it also accepts a bare year or a time without a date.
    """
    raw_timestamp = F.col(col_name)
    return F.when(
        raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN), raw_timestamp.try_cast("timestamp")
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_microseconds(duration))


def bucket_number(
    ts: Column | str, interval: timedelta, origin: datetime = BUCKET_ORIGIN
) -> Column:
    """Return the index of the bucket containing ``ts``; bucket 0 starts at ``origin``."""
    elapsed_micros = F.unix_micros(ts) - to_microseconds(origin - _EPOCH)
    interval_micros = F.lit(to_microseconds(interval))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, interval_micros), interval_micros
    )


def bucket_start_from_number(
    bucket_index: Column, interval: timedelta, origin: datetime = BUCKET_ORIGIN
) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(
        bucket_index * to_microseconds(interval) + to_microseconds(origin - _EPOCH)
    )


def bucket_start(
    ts: Column | str, interval: timedelta, origin: datetime = BUCKET_ORIGIN
) -> Column:
    """Return the start timestamp of the fixed-width bucket containing ``ts``."""
    return bucket_start_from_number(
        bucket_number(ts, interval, origin), interval, origin
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def format_utc_minute(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    minute = (F.pmod(F.unix_seconds(ts), F.lit(3600)) / 60).cast("int")
    return F.format_string(
        "%s %02d:%02d", utc_date(ts).cast("string"), utc_hour(ts), minute
    )
