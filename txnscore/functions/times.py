"""UTC timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Regex fragments for valid timestamps. Spark's cast is far more lenient, e.g. accepts a bare year.
_DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_CANONICAL_UTC_PATTERN = rf"{_DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for invalid input.

    The time zone defaults to UTC and the time of day to midnight.
    """
    with_zone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    # Fast path for canonical UTC strings: avoiding the cast's per-row zone lookup halves the time.
    hour, minute, second = (text.substr(pos, 2).try_cast("int") for pos in (12, 15, 18))
    epoch_day = unix_date(text.try_cast("date")).cast("bigint")
    canonical_ts = timestamp_seconds(
        ((epoch_day * 24 + hour) * 60 + minute) * 60 + second
    )
    return when(text.rlike(_CANONICAL_UTC_PATTERN), canonical_ts).otherwise(
        with_zone.try_cast("timestamp")
    )


def parse_timestamp_with_format(text: Column, time_format: str) -> Column:
    """Read UTC times written in another datetime pattern, such as ``dd/MM/yyyy HH:mm``."""
    timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    is_in_range = timestamp.between(*map(instant_literal, (datetime.min, datetime.max)))
    return when(is_in_range, timestamp)


def parse_start_times(transactions: DataFrame, time_format: str | None) -> DataFrame:
    """Parse start times as ISO 8601, falling back to ``time_format``; invalid values become null.

    If ``time_format`` is None, return the DataFrame unchanged.
    """
    if time_format is None:
        return transactions
    fallback = parse_timestamp_with_format(
        col("transaction_start_time").cast("string"), time_format
    )
    timestamp = coalesce(start_timestamp(transactions), fallback)
    return transactions.withColumn("transaction_start_time", timestamp)


def start_timestamp(transactions: DataFrame) -> Column:
    """Return the transaction start time as a timestamp, parsing it if necessary."""
    column = col("transaction_start_time")
    if isinstance(
        transactions.schema["transaction_start_time"].dataType, TimestampType
    ):
        return column
    return parse_instant(column.cast("string"))


def instant_literal(value: datetime | str) -> Column:
    """Convert a datetime or ISO 8601 string to a timestamp literal; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((value - _EPOCH) // timedelta(microseconds=1)))


def add_24_hours(timestamp: Column) -> Column:
    """Add exactly 24 hours. Adding an interval would be subject to DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + MICROS_PER_DAY)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down (minus one hour gives -1)."""
    return _micros_to_days(unix_micros(end) - unix_micros(start))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(_micros_to_days(unix_micros(timestamp)))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    micros_since_midnight = pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))
    return call_function("div", micros_since_midnight, lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(date) * lit(MICROS_PER_DAY))


def _micros_to_days(micros: Column) -> Column:
    day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, day), day).cast("int")
