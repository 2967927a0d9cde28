"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    unix_date,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(epoch_seconds: Column, length: int) -> Column:
    """Return the index of the ``length``-second period containing ``epoch_seconds``, counted from the epoch."""
    return floor(epoch_seconds / length)


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(unix_seconds(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(unix_seconds(timestamp), HOUR), lit(24)).cast("int")


def date_range_from_offsets(
    base_date: Column | str, start_offset: int, end_offset: Column | int
) -> Column:
    """Return an array of dates from ``start_offset`` to ``end_offset`` days after ``base_date``, inclusive."""
    epoch_days = sequence(
        unix_date(base_date) + start_offset, unix_date(base_date) + end_offset
    )
    return transform(epoch_days, date_from_unix_date)


def date_range_from_seconds(start_seconds: Column, end_seconds: Column) -> Column:
    """Return an array of UTC dates between two epoch-second timestamps, inclusive."""
    epoch_days = sequence(
        period_index(start_seconds, DAY).cast("int"),
        period_index(end_seconds, DAY).cast("int"),
    )
    return transform(epoch_days, date_from_unix_date)
