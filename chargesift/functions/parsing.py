"""Parse strings into typed values. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nanvl,
    octet_length,
    substr,
    trim,
    when,
)

# ISO-8601 formats used by upstream sources, with and without a time zone.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_NAIVE_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?$"
_ZONED_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)? ?(Z|[+-]\d\d(:?\d\d)?)$"
)
_MIDNIGHT_TEMPLATE = "YYYY-MM-DDT00:00:00"


def parse_amount(text: Column) -> Column:
    """Parse an amount as a finite double. NaN and infinite values become null."""
    # Modulo infinity preserves finite values and turns infinite ones into NaN, so the string is parsed only once.
    return nanvl(text.try_cast("double") % float("inf"), lit(None))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. The time zone defaults to UTC and the time defaults to midnight.

    A plain cast would use the session time zone and assign today's date to a time-only string.
    """
    trimmed = trim(text)
    time_padding = substr(lit(_MIDNIGHT_TEMPLATE), octet_length(trimmed) + 1)
    return (
        when(
            trimmed.rlike(_NAIVE_TIMESTAMP_PATTERN),
            concat(trimmed, time_padding, lit("Z")),
        )
        .when(trimmed.rlike(_ZONED_TIMESTAMP_PATTERN), trimmed)
        .try_cast("timestamp")
    )


def parse_label(text: Column) -> Column:
    """Parse a case-insensitive boolean label: true, t, yes, y, 1 or false, f, no, n, 0."""
    return text.try_cast("boolean")


def parse_upload_date(
    year_column: str = "year", month_column: str = "month", day_column: str = "day"
) -> Column:
    """Parse the upload date from the year (YYYY), month (MM) and day (DD) partition values."""
    date_text = concat_ws("-", year_column, month_column, day_column)
    return when(date_text.rlike(rf"^{_DATE_PATTERN}\z"), date_text).try_cast("date")
