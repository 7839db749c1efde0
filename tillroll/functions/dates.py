"""Invoice date expressions. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tillroll.functions.columns import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_INVOICE_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d{2}\z"


def parse_invoice_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `M/d/yyyy H:mm` text as a UTC timestamp, returning null if it is invalid."""
    text = as_column(text)
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit("M/d/yyyy H:mmX"))
    return when(text.rlike(_INVOICE_DATE_PATTERN), timestamp)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_label(date: ColumnOrName) -> Column:
    """Format `date` as `yyyy-MM`."""
    return date_format(date, "yyyy-MM")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
