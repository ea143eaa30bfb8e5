"""UTC date arithmetic for point-of-sale times (epoch milliseconds) and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

from tillstream.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def day_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def timestamp_to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return day_of_millis(unix_millis(timestamp))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded toward negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; return null for other formats and invalid dates."""
    parsed = try_to_timestamp(concat(text, lit("Z")), lit("yyyy-MM-dd HH:mm:ssX"))
    return when(text.rlike(_DATETIME_PATTERN), parsed)
