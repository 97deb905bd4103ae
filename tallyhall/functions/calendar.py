"""UTC day and week helpers, computed from epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, unix_seconds

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# Epoch day 0 (1970-01-01) was a Thursday, which is weekday 3 with Monday as 0.
_EPOCH_WEEKDAY = 3


def utc_day(timestamp: Column) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(utc_day(timestamp))


def utc_monday(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    epoch_day = utc_day(timestamp)
    return date_from_unix_date(epoch_day - pmod(epoch_day + _EPOCH_WEEKDAY, lit(7)))
