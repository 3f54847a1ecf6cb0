"""Time conversions. All use UTC, regardless of the session time zone.

The feed provides epoch milliseconds, and the event tables store `yyyy-MM-dd HH:mm:ss` strings.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def utc_text(epoch_ms: Column | str) -> Column:
    """Format epoch milliseconds as a UTC timestamp string, rounded down to the second."""
    # `date_format` would convert through the session time zone and shift times that fall in a
    # daylight saving gap. Casting a `timestamp_ntz` to a string avoids this.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", epoch_ms, epoch).cast("string").substr(1, 19)


def text_date(text: Column | str) -> Column:
    """Extract the date from a UTC timestamp string."""
    return F.substring(text, 1, 10).try_cast("date")


def extract_month(text: Column | str) -> Column:
    """Extract the month from a UTC timestamp string, as `yyyy-MM`."""
    return F.substring(text, 1, 7)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a UTC string into a timestamp."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def text_seconds(text: Column | str) -> Column:
    """Convert a UTC timestamp string to epoch seconds."""
    return F.unix_seconds(parse_utc_timestamp(text))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def make_utc_timestamp(date: Column | str, time_of_day: dt.time) -> Column:
    """Combine a date and a UTC time of day into a timestamp with second precision."""
    offset = (
        time_of_day.hour * SECONDS_PER_HOUR
        + time_of_day.minute * 60
        + time_of_day.second
    )
    return F.timestamp_seconds(
        F.unix_date(date).cast("long") * SECONDS_PER_DAY + offset
    )
