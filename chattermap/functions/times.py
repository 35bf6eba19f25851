"""Timestamp helpers. All arithmetic uses UTC epoch seconds and ignores the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# Post timestamp format, e.g. 'Tue Mar 05 14:07:09 +0000 2024'.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
TIME_PATTERN = (
    f"(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) [0-9]{{2}} "
    "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+]0000 [0-9]{4}"
)


def weekday_prefix(create_time: Column | str) -> Column:
    """Return the first three characters of a timestamp string (the weekday, if well formed)."""
    return F.substring(create_time, 1, 3)


def epoch_second(create_time: Column | str) -> Column:
    """Parse a post timestamp to epoch seconds, or null if the format or date is invalid.

    The weekday is not validated against the date.
    """

    def parse_int(start: int, length: int = 2) -> Column:
        return F.substring(create_time, start, length).try_cast("int")

    year, zero = parse_int(27, 4), F.lit(0)
    month = F.find_in_set(F.substring(create_time, 5, 3), F.lit(",".join(MONTHS)))
    date = F.try_make_timestamp_ntz(year, month, parse_int(9), zero, zero, zero).cast(
        "date"
    )
    second_of_day = parse_int(12) * HOUR + parse_int(15) * 60 + parse_int(18)
    well_formed = F.rlike(create_time, F.lit(rf"\A{TIME_PATTERN}\z")) & (year > 0)
    return F.when(well_formed, F.unix_date(date).cast("long") * DAY + second_of_day)


def period_number(epoch_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from 1970."""
    return F.floor(F.col(epoch_col) / period_seconds)


def utc_date(epoch_col: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_number(epoch_col, DAY))


def utc_hour(epoch_col: str) -> Column:
    """Extract the UTC hour (0-23) from epoch seconds."""
    return F.pmod(period_number(epoch_col, HOUR), 24).cast("int")


def utc_week_start(epoch_col: str) -> Column:
    """Convert epoch seconds to the start date (Monday) of the UTC week."""
    return F.trunc(utc_date(epoch_col), "week")


def utc_timestamp(epoch_col: str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "SECOND", epoch_col, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
