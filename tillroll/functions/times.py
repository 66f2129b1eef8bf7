"""Date and timestamp expressions, all independent of the session time zone."""

import re
from datetime import timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"
_SECONDS_PER_HOUR = 60 * 60
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def order_time() -> Column:
    """Parse ``order_date`` as an ISO timestamp with milliseconds and offset; null if invalid."""
    text = F.col("order_date")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def order_day() -> Column:
    """Parse the yyyy-MM-dd prefix of ``order_date`` as a date; null if invalid."""
    text = F.substring("order_date", 1, len("yyyy-MM-dd"))
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def order_month() -> Column:
    """Truncate the ``order_day`` column to the first day of the month."""
    return F.trunc("order_day", "month")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, len("yyyy-MM"))


def daily_window(*keys: str) -> WindowSpec:
    """Build a window over ``keys`` ordered by ``order_day``, with range frames in calendar days.

    With one row per day, partition size is bounded by the number of days.
    """
    return Window.partitionBy(*keys).orderBy(F.unix_date("order_day"))


def previous_month_value(column: str, *keys: str) -> Column:
    """Return the previous calendar month's value. Expects one row per group and ``month_start``."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(column).over(window))


def parse_duration(text: str) -> timedelta:
    """Parse a Spark window duration string such as ``20 seconds``."""
    match = re.fullmatch(r"(\d+) (millisecond|second|minute|hour|day|week)s?", text)
    if match is None:
        raise ValueError(f"expected a duration such as '20 seconds', not '{text}'")
    return timedelta(**{f"{match[2]}s": int(match[1])})


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    """Add an exact duration to a timestamp. Spark's ``+`` adds whole days by the local calendar."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def classify_arrival(allowed_lateness: str) -> Column:
    """Classify ``arrived_at`` relative to ``order_time`` as undated, early, timely or late."""
    event_time = F.col("order_time")
    arrival_time = F.col("arrived_at")
    return (
        F.when(event_time.isNull(), "undated")
        .when(arrival_time < event_time, "early")
        .when(
            arrival_time
            > shift_timestamp(event_time, parse_duration(allowed_lateness)),
            "late",
        )
        .otherwise("timely")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(timestamp))).cast("string")
