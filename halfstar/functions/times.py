"""UTC date bucketing, computed from epoch days to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
FIRST_SUNDAY = 3  # 1970-01-04 in days since the epoch
MAX_EPOCH_SECONDS = (
    9_999_999_999  # Larger values are in another unit, usually milliseconds.
)


def valid_epoch_or_null(epoch_col: str = "epoch_s") -> Column:
    """Return the epoch seconds, or null if the value is missing or has more than ten digits."""
    return when(
        col(epoch_col).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), col(epoch_col)
    )


def nearest_week(epoch_col: str = "epoch_s") -> Column:
    """Return the date of the nearest Sunday at 00:00 UTC; Wednesday noon rounds up."""
    seconds_per_week = DAYS_PER_WEEK * SECONDS_PER_DAY
    seconds_since_first_sunday = (
        valid_epoch_or_null(epoch_col) - FIRST_SUNDAY * SECONDS_PER_DAY
    )
    weeks = floor(
        (seconds_since_first_sunday + seconds_per_week // 2) / seconds_per_week
    )
    return _date_from_epoch_day(weeks * DAYS_PER_WEEK + FIRST_SUNDAY)


def quarter_start(epoch_col: str = "epoch_s") -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(
        _date_from_epoch_day(floor(valid_epoch_or_null(epoch_col) / SECONDS_PER_DAY)),
        "quarter",
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return _date_from_epoch_day(floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY))


def _date_from_epoch_day(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int"))
