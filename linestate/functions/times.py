"""Arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert a TIMESTAMP_NTZ through
the session time zone, which shifts results around daylight saving transitions. These functions use
interval arithmetic instead, so their results are independent of the time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A full ISO date with an optional time of day and no time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?\z"
)


def _to_column(value: Column | str | int) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, or null if either is null."""
    return (_to_column(end) - _to_column(start)).cast("long")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return _to_column(time) + F.lit(seconds).cast("interval second")


def epoch_seconds(time: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_lit(datetime(1970, 1, 1)), time)


def from_epoch_seconds(seconds: Column | str | int) -> Column:
    return add_seconds(timestamp_ntz_lit(datetime(1970, 1, 1)), _to_column(seconds))


def epoch_seconds_to_date(seconds: int) -> date:
    """Convert epoch seconds to a date, capped at ``date.max``."""
    epoch = date(1970, 1, 1)
    return epoch + min(timedelta(days=seconds // DAY), date.max - epoch)


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing ``time``. Period 0 starts at 1970-01-01 00:00."""
    return F.floor(epoch_seconds(time) / period_seconds)


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Truncate ``time`` to the start of its period, such as the quarter hour or the day."""
    return from_epoch_seconds(period_number(time, period_seconds) * period_seconds)


def slot_of_day(time: Column | str, slot_seconds: int) -> Column:
    """Return the zero-based slot of ``time`` within its day, e.g. the hour for hourly slots."""
    return F.pmod(period_number(time, slot_seconds), F.lit(DAY // slot_seconds)).cast(
        "int"
    )


def weekday(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(_to_column(time).cast("date"))


def is_weekend(time: Column | str) -> Column:
    return weekday(time) >= 5


def month_number(time: Column | str) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202403."""
    day = _to_column(time).cast("date")
    return F.year(day) * 100 + F.month(day)


def day_number(time: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, e.g. 20240320."""
    return month_number(time) * 100 + F.dayofmonth(_to_column(time).cast("date"))


def truncate_to_second(time: Column | str) -> Column:
    # The cast to whole seconds truncates toward zero, so use an origin before any real timestamp.
    origin = timestamp_ntz_lit(datetime.min)
    return add_seconds(origin, seconds_between(origin, time))


def round_to_second(time: Column | str) -> Column:
    """Round half up to the nearest second."""
    return truncate_to_second(_to_column(time) + F.expr("INTERVAL '0.5' SECOND"))


def parse_event_time(text: Column | str) -> Column:
    """Parse a timezone-naive ISO timestamp to the nearest second. Return null for other input.

    The regex check is needed because a plain cast also accepts padding, year-only values and time
    zone offsets, and it silently discards the offsets.
    """
    text = _to_column(text)
    truncated = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    rounds_up = F.substring(text, 21, 1) >= "5"
    rounded = F.when(rounds_up, add_seconds(truncated, 1)).otherwise(truncated)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), rounded)
