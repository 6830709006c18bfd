"""Numeric column expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes(seconds_col: str, scale: int) -> Column:
    """Convert a column of seconds to exact decimal minutes with ``scale`` decimal places."""
    return (F.col(seconds_col).cast("decimal(19,0)") / 60).cast(f"decimal(18,{scale})")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(value_col))))


def availability(
    uptime: str = "uptime_seconds", downtime: str = "downtime_seconds"
) -> Column:
    """Return uptime as a fraction of total observed time, or null if no time was observed."""
    return F.try_divide(F.col(uptime), F.col(uptime) + F.col(downtime))
