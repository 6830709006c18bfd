"""Uptime and downtime metrics by day, hour, reporting period and location."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.lines import hall, site
from linestate.functions.measures import availability, zero_if_null
from linestate.functions.status import is_up
from linestate.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    epoch_seconds,
    timestamp_ntz_lit,
    seconds_between,
)
from linestate.operators.grouping import roll_up
from linestate.operators.numbering import with_rank_and_running_total
from linestate.operators.ordered import window_by_line, along_seconds
from linestate.operators.totals import (
    DOWN,
    UP,
    compute_line_totals,
    compute_period_totals,
)
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL


def daily_totals(events: DataFrame) -> DataFrame:
    """Compute uptime and downtime per line and ``event_date``, splitting intervals at midnight."""
    totals = compute_period_totals(events, DAY)
    return totals.select(
        LINE_ID_COL, F.col("period_start").cast("date").alias("event_date"), UP, DOWN
    )


def complete_day_totals(events: DataFrame) -> DataFrame:
    """Return the ``daily_totals`` rows where the line's state is known for the entire day."""
    return daily_totals(events).filter(F.col(UP) + F.col(DOWN) == DAY)


def daily_availability(events: DataFrame) -> DataFrame:
    """Compute uptime, downtime and availability per line and calendar day."""
    return daily_totals(events).withColumn("availability", availability())


def hourly_floor_availability(events: DataFrame) -> DataFrame:
    """Compute floor-wide uptime, downtime, running line count and availability per clock hour."""
    return (
        compute_period_totals(events, HOUR)
        .groupBy(F.col("period_start").alias("hour_start"))
        .agg(
            F.sum(UP).alias(UP),
            F.sum(DOWN).alias(DOWN),
            F.count_if(F.col(UP) > 0).alias("running_lines"),
        )
        .withColumn("availability", availability())
    )


def shift_availability(
    events: DataFrame, first_hour: int = 6, shift_hours: int = 8
) -> DataFrame:
    """Compute uptime, downtime and availability per line and shift. Shifts may span midnight."""
    offset = first_hour * HOUR
    shifts = compute_period_totals(
        events.withColumn(EVENT_TIME_COL, add_seconds(EVENT_TIME_COL, -offset)),
        shift_hours * HOUR,
    )
    shift_start = add_seconds("period_start", offset).alias("shift_start")
    return shifts.select(
        LINE_ID_COL, shift_start, UP, DOWN, availability().alias("availability")
    )


def period_uptime_downtime(
    events: DataFrame, lines: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute up, down and unknown seconds in ``[start, end)`` for every line in ``lines``.

    The history on each side of the period is aggregated to one event per line and clamped to the
    period boundary, so only the events within the period need sorting.
    """
    if end <= start:
        raise ValueError(f"the period from {start} to {end} is empty")
    start_ts = timestamp_ntz_lit(start)
    end_ts = timestamp_ntz_lit(end)
    in_period = (F.col(EVENT_TIME_COL) > start_ts) & (F.col(EVENT_TIME_COL) < end_ts)
    nearest_boundary = F.when(F.col(EVENT_TIME_COL) <= start_ts, start_ts).otherwise(
        end_ts
    )
    boundary_events = (
        events.filter(~in_period)
        .groupBy(LINE_ID_COL, nearest_boundary.alias("_edge"))
        .agg(F.max_by(STATUS_ID_COL, EVENT_TIME_COL).alias(STATUS_ID_COL))
        .withColumnRenamed("_edge", EVENT_TIME_COL)
    )
    totals = compute_line_totals(
        boundary_events.unionByName(
            events.filter(in_period).select(LINE_ID_COL, EVENT_TIME_COL, STATUS_ID_COL)
        )
    )
    uptime = zero_if_null(UP)
    downtime = zero_if_null(DOWN)
    unknown_seconds = seconds_between(start_ts, end_ts) - uptime - downtime
    return lines.join(totals, LINE_ID_COL, "left").select(
        LINE_ID_COL,
        uptime.alias(UP),
        downtime.alias(DOWN),
        unknown_seconds.alias("unknown_seconds"),
    )


def rolling_availability(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute each line's availability over the trailing ``days`` days and the preceding window."""
    date_window = Window.partitionBy(LINE_ID_COL).orderBy("_day")
    rolling_window = date_window.rangeBetween(1 - days, 0)
    observed_seconds = F.sum(F.col(UP) + F.col(DOWN)).over(rolling_window)
    rolling_metrics = (
        daily_totals(events)
        .withColumn("_day", F.unix_date("event_date"))
        .withColumn("observed_seconds", observed_seconds)
        .withColumn(
            "availability", F.sum(UP).over(rolling_window) / F.col("observed_seconds")
        )
    )
    previous_availability = F.max("availability").over(
        date_window.rangeBetween(-days, -days)
    )
    return rolling_metrics.select(
        LINE_ID_COL,
        "event_date",
        "observed_seconds",
        "availability",
        previous_availability.alias("previous_availability"),
    )


def downtime_pareto(events: DataFrame) -> DataFrame:
    """Rank all lines by downtime, with their individual and cumulative share of the total."""
    line_downtime = compute_line_totals(events).select(LINE_ID_COL, DOWN)
    return with_rank_and_running_total(
        line_downtime, [F.desc(DOWN), LINE_ID_COL], DOWN
    ).select(
        LINE_ID_COL,
        DOWN,
        F.col("rank").alias("downtime_rank"),
        F.try_divide(DOWN, "grand_total").alias("downtime_share"),
        F.try_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def daily_top_downtime(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` lines by downtime per day, among those with both uptime and downtime.

    Spark applies the rank limit in each task before the shuffle, so a day's window receives only
    a few candidates per task.
    """
    rank_window = Window.partitionBy("event_date").orderBy(F.desc(DOWN), LINE_ID_COL)
    return (
        daily_totals(events)
        .filter((F.col(UP) > 0) & (F.col(DOWN) > 0))
        .select(
            "event_date",
            F.row_number().over(rank_window).alias("downtime_rank"),
            LINE_ID_COL,
            DOWN,
        )
        .filter(F.col("downtime_rank") <= top_n)
    )


def site_hall_rollup(events: DataFrame) -> DataFrame:
    """Roll up uptime, downtime and availability to hall, site and floor level."""
    group_totals = roll_up(
        compute_line_totals(events),
        {"site": site(), "hall": hall()},
        F.count("*").alias("line_count"),
        F.sum(UP).alias(UP),
        F.sum(DOWN).alias(DOWN),
    )
    return group_totals.withColumn("availability", availability())


def running_lines(events: DataFrame) -> DataFrame:
    """Return the running line count each time it changes, with the seconds to the next change."""
    windowed = window_by_line(
        events, previous={"_ran": is_up().cast("int")}, following={"_goes_on": F.lit(1)}
    )
    delta = is_up().cast("int") * zero_if_null("_goes_on") - zero_if_null("_ran")
    net_changes = (
        windowed.select(
            F.col(EVENT_TIME_COL).alias("change_time"), delta.alias("change")
        )
        .filter(F.col("change") != 0)
        .groupBy("change_time")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    running_counts = along_seconds(
        net_changes,
        epoch_seconds("change_time"),
        slice_seconds=DAY,
        following={"_until": F.col("change_time")},
        running={"running_lines": F.col("change")},
    )
    duration = seconds_between("change_time", "_until")
    return running_counts.select(
        "change_time", "running_lines", duration.alias("held_seconds")
    )
