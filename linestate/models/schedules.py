"""Infer each line's working schedule and classify its downtime as planned or unplanned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.measures import availability, sum_where
from linestate.functions.times import HOUR, MINUTE, period_number, slot_of_day, weekday
from linestate.operators.totals import DOWN, UP, compute_period_totals
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL
from linestate.session import bounded_tasks
from linestate.sources.scratch import materialize

# Minimum uptime for an hour to count as worked; less implies a shift started early or ended late.
WORKED_SECONDS = 20 * MINUTE

# Downtime within this many hours of a worked hour is treated as part of a shift.
SHIFT_REACH_HOURS = 2

# Earlier hours belong to the previous day's night shift, so weekends end at this hour on Monday.
FIRST_HOUR_OF_DAY = 6

# Weight of an hour's prior work probability, as an equivalent number of observed weeks.
_PRIOR_WEEKS = 2

# Prior similarity between days, absent data from other lines. A weekday is assumed to match the
# other four, while one weekend day is only a weak predictor of the other.
_WEEKDAY_LIKENESS, _WEEKEND_LIKENESS = 1.0, 0.5


def _count_events_and_hours(events: DataFrame) -> int:
    """Return the event count plus the hours spanned by each line, including hours without events."""
    hour = period_number(EVENT_TIME_COL, HOUR)
    line_counts = events.groupBy(LINE_ID_COL).agg(
        (F.count("*") + F.max(hour) - F.min(hour)).alias("rows")
    )
    return line_counts.agg(F.sum("rows")).first()[0] or 0


def _aggregate_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Aggregate totals by line and observed hour of the week.

    ``_near`` counts the weeks with a worked hour within ``SHIFT_REACH_HOURS`` of that hour.
    """
    worked = (F.col(UP) >= WORKED_SECONDS).cast("int")
    line_window = Window.partitionBy(LINE_ID_COL).orderBy(
        period_number("period_start", HOUR)
    )
    shift_window = line_window.rangeBetween(-SHIFT_REACH_HOURS, SHIFT_REACH_HOURS)
    hourly_totals = compute_period_totals(events, HOUR).withColumns(
        {
            "weekday": weekday("period_start"),
            "hour": slot_of_day("period_start", HOUR),
            "_near": F.max(worked).over(shift_window),
        }
    )
    return hourly_totals.groupBy(LINE_ID_COL, "weekday", "hour").agg(
        F.count("*").alias("weeks_observed"),
        F.sum(worked).alias("weeks_worked"),
        F.sum(UP).alias(UP),
        F.sum(DOWN).alias(DOWN),
        F.sum("_near").alias("_near"),
    )


def _in_weekend() -> Column:
    shift_day = F.pmod(
        F.col("weekday") - (F.col("hour") < FIRST_HOUR_OF_DAY).cast("int"), F.lit(7)
    )
    return shift_day >= 5


def _with_line_baseline(weekly_profile: DataFrame) -> DataFrame:
    """Add all per-line baseline columns up front so that downstream steps need no further sort.

    ``_habit`` is the line's rate of work near that hour on its other days of the same day type
    (weekday or weekend). ``_usual`` flags hours of the day that are worked at least half as often
    as the line's busiest hour. The three windows share a single sort.
    """
    day_type_window = Window.partitionBy(LINE_ID_COL, "hour", "_weekend")
    active = F.col("_near")
    observed = F.col("weeks_observed")
    leave_one_out_rate = F.try_divide(
        F.sum(active).over(day_type_window) - active,
        F.sum(observed).over(day_type_window) - observed,
    )
    return (
        weekly_profile.withColumn("_weekend", _in_weekend())
        .sortWithinPartitions(LINE_ID_COL, "hour", "_weekend")
        .withColumn("_habit", F.coalesce(leave_one_out_rate, active / observed))
        .withColumn(
            "_days", F.sum("weeks_worked").over(Window.partitionBy(LINE_ID_COL, "hour"))
        )
        .withColumn(
            "_usual",
            F.col("_days") * 2 >= F.max("_days").over(Window.partitionBy(LINE_ID_COL)),
        )
        .drop("_weekend", "_days")
    )


def _with_work_probability(weekly_profile: DataFrame) -> DataFrame:
    """Add ``_expected``: the leave-one-out probability that a line works near an hour of the week.

    This is the line's baseline rate (``_habit``), scaled by how closely the other lines follow
    their own baselines on that weekday and hour. ``weekly_profile`` is read twice.
    """
    active = F.col("_near")
    observed = F.col("weeks_observed")
    weighted_actual = F.col("_habit") * active
    weighted_expected = F.col("_habit") ** 2 * observed
    aggs = F.sum(weighted_actual).alias("_kept"), F.sum(weighted_expected).alias("_due")
    floor_totals = weekly_profile.groupBy("weekday", "hour").agg(*aggs)
    similarity = F.when(_in_weekend(), _WEEKEND_LIKENESS).otherwise(_WEEKDAY_LIKENESS)
    adherence = F.least(
        (F.col("_kept") - weighted_actual + similarity)
        / (F.col("_due") - weighted_expected + 1),
        F.lit(1.0),
    )
    joined = weekly_profile.join(F.broadcast(floor_totals), ["weekday", "hour"])
    probability = F.round(F.col("_habit") * adherence, 9).alias("_expected")
    return joined.select(*weekly_profile.drop("_habit").columns, probability)


def working_schedule(events: DataFrame) -> DataFrame:
    """Infer whether each line is scheduled to run in each observed hour of the week.

    An hour is ``scheduled`` if the line works that hour of the day at least half as often as its
    busiest hour and is likely to be working near that hour on that weekday. Activity in at least
    half of the observed weeks satisfies the second condition. Lower activity does not rule the hour
    out, since outages would then be misclassified as planned. It is instead smoothed with a prior
    based on the line's other days and the floor-wide weekly profile (168 rows).
    """
    active = F.col("_near")
    observed = F.col("weeks_observed")
    smoothed_rate = (active + _PRIOR_WEEKS * F.col("_expected")) / (
        observed + _PRIOR_WEEKS
    )
    is_scheduled = F.col("_usual") & ((2 * active >= observed) | (smoothed_rate > 0.5))
    with bounded_tasks(events.sparkSession, _count_events_and_hours(events)):
        weekly_profile = materialize(
            _with_line_baseline(_aggregate_by_hour_of_week(events)), "week"
        )
    schedule = _with_work_probability(weekly_profile).withColumn(
        "scheduled", is_scheduled
    )
    return schedule.drop("_usual", "_near", "_expected")


def split_downtime(events: DataFrame) -> DataFrame:
    """Split each line's downtime into planned idle time and unplanned outages in scheduled hours.

    ``scheduled_availability`` is uptime as a fraction of scheduled time. Unlike overall
    availability, it is comparable between single-shift lines and lines that run continuously.
    """
    is_scheduled = F.col("scheduled")
    line_totals = (
        working_schedule(events)
        .groupBy(LINE_ID_COL)
        .agg(
            F.count_if(is_scheduled).alias("scheduled_hours_per_week"),
            sum_where(is_scheduled, UP).alias("scheduled_uptime_seconds"),
            F.sum(DOWN).alias(DOWN),
            sum_where(~is_scheduled, DOWN).alias("planned_seconds"),
            sum_where(is_scheduled, DOWN).alias("unplanned_seconds"),
        )
    )
    return line_totals.withColumn(
        "scheduled_availability",
        availability("scheduled_uptime_seconds", "unplanned_seconds"),
    )
