"""Mergeable summaries of uptime, downtime and cycle time.

A status applies until the line's next event: the line is up after START or ON and down after STOP.
Time before a line's first event and after its last is excluded.

A summary is a partial aggregate over consecutive events of one line, with enough boundary state to
be merged with adjacent summaries. This supports three use cases: aggregating a high-volume line by
week in parallel, incrementally updating stored totals from a new batch, and maintaining running
totals across streaming micro-batches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.measures import sum_where
from linestate.functions.status import is_boundary, is_stop, is_up
from linestate.functions.times import (
    DAY,
    epoch_seconds,
    from_epoch_seconds,
    period_number,
    seconds_between,
)
from linestate.operators.grouping import salted_left_join
from linestate.operators.ordered import SLICE_SECONDS
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL

UP, DOWN = "uptime_seconds", "downtime_seconds"

# A batch spans only a few days, so weekly slices would be too coarse to split it.
BATCH_SLICE_SECONDS = DAY

_PERIODS_PER_ARRAY = 8192


def summarise(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Compute one summary per line and non-empty time slice, in one scan and one shuffle.

    ``leading_stop_time`` is the time of a STOP with no preceding START or STOP in the summary. It
    closes a cycle if an earlier summary has a ``last_boundary_time``.
    """
    slice_window = Window.partitionBy(LINE_ID_COL, "_slice").orderBy(EVENT_TIME_COL)
    windowed = events.select(
        LINE_ID_COL,
        STATUS_ID_COL,
        EVENT_TIME_COL,
        period_number(EVENT_TIME_COL, slice_seconds).alias("_slice"),
    ).withColumns(
        {
            "_gap": seconds_between(
                EVENT_TIME_COL, F.lead(EVENT_TIME_COL).over(slice_window)
            ),
            "_opened": F.max(F.when(is_boundary(), F.col(EVENT_TIME_COL))).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    is_leading_stop = is_stop() & F.col("_opened").isNull()
    summaries = windowed.groupBy(LINE_ID_COL, "_slice").agg(
        F.count("*").alias("event_count"),
        F.min(EVENT_TIME_COL).alias("first_event_time"),
        F.max(EVENT_TIME_COL).alias("last_event_time"),
        F.max_by(STATUS_ID_COL, EVENT_TIME_COL).alias("last_status_id"),
        sum_where(is_up(), "_gap").alias(UP),
        sum_where(is_stop(), "_gap").alias(DOWN),
        F.sum(F.when(is_stop(), seconds_between("_opened", EVENT_TIME_COL))).alias(
            "cycle_seconds"
        ),
        F.min(F.when(is_leading_stop, F.col(EVENT_TIME_COL))).alias(
            "leading_stop_time"
        ),
        F.max(F.when(is_boundary(), F.col(EVENT_TIME_COL))).alias("last_boundary_time"),
    )
    return summaries.drop("_slice")


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each line's summaries, which must not overlap in time, into one with the same schema."""
    line_window = Window.partitionBy(LINE_ID_COL).orderBy("first_event_time")
    windowed = summaries.withColumns(
        {
            "_gap": seconds_between(
                "last_event_time", F.lead("first_event_time").over(line_window)
            ),
            "_opened": F.expr("lag(last_boundary_time) IGNORE NULLS").over(line_window),
        }
    )
    inner_cycle_time = F.sum("cycle_seconds")
    spanning_cycle_time = F.sum(seconds_between("_opened", "leading_stop_time"))
    uptime = F.sum(UP) + sum_where(is_up("last_status_id"), "_gap")
    downtime = F.sum(DOWN) + sum_where(is_stop("last_status_id"), "_gap")
    cycle_time = F.coalesce(
        inner_cycle_time + spanning_cycle_time, inner_cycle_time, spanning_cycle_time
    )
    unmatched_stop_time = F.when(F.col("_opened").isNull(), F.col("leading_stop_time"))
    return windowed.groupBy(LINE_ID_COL).agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        F.max_by("last_status_id", "last_event_time").alias("last_status_id"),
        uptime.alias(UP),
        downtime.alias(DOWN),
        cycle_time.alias("cycle_seconds"),
        F.min(unmatched_stop_time).alias("leading_stop_time"),
        F.max("last_boundary_time").alias("last_boundary_time"),
    )


def compute_line_totals(
    events: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Aggregate all events into one summary per line."""
    return merge_summaries(summarise(events, slice_seconds))


def filter_new_events(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Return events newer than their line's high-water mark (``last_event_time``) in ``totals``.

    The join is salted by time slice to avoid skew. Joining on line alone would leave the events
    partitioned by line for ``summarise``, putting a high-volume line in a single task.
    """
    high_water_mark = F.col("last_event_time")
    joined = salted_left_join(
        events,
        totals.select(LINE_ID_COL, high_water_mark),
        LINE_ID_COL,
        salt=period_number(EVENT_TIME_COL, BATCH_SLICE_SECONDS),
    )
    return joined.filter(
        high_water_mark.isNull() | (F.col(EVENT_TIME_COL) > high_water_mark)
    ).select(*events.columns)


def update_line_totals(totals: DataFrame, new_events: DataFrame) -> DataFrame:
    """Update ``compute_line_totals`` output with events all past their line's high-water mark."""
    return merge_summaries(
        totals.unionByName(summarise(new_events, BATCH_SLICE_SECONDS))
    )


def select_report_columns(totals: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select line totals using the report column names.

    For a line with a single event, the time spent in that state is unknown, so that measure is null.
    """
    has_multiple_events = F.col("event_count") > 1
    uptime = F.when(has_multiple_events | is_stop("last_status_id"), F.col(UP))
    downtime = F.when(has_multiple_events | is_up("last_status_id"), F.col(DOWN))
    return totals.select(
        LINE_ID_COL,
        uptime.alias("total_uptime_seconds"),
        downtime.alias("floor_downtime_seconds"),
        *extra_columns,
    )


def line_uptime_downtime(events: DataFrame) -> DataFrame:
    """Compute total uptime and downtime per line, in seconds."""
    return select_report_columns(compute_line_totals(events))


def compute_period_totals(events: DataFrame, period_seconds: int) -> DataFrame:
    """Compute uptime and downtime per line and period (e.g. day or hour), omitting all-zero rows.

    Gaps within a period are aggregated first. Each summary is then exploded into rows for its own
    period and any following periods without events, so the rows need no grouping and are not
    buffered in a task. The explode runs in two stages to bound the array size per row, since a bad
    clock can produce a gap of centuries.
    """
    line_window = Window.partitionBy(LINE_ID_COL).orderBy("first_event_time")
    summary_period = (
        F.floor(epoch_seconds("last_event_time") / period_seconds) * period_seconds
    )
    windowed = summarise(events, period_seconds).withColumns(
        {
            "_own": summary_period,
            "_next": F.lead(summary_period).over(line_window),
            "_status_before": F.lag("last_status_id").over(line_window),
        }
    )

    range_end = F.coalesce(F.col("_next") - 1, "_own")
    chunk_seconds = period_seconds * _PERIODS_PER_ARRAY
    chunks = windowed.withColumn(
        "_first", F.explode(F.sequence("_own", range_end, F.lit(chunk_seconds)))
    )
    chunk_end = F.least(range_end, F.col("_first") + (chunk_seconds - 1))
    period_starts = F.sequence("_first", chunk_end, F.lit(period_seconds))

    is_summary_period = F.col("_period") == F.col("_own")
    has_next = F.col("_next").isNotNull()
    leading_seconds = epoch_seconds("first_event_time") - F.col("_period")
    trailing_start = F.greatest(epoch_seconds("last_event_time"), "_period")
    trailing_seconds = F.col("_period") + period_seconds - trailing_start

    def sum_state_seconds(measure: str, in_state: Callable[[str], Column]) -> Column:
        return (
            F.when(
                is_summary_period & in_state("_status_before"), leading_seconds
            ).otherwise(0)
            + F.when(is_summary_period, F.col(measure)).otherwise(0)
            + F.when(has_next & in_state("last_status_id"), trailing_seconds).otherwise(
                0
            )
        ).alias(measure)

    return (
        chunks.withColumn("_period", F.explode(period_starts))
        .select(
            LINE_ID_COL,
            from_epoch_seconds("_period").alias("period_start"),
            sum_state_seconds(UP, is_up),
            sum_state_seconds(DOWN, is_stop),
        )
        .filter(F.col(UP) + F.col(DOWN) > 0)
    )
