"""Line reliability metrics: run and outage durations, cycle statistics and heartbeat coverage."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.lines import site
from linestate.functions.measures import sum_where
from linestate.functions.status import (
    is_boundary,
    is_start,
    is_stop,
    is_up,
    status_name,
)
from linestate.functions.times import HOUR, MINUTE, WEEK, period_number, seconds_between
from linestate.operators.grouping import roll_up, salted_left_join
from linestate.operators.ordered import window_by_line, along_seconds
from linestate.operators.quantiles import (
    duration_histogram,
    estimated_quantiles,
    exact_percentile,
)
from linestate.operators.timeline import (
    cycle_durations,
    outages,
    sessionize_by_state,
    with_next_event,
)
from linestate.schema import (
    HEARTBEAT_SECONDS,
    LINE_ID_COL,
    STATUS_ID_COL,
    EVENT_TIME_COL,
)
from linestate.sources.scratch import materialize

# A line times out once its heartbeat is five minutes overdue.
HEARTBEAT_TIMEOUT = HEARTBEAT_SECONDS + 5 * MINUTE

# Minimum duration of each outage bucket, longest first. Each bucket needs a different response.
OUTAGE_BUCKETS = {
    "break": 4 * HOUR,
    "breakdown": 30 * MINUTE,
    "fault": 5 * MINUTE,
    "micro_stop": 0,
}


def line_reliability(events: DataFrame) -> DataFrame:
    """Compute each line's mean uptime between stops (MTBF) and mean time to recovery (MTTR)."""
    up_seconds = F.when(F.col("is_up"), F.col("duration_seconds"))
    down_seconds = F.when(~F.col("is_up"), F.col("duration_seconds"))
    return (
        sessionize_by_state(events)
        .groupBy(LINE_ID_COL)
        .agg(
            F.count(up_seconds).alias("stops"),
            F.avg(up_seconds).alias("mean_up_seconds"),
            F.count(down_seconds).alias("recoveries"),
            F.avg(down_seconds).alias("mean_down_seconds"),
        )
    )


def longest_outages(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` longest completed outages per line, breaking ties by earliest start.

    Spark applies the rank limit in each task before the shuffle, so the window for a high-volume
    line receives only a few candidate rows per task.
    """
    duration_window = Window.partitionBy(LINE_ID_COL).orderBy(
        F.desc("duration_seconds"), "start_time"
    )
    ranked = outages(events).withColumn(
        "outage_rank", F.row_number().over(duration_window)
    )
    return ranked.filter(F.col("outage_rank") <= top_n).select(
        LINE_ID_COL, "outage_rank", "start_time", "end_time", "duration_seconds"
    )


def outages_by_duration_bucket(events: DataFrame) -> DataFrame:
    """Count completed outages and sum their downtime per line and ``OUTAGE_BUCKETS`` bucket."""
    duration = F.col("duration_seconds")
    bucket = F.coalesce(
        *[
            F.when(duration >= min_seconds, name)
            for name, min_seconds in OUTAGE_BUCKETS.items()
        ]
    )
    return (
        outages(events)
        .groupBy(LINE_ID_COL, bucket.alias("band"))
        .agg(F.count("*").alias("outages"), F.sum(duration).alias("downtime_seconds"))
    )


def cycle_duration_stats(events: DataFrame) -> DataFrame:
    """Compute summary statistics and exact percentiles of START-to-STOP cycle duration per line."""
    duration = F.col("duration_seconds")
    weight = F.col("spans")
    mean = F.sum(duration * weight).over(Window.partitionBy(LINE_ID_COL)) / F.col(
        "all_spans"
    )
    histogram = duration_histogram(cycle_durations(events, strict=True)).withColumn(
        "_mean", mean
    )
    squared_deviations = F.sum(weight * (duration - F.col("_mean")) ** 2)
    return histogram.groupBy(LINE_ID_COL).agg(
        F.sum(weight).alias("cycles"),
        F.min(duration).alias("min_seconds"),
        exact_percentile(50).alias("median_seconds"),
        exact_percentile(95).alias("p95_seconds"),
        F.max(duration).alias("max_seconds"),
        F.max("_mean").alias("mean_seconds"),
        F.sqrt(F.try_divide(squared_deviations, F.sum(weight) - 1)).alias(
            "stddev_seconds"
        ),
    )


def find_cycle_outliers(events: DataFrame, factor: float = 3) -> DataFrame:
    """Find START-to-STOP cycles over ``factor`` times shorter or longer than the line's median."""
    cycles = materialize(
        cycle_durations(events, strict=True).drop("stop_timestamp"), "cycles"
    )
    histogram = duration_histogram(cycles)
    medians = histogram.groupBy(LINE_ID_COL).agg(
        exact_percentile(50).alias("median_seconds")
    )
    duration = F.col("duration_seconds")
    median = F.col("median_seconds")
    outlier_type = F.when(duration * factor < median, "short").when(
        duration > median * factor, "long"
    )
    return (
        salted_left_join(
            cycles, medians, LINE_ID_COL, salt=period_number("start_timestamp", WEEK)
        )
        .select(
            LINE_ID_COL, "start_timestamp", duration, median, outlier_type.alias("kind")
        )
        .filter(F.col("kind").isNotNull())
    )


def cycle_quantiles_by_site(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of START-to-STOP cycle duration per site and overall."""
    return roll_up(
        cycle_durations(events, strict=True),
        {"site": site()},
        F.count("*").alias("cycles"),
        *estimated_quantiles("duration_seconds"),
    )


def uptime_breakdown(events: DataFrame) -> DataFrame:
    """Break down each line's uptime by the surrounding boundary events (START or STOP).

    Only ``cycle_seconds`` fall between a START and a STOP. ``restarted_seconds`` are missing the
    STOP, ``open_seconds`` have no STOP yet, and ``unstarted_seconds`` are missing the START.
    """
    boundary_status = F.when(is_boundary(), F.col(STATUS_ID_COL))
    windowed = window_by_line(
        events,
        previous={"_before": boundary_status},
        following={"_after": boundary_status, "_next_time": F.col(EVENT_TIME_COL)},
    )
    gaps = windowed.withColumns(
        {
            "_opener": F.coalesce(boundary_status, "_before"),
            "_up": F.when(is_up(), seconds_between(EVENT_TIME_COL, "_next_time")),
        }
    )
    has_start = F.coalesce(is_start("_opener"), F.lit(False))
    return gaps.groupBy(LINE_ID_COL).agg(
        sum_where(has_start & is_stop("_after"), "_up").alias("cycle_seconds"),
        sum_where(has_start & is_start("_after"), "_up").alias("restarted_seconds"),
        sum_where(has_start & F.col("_after").isNull(), "_up").alias("open_seconds"),
        sum_where(~has_start, "_up").alias("unstarted_seconds"),
    )


def heartbeat_coverage(
    events: DataFrame, timeout_seconds: int = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Split each line's uptime into confirmed (within the timeout of an event) and unconfirmed."""
    gap = F.col("gap_seconds")
    confirmed_seconds = F.least(gap, F.lit(timeout_seconds))
    return (
        with_next_event(events)
        .filter(is_up() & gap.isNotNull())
        .groupBy(LINE_ID_COL)
        .agg(
            F.count("*").alias("up_gaps"),
            F.count_if(gap > timeout_seconds).alias("silent_gaps"),
            F.max(gap).alias("longest_gap_seconds"),
            F.sum(confirmed_seconds).alias("confirmed_seconds"),
            F.sum(gap - confirmed_seconds).alias("unconfirmed_seconds"),
        )
    )


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, total elapsed time and probability of each status transition per line."""
    counts = (
        with_next_event(events)
        .filter(F.col("next_time").isNotNull())
        .groupBy(LINE_ID_COL, STATUS_ID_COL, "next_status_id")
        .agg(
            F.count("*").alias("transitions"),
            F.sum("gap_seconds").alias("total_seconds"),
        )
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy(LINE_ID_COL, STATUS_ID_COL)
    )
    return counts.select(
        LINE_ID_COL,
        status_name().alias("from_status"),
        status_name("next_status_id").alias("to_status"),
        "transitions",
        "total_seconds",
        (F.col("transitions") / total_outgoing).alias("probability"),
    )


def estimate_run_survival_curve(events: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability at each observed run duration.

    An ongoing run is right-censored at its line's last event.
    """
    duration = seconds_between("start_time", F.coalesce("end_time", "last_event_time"))
    duration_counts = materialize(
        sessionize_by_state(events)
        .filter("is_up")
        .groupBy(duration.alias("run_seconds"))
        .agg(F.count("*").alias("runs"), F.count("end_time").alias("stopped")),
        "run-lengths",
    )
    run_seconds = F.col("run_seconds")
    stopped = F.col("stopped")
    at_risk = F.col("at_risk")
    window_by_duration = partial(along_seconds, slice_seconds=HOUR)
    risk_table = window_by_duration(
        duration_counts, -run_seconds, running={"at_risk": F.col("runs")}
    ).filter(stopped > 0)
    # Compute the cumulative product as a sum of logs. log(0) can occur only at the longest duration.
    curve = window_by_duration(
        risk_table, run_seconds, running={"_log": F.log1p(-stopped / at_risk)}
    )
    survival = F.when(stopped == at_risk, 0.0).otherwise(F.exp("_log"))
    return curve.select(run_seconds, at_risk, stopped, survival.alias("survival"))
