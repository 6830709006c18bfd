"""Data quality and latency metrics for the raw feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.functions.times import MINUTE, seconds_between, truncate_to_second
from linestate.operators.cleaning import (
    clean_events,
    validation_checks,
    is_clean,
    validate,
)
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.operators.quantiles import estimated_quantiles
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize


def quality_by_line(feed: DataFrame) -> DataFrame:
    """Count validation failures by reason per delivery and line. Null line ids become ''."""
    checks = validation_checks()
    line_id = F.coalesce(LINE_ID_COL, F.lit("")).alias(LINE_ID_COL)
    counts = (
        validate(feed)
        .groupBy("delivery_no", line_id)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(checks["invalid_status"]).alias("bad_status_rows"),
            F.count_if(checks["invalid_timestamp"]).alias("bad_time_rows"),
            F.count_if(~is_clean()).alias("quarantined_rows"),
        )
    )
    return counts.withColumn(
        "quarantined_share", F.col("quarantined_rows") / F.col("raw_rows")
    )


def late_events(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify the valid rows that the high-water mark filter would drop.

    ``already_stored`` is a harmless replay, ``conflicting`` contradicts a stored event, and
    ``lost`` is an event that would never be loaded. The join is salted to handle skew when many
    rows share a line and second, including exact duplicates.
    """
    high_water_mark = facts.agg(F.max(EVENT_TIME_COL)).scalar()
    events_with_lag = clean_events(feed).select(
        "record_id",
        LINE_ID_COL,
        STATUS_ID_COL,
        EVENT_TIME_COL,
        seconds_between(EVENT_TIME_COL, high_water_mark).alias("seconds_behind"),
    )
    # Exact duplicates differ only by position. Materializing keeps it stable across task retries.
    positioned = events_with_lag.withColumn(
        "_position", F.monotonically_increasing_id()
    )
    late_rows = materialize(
        positioned.filter(F.col("seconds_behind") >= 0), "late-events"
    )

    # Late rows span days while the facts span years, so filter out older facts before the shuffle.
    recent_facts = facts.filter(
        F.col(EVENT_TIME_COL) >= late_rows.agg(F.min(EVENT_TIME_COL)).scalar()
    )
    stored_statuses = recent_facts.select(
        LINE_ID_COL, EVENT_TIME_COL, F.col(STATUS_ID_COL).alias("_stored")
    )
    outcome = (
        F.when(F.col("_stored").isNull(), "lost")
        .when(F.col("_stored") == F.col(STATUS_ID_COL), "already_stored")
        .otherwise("conflicting")
    )
    joined = salted_left_join(
        late_rows,
        stored_statuses,
        LINE_ID_COL,
        EVENT_TIME_COL,
        salt=hash_salt("_position"),
    )
    return joined.select(
        "record_id",
        LINE_ID_COL,
        EVENT_TIME_COL,
        "seconds_behind",
        outcome.alias("outcome"),
    )


def with_arrival_delay(feed: DataFrame) -> DataFrame:
    """Return valid events with event-to-arrival ``delay_seconds``, negative if a clock is ahead."""
    delay = seconds_between(EVENT_TIME_COL, truncate_to_second("received_at"))
    return clean_events(feed).withColumn("delay_seconds", delay)


def arrival_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of arrival delay per delivery."""
    return (
        with_arrival_delay(feed)
        .groupBy("delivery_no")
        .agg(
            F.count("*").alias("clean_rows"),
            F.max("delay_seconds").alias("max_seconds"),
            *estimated_quantiles("delay_seconds"),
        )
    )


def find_fast_clocks(feed: DataFrame, tolerance_seconds: int = MINUTE) -> DataFrame:
    """Find the lines in each delivery with event times later than their arrival times.

    One such event moves the high-water mark into the future, and every line's events are then
    dropped as late until wall-clock time catches up. ``future_rows`` counts events at least one
    second ahead; ``rows_beyond_tolerance`` counts those exceeding the clock drift tolerance.
    """
    return (
        with_arrival_delay(feed)
        .filter(F.col("delay_seconds") < 0)
        .groupBy("delivery_no", LINE_ID_COL)
        .agg(
            F.count("*").alias("future_rows"),
            (-F.min("delay_seconds")).alias("max_seconds_ahead"),
            F.max(EVENT_TIME_COL).alias("latest_event_time"),
            F.count_if(F.col("delay_seconds") < -tolerance_seconds).alias(
                "rows_beyond_tolerance"
            ),
        )
    )
