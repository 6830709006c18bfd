"""Transformations over each line's ordered events: sequences, cycles, state sessions and runs.

All functions expect events in fact table format: no nulls, whole-second timestamps, and at most one
event per line and second.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.functions.status import (
    is_boundary,
    is_heartbeat,
    is_start,
    is_stop,
    is_up,
    status_name,
)
from linestate.functions.times import timestamp_ntz_lit, seconds_between
from linestate.operators.ordered import window_by_line
from linestate.schema import EVENT_KEY_COL, LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL


def event_time_when(condition: Column) -> Column:
    """Return the event time where ``condition`` is true, otherwise null."""
    return F.when(condition, F.col(EVENT_TIME_COL))


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each line."""
    return events.groupBy(LINE_ID_COL).agg(
        F.max_by(STATUS_ID_COL, EVENT_TIME_COL).alias(STATUS_ID_COL),
        F.max(EVENT_TIME_COL).alias(EVENT_TIME_COL),
    )


def with_next_event(events: DataFrame) -> DataFrame:
    """Add ``next_time``, ``next_status_id`` and ``gap_seconds``; null for a line's last event."""
    lead_columns = {
        "next_time": F.col(EVENT_TIME_COL),
        "next_status_id": F.col(STATUS_ID_COL),
    }
    windowed = window_by_line(events, following=lead_columns)
    return windowed.withColumn(
        "gap_seconds", seconds_between(EVENT_TIME_COL, "next_time")
    )


def with_status_names(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``status_name`` by broadcasting the status dimension, which always has three rows."""
    return events.join(F.broadcast(statuses), STATUS_ID_COL)


def event_sequences(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each event with its status name, its line's next event and the gap between them."""
    return with_status_names(with_next_event(events), statuses).select(
        LINE_ID_COL,
        F.col(EVENT_TIME_COL).alias("event_start_time"),
        F.col("status_name").alias("event_start_status"),
        F.col("next_time").alias("event_next_time"),
        F.col("next_status_id").alias("event_next_status_id"),
        "gap_seconds",
    )


def cycle_pairs(events: DataFrame) -> DataFrame:
    """Pair each START or STOP with the next START or STOP on the same line."""
    return with_next_event(events.filter(is_boundary())).select(
        LINE_ID_COL,
        F.col(EVENT_TIME_COL).alias("start_timestamp"),
        F.col("next_time").alias("next_event_timestamp"),
        F.col("next_status_id").alias("next_event_status_id"),
    )


def cycle_durations(events: DataFrame, strict: bool = False) -> DataFrame:
    """Return completed production cycles with their durations.

    Ignoring heartbeats, a cycle is any pair of consecutive events on a line that ends in a STOP.
    A STOP-to-STOP pair therefore counts as a cycle with a missing START; ``strict`` excludes these.
    """
    cycles = with_next_event(events.filter(is_boundary())).filter(
        is_stop("next_status_id")
    )
    if strict:
        cycles = cycles.filter(is_start())
    return cycles.select(
        LINE_ID_COL,
        F.col(EVENT_TIME_COL).alias("start_timestamp"),
        F.col("next_time").alias("stop_timestamp"),
        F.col("gap_seconds").alias("duration_seconds"),
    )


def build_cycles_with_heartbeats(events: DataFrame) -> DataFrame:
    """Build START-to-STOP cycles with their durations and heartbeat counts."""
    windowed = window_by_line(
        events,
        previous={
            "start_timestamp": event_time_when(is_start()),
            "_stopped": event_time_when(is_stop()),
        },
    )
    cycles = (
        windowed.filter(_is_cycle_open("start_timestamp", "_stopped"))
        .groupBy(LINE_ID_COL, "start_timestamp")
        .agg(
            F.max(event_time_when(is_stop())).alias("stop_timestamp"),
            F.count_if(is_heartbeat()).alias("heartbeats"),
        )
    )
    return cycles.filter(F.col("stop_timestamp").isNotNull()).select(
        LINE_ID_COL,
        "start_timestamp",
        "stop_timestamp",
        seconds_between("start_timestamp", "stop_timestamp").alias("duration_seconds"),
        "heartbeats",
    )


def _is_cycle_open(last_start_col: str, last_stop_col: str) -> Column:
    """Check whether a START has occurred with no STOP after it."""
    last_start = F.col(last_start_col)
    last_stop = F.col(last_stop_col)
    return last_start.isNotNull() & (last_stop.isNull() | (last_stop < last_start))


def cycle_changes(existing_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the cycles ``added`` and ``removed`` by inserting new events among existing ones.

    A single pass over the merged STARTs and STOPs finds both: a cycle is added if either endpoint
    is new, and an existing cycle is removed if a new event falls inside it.
    """
    merged = existing_events.select(
        LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL, F.lit(False).alias("_new")
    ).unionByName(
        new_events.select(
            LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL, F.lit(True).alias("_new")
        )
    )
    is_new = F.col("_new")
    pairs = window_by_line(
        merged.filter(is_boundary()),
        following={
            "_next_time": F.col(EVENT_TIME_COL),
            "_next_stops": is_stop(),
            "_next_is_new": is_new,
            "_stored_time": event_time_when(~is_new),
            "_stored_stops": F.when(~is_new, is_stop()),
        },
    )
    is_added = F.col("_next_stops") & (is_new | F.col("_next_is_new"))
    is_removed = F.col("_stored_stops") & ~is_new & F.col("_next_is_new")
    endpoints = pairs.select(
        LINE_ID_COL,
        F.col(EVENT_TIME_COL).alias("start_timestamp"),
        F.when(is_added, F.col("_next_time")).alias("added"),
        F.when(is_removed, F.col("_stored_time")).alias("removed"),
    )
    changes = endpoints.unpivot(
        [LINE_ID_COL, "start_timestamp"], None, "outcome", "stop_timestamp"
    )
    return changes.filter(F.col("stop_timestamp").isNotNull()).select(
        LINE_ID_COL,
        "start_timestamp",
        "stop_timestamp",
        seconds_between("start_timestamp", "stop_timestamp").alias("duration_seconds"),
        "outcome",
    )


def sessionize_by_state(events: DataFrame) -> DataFrame:
    """Group each line's consecutive events with the same state (up or down) into sessions.

    A session lasts from its first event to the line's next event in the opposite state. Each line's
    last session is open: its ``end_time`` and ``duration_seconds`` are null.
    """
    windowed = window_by_line(
        events,
        following={
            "_next_up": event_time_when(is_up()),
            "_next_down": event_time_when(is_stop()),
        },
    )
    end_time = F.when(is_up(), F.col("_next_down")).otherwise(F.col("_next_up"))
    return (
        windowed.groupBy(
            LINE_ID_COL, is_up().alias("is_up"), end_time.alias("end_time")
        )
        .agg(
            F.min(EVENT_TIME_COL).alias("start_time"),
            F.max(EVENT_TIME_COL).alias("last_event_time"),
            F.count("*").alias("event_count"),
        )
        .withColumn("duration_seconds", seconds_between("start_time", "end_time"))
    )


def build_state_intervals(events: DataFrame) -> DataFrame:
    """Build alternating up and down intervals per line, e.g. for a timeline chart."""
    return sessionize_by_state(events).select(
        LINE_ID_COL,
        F.when(F.col("is_up"), "up").otherwise("down").alias("state"),
        "start_time",
        "end_time",
        "duration_seconds",
        "event_count",
    )


def outages(events: DataFrame) -> DataFrame:
    """Return each line's completed downtime intervals."""
    windowed = window_by_line(
        events,
        previous={"_was_up": is_up()},
        following={"end_time": event_time_when(is_up())},
    )
    is_outage_start = is_stop() & F.coalesce("_was_up", F.lit(True))
    return windowed.filter(is_outage_start & F.col("end_time").isNotNull()).select(
        LINE_ID_COL,
        F.col(EVENT_TIME_COL).alias("start_time"),
        "end_time",
        seconds_between(EVENT_TIME_COL, "end_time").alias("duration_seconds"),
    )


def label_production_runs(events: DataFrame) -> DataFrame:
    """Label each event with the production run opened by its line's most recent START."""
    labelled = window_by_line(
        events,
        previous={
            "_started": event_time_when(is_start()),
            "_stopped": event_time_when(is_stop()),
        },
        running={"run_no": is_start().cast("long")},
    ).withColumn("run_start", F.coalesce(event_time_when(is_start()), "_started"))
    return labelled.select(
        EVENT_KEY_COL,
        LINE_ID_COL,
        "run_no",
        "run_start",
        seconds_between("run_start", EVENT_TIME_COL).alias("seconds_since_start"),
        _is_cycle_open("run_start", "_stopped").alias("in_run"),
    )


def find_sequence_violations(events: DataFrame) -> DataFrame:
    """Find violations of the START, ON, STOP order: a START while up, or a non-START after a STOP.

    A line's first event is never flagged, because recording may have begun at any point.
    """
    windowed = window_by_line(
        events,
        previous={
            "previous_time": F.col(EVENT_TIME_COL),
            "_previous_status": F.col(STATUS_ID_COL),
        },
    )
    return windowed.filter(is_start() == is_up("_previous_status")).select(
        LINE_ID_COL,
        EVENT_TIME_COL,
        status_name().alias("status_name"),
        status_name("_previous_status").alias("previous_status"),
        "previous_time",
    )


def flag_redundant_heartbeats(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``is_redundant``, which is true for heartbeats before the cutoff that affect no metric.

    A heartbeat is required if it is the first or last event of its line, or if it ends an outage.
    """
    windowed = window_by_line(
        events, previous={"_was_up": is_up()}, following={"_has_next": F.lit(True)}
    )
    is_old_heartbeat = is_heartbeat() & (
        F.col(EVENT_TIME_COL) < timestamp_ntz_lit(cutoff)
    )
    is_redundant = is_old_heartbeat & F.col("_was_up") & F.col("_has_next")
    return windowed.select(
        *events.columns, F.coalesce(is_redundant, F.lit(False)).alias("is_redundant")
    )


def get_status_as_of(
    events: DataFrame, lines: DataFrame, statuses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each known line's status at ``as_of`` and when it entered that up or down state."""
    history = window_by_line(
        events.filter(F.col(EVENT_TIME_COL) <= timestamp_ntz_lit(as_of)),
        previous={"_was_up": is_up()},
    )
    latest_status = history.groupBy(LINE_ID_COL).agg(
        F.max_by(STATUS_ID_COL, EVENT_TIME_COL).alias(STATUS_ID_COL),
        F.max(EVENT_TIME_COL).alias("last_event_time"),
        F.max(event_time_when(~is_up().eqNullSafe(F.col("_was_up")))).alias(
            "state_since"
        ),
    )
    return lines.join(
        with_status_names(latest_status, statuses), LINE_ID_COL, "left"
    ).select(
        LINE_ID_COL,
        "status_name",
        "last_event_time",
        seconds_between("last_event_time", timestamp_ntz_lit(as_of)).alias(
            "silent_seconds"
        ),
        "state_since",
    )
