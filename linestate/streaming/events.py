"""Streaming jobs over stored events, whose batches arrive in ascending event-time order.

State is at most one event per line. It is stored in a table and unioned with the next batch, which
then goes through the regular batch operators. ``applyInPandasWithState`` would instead send all of
a high-volume line's events in a batch to a single Python worker for sorting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linestate.functions.status import is_boundary, is_up, status_name
from linestate.functions.times import add_seconds
from linestate.operators.reliability import HEARTBEAT_TIMEOUT
from linestate.operators.timeline import cycle_durations, latest_events, with_next_event
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.snapshots import SnapshotTable
from linestate.streaming.sinks import build_foreach_batch_writer, write_batch


def _read_previous_events(
    state: SnapshotTable, batch_df: DataFrame, batch_no: int
) -> DataFrame:
    """Return the latest event for each line from previous batches."""
    return state.read(batch_no - 1) if batch_no else batch_df.where(F.lit(False))


def completed_cycles(
    events: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Write each production cycle in the batch that contains its STOP. Open cycles never expire."""
    state = SnapshotTable(events.sparkSession, f"{checkpoint}/last_boundaries")

    def write_cycles(batch_df: DataFrame, batch_no: int) -> None:
        boundaries = batch_df.unionByName(
            _read_previous_events(state, batch_df, batch_no)
        )
        write_batch(cycle_durations(boundaries), output, batch_no)
        state.publish(latest_events(boundaries), batch_no)

    boundaries = events.where(is_boundary()).select(
        LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
    )
    return build_foreach_batch_writer(
        boundaries, write_cycles, f"{checkpoint}/progress"
    )


def silence_alerts(
    events: DataFrame,
    output: str,
    checkpoint: str,
    timeout_seconds: int = HEARTBEAT_TIMEOUT,
) -> DataStreamWriter:
    """Write one alert each time a running line exceeds the heartbeat timeout.

    Timeouts are measured against the maximum event time across all lines. An alert is raised in
    the batch that advances it past the deadline, whether or not the line ever reports again.
    """
    state = SnapshotTable(events.sparkSession, f"{checkpoint}/last_events")

    def write_alerts(batch_df: DataFrame, batch_no: int) -> None:
        previous_events = _read_previous_events(state, batch_df, batch_no)
        combined_events = batch_df.unionByName(previous_events)
        state.publish(latest_events(combined_events), batch_no)
        previous_max_time = previous_events.agg(F.max(EVENT_TIME_COL)).scalar()
        max_time = state.read(batch_no).agg(F.max(EVENT_TIME_COL)).scalar()

        deadline = add_seconds(EVENT_TIME_COL, timeout_seconds)
        missed_heartbeat = F.coalesce(
            F.col("gap_seconds") > timeout_seconds, F.lit(True)
        )
        newly_expired = (deadline < max_time) & F.coalesce(
            deadline >= previous_max_time, F.lit(True)
        )
        alerts = (
            with_next_event(combined_events)
            .where(is_up() & missed_heartbeat & newly_expired)
            .select(
                LINE_ID_COL,
                F.col(EVENT_TIME_COL).alias("last_seen"),
                status_name().alias("last_status"),
                deadline.alias("alert_time"),
            )
        )
        write_batch(alerts, output, batch_no)

    return build_foreach_batch_writer(
        events.select(LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL),
        write_alerts,
        f"{checkpoint}/progress",
    )
