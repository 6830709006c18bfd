"""Streaming jobs over the raw feed.

Each function returns a writer with its sink and checkpoint set, and leaves the trigger to the
caller. None uses a Spark watermark, so late data is processed regardless of its delay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linestate.functions.status import is_heartbeat, is_start, is_stop, status_name
from linestate.functions.times import MINUTE, period_start
from linestate.operators.cleaning import (
    clean_events,
    clean_rows,
    get_invalid_rows,
    deduplicate_events,
    validate,
)
from linestate.operators.timeline import event_time_when
from linestate.operators.totals import (
    BATCH_SLICE_SECONDS,
    update_line_totals,
    compute_line_totals,
    filter_new_events,
)
from linestate.plans.load import LoadRules, load_feed
from linestate.plans.warehouse import Warehouse
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize, scratch_scope
from linestate.sources.snapshots import SnapshotTable
from linestate.streaming.sinks import (
    append_to_folder,
    get_unique_batch_id,
    build_foreach_batch_writer,
    upsert_changes,
    publish_complete_output,
)


def load_continuously(
    feed: DataFrame,
    warehouse: Warehouse,
    quarantine: str,
    checkpoint: str,
    rules: LoadRules = LoadRules(),
) -> DataStreamWriter:
    """Run the incremental load on every batch, with one quarantine subfolder per batch.

    Batch replays are idempotent: the interrupted load is completed first, the high-water mark then
    filters out the batch's events, and its rejected rows keep their original keys.
    """

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_id = get_unique_batch_id(warehouse.spark, checkpoint, batch_no)
        load_feed(
            warehouse,
            batch_df,
            f"{quarantine}/batch={batch_no}",
            rules,
            batch_id=batch_id,
        )

    return build_foreach_batch_writer(feed, load_batch, checkpoint)


def route_by_validity(
    feed: DataFrame, clean: str, quarantine: str, checkpoint: str
) -> list[DataStreamWriter]:
    """Append typed events to ``clean`` and quarantine invalid rows with raw text and reasons."""
    validated = validate(feed)
    return [
        append_to_folder(clean_rows(validated), clean, f"{checkpoint}/clean"),
        append_to_folder(
            get_invalid_rows(validated), quarantine, f"{checkpoint}/quarantine"
        ),
    ]


def deduplicate(feed: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Deduplicate events by line, event time and status, no matter how late a duplicate arrives.

    Every key is retained, evenly distributed across the state store's partitions. Start the stream
    with ``session.STATE_ON_DISK`` so that the unbounded state need not fit in the executor heap.
    """
    unique_events = (
        clean_events(feed)
        .select(LINE_ID_COL, EVENT_TIME_COL, STATUS_ID_COL)
        .dropDuplicates()
    )
    return append_to_folder(unique_events, output, checkpoint)


def status_board(
    feed: DataFrame, board: SnapshotTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest status for each line. A late event never overwrites a newer status.

    Ties on event time are broken by the lowest ``record_id``. The state has one row per line;
    start the stream with ``session.STATE_ON_DISK`` to keep it off the heap.
    """
    latest_event = F.max(
        F.struct(
            EVENT_TIME_COL,
            F.bitwise_not("record_id").alias("precedence"),
            STATUS_ID_COL,
        )
    )
    line_aggregates = (
        clean_events(feed)
        .groupBy(LINE_ID_COL)
        .agg(
            latest_event.alias("newest"),
            F.max(event_time_when(is_start())).alias("last_start_time"),
            F.max(event_time_when(is_stop())).alias("last_stop_time"),
        )
    )
    current_statuses = line_aggregates.select(
        LINE_ID_COL,
        status_name(f"newest.{STATUS_ID_COL}").alias("status_name"),
        F.col("newest")[EVENT_TIME_COL].alias("last_event_time"),
        "last_start_time",
        "last_stop_time",
    )
    return upsert_changes(current_statuses, board, LINE_ID_COL, checkpoint)


def status_windows(
    feed: DataFrame,
    counts: SnapshotTable,
    checkpoint: str,
    window_seconds: int = 15 * MINUTE,
) -> DataStreamWriter:
    """Count starts, heartbeats and stops across all lines per tumbling event-time window."""
    window_counts = (
        clean_events(feed)
        .groupBy(period_start(EVENT_TIME_COL, window_seconds).alias("window_start"))
        .agg(
            F.count_if(is_start()).alias("start_rows"),
            F.count_if(is_heartbeat()).alias("on_rows"),
            F.count_if(is_stop()).alias("stop_rows"),
        )
    )
    return publish_complete_output(window_counts, counts, checkpoint)


def running_totals(
    feed: DataFrame, totals: SnapshotTable, checkpoint: str
) -> DataStreamWriter:
    """Incrementally maintain the ``compute_line_totals`` result with a per-line high-water mark.

    The published totals are also the stream's state: each batch updates the previous totals.
    """

    @scratch_scope()
    def update_totals(batch_df: DataFrame, batch_no: int) -> None:
        events = deduplicate_events(batch_df)
        if batch_no == 0:
            totals.publish(compute_line_totals(events, BATCH_SLICE_SECONDS), batch_no)
            return
        previous_totals = totals.read(batch_no - 1)
        new_events = filter_new_events(previous_totals, materialize(events, "loadable"))
        totals.publish(update_line_totals(previous_totals, new_events), batch_no)

    valid_events = clean_events(feed).select(
        "record_id", LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
    )
    return build_foreach_batch_writer(valid_events, update_totals, checkpoint)
