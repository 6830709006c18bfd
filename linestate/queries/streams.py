"""Streaming queries that replay a whole table as micro-batches.

Each job is stopped after every batch and resumed from its checkpoint for the next.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.functions.times import epoch_seconds
from linestate.operators.cleaning import ERROR_REASON_COLUMN
from linestate.operators.totals import DOWN, UP
from linestate.plans.fact_changes import highest_key
from linestate.queries.loads import DELIVERY_LOAD_CTE
from linestate.queries.shared_sql import (
    FEED_CTE,
    NEXT_KEY_EXPR,
    TIMELINE_CTE,
    build_timeline_ctes,
)
from linestate.queries.workspace import catalog_scope, create_populated_warehouse
from linestate.schema import EVENT_KEY_COL, LINE_ID_COL, EVENT_TIME_COL
from linestate.session import STATE_ON_DISK, default_settings
from linestate.sources.scratch import create_scratch_folder
from linestate.sources.snapshots import SnapshotTable
from linestate.sources.tables import read_facts, read_feed
from linestate.streaming import events, feed
from linestate.streaming.inbox import Job, assign_balanced_batches, replay
from linestate.streaming.sinks import read_batches


def _replay_each_delivery(spark: SparkSession, sf_dir: str, job: Job) -> None:
    replay(read_feed(spark, sf_dir), F.col("delivery_no"), job)


def _replay_feed_in_halves(spark: SparkSession, sf_dir: str, job: Job) -> None:
    """Replay the feed in two batches, for jobs whose result is independent of batch boundaries."""
    raw_events = read_feed(spark, sf_dir)
    replay(raw_events, assign_balanced_batches(raw_events, F.col("record_id"), 2), job)


def _replay_facts(spark: SparkSession, sf_dir: str, job: Job) -> None:
    facts = read_facts(spark, sf_dir)
    replay(facts, assign_balanced_batches(facts, epoch_seconds(EVENT_TIME_COL), 3), job)


@catalog_scope()
def stream_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each delivery incrementally as it arrives and return the appended facts."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    max_existing_key = highest_key(warehouse)
    job = partial(
        feed.load_continuously, warehouse=warehouse, quarantine=quarantine_dir
    )
    _replay_each_delivery(spark, sf_dir, job)
    return warehouse.facts().filter(F.col(EVENT_KEY_COL) > max_existing_key)


STREAM_INCREMENTAL_LOAD_SQL = f"""{DELIVERY_LOAD_CTE}
SELECT {NEXT_KEY_EXPR} AS event_key, *
FROM (
    SELECT production_line_id, arg_min(status_id, record_id) AS status_id, event_time
    FROM fates
    WHERE fate = 'new'
    GROUP BY ALL
)
"""


def stream_clean_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route rows to the clean or quarantine sink and return counts per delivery and outcome."""
    clean_dir = create_scratch_folder(spark, "clean")
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    job = partial(feed.route_by_validity, clean=clean_dir, quarantine=quarantine_dir)
    _replay_feed_in_halves(spark, sf_dir, job)
    valid_rows = spark.read.parquet(clean_dir).select(
        "delivery_no", F.lit("clean").alias("outcome")
    )
    routed_rows = valid_rows.union(
        spark.read.parquet(quarantine_dir).select("delivery_no", ERROR_REASON_COLUMN)
    )
    return routed_rows.groupBy("delivery_no", "outcome").agg(
        F.count("*").alias("row_count")
    )


STREAM_CLEAN_QUARANTINE_SQL = f"""{FEED_CTE}
SELECT delivery_no, coalesce(error_reason, 'clean') AS outcome, count(*) AS row_count
FROM checked
GROUP BY ALL
"""


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the streaming feed by line, event time and status."""
    output_dir = create_scratch_folder(spark, "reports")
    with default_settings(spark, STATE_ON_DISK):
        _replay_feed_in_halves(
            spark, sf_dir, partial(feed.deduplicate, output=output_dir)
        )
    return spark.read.parquet(output_dir)


STREAM_DEDUPLICATE_SQL = f"""{FEED_CTE}
SELECT DISTINCT production_line_id, event_time, status_id FROM clean
"""


def stream_line_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's latest status after streaming the whole feed."""
    status_table = SnapshotTable(spark, create_scratch_folder(spark, "board"))
    with default_settings(spark, STATE_ON_DISK):
        _replay_feed_in_halves(
            spark, sf_dir, partial(feed.status_board, board=status_table)
        )
    return status_table.read()


STREAM_LINE_STATUS_SQL = f"""{FEED_CTE}
SELECT production_line_id, first(status ORDER BY event_time DESC, record_id) AS status_name,
       max(event_time) AS last_event_time,
       max(event_time) FILTER (status = 'START') AS last_start_time,
       max(event_time) FILTER (status = 'STOP') AS last_stop_time
FROM clean
GROUP BY production_line_id
"""


def stream_status_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count floor-wide starts, heartbeats and stops per 15-minute window, including late events."""
    counts_table = SnapshotTable(spark, create_scratch_folder(spark, "windows"))
    _replay_feed_in_halves(
        spark, sf_dir, partial(feed.status_windows, counts=counts_table)
    )
    return counts_table.read()


STREAM_STATUS_WINDOWS_SQL = f"""{FEED_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       count(*) FILTER (status = 'START') AS start_rows,
       count(*) FILTER (status = 'ON') AS on_rows,
       count(*) FILTER (status = 'STOP') AS stop_rows
FROM clean
GROUP BY ALL
"""


def stream_uptime_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running totals per line from the streaming feed, using per-line high-water marks."""
    totals_table = SnapshotTable(spark, create_scratch_folder(spark, "totals"))
    _replay_each_delivery(
        spark, sf_dir, partial(feed.running_totals, totals=totals_table)
    )
    accepted_count = F.col("event_count").alias("accepted_events")
    return totals_table.read().select(
        LINE_ID_COL, accepted_count, "last_event_time", UP, DOWN
    )


STREAM_UPTIME_DOWNTIME_SQL = f"""{FEED_CTE}, offered AS (
    SELECT delivery_no, production_line_id, event_time, arg_min(status_id, record_id) AS status_id
    FROM clean
    WHERE length(production_line_id) <= 10
    GROUP BY ALL
), accepted AS (
    SELECT * FROM offered
    QUALIFY event_time > coalesce(max(event_time) OVER (
        PARTITION BY production_line_id ORDER BY delivery_no
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
), {build_timeline_ctes("accepted")}
SELECT production_line_id, fact_rows AS accepted_events, last_event_time,
       coalesce(total_uptime_seconds, 0) AS uptime_seconds,
       coalesce(floor_downtime_seconds, 0) AS downtime_seconds
FROM totals
"""


def stream_cycle_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return production cycles, each emitted in the micro-batch that contains its STOP event."""
    output_dir = create_scratch_folder(spark, "cycles")
    _replay_facts(spark, sf_dir, partial(events.completed_cycles, output=output_dir))
    return read_batches(spark, output_dir)


def stream_silence_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each heartbeat timeout: no event from a running line for over 20 min."""
    output_dir = create_scratch_folder(spark, "alerts")
    _replay_facts(spark, sf_dir, partial(events.silence_alerts, output=output_dir))
    return read_batches(spark, output_dir)


STREAM_SILENCE_ALERTS_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, event_time AS last_seen, status_name AS last_status,
       event_time + INTERVAL 1200 SECOND AS alert_time
FROM steps
WHERE up AND (gap IS NULL OR gap > 1200)
  AND alert_time < (SELECT max(event_time) FROM fact_process_events)
"""
