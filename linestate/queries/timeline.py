"""Timeline queries on the fact table: cycles, sequences, totals and three business questions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linestate.operators import kpi, timeline, totals
from linestate.queries.shared_sql import TIMELINE_CTE, build_timeline_ctes
from linestate.sources.tables import read_facts, read_lines, read_statuses

REPORT_LINE_ID = "zy-ax-01"
STATUS_AS_OF_TIME = datetime(2024, 3, 15, 12)


def cycle_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each START or STOP event with the next START or STOP on the same line."""
    return timeline.cycle_pairs(read_facts(spark, sf_dir))


CYCLE_PAIRS_SQL = f"{TIMELINE_CTE} SELECT * EXCLUDE (status_id) FROM pairs"


def cycle_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the completed production cycles of all lines, with durations in seconds."""
    return timeline.cycle_durations(read_facts(spark, sf_dir))


CYCLE_DURATIONS_SQL = f"{TIMELINE_CTE} SELECT * EXCLUDE (is_strict) FROM cycles"


def cycle_durations_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return only START-to-STOP cycles, each with its heartbeat count."""
    return timeline.build_cycles_with_heartbeats(read_facts(spark, sf_dir))


CYCLE_DURATIONS_STRICT_SQL = f"""{TIMELINE_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY production_line_id ORDER BY event_time) AS n
    FROM fact_process_events
)
SELECT c.* EXCLUDE (is_strict), b.n - a.n - 1 AS heartbeats
FROM cycles c
JOIN numbered a ON a.production_line_id = c.production_line_id AND a.event_time = start_timestamp
JOIN numbered b ON b.production_line_id = c.production_line_id AND b.event_time = stop_timestamp
WHERE is_strict
"""


def event_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with its status name, the next event on its line and the gap in seconds."""
    return timeline.event_sequences(
        read_facts(spark, sf_dir), read_statuses(spark, sf_dir)
    )


EVENT_SEQUENCES_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, event_time AS event_start_time, status_name AS event_start_status,
       next_time AS event_next_time, next_status_id AS event_next_status_id, gap AS gap_seconds
FROM steps
"""


def line_uptime_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's total uptime and downtime in seconds."""
    return totals.line_uptime_downtime(read_facts(spark, sf_dir))


LINE_UPTIME_DOWNTIME_SQL = (
    f"{TIMELINE_CTE} SELECT * EXCLUDE (fact_rows, last_event_time) FROM totals"
)


def line_process_cycles(
    spark: SparkSession, sf_dir: str, line_id: str = REPORT_LINE_ID
) -> DataFrame:
    """Return one line's cycles ordered by start time, with durations in minutes (question 1)."""
    return kpi.get_production_cycles(read_facts(spark, sf_dir), line_id).orderBy(
        "start_timestamp"
    )


LINE_PROCESS_CYCLES_SQL = f"""{TIMELINE_CTE}
SELECT start_timestamp, stop_timestamp, (duration_seconds / 60)::DECIMAL(18, 2) AS duration
FROM cycles
WHERE production_line_id = '{REPORT_LINE_ID}'
ORDER BY start_timestamp
"""


def floor_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return floor-wide uptime and downtime minutes, overall and in full cycles (question 2)."""
    return kpi.floor_uptime_downtime(
        totals.compute_line_totals(read_facts(spark, sf_dir))
    )


FLOOR_TIME_SQL = f"""{TIMELINE_CTE}
SELECT metric, (total / 60)::DECIMAL(18, 3) AS total_minutes,
       (in_cycles / 60)::DECIMAL(18, 3) AS full_cycle_minutes
FROM (
    SELECT 'Total Uptime' AS metric, sum(total_uptime_seconds) AS total,
           (SELECT sum(duration_seconds) FROM cycles) AS in_cycles
    FROM totals
    UNION ALL
    SELECT 'Total Downtime', sum(floor_downtime_seconds), sum(floor_downtime_seconds) FROM totals
)
"""


def top_downtime_line(spark: SparkSession, sf_dir: str, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` lines with the most downtime, in minutes (question 3)."""
    return kpi.top_downtime(
        totals.compute_line_totals(read_facts(spark, sf_dir)), top_n
    )


TOP_DOWNTIME_LINE_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, (floor_downtime_seconds / 60)::DECIMAL(18, 4) AS downtime
FROM totals
ORDER BY floor_downtime_seconds DESC NULLS LAST, production_line_id
LIMIT 1
"""


def state_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's alternating uptime and downtime intervals."""
    return timeline.build_state_intervals(read_facts(spark, sf_dir))


STATE_INTERVALS_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, if(up, 'up', 'down') AS state, start_time, end_time, duration_seconds,
       event_count
FROM stretches
"""


def event_run_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each event with its production run."""
    return timeline.label_production_runs(read_facts(spark, sf_dir))


EVENT_RUN_LABELS_SQL = """
SELECT event_key, production_line_id, run_no, run_start,
       date_diff('second', run_start, event_time) AS seconds_since_start,
       run_no > 0 AND coalesce(earlier_stop < run_start, true) AS in_run
FROM (
    SELECT *, count(if(status_id = 1, 1, NULL)) OVER w AS run_no,
           max(if(status_id = 1, event_time, NULL)) OVER w AS run_start,
           lag(if(status_id = 3, event_time, NULL) IGNORE NULLS) OVER w AS earlier_stop
    FROM fact_process_events
    WINDOW w AS (PARTITION BY production_line_id ORDER BY event_time)
)
"""


def sequence_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events that violate the expected START, ON, STOP sequence on their line."""
    return timeline.find_sequence_violations(read_facts(spark, sf_dir))


SEQUENCE_VIOLATIONS_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, event_time, status_name,
       ['START', 'ON', 'STOP'][previous_status_id] AS previous_status, previous_time
FROM steps
WHERE (status_id = 1 AND previous_status_id < 3) OR (status_id > 1 AND previous_status_id = 3)
"""


def line_status_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = STATUS_AS_OF_TIME
) -> DataFrame:
    """Return each known line's status at ``as_of`` and the time its up or down state began."""
    return timeline.get_status_as_of(
        read_facts(spark, sf_dir),
        read_lines(spark, sf_dir),
        read_statuses(spark, sf_dir),
        as_of,
    )


LINE_STATUS_AS_OF_SQL = f"""
WITH known AS (
    SELECT * FROM fact_process_events WHERE event_time <= '{STATUS_AS_OF_TIME}'
), {build_timeline_ctes("known")}
SELECT production_line_id, status_name, event_time AS last_event_time,
       date_diff('second', event_time, TIMESTAMP '{STATUS_AS_OF_TIME}') AS silent_seconds,
       start_time AS state_since
FROM dim_production_line
LEFT JOIN (SELECT * FROM steps WHERE next_time IS NULL) USING (production_line_id)
LEFT JOIN (SELECT * FROM stretches WHERE end_time IS NULL) USING (production_line_id)
"""
