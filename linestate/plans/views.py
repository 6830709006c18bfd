"""SQL definitions of the four analytical views registered in the catalog for analysts.

Each view returns the same rows as the function of the same name in ``operators``. The logic is
repeated in SQL because a catalog stores view definitions as text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linestate.schema import FACT_TABLE, START, STATUS_TABLE, STOP

# Pair each event with the next one on its line. The window is partitioned by line and week to limit
# skew; each week's first event is copied to the preceding partition so lead() spans the boundary.
_STEPS_CTE = """
WITH weekly AS (
    SELECT production_line_id, status_id, event_time,
           trunc(CAST(event_time AS DATE), 'week') AS week
    FROM {events}
), openers AS (
    SELECT production_line_id, min_by(status_id, event_time) AS status_id,
           min(event_time) AS event_time, week
    FROM weekly
    GROUP BY production_line_id, week
), padded AS (
    SELECT *, false AS lent FROM weekly
    UNION ALL
    SELECT production_line_id, status_id, event_time,
           lag(week) OVER (PARTITION BY production_line_id ORDER BY week), true
    FROM openers
), linked AS (
    SELECT *, lead(event_time) OVER in_order AS next_time,
           lead(status_id) OVER in_order AS next_status_id
    FROM padded
    WINDOW in_order AS (PARTITION BY production_line_id, week ORDER BY event_time)
), steps AS (
    SELECT * FROM linked WHERE NOT lent
)
"""

VIEW_NAMES = (
    "cycle_pairs",
    "cycle_durations",
    "event_sequences",
    "line_uptime_downtime",
)


def build_view_definitions(qualify_name: Callable[[str], str]) -> dict[str, str]:
    """Return each view's SQL in dependency order, resolving relations with ``qualify_name``."""
    fact_table = qualify_name(FACT_TABLE)
    cycle_pairs = f"""
        {_STEPS_CTE.format(events=f"{fact_table} WHERE status_id IN ({START}, {STOP})")}
        SELECT production_line_id, event_time AS start_timestamp,
               next_time AS next_event_timestamp, next_status_id AS next_event_status_id
        FROM steps
    """
    cycle_durations = f"""
        SELECT production_line_id, start_timestamp, next_event_timestamp AS stop_timestamp,
               CAST(next_event_timestamp - start_timestamp AS BIGINT) AS duration_seconds
        FROM {qualify_name("cycle_pairs")}
        WHERE next_event_status_id = {STOP}
    """
    event_sequences = f"""
        {_STEPS_CTE.format(events=fact_table)}
        SELECT /*+ BROADCAST({STATUS_TABLE}) */ production_line_id, event_time AS event_start_time,
               status_name AS event_start_status, next_time AS event_next_time,
               next_status_id AS event_next_status_id,
               CAST(next_time - event_time AS BIGINT) AS gap_seconds
        FROM steps JOIN {qualify_name(STATUS_TABLE)} USING (status_id)
    """
    line_uptime_downtime = f"""
        SELECT production_line_id,
               sum(if(event_start_status = 'STOP', 0, gap_seconds)) AS total_uptime_seconds,
               sum(if(event_start_status = 'STOP', gap_seconds, 0)) AS floor_downtime_seconds
        FROM {qualify_name("event_sequences")}
        GROUP BY production_line_id
    """
    queries = (cycle_pairs, cycle_durations, event_sequences, line_uptime_downtime)
    return dict(zip(VIEW_NAMES, queries))


def define_session_views(facts: DataFrame, statuses: DataFrame) -> None:
    """Create or replace session temp views for the two tables and the four analytical views."""
    facts.createOrReplaceTempView(FACT_TABLE)
    statuses.createOrReplaceTempView(STATUS_TABLE)
    for name, query in build_view_definitions(lambda relation: relation).items():
        facts.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
