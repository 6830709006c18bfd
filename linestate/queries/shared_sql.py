"""Common table expressions (CTEs) shared by the SQL definitions of the queries."""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?"
)


def build_feed_ctes(feed_table: str = "raw_status_events") -> str:
    """Build the ``checked``, ``clean`` and ``loadable`` CTEs over a raw feed table."""
    return f"""
typed AS (
    SELECT *,
           list_position(['START', 'ON', 'STOP'], status)::TINYINT AS status_id,
           CASE WHEN regexp_full_match(raw_timestamp, '{_ISO_TIMESTAMP_PATTERN}') AND raw_timestamp >= '0001'
                THEN date_trunc('second', try_cast(
                    raw_timestamp[:23] || 'yyyy-MM-dd 00:00:00'[length(raw_timestamp) + 1:]
                    AS TIMESTAMP) + INTERVAL 500 MILLISECOND)
           END AS event_time
    FROM {feed_table}
), checked AS (
    SELECT *, nullif(concat_ws(';',
        CASE WHEN coalesce(production_line_id, '') = '' THEN 'missing_line_id' END,
        CASE WHEN status_id IS NULL THEN 'invalid_status' END,
        CASE WHEN event_time IS NULL THEN 'invalid_timestamp' END), '') AS error_reason
    FROM typed
), clean AS (
    SELECT * FROM checked WHERE error_reason IS NULL
), loadable AS (
    SELECT production_line_id, arg_min(status_id, record_id) AS status_id, event_time
    FROM clean
    WHERE length(production_line_id) <= 10
    GROUP BY production_line_id, event_time
)"""


def build_timeline_ctes(events_table: str = "fact_process_events") -> str:
    """Build the ``steps``, ``pairs``, ``cycles``, ``totals`` and ``stretches`` CTEs over events."""
    return f"""
steps AS (
    SELECT *, status_id < 3 AS up,
           ['START', 'ON', 'STOP'][status_id] AS status_name,
           lag(status_id) OVER w AS previous_status_id,
           lag(event_time) OVER w AS previous_time,
           lead(status_id) OVER w AS next_status_id,
           lead(event_time) OVER w AS next_time,
           date_diff('second', event_time, lead(event_time) OVER w) AS gap
    FROM {events_table}
    WINDOW w AS (PARTITION BY production_line_id ORDER BY event_time)
), pairs AS (
    SELECT production_line_id, status_id, event_time AS start_timestamp,
           lead(event_time) OVER w AS next_event_timestamp,
           lead(status_id) OVER w AS next_event_status_id
    FROM {events_table}
    WHERE status_id <> 2
    WINDOW w AS (PARTITION BY production_line_id ORDER BY event_time)
), cycles AS (
    SELECT production_line_id, start_timestamp, next_event_timestamp AS stop_timestamp,
           date_diff('second', start_timestamp, next_event_timestamp) AS duration_seconds,
           status_id = 1 AS is_strict
    FROM pairs
    WHERE next_event_status_id = 3
), totals AS (
    SELECT production_line_id,
           sum(if(up, gap, 0))::BIGINT AS total_uptime_seconds,
           sum(if(up, 0, gap))::BIGINT AS floor_downtime_seconds,
           count(*) AS fact_rows, max(event_time) AS last_event_time
    FROM steps
    GROUP BY production_line_id
), stretches AS (
    SELECT production_line_id, up, min(event_time) AS start_time,
           max(next_time) FILTER (up <> (next_status_id < 3)) AS end_time,
           date_diff('second', start_time, end_time) AS duration_seconds,
           count(*) AS event_count, max(event_time) AS last_event_time
    FROM (
        SELECT *, sum(if(up <> (previous_status_id < 3), 1, 0))
                  OVER (PARTITION BY production_line_id ORDER BY event_time) AS stretch_no
        FROM steps
    )
    GROUP BY production_line_id, stretch_no, up
)"""


def build_period_cte(bucket_width: str, shift_by: str = "0 hour") -> str:
    """Build the ``periods`` CTE over ``steps``: uptime and downtime seconds per line and period."""
    return f"""
periods AS (
    SELECT production_line_id, period_start,
           sum(if(up, seconds, 0))::BIGINT AS uptime_seconds,
           sum(if(up, 0, seconds))::BIGINT AS downtime_seconds
    FROM (
        SELECT *, date_diff('second', greatest(event_time, period_start),
                            least(next_time, period_start + INTERVAL '{bucket_width}')) AS seconds
        FROM (
            SELECT *, unnest(range(
                time_bucket(INTERVAL '{bucket_width}', event_time, INTERVAL '{shift_by}'),
                next_time, INTERVAL '{bucket_width}')) AS period_start
            FROM steps
        )
    )
    GROUP BY production_line_id, period_start
)"""


FEED_CTE = f"WITH {build_feed_ctes()}"
TIMELINE_CTE = f"WITH {build_timeline_ctes()}"

# `appended` holds loadable events past the high-water mark; `after_load` adds the existing facts.
INCREMENTAL_LOAD_CTE = f"""{FEED_CTE}, appended AS (
    SELECT * FROM loadable
    WHERE event_time > (SELECT coalesce(max(event_time), '-infinity') FROM fact_process_events)
), after_load AS (
    SELECT production_line_id, status_id, event_time FROM fact_process_events
    UNION ALL
    SELECT * FROM appended
)"""

# Generate surrogate keys after the current maximum, ordered by event time, then line.
NEXT_KEY_EXPR = """(SELECT coalesce(max(event_key), 0) FROM fact_process_events)
    + row_number() OVER (ORDER BY event_time, production_line_id)"""
