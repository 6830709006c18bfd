"""Column names, status codes and table schemas of the star schema."""

EVENT_KEY_COL = "event_key"
LINE_ID_COL = "production_line_id"
STATUS_ID_COL = "status_id"
EVENT_TIME_COL = "event_time"

# The statuses a line can report, and their stored IDs.
START, ON, STOP = 1, 2, 3
STATUS_IDS = {"START": START, "ON": ON, "STOP": STOP}

# Approximate interval between ON heartbeats from a running line.
HEARTBEAT_SECONDS = 900

MAX_LINE_ID_LENGTH = 10
MAX_STATUS_LENGTH = 6

# Required string columns of a raw feed. Extra columns pass through validation.
FEED_COLUMNS = (LINE_ID_COL, "status", "raw_timestamp")

FACT_COLUMNS = (EVENT_KEY_COL, LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL)

STATUS_TABLE = "dim_status"
LINE_TABLE = "dim_production_line"
FACT_TABLE = "fact_process_events"
REJECT_TABLE = "reject_events"

TABLE_SCHEMAS = {
    STATUS_TABLE: "status_id TINYINT, status_name STRING",
    LINE_TABLE: "production_line_id STRING",
    FACT_TABLE: (
        "event_key BIGINT, production_line_id STRING, status_id TINYINT, event_time TIMESTAMP_NTZ"
    ),
    REJECT_TABLE: (
        "reject_key BIGINT, production_line_id STRING, status_name STRING, "
        "event_time TIMESTAMP_NTZ, error_reason STRING, rejection_timestamp TIMESTAMP_NTZ"
    ),
}
