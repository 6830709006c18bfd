"""Queries for raw feed cleaning, quarantine, data quality and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from linestate.operators import cleaning, feed_quality, integrity
from linestate.queries.shared_sql import FEED_CTE, build_feed_ctes
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.csv_files import read_csv, write_csv
from linestate.sources.scratch import materialize, create_scratch_folder
from linestate.sources.tables import read_facts, read_feed


def clean_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's valid rows as typed events, including duplicates."""
    return cleaning.clean_events(read_feed(spark, sf_dir)).select(
        "record_id",
        "delivery_no",
        "received_at",
        LINE_ID_COL,
        "status_name",
        STATUS_ID_COL,
        EVENT_TIME_COL,
        "note",
    )


CLEAN_EVENTS_SQL = f"""{FEED_CTE}
SELECT record_id, delivery_no, received_at, production_line_id, status AS status_name, status_id,
       event_time, note
FROM clean
"""


def quarantine_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid rows to CSV with their raw values and errors, then read them back."""
    invalid_rows = cleaning.get_invalid_rows(
        cleaning.validate(read_feed(spark, sf_dir))
    ).select(
        "record_id",
        LINE_ID_COL,
        "status_name",
        "raw_timestamp",
        "note",
        cleaning.ERROR_REASON_COLUMN,
    )
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    write_csv(invalid_rows, quarantine_dir)
    return read_csv(spark, quarantine_dir, invalid_rows.schema)


QUARANTINE_EVENTS_SQL = f"""{FEED_CTE}
SELECT record_id, nullif(production_line_id, '') AS production_line_id,
       nullif(status, '') AS status_name, nullif(raw_timestamp, '') AS raw_timestamp,
       nullif(note, '') AS note, error_reason
FROM checked
WHERE error_reason IS NOT NULL
"""


def quarantine_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid rows recovered by trimming spaces and uppercasing the status.

    Rows that remain invalid are written unchanged to a quarantine CSV.
    """
    invalid_rows = cleaning.get_invalid_rows(
        cleaning.validate(read_feed(spark, sf_dir))
    )
    recovered, still_invalid = cleaning.repair_invalid_rows(
        materialize(invalid_rows, "invalid")
    )
    write_csv(still_invalid, create_scratch_folder(spark, "quarantine"))
    return recovered.select(
        "record_id", LINE_ID_COL, "status_name", STATUS_ID_COL, EVENT_TIME_COL
    )


QUARANTINE_REPAIR_SQL = f"""
WITH tidied AS (
    {FEED_CTE}
    SELECT record_id, production_line_id, trim(raw_timestamp, ' ') AS raw_timestamp,
           translate(trim(status, ' '), 'anoprst', 'ANOPRST') AS status
    FROM checked
    WHERE error_reason IS NOT NULL
), {build_feed_ctes("tidied")}
SELECT record_id, production_line_id, status AS status_name, status_id, event_time FROM clean
"""


def feed_quality_by_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count validation failures by reason per delivery and line, to identify faulty sources."""
    return feed_quality.quality_by_line(read_feed(spark, sf_dir))


FEED_QUALITY_BY_LINE_SQL = f"""{FEED_CTE}
SELECT delivery_no, coalesce(production_line_id, '') AS production_line_id, count(*) AS raw_rows,
       count(*) - count(status_id) AS bad_status_rows,
       count(*) - count(event_time) AS bad_time_rows,
       count(error_reason) AS quarantined_rows, count(error_reason) / count(*) AS quarantined_share
FROM checked
GROUP BY 1, 2
"""


def duplicate_event_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate (line, second) pairs in the feed and report whether the statuses conflict."""
    return integrity.find_duplicate_timestamps(
        cleaning.clean_events(read_feed(spark, sf_dir))
    )


DUPLICATE_EVENT_TIMES_SQL = f"""{FEED_CTE}
SELECT production_line_id, event_time, count(*) AS row_count,
       count(DISTINCT status) AS status_count, min(record_id) AS kept_record_id
FROM clean
GROUP BY ALL
HAVING count(*) > 1
"""


def late_event_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify events the high-water mark would drop as already stored, conflicting or lost."""
    return feed_quality.late_events(read_feed(spark, sf_dir), read_facts(spark, sf_dir))


LATE_EVENT_AUDIT_SQL = f"""{FEED_CTE}, mark AS (SELECT max(event_time) FROM fact_process_events)
SELECT record_id, production_line_id, event_time,
       date_diff('second', event_time, (FROM mark)) AS seconds_behind,
       CASE WHEN f.status_id = c.status_id THEN 'already_stored'
            WHEN f.status_id <> c.status_id THEN 'conflicting'
            ELSE 'lost' END AS outcome
FROM clean c LEFT JOIN fact_process_events f USING (production_line_id, event_time)
WHERE event_time <= (FROM mark)
"""


def fast_clock_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lines with events timestamped after arrival, which push the high-water mark ahead."""
    return feed_quality.find_fast_clocks(read_feed(spark, sf_dir))


FAST_CLOCK_AUDIT_SQL = f"""{FEED_CTE}
SELECT delivery_no, production_line_id, count(*) AS future_rows, max(ahead) AS max_seconds_ahead,
       max(event_time) AS latest_event_time, count(*) FILTER (ahead > 60) AS rows_beyond_tolerance
FROM (SELECT *, date_diff('second', received_at, event_time) AS ahead FROM clean)
WHERE ahead > 0
GROUP BY ALL
"""


def approx_arrival_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate percentiles of event arrival delay per delivery."""
    return feed_quality.arrival_delay_quantiles(read_feed(spark, sf_dir))
