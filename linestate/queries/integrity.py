"""Integrity checks for facts imported from a source without constraints, and key maintenance."""

from pyspark.sql import DataFrame, SparkSession

from linestate.operators import integrity
from linestate.operators.numbering import rebuild_event_keys
from linestate.sources.tables import (
    read_facts,
    read_imports,
    read_lines,
    read_statuses,
    read_table,
)


def _build_dimension_lookup_cte(line_table: str, status_table: str) -> str:
    return f"""WITH looked_up AS (
    SELECT i.*,
           i.production_line_id IS NOT NULL AND l.production_line_id IS NULL AS unknown_line,
           i.status_id IS NOT NULL AND s.status_id IS NULL AS unknown_status
    FROM import_process_events i
    LEFT JOIN (SELECT DISTINCT * FROM {line_table}) l ON l.production_line_id = i.production_line_id
    LEFT JOIN (SELECT DISTINCT status_id FROM {status_table}) s ON s.status_id = i.status_id
)"""


def duplicate_event_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate surrogate keys, whether on identical rows or reused for different events."""
    return integrity.find_duplicate_keys(read_imports(spark, sf_dir))


DUPLICATE_EVENT_KEYS_SQL = """
SELECT event_key, count(*) AS row_count,
       count(DISTINCT (production_line_id, status_id, event_time)) AS version_count
FROM import_process_events
WHERE event_key IS NOT NULL
GROUP BY event_key
HAVING count(*) > 1
"""


def orphan_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows that reference a line or status missing from the dimension tables."""
    return integrity.find_orphans(
        read_imports(spark, sf_dir),
        read_lines(spark, sf_dir),
        read_statuses(spark, sf_dir),
    )


ORPHAN_EVENTS_SQL = f"""{_build_dimension_lookup_cte("dim_production_line", "dim_status")}
SELECT * FROM looked_up WHERE unknown_line OR unknown_status
"""


def column_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows that violate the fact table's not-null and length constraints."""
    return integrity.find_column_violations(read_imports(spark, sf_dir))


COLUMN_VIOLATIONS_SQL = """
SELECT *, concat_ws(';',
    CASE WHEN event_key IS NULL THEN 'null_event_key' END,
    CASE WHEN production_line_id IS NULL THEN 'null_line_id' END,
    CASE WHEN length(production_line_id) > 10 THEN 'line_id_too_long' END,
    CASE WHEN status_id IS NULL THEN 'null_status_id' END,
    CASE WHEN event_time IS NULL THEN 'null_event_time' END) AS violations
FROM import_process_events
WHERE violations <> ''
"""


def constraint_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the imported rows that violate each star schema constraint.

    The audit covers the source system's facts and its own two dimension tables.
    """
    return integrity.audit_constraints(
        read_imports(spark, sf_dir),
        read_table(spark, sf_dir, "import_production_lines"),
        read_table(spark, sf_dir, "import_statuses"),
    )


CONSTRAINT_AUDIT_SQL = f"""{_build_dimension_lookup_cte("import_production_lines", "import_statuses")}, counted AS (
    SELECT *, count(event_key) OVER (PARTITION BY event_key) AS same_key,
           count(production_line_id || event_time)
               OVER (PARTITION BY production_line_id, event_time) AS same_slot
    FROM looked_up
), findings AS (
    SELECT count(*) FILTER (event_key IS NULL) AS null_event_key,
           count(*) FILTER (production_line_id IS NULL) AS null_line_id,
           count(*) FILTER (length(production_line_id) > 10) AS line_id_too_long,
           count(*) FILTER (status_id IS NULL) AS null_status_id,
           count(*) FILTER (event_time IS NULL) AS null_event_time,
           count(*) FILTER (event_time <> date_trunc('second', event_time)) AS fractional_time,
           count(*) FILTER (unknown_line) AS unknown_line,
           count(*) FILTER (unknown_status) AS unknown_status,
           count(*) FILTER (same_key > 1) AS duplicate_event_key,
           count(*) FILTER (same_slot > 1) AS duplicate_line_and_time
    FROM counted
), line_findings AS (
    SELECT count(*) FILTER (production_line_id IS NULL) AS null_dimension_line_id,
           count(*) FILTER (length(production_line_id) > 10) AS dimension_line_id_too_long,
           count(*) FILTER (same_line > 1) AS duplicate_line
    FROM (
        SELECT *, count(production_line_id) OVER (PARTITION BY production_line_id) AS same_line
        FROM import_production_lines
    )
), status_findings AS (
    SELECT count(*) FILTER (status_id IS NULL) AS null_dimension_status_id,
           count(*) FILTER (status_id NOT BETWEEN -128 AND 127) AS dimension_status_id_out_of_range,
           count(*) FILTER (status_name IS NULL) AS null_status_name,
           count(*) FILTER (length(status_name) > 6) AS status_name_too_long,
           count(*) FILTER (same_id > 1) AS duplicate_status_id,
           count(*) FILTER (same_name > 1) AS duplicate_status_name
    FROM (
        SELECT *, count(status_id) OVER (PARTITION BY status_id) AS same_id,
               count(status_name) OVER (PARTITION BY status_name) AS same_name
        FROM import_statuses
    )
)
UNPIVOT (FROM findings POSITIONAL JOIN line_findings POSITIONAL JOIN status_findings)
ON COLUMNS(*) INTO NAME violation VALUE row_count
"""


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matching, differing, warehouse-only and import-only events per line and day."""
    return integrity.reconcile(read_facts(spark, sf_dir), read_imports(spark, sf_dir))


WAREHOUSE_RECONCILIATION_SQL = """
WITH imported AS (
    SELECT production_line_id, status_id, true AS is_imported,
           date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_time
    FROM import_process_events
    WHERE production_line_id IS NOT NULL AND event_time IS NOT NULL
), slots AS (
    SELECT production_line_id, event_time,
           CASE WHEN count(is_imported) = 0 THEN 'only_stored'
                WHEN count(f.status_id) = 0 THEN 'only_imported'
                WHEN bool_and(i.status_id IS NOT DISTINCT FROM f.status_id) THEN 'matching'
                ELSE 'differing' END AS kind
    FROM fact_process_events f FULL JOIN imported i USING (production_line_id, event_time)
    GROUP BY ALL
)
SELECT production_line_id, event_time::DATE AS event_date,
       count(*) FILTER (kind = 'matching') AS matching,
       count(*) FILTER (kind = 'differing') AS differing,
       count(*) FILTER (kind = 'only_stored') AS only_stored,
       count(*) FILTER (kind = 'only_imported') AS only_imported
FROM slots
GROUP BY ALL
"""


def surrogate_key_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each fact's surrogate key to a consecutive key in time order, e.g. for a migration."""
    return rebuild_event_keys(read_facts(spark, sf_dir))


SURROGATE_KEY_REBUILD_SQL = """
SELECT event_key AS old_event_key,
       row_number() OVER (ORDER BY event_time, production_line_id) AS new_event_key,
       production_line_id, event_time
FROM fact_process_events
"""
