"""Queries for warehouse setup, analytics views, the KPI report and end-to-end pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from linestate.plans.load import LoadRules
from linestate.plans.pipeline import extract_uploads, run_pipeline
from linestate.plans.report import compute_kpis, build_report_metrics, write_report
from linestate.plans.views import define_session_views
from linestate.queries.shared_sql import (
    INCREMENTAL_LOAD_CTE,
    TIMELINE_CTE,
    build_timeline_ctes,
)
from linestate.queries.timeline import (
    FLOOR_TIME_SQL,
    LINE_PROCESS_CYCLES_SQL,
    REPORT_LINE_ID,
    TOP_DOWNTIME_LINE_SQL,
)
from linestate.queries.uploads import unpack_exports
from linestate.queries.workspace import (
    catalog_scope,
    copy_stored_tables,
    create_populated_warehouse,
    allocate_warehouse,
)
from linestate.schema import STOP
from linestate.sources.scratch import create_scratch_folder
from linestate.sources.tables import literal_table, read_facts, read_feed, read_statuses


@catalog_scope()
def warehouse_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline from CSV files into a new warehouse and return the report metrics."""
    output_dir = create_scratch_folder(spark, "output")
    result = run_pipeline(
        allocate_warehouse(spark),
        extract_uploads(spark, unpack_exports(spark, sf_dir), output_dir),
        output_dir,
        line_id=REPORT_LINE_ID,
        reset_tables=True,
        rules=LoadRules(precedence="file_id"),
    )
    return build_report_metrics(result.answers)


@catalog_scope()
def warehouse_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed incrementally into a populated warehouse and return the report metrics."""
    result = run_pipeline(
        create_populated_warehouse(spark, sf_dir),
        read_feed(spark, sf_dir),
        create_scratch_folder(spark, "output"),
        line_id=REPORT_LINE_ID,
        reset_tables=False,
    )
    return build_report_metrics(result.answers)


WAREHOUSE_INCREMENTAL_RUN_SQL = f"""{INCREMENTAL_LOAD_CTE}, {build_timeline_ctes("after_load")}
SELECT question, item, round(seconds / 60, question + 1)::DECIMAL(20, 4) AS minutes
FROM (
    SELECT 1 AS question, start_timestamp::VARCHAR AS item, duration_seconds AS seconds
    FROM cycles WHERE production_line_id = '{REPORT_LINE_ID}'
    UNION ALL SELECT 2, 'uptime', sum(total_uptime_seconds) FROM totals
    UNION ALL SELECT 2, 'downtime', sum(floor_downtime_seconds) FROM totals
    UNION ALL SELECT 2, 'cycle_uptime', sum(duration_seconds) FROM cycles
    UNION ALL (
        SELECT 3, production_line_id, floor_downtime_seconds FROM totals
        ORDER BY floor_downtime_seconds DESC NULLS LAST, production_line_id LIMIT 1
    )
)
"""


@catalog_scope()
def warehouse_setup_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts per table and view after each phase: setup, load, setup rerun and reset."""
    warehouse = allocate_warehouse(spark)
    phases = {
        "created": warehouse.set_up,
        "loaded": lambda: copy_stored_tables(warehouse, sf_dir),
        "rerun": warehouse.set_up,
        "reset": lambda: warehouse.set_up(reset_tables=True),
    }
    rows = []
    for phase, run_phase in phases.items():
        run_phase()
        rows += [
            (phase, relation, count)
            for relation, count in warehouse.row_counts().items()
        ]
    return literal_table(spark, rows, "phase STRING, relation STRING, row_count BIGINT")


WAREHOUSE_SETUP_RESET_SQL = f"""{TIMELINE_CTE}, filled (relation, n) AS (
    SELECT 'dim_status', 3
    UNION ALL SELECT 'reject_events', 0
    UNION ALL SELECT 'dim_production_line', count(*) FROM dim_production_line
    UNION ALL SELECT 'fact_process_events', count(*) FROM fact_process_events
    UNION ALL SELECT 'cycle_pairs', count(*) FROM pairs
    UNION ALL SELECT 'cycle_durations', count(*) FROM cycles
    UNION ALL SELECT 'event_sequences', count(*) FROM steps
    UNION ALL SELECT 'line_uptime_downtime', count(*) FROM totals
)
SELECT phase, relation,
       if(phase IN ('loaded', 'rerun') OR relation = 'dim_status', n, 0) AS row_count
FROM (SELECT *, unnest(['created', 'loaded', 'rerun', 'reset']) AS phase FROM filled)
"""


def analytics_views_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the four analytics views over the stored files and summarize each line in SQL.

    Only ``event_sequences`` and ``cycle_pairs`` are read. The other two views just filter or
    aggregate them, so one scan of each yields the metrics for all four.
    """
    define_session_views(read_facts(spark, sf_dir), read_statuses(spark, sf_dir))
    return spark.sql(f"""
        WITH sequences AS (
            SELECT production_line_id,
                   sum(if(event_start_status = 'STOP', 0, gap_seconds)) AS total_uptime_seconds,
                   sum(if(event_start_status = 'STOP', gap_seconds, 0)) AS floor_downtime_seconds,
                   count(*) AS sequence_rows
            FROM event_sequences GROUP BY production_line_id
        ), pairs AS (
            SELECT production_line_id, count(*) AS pair_rows,
                   count_if(next_event_status_id = {STOP}) AS cycle_rows,
                   sum(CAST(next_event_timestamp - start_timestamp AS BIGINT))
                       FILTER (WHERE next_event_status_id = {STOP}) AS cycle_seconds
            FROM cycle_pairs GROUP BY production_line_id
        )
        SELECT sequences.*, coalesce(pair_rows, 0) AS pair_rows,
               coalesce(cycle_rows, 0) AS cycle_rows, cycle_seconds
        FROM sequences LEFT JOIN pairs USING (production_line_id)
    """)


LINE_SUMMARY_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, total_uptime_seconds, floor_downtime_seconds, fact_rows AS sequence_rows,
       count(start_timestamp) AS pair_rows, count(duration_seconds) AS cycle_rows,
       sum(duration_seconds)::BIGINT AS cycle_seconds
FROM totals
LEFT JOIN pairs USING (production_line_id)
LEFT JOIN cycles USING (production_line_id, start_timestamp)
GROUP BY ALL
"""


def kpi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the KPI report from existing facts without a load and return its table rows as text."""
    kpis = compute_kpis(read_facts(spark, sf_dir), REPORT_LINE_ID)
    return write_report(kpis, create_scratch_folder(spark, "report"), loaded=False)


def _build_minutes_cell_sql(column: str, width: int = 10) -> str:
    return f"printf('%-{width}s', coalesce({column}::DOUBLE || ' minutes', 'null'))"


KPI_REPORT_SQL = f"""
WITH body (section, line_no, cells) AS (
    SELECT 1, 2 + row_number() OVER (ORDER BY start_timestamp),
           concat_ws(' | ', start_timestamp, stop_timestamp, {_build_minutes_cell_sql("duration")})
    FROM ({LINE_PROCESS_CYCLES_SQL})
    UNION ALL
    SELECT 2, 2 + row_number() OVER (ORDER BY metric DESC),
           concat_ws(' | ', rpad(metric, 18, ' '), {_build_minutes_cell_sql("total_minutes")},
                     {_build_minutes_cell_sql("full_cycle_minutes", 14)})
    FROM ({FLOOR_TIME_SQL})
    UNION ALL
    SELECT 3, 3, concat_ws(' | ', rpad(production_line_id, 18, ' '), {_build_minutes_cell_sql("downtime")})
    FROM ({TOP_DOWNTIME_LINE_SQL})
), heads (section, line_no, text) AS (
    VALUES (1, 1, '| start_timestamp | stop_timestamp | duration   |'),
           (1, 2, '|:---------------|:--------------|:----------|'),
           (2, 1, '| Total Up/Down-time | Total      | In Full Cycles |'),
           (2, 2, '|:------------------|:----------|:--------------|'),
           (3, 1, '| production_line_id | downtime   |'),
           (3, 2, '|:------------------|:----------|')
)
SELECT section, line_no, '| ' || cells || ' |' AS text FROM body
UNION ALL
SELECT * FROM heads SEMI JOIN body USING (section)
UNION ALL
SELECT DISTINCT section, 1, 'No results found.' FROM heads ANTI JOIN body USING (section)
"""
