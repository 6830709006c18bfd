"""Table maintenance queries: merges, upserts, incremental refreshes, exports and compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.functions.status import is_stop
from linestate.operators.cleaning import clean_events, deduplicate_events
from linestate.operators.totals import select_report_columns, compute_line_totals
from linestate.plans.corrections import (
    apply_corrections,
    compact_heartbeats,
    merge_late_events,
)
from linestate.plans.derived_tables import (
    correct_cycles,
    build_daily_line_sketches,
    refresh_totals,
    reporting_lines,
    store_cycles,
)
from linestate.plans.warehouse import BY_DAY
from linestate.queries.shared_sql import (
    FEED_CTE,
    INCREMENTAL_LOAD_CTE,
    NEXT_KEY_EXPR,
    TIMELINE_CTE,
    build_timeline_ctes,
)
from linestate.queries.timeline import CYCLE_DURATIONS_SQL
from linestate.queries.workspace import (
    catalog_scope,
    create_empty_warehouse,
    create_populated_warehouse,
)
from linestate.schema import (
    FACT_COLUMNS,
    EVENT_KEY_COL,
    LINE_ID_COL,
    STATUS_ID_COL,
    EVENT_TIME_COL,
)
from linestate.sources.daily_files import DATE, export_by_date, read_export
from linestate.sources.scratch import materialize, create_scratch_folder
from linestate.sources.snapshots import SnapshotTable
from linestate.sources.tables import read_facts, read_feed, read_imports

COMPACTION_CUTOFF = datetime(2024, 3, 18)

_MISSING_EVENTS_CTE = f"""{FEED_CTE}, missing AS (
    SELECT * FROM loadable ANTI JOIN fact_process_events USING (production_line_id, event_time)
)"""


@catalog_scope()
def late_event_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed, including late events, on line and event time and return the fact table."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    new_keys = merge_late_events(warehouse, read_feed(spark, sf_dir))
    return warehouse.facts().withColumn(
        "is_new", F.col(EVENT_KEY_COL) >= new_keys.start
    )


LATE_EVENT_MERGE_SQL = f"""{_MISSING_EVENTS_CTE}
SELECT *, false AS is_new FROM fact_process_events UNION ALL SELECT {NEXT_KEY_EXPR}, *, true FROM missing
"""


@catalog_scope()
def status_correction_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert corrected and missing events from another store and return the fact table."""
    warehouse = create_populated_warehouse(spark, sf_dir, BY_DAY)
    rejects_dir = create_scratch_folder(spark, "rejects")
    changes = apply_corrections(
        warehouse, read_imports(spark, sf_dir), rejects_dir
    ).drop(STATUS_ID_COL)
    facts_with_outcome = warehouse.facts().join(
        changes, [LINE_ID_COL, EVENT_TIME_COL], "left"
    )
    return facts_with_outcome.select(*FACT_COLUMNS, "outcome").fillna(
        {"outcome": "unchanged"}
    )


STATUS_CORRECTION_UPSERT_SQL = f"""
WITH winners AS (
    SELECT production_line_id,
           date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_time,
           first(status_id ORDER BY event_key DESC NULLS LAST, status_id DESC) AS corrected
    FROM import_process_events
    SEMI JOIN dim_production_line USING (production_line_id)
    SEMI JOIN dim_status USING (status_id)
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT event_key, production_line_id, coalesce(corrected, status_id) AS status_id, event_time,
       if(corrected <> status_id, 'updated', 'unchanged') AS outcome
FROM fact_process_events LEFT JOIN winners USING (production_line_id, event_time)
UNION ALL
SELECT {NEXT_KEY_EXPR}, production_line_id, corrected, event_time, 'inserted'
FROM winners ANTI JOIN fact_process_events USING (production_line_id, event_time)
"""


def incremental_totals_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store per-line totals, then refresh them from the feed without rescanning history."""
    totals_table = SnapshotTable(spark, create_scratch_folder(spark, "totals"))
    totals_table.publish(compute_line_totals(read_facts(spark, sf_dir)))
    refresh_totals(
        totals_table, deduplicate_events(clean_events(read_feed(spark, sf_dir)))
    )
    return select_report_columns(totals_table.read(), "last_event_time")


INCREMENTAL_TOTALS_REFRESH_SQL = f"""{INCREMENTAL_LOAD_CTE}, {build_timeline_ctes("after_load")}
SELECT * EXCLUDE (fact_rows) FROM totals
"""


def late_cycle_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the cycles, correct them with the feed's events, and return those added or removed."""
    facts = read_facts(spark, sf_dir)
    cycles_dir = create_scratch_folder(spark, "cycles")
    store_cycles(facts, cycles_dir)
    return correct_cycles(
        cycles_dir, facts, deduplicate_events(clean_events(read_feed(spark, sf_dir)))
    )


LATE_CYCLE_CORRECTIONS_SQL = f"""
WITH earlier AS ({CYCLE_DURATIONS_SQL}), later AS (
    {_MISSING_EVENTS_CTE}, merged AS (
        SELECT * EXCLUDE (event_key) FROM fact_process_events UNION ALL SELECT * FROM missing
    ), {build_timeline_ctes("merged")}
    SELECT * EXCLUDE (is_strict) FROM cycles
)
SELECT *, 'added' AS outcome FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def fact_daily_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export facts by date, overwrite the latest partition, and summarize the export per date."""
    facts = read_facts(spark, sf_dir)
    export_dir = create_scratch_folder(spark, "export")
    export_by_date(facts, export_dir)
    event_date = F.col(EVENT_TIME_COL).cast("date")
    export_by_date(
        facts.filter(event_date == facts.agg(F.max(event_date)).scalar()), export_dir
    )
    grouped_by_date = read_export(spark, export_dir).groupBy(DATE)
    return grouped_by_date.agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct(LINE_ID_COL).alias("line_count"),
        F.count_if(is_stop()).alias("stop_rows"),
        F.min(EVENT_TIME_COL).alias("first_event_time"),
        F.max(EVENT_TIME_COL).alias("last_event_time"),
    )


FACT_DAILY_EXPORT_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS fact_rows,
       count(DISTINCT production_line_id) AS line_count,
       count(*) FILTER (status_id = 3) AS stop_rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM fact_process_events
GROUP BY ALL
"""


@catalog_scope()
def heartbeat_compaction(
    spark: SparkSession, sf_dir: str, cutoff: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Archive heartbeats before the cutoff that affect no metric and return the remaining facts."""
    warehouse = create_empty_warehouse(spark)
    warehouse.append_facts(read_facts(spark, sf_dir))
    compact_heartbeats(warehouse, cutoff, create_scratch_folder(spark, "archive"))
    return warehouse.facts()


HEARTBEAT_COMPACTION_SQL = f"""{TIMELINE_CTE}
SELECT event_key, production_line_id, status_id, event_time
FROM steps
WHERE status_id <> 2 OR event_time >= '{COMPACTION_CUTOFF}' OR next_time IS NULL
   OR coalesce(previous_status_id, 3) = 3
"""


def approx_reporting_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting lines per day and week from daily sketches."""
    sketches = build_daily_line_sketches(read_facts(spark, sf_dir))
    return reporting_lines(materialize(sketches, "daily-sketches"))
