"""Warehouse load queries: initial and incremental loads, dry runs, rejections and rollbacks."""

from dataclasses import astuple, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.functions.status import is_stop
from linestate.functions.times import epoch_seconds, from_epoch_seconds
from linestate.operators.cleaning import (
    ERROR_REASON_COLUMN,
    clean_events,
    filter_valid_id_length,
    validate,
)
from linestate.operators.integrity import control_totals_by_line
from linestate.plans.fact_changes import undo_last_load
from linestate.plans.load import (
    LoadCounts,
    LoadRules,
    append_rejects,
    load_dimension,
    load_feed,
)
from linestate.plans.pipeline import run_pipeline
from linestate.plans.strict_load import load_until_accepted
from linestate.queries.shared_sql import (
    FEED_CTE,
    INCREMENTAL_LOAD_CTE,
    NEXT_KEY_EXPR,
    build_timeline_ctes,
)
from linestate.queries.timeline import REPORT_LINE_ID
from linestate.queries.workspace import (
    catalog_scope,
    create_empty_warehouse,
    create_populated_warehouse,
    split_feed_into_two_loads,
)
from linestate.schema import LINE_ID_COL, LINE_TABLE, REJECT_TABLE, EVENT_TIME_COL
from linestate.sources.scratch import (
    materialize,
    create_scratch_folder,
    split_into_batches,
)
from linestate.sources.tables import literal_table, read_feed, read_lines

RUN_TIMES = (datetime(2024, 4, 1, 6), datetime(2024, 4, 11, 6))


@catalog_scope()
def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed into an empty warehouse and return the fact table."""
    warehouse = create_empty_warehouse(spark)
    load_feed(
        warehouse, read_feed(spark, sf_dir), create_scratch_folder(spark, "quarantine")
    )
    return warehouse.facts()


INITIAL_LOAD_SQL = f"""{FEED_CTE}
SELECT row_number() OVER (ORDER BY event_time, production_line_id) AS event_key, * FROM loadable
"""


@catalog_scope()
def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed incrementally twice and return the fact table; the second load adds no rows."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    feed = read_feed(spark, sf_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    load_feed(warehouse, feed, quarantine_dir)
    load_feed(warehouse, feed, quarantine_dir)
    return warehouse.facts()


INCREMENTAL_LOAD_SQL = f"""{INCREMENTAL_LOAD_CTE}
SELECT * FROM fact_process_events UNION ALL SELECT {NEXT_KEY_EXPR}, * FROM appended
"""


@catalog_scope()
def delivery_load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the deliveries sequentially and return each one's row counts by outcome."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    feed = read_feed(spark, sf_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    rows = []
    for delivery_no, folder in split_into_batches(feed, F.col("delivery_no")).items():
        delivery = spark.read.schema(feed.schema).parquet(folder.path)
        counts = load_feed(
            warehouse, delivery, f"{quarantine_dir}/delivery={delivery_no}"
        )
        rows.append((delivery_no, *astuple(counts), warehouse.high_water_mark()))
    counts_ddl = ", ".join(f"{field.name} BIGINT" for field in fields(LoadCounts))
    deliveries = literal_table(
        spark, rows, f"delivery_no INT, {counts_ddl}, mark_after BIGINT"
    )
    return deliveries.withColumn("mark_after", from_epoch_seconds("mark_after"))


# Annotate each row with the high-water mark before and after its delivery.
DELIVERY_LOAD_CTE = f"""{FEED_CTE}, marks AS (
    SELECT delivery_no,
           greatest(stored, max(latest) OVER (
               ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark,
           greatest(stored, max(latest) OVER (ORDER BY delivery_no)) AS mark_after
    FROM (
        SELECT delivery_no, (SELECT max(event_time) FROM fact_process_events) AS stored,
               max(event_time)
                   FILTER (error_reason IS NULL AND length(production_line_id) <= 10) AS latest
        FROM checked
        GROUP BY delivery_no
    )
), fates AS (
    SELECT *, CASE WHEN error_reason IS NOT NULL THEN 'quarantined'
                   WHEN length(production_line_id) > 10 THEN 'overlong'
                   WHEN event_time <= mark THEN 'late'
                   ELSE 'new' END AS fate
    FROM checked JOIN marks USING (delivery_no)
)"""

DELIVERY_LOAD_COUNTS_SQL = f"""{DELIVERY_LOAD_CTE}, first_seen AS (
    SELECT min(delivery_no) AS first_delivery
    FROM fates ANTI JOIN dim_production_line USING (production_line_id)
    WHERE fate IN ('late', 'new')
    GROUP BY production_line_id
)
SELECT delivery_no, count(*) AS raw_rows,
       count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
       count(*) FILTER (fate = 'overlong') AS overlong_rows,
       count(*) FILTER (fate = 'late') AS late_rows,
       count(DISTINCT (production_line_id, event_time)) FILTER (fate = 'new') AS loaded_rows,
       count(*) FILTER (fate = 'new') - loaded_rows AS duplicate_rows,
       (SELECT count(*) FROM first_seen WHERE first_delivery = delivery_no) AS new_lines,
       mark_after
FROM fates
GROUP BY delivery_no, mark_after
"""


@catalog_scope()
def validate_only_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline with loading disabled, then return feed and warehouse row counts."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "output")
    feed = read_feed(spark, sf_dir)
    counts = run_pipeline(
        warehouse, feed, output_dir, line_id=REPORT_LINE_ID, load_data=False
    ).counts
    row = {
        "raw_rows": counts.raw_rows,
        "clean_rows": counts.clean_rows,
        "quarantined_rows": counts.quarantined_rows,
        "fact_rows": warehouse.facts().count(),
        "line_rows": warehouse.lines().count(),
    }
    return literal_table(
        spark, [tuple(row.values())], ", ".join(f"{name} BIGINT" for name in row)
    )


VALIDATE_ONLY_RUN_SQL = f"""{FEED_CTE}
SELECT count(*) AS raw_rows, count(*) - count(error_reason) AS clean_rows,
       count(error_reason) AS quarantined_rows,
       (SELECT count(*) FROM fact_process_events) AS fact_rows,
       (SELECT count(*) FROM dim_production_line) AS line_rows
FROM checked
"""


@catalog_scope()
def reject_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the invalid rows from two loads to the reject table and return it."""
    warehouse = create_empty_warehouse(spark)
    for batch, run_time in zip(
        split_feed_into_two_loads(read_feed(spark, sf_dir)), RUN_TIMES
    ):
        append_rejects(warehouse, validate(batch), run_time)
    return warehouse.table(REJECT_TABLE)


# Omits ``reject_key`` because its order within a load is arbitrary.
REJECTED_ROWS_SQL = f"""{FEED_CTE}
SELECT production_line_id[:10] AS production_line_id, status[:6] AS status_name, event_time,
       error_reason,
       if(delivery_no <= 3, '{RUN_TIMES[0]}', '{RUN_TIMES[1]}')::TIMESTAMP AS rejection_timestamp
FROM checked
WHERE error_reason IS NOT NULL
"""


@catalog_scope()
def dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed's lines twice and return the line dimension with new lines flagged."""
    warehouse = create_empty_warehouse(spark)
    existing_lines = read_lines(spark, sf_dir)
    warehouse.append(LINE_TABLE, existing_lines)
    events = filter_valid_id_length(clean_events(read_feed(spark, sf_dir)))
    load_dimension(warehouse, events, LINE_ID_COL, LINE_TABLE)
    load_dimension(warehouse, events, LINE_ID_COL, LINE_TABLE)
    lines_before = existing_lines.withColumn("is_new", F.lit(False))
    return warehouse.lines().join(lines_before, LINE_ID_COL, "left").fillna(True)


DIMENSION_LOAD_SQL = f"""{FEED_CTE}
SELECT production_line_id, production_line_id NOT IN (FROM dim_production_line) AS is_new
FROM (SELECT * FROM dim_production_line UNION SELECT production_line_id FROM loadable)
"""


@catalog_scope()
def sequence_checked_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed and return the new events recorded as invalid status transitions."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    load_feed(
        warehouse,
        read_feed(spark, sf_dir),
        quarantine_dir,
        LoadRules(check_sequence=True),
    )
    return warehouse.table(REJECT_TABLE).select(
        LINE_ID_COL, EVENT_TIME_COL, "status_name", ERROR_REASON_COLUMN
    )


SEQUENCE_CHECKED_LOAD_SQL = f"""{INCREMENTAL_LOAD_CTE}, {build_timeline_ctes("after_load")}
SELECT production_line_id, event_time, status_name,
       lower(status_name) || '_after_'
           || ['start', 'on', 'stop'][previous_status_id] AS error_reason
FROM steps SEMI JOIN appended USING (production_line_id, event_time)
WHERE error_reason IN ('start_after_start', 'start_after_on', 'on_after_stop', 'stop_after_stop')
"""


@catalog_scope()
def strict_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry a strict load until accepted and return each attempt's result and warehouse metrics."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    agg_exprs = (
        F.count("*"),
        F.count_if(is_stop()),
        epoch_seconds(F.max(EVENT_TIME_COL)),
    )
    results = load_until_accepted(warehouse, read_feed(spark, sf_dir), quarantine_dir)
    rows = [
        (
            attempt,
            *result,
            warehouse.lines().count(),
            *warehouse.facts().agg(*agg_exprs).first(),
        )
        for attempt, result in enumerate(results, start=1)
    ]
    metric_cols = (
        "offending_rows",
        "line_rows",
        "fact_rows",
        "stop_rows",
        "mark_after",
    )
    schema = "attempt INT, verdict STRING, " + ", ".join(
        f"{name} BIGINT" for name in metric_cols
    )
    attempts = literal_table(spark, rows, schema)
    return attempts.withColumn("mark_after", from_epoch_seconds("mark_after"))


STRICT_BATCH_LOAD_SQL = f"""{INCREMENTAL_LOAD_CTE}, verdicts (step, verdict, offending_rows) AS (
    SELECT 1, 'line_too_long', count(*) FROM clean WHERE length(production_line_id) > 10
    UNION ALL
    SELECT 2, 'duplicate_key', count(*) - count(DISTINCT (production_line_id, event_time))
    FROM clean SEMI JOIN appended USING (production_line_id, event_time)
    UNION ALL
    SELECT 3, 'accepted', 0
), states (accepted, line_rows, fact_rows, stop_rows, mark_after) AS (
    SELECT false, (SELECT count(*) FROM dim_production_line),
           count(*), count(*) FILTER (status_id = 3), max(event_time)
    FROM fact_process_events
    UNION ALL
    SELECT true, (
               SELECT count(*)
               FROM (FROM dim_production_line UNION SELECT production_line_id FROM loadable)
           ),
           count(*), count(*) FILTER (status_id = 3), max(event_time)
    FROM after_load
)
SELECT row_number() OVER (ORDER BY step) AS attempt, * EXCLUDE (step, accepted)
FROM verdicts JOIN states ON accepted = (step = 3)
WHERE accepted OR offending_rows > 0
"""


@catalog_scope()
def delivery_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all deliveries, roll back the last, and count removed and remaining facts per line."""
    warehouse = create_populated_warehouse(spark, sf_dir)
    feed = read_feed(spark, sf_dir)
    last_delivery = feed.agg(F.max("delivery_no")).first()[0] or 0
    for batch in split_feed_into_two_loads(feed, last_delivery - 1):
        load_feed(warehouse, batch, create_scratch_folder(spark, "quarantine"))

    loaded_totals = control_totals_by_line(warehouse.facts(), warehouse.lines())
    counts_before = materialize(
        loaded_totals.select(LINE_ID_COL, F.col("fact_rows").alias("rows_before")),
        "loaded",
    )
    undo_last_load(warehouse)
    comparison = counts_before.join(
        control_totals_by_line(warehouse.facts(), warehouse.lines()),
        LINE_ID_COL,
        "left",
    )
    remaining_count = F.coalesce("fact_rows", F.lit(0))
    return comparison.select(
        LINE_ID_COL,
        F.col("fact_rows").isNull().alias("line_removed"),
        (F.col("rows_before") - remaining_count).alias("removed_facts"),
        remaining_count.alias("fact_rows"),
        "last_event_time",
    )


DELIVERY_ROLLBACK_SQL = f"""{FEED_CTE}, offered AS (
    SELECT DISTINCT production_line_id, event_time,
           delivery_no = (SELECT max(delivery_no) FROM raw_status_events) AS is_last
    FROM clean
    WHERE length(production_line_id) <= 10
), remaining AS (
    SELECT production_line_id, event_time FROM fact_process_events
    UNION ALL
    SELECT production_line_id, event_time FROM offered
    WHERE NOT is_last
      AND event_time > (SELECT coalesce(max(event_time), '-infinity') FROM fact_process_events)
), removed AS (
    SELECT production_line_id, count(*) AS removed_facts FROM offered
    WHERE is_last AND event_time > (SELECT coalesce(max(event_time), '-infinity') FROM remaining)
    GROUP BY ALL
), lines AS (
    SELECT production_line_id, bool_and(is_last) AS line_removed
    FROM (
        SELECT production_line_id, is_last FROM offered
        UNION ALL SELECT *, false FROM dim_production_line
    )
    GROUP BY ALL
)
SELECT production_line_id, line_removed, coalesce(removed.removed_facts, 0) AS removed_facts,
       count(event_time) AS fact_rows, max(event_time) AS last_event_time
FROM lines
LEFT JOIN removed USING (production_line_id)
LEFT JOIN remaining USING (production_line_id)
GROUP BY ALL
"""
