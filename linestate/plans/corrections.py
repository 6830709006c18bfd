"""Jobs that modify historical data: late events, status corrections and heartbeat compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.text import join_error_reasons
from linestate.functions.times import timestamp_ntz_lit, round_to_second
from linestate.operators.cleaning import (
    ERROR_REASON_COLUMN,
    clean_events,
    deduplicate_events,
    drop_existing_events,
)
from linestate.operators.integrity import column_checks, flag_orphans
from linestate.operators.timeline import flag_redundant_heartbeats, latest_events
from linestate.plans.fact_changes import (
    appending,
    recover_interrupted_change,
    rewrite_partitions,
)
from linestate.plans.summaries import FactSummary
from linestate.plans.warehouse import BY_MONTH, Warehouse
from linestate.schema import (
    FACT_COLUMNS,
    EVENT_KEY_COL,
    LINE_ID_COL,
    STATUS_ID_COL,
    EVENT_TIME_COL,
)
from linestate.sources.folders import Folder
from linestate.sources.scratch import materialize, scratch_scope


def _insert(warehouse: Warehouse, events: DataFrame) -> range:
    with appending(warehouse, events) as staged:
        staged.add_lines(staged.events.select(LINE_ID_COL))
    return staged.keys


@scratch_scope()
def merge_late_events(
    warehouse: Warehouse, feed: DataFrame, precedence: str | None = "record_id"
) -> range:
    """Insert each valid event whose line and second are not already stored, regardless of age.

    Existing facts are never modified, and only partitions covered by the feed are read. Returns the
    surrogate keys assigned to the inserted facts.
    """
    events = materialize(deduplicate_events(clean_events(feed), precedence), "loadable")
    recover_interrupted_change(warehouse)
    existing_facts = warehouse.facts(warehouse.partitioning.of(events))
    return _insert(warehouse, drop_existing_events(events, existing_facts))


def _prepare_corrections(
    warehouse: Warehouse, corrections: DataFrame, rejects_path: str
) -> DataFrame:
    """Deduplicate to one status per line and second, appending invalid rows to ``rejects_path``."""
    checks = {
        name: F.col(name) for name in ("unknown_line", "unknown_status")
    } | column_checks()
    flagged = flag_orphans(
        corrections.select(*FACT_COLUMNS), warehouse.lines(), warehouse.statuses()
    )
    validated = flagged.select(
        *FACT_COLUMNS, join_error_reasons(checks).alias(ERROR_REASON_COLUMN)
    )
    validated.filter(F.col(ERROR_REASON_COLUMN).isNotNull()).write.parquet(
        rejects_path, mode="append"
    )
    return (
        validated.filter(F.col(ERROR_REASON_COLUMN).isNull())
        .groupBy(LINE_ID_COL, round_to_second(EVENT_TIME_COL).alias(EVENT_TIME_COL))
        .agg(
            F.max(F.struct(EVENT_KEY_COL, STATUS_ID_COL))[STATUS_ID_COL]
            .cast("tinyint")
            .alias(STATUS_ID_COL)
        )
    )


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, rejects_path: str
) -> DataFrame:
    """Upsert facts from another store's rows, without deleting rows or changing existing keys.

    Corrections are deduplicated to the last written row per line and second: highest ``event_key``,
    then highest status. Only partitions with a status change are rewritten. Returns the
    line, time, status and ``outcome`` of each fact that was ``updated`` or ``inserted``.
    """
    recover_interrupted_change(warehouse)
    deduplicated = materialize(
        _prepare_corrections(warehouse, corrections, rejects_path), "corrections"
    )
    existing_facts = warehouse.facts(warehouse.partitioning.of(deduplicated))
    existing_facts = existing_facts.select(
        LINE_ID_COL, EVENT_TIME_COL, F.col(STATUS_ID_COL).alias("_stored")
    )
    outcome = F.when(F.col("_stored").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        deduplicated.join(existing_facts, [LINE_ID_COL, EVENT_TIME_COL], "left")
        .filter(~F.col("_stored").eqNullSafe(F.col(STATUS_ID_COL)))
        .select(LINE_ID_COL, EVENT_TIME_COL, STATUS_ID_COL, outcome.alias("outcome")),
        "changes",
    )

    updates = changes.filter(F.col("outcome") == "updated").withColumnRenamed(
        STATUS_ID_COL, "_corrected"
    )
    partitions = warehouse.partitioning.of(updates)
    joined = warehouse.facts(partitions).join(
        updates, [LINE_ID_COL, EVENT_TIME_COL], "left"
    )
    corrected = joined.withColumn(
        STATUS_ID_COL, F.coalesce("_corrected", STATUS_ID_COL)
    )
    rewrite_partitions(warehouse, partitions, corrected)
    _insert(warehouse, changes.filter(F.col("outcome") == "inserted"))
    return changes


def _archive_heartbeats(heartbeats: DataFrame, archive: str) -> None:
    spark = heartbeats.sparkSession
    with_month = BY_MONTH.add_to(heartbeats)
    Folder(spark, archive).create()
    archived = spark.read.schema(with_month.schema).parquet(archive)
    archived = archived.filter(F.col(BY_MONTH.column).isin(BY_MONTH.of(heartbeats)))
    with_month.join(archived, EVENT_KEY_COL, "left_anti").write.parquet(
        archive, "append", BY_MONTH.column
    )


def _get_last_two_events(events: DataFrame) -> DataFrame:
    """Return each line's last two events; the earlier is needed to tell if the last is redundant."""
    recency_rank = F.row_number().over(
        Window.partitionBy(LINE_ID_COL).orderBy(F.desc(EVENT_TIME_COL))
    )
    return (
        events.withColumn("_from_end", recency_rank)
        .filter("_from_end <= 2")
        .drop("_from_end")
    )


@scratch_scope()
def compact_heartbeats(warehouse: Warehouse, cutoff: datetime, archive: str) -> None:
    """Move redundant heartbeats older than the cutoff to an archive directory.

    Cycles, uptime and downtime are unaffected. The archive is written first and skips rows it
    already contains, so the job is safe to rerun after a failure at any point.

    Partitions entirely before the cutoff are then marked as compacted. While they are unchanged,
    later runs skip them and read each line's last two events from a summary. A compacted partition
    is rewritten only if a line's last event in it is a heartbeat and that line has newer events.
    """
    recover_interrupted_change(warehouse)
    summary = FactSummary(warehouse, "compaction")
    partitioning = warehouse.partitioning
    compacted_versions, current_versions = (
        summary.versions(),
        warehouse.partition_versions(),
    )
    if compacted_versions and compacted_versions == {
        key: current_versions[key]
        for key in current_versions
        if key <= max(compacted_versions)
    }:
        trailing_events = summary.read()
    else:
        compacted_versions, trailing_events = {}, warehouse.facts([])

    cutoff_partition = (
        warehouse.spark.range(1)
        .select(partitioning.number(timestamp_ntz_lit(cutoff)))
        .first()[0]
    )
    pending_partitions = current_versions.keys() - compacted_versions.keys()
    events = trailing_events.unionByName(
        warehouse.facts([key for key in pending_partitions if key <= cutoff_partition])
    )
    latest_after_cutoff = latest_events(
        warehouse.facts([key for key in pending_partitions if key > cutoff_partition])
    )
    flagged = flag_redundant_heartbeats(
        events.unionByName(latest_after_cutoff, allowMissingColumns=True), cutoff
    )
    redundant = materialize(
        flagged.filter("is_redundant").select(*FACT_COLUMNS), "heartbeats"
    )

    _archive_heartbeats(redundant, archive)
    partitions = partitioning.of(redundant)
    remaining_facts = warehouse.facts(partitions).join(
        redundant, EVENT_KEY_COL, "left_anti"
    )
    rewrite_partitions(warehouse, partitions, remaining_facts)

    current_versions = warehouse.partition_versions()
    new_compacted_versions = {
        key: current_versions[key]
        for key in current_versions
        if key < cutoff_partition or key in compacted_versions
    }
    retained_events = warehouse.facts(
        new_compacted_versions.keys() - compacted_versions.keys()
    )
    retained_events = retained_events.unionByName(
        trailing_events.join(redundant, EVENT_KEY_COL, "left_anti")
    )
    summary.publish(_get_last_two_events(retained_events), new_compacted_versions)
