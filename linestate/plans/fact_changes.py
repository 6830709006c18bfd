"""Crash-safe writes to the fact table, using a write-ahead journal.

Parquet tables have no transactions. A job that fails while committing its files leaves a partial
batch, and the high-water mark would then permanently exclude the remaining rows. Each change is
therefore staged in full in the journal and then applied idempotently. Every job that modifies facts
begins with ``recover_interrupted_change``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from linestate.errors import DUPLICATE_KEY, raise_on_violations
from linestate.operators.integrity import column_checks, has_fractional_seconds
from linestate.operators.numbering import (
    POSITION_COLUMN,
    number_positioned_rows,
    with_row_position,
)
from linestate.plans.journal import JournalEntry
from linestate.plans.summaries import find_changed_partitions
from linestate.plans.warehouse import Warehouse
from linestate.schema import (
    FACT_COLUMNS,
    FACT_TABLE,
    EVENT_KEY_COL,
    LINE_ID_COL,
    LINE_TABLE,
    STATUS_ID_COL,
    STATUS_IDS,
    TABLE_SCHEMAS,
    EVENT_TIME_COL,
)
from linestate.session import bounded_tasks
from linestate.sources.folders import OwnFolder

_ROWS, _LINES = "rows", "lines"
_PLACED_SCHEMA = f"{LINE_ID_COL} STRING, {STATUS_ID_COL} TINYINT, {EVENT_TIME_COL} TIMESTAMP_NTZ, {POSITION_COLUMN} BIGINT"


@dataclass(frozen=True)
class StagedFacts:
    """Validated events and the surrogate keys that will be assigned to them.

    ``add_lines`` takes a single-column DataFrame of line ids and returns the number of new lines
    inserted into the dimension. It can be called only once.
    """

    events: DataFrame
    keys: range
    add_lines: Callable[[DataFrame], int]


def highest_key(warehouse: Warehouse) -> int:
    """Return the highest event key assigned so far, or 0 if there is none.

    The journal records it as of the last change, so only partitions written since then are scanned.
    """
    last_entry = warehouse.journal.last_entry()
    journal_max_key, journal_versions = (
        (last_entry.keys.stop - 1, last_entry.partition_versions())
        if last_entry
        else (0, {})
    )
    if not (
        changed_partitions := find_changed_partitions(
            journal_versions, warehouse.partition_versions()
        )
    ):
        return journal_max_key
    stored_max_key = (
        warehouse.facts(changed_partitions).agg(F.max(EVENT_KEY_COL)).first()[0] or 0
    )
    return max(stored_max_key, journal_max_key) if last_entry else stored_max_key


def _add_lines(warehouse: Warehouse, entry: JournalEntry, lines: DataFrame) -> int:
    """Insert missing lines into the dimension, recording them in the journal for rollback."""
    new_lines = lines.distinct().join(warehouse.lines(), LINE_ID_COL, "left_anti")
    observation = Observation()
    new_lines.observe(observation, F.count("*").alias("rows")).write.parquet(
        (entry.folder / _LINES).path
    )
    if count := observation.get["rows"]:
        warehouse.append(LINE_TABLE, _read_journaled_lines(warehouse, entry))
    return count


@contextmanager
def appending(
    warehouse: Warehouse, events: DataFrame, is_load: bool = False, source_rows: int = 0
) -> Iterator[StagedFacts]:
    """Append events that are not stored yet, assigning sequential keys in event-time order.

    Events are validated and staged on entry, then committed to the fact table if the block exits
    without an error. Add their lines to the dimension inside the block. ``source_rows`` is the
    upstream row count, if known, and is used only to size tasks.
    """
    entry = JournalEntry(
        warehouse.journal.next_folder(), highest_key(warehouse), is_load=is_load
    )
    staging_folder = OwnFolder.make(entry.folder, _ROWS)
    try:
        with bounded_tasks(events.sparkSession, source_rows):
            entry = replace(
                entry, appended=_validate_and_write_events(events, staging_folder.path)
            )
        staged_events = (
            warehouse.spark.read.schema(_PLACED_SCHEMA)
            .parquet(staging_folder.path)
            .drop(POSITION_COLUMN)
        )
        yield StagedFacts(
            staged_events, entry.keys, partial(_add_lines, warehouse, entry)
        )
    except Exception:
        staging_folder.remove()
        raise
    if entry.appended or is_load:
        entry.begin()
        if entry.appended:
            facts = _staged_rows(warehouse, entry)
            with bounded_tasks(warehouse.spark, entry.appended):
                warehouse.append_facts(facts)
        entry.finish(warehouse.partition_versions())
    staging_folder.remove()


def _validate_and_write_events(events: DataFrame, path: str) -> int:
    """Write events in key order and return the row count. Validation reuses the key-order sort.

    Raises ``ConstraintError`` if any event violates a fact table constraint.
    """
    checks = {
        **column_checks(),
        "unknown_status": ~F.col(STATUS_ID_COL).isin(*STATUS_IDS.values()),
        "fractional_time": has_fractional_seconds(),
        DUPLICATE_KEY: F.col("_copy") > 1,
    }
    # Use a running count: row_number needs an ordering among duplicates, forcing another full sort.
    running_window = Window.partitionBy(EVENT_TIME_COL, LINE_ID_COL).rowsBetween(
        Window.unboundedPreceding, 0
    )
    observation = Observation()
    (
        with_row_position(
            events.select(LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL),
            [EVENT_TIME_COL, LINE_ID_COL],
        )
        .withColumn("_copy", F.count("*").over(running_window))
        .observe(
            observation,
            F.count("*").alias("rows"),
            *[
                F.count_if(is_violation).alias(name)
                for name, is_violation in checks.items()
            ],
        )
        .drop("_copy")
        .write.parquet(path, mode="append")
    )
    counts = observation.get
    raise_on_violations({name: counts[name] for name in checks})
    return counts["rows"]


def _replace(warehouse: Warehouse, entry: JournalEntry) -> None:
    warehouse.replace_facts(entry.partitions, _staged_rows(warehouse, entry))
    if entry.is_undo:
        warehouse.replace(LINE_TABLE, _read_journaled_lines(warehouse, entry))
    entry.finish(warehouse.partition_versions())


def _stage_and_replace(
    warehouse: Warehouse, entry: JournalEntry, facts: DataFrame
) -> None:
    staging_folder = OwnFolder.make(entry.folder, _ROWS)
    facts.select(*FACT_COLUMNS).write.parquet(staging_folder.path, mode="append")
    entry.begin()
    _replace(warehouse, entry)
    staging_folder.remove()


def rewrite_partitions(
    warehouse: Warehouse, partitions: list[int], facts: DataFrame
) -> None:
    """Overwrite whole fact table partitions with ``facts``, which may be derived from them."""
    if partitions:
        entry = JournalEntry(
            warehouse.journal.next_folder(), highest_key(warehouse), partitions
        )
        # Without the rebalance, every task would write a file to every partition.
        partitioning = warehouse.partitioning
        _stage_and_replace(
            warehouse,
            entry,
            partitioning.add_to(facts).hint("rebalance", partitioning.column),
        )


def undo_last_load(warehouse: Warehouse) -> bool:
    """Roll back the latest load using the journal: remove its facts, then the lines it added.

    The high-water mark is rolled back too, so the feed can be reloaded; its keys are not reused.
    Returns False without changes if the load is already rolled back. Raises ``ValueError`` if there
    is no load, or if another job has since modified the facts and may depend on the loaded rows.
    """
    recover_interrupted_change(warehouse)
    last_entry = warehouse.journal.last_entry()
    if last_entry and last_entry.is_undo:
        return False
    if (
        not (last_entry and last_entry.is_load)
        or last_entry.partition_versions() != warehouse.partition_versions()
    ):
        raise ValueError("the latest change to the warehouse is not a load")

    in_last_load = F.col(EVENT_KEY_COL).between(
        last_entry.keys.start, last_entry.keys.stop - 1
    )
    partitions = warehouse.partitioning.of(warehouse.facts().filter(in_last_load))
    undo_entry = JournalEntry(
        warehouse.journal.next_folder(),
        highest_key(warehouse),
        partitions,
        is_undo=True,
    )
    remaining_lines = warehouse.lines().join(
        _read_journaled_lines(warehouse, last_entry), LINE_ID_COL, "left_anti"
    )
    remaining_lines.write.parquet((undo_entry.folder / _LINES).path)
    _stage_and_replace(
        warehouse, undo_entry, warehouse.facts(partitions).filter(~in_last_load)
    )
    return True


def recover_interrupted_change(warehouse: Warehouse) -> bool:
    """Complete a change left unfinished by an earlier job, and return whether there was one.

    Its staged rows stay in the journal, because a job deletes only the files it wrote itself.
    """
    entry = warehouse.journal.last_entry()
    if entry is None or entry.is_finished():
        return False
    warehouse.find_partitions()
    if entry.partitions is not None:
        _replace(warehouse, entry)
        return True
    written_facts = warehouse.facts().filter(F.col(EVENT_KEY_COL) > entry.highest_key)
    missing_facts = _staged_rows(warehouse, entry).join(
        written_facts, EVENT_KEY_COL, "left_anti"
    )
    # The join reads the staged rows plus at most the same number of already written rows.
    with bounded_tasks(warehouse.spark, 2 * entry.appended):
        warehouse.append_facts(missing_facts)
    entry.finish(warehouse.partition_versions())
    return True


def _staged_rows(warehouse: Warehouse, entry: JournalEntry) -> DataFrame:
    reader = warehouse.spark.read
    path = (entry.folder / _ROWS).path
    if entry.partitions is None:
        return number_positioned_rows(
            reader.schema(_PLACED_SCHEMA).parquet(path),
            EVENT_KEY_COL,
            entry.highest_key,
        )
    return reader.schema(TABLE_SCHEMAS[FACT_TABLE]).parquet(path)


def _read_journaled_lines(warehouse: Warehouse, entry: JournalEntry) -> DataFrame:
    """Read the lines added by an append, or the lines that remain after a rollback."""
    reader = warehouse.spark.read.schema(TABLE_SCHEMAS[LINE_TABLE])
    return reader.parquet((entry.folder / _LINES).path)
