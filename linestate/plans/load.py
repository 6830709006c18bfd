"""Load a raw feed: quarantine invalid rows, update the line dimension, then append the facts."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linestate.errors import DUPLICATE_KEY, LINE_TOO_LONG, raise_on_violations
from linestate.functions.lines import is_line_id_too_long
from linestate.functions.times import timestamp_ntz_lit
from linestate.operators.cleaning import (
    ERROR_REASON_COLUMN,
    get_incremental_events,
    get_invalid_rows,
    is_after_high_water_mark,
    is_clean,
    deduplicate_events,
    validate,
)
from linestate.operators.numbering import number_rows
from linestate.operators.timeline import find_sequence_violations
from linestate.plans.fact_changes import appending, recover_interrupted_change
from linestate.plans.summaries import get_latest_stored_events
from linestate.plans.warehouse import Warehouse
from linestate.schema import (
    EVENT_KEY_COL,
    LINE_ID_COL,
    MAX_LINE_ID_LENGTH,
    MAX_STATUS_LENGTH,
    REJECT_TABLE,
    EVENT_TIME_COL,
)
from linestate.session import default_settings
from linestate.sources.csv_files import write_csv
from linestate.sources.database import Database
from linestate.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class LoadRules:
    """Options for deduplication, constraint enforcement and reject handling during a load.

    Attributes:
        precedence: The feed column used to deduplicate rows with the same line and second; the
            lowest value is kept. With None, or on a tie, the lowest status is kept.
        strict: Reject the whole batch on a duplicate key or an over-long line id, instead of
            skipping those rows.
        check_sequence: Record new events that violate the START, ON, STOP sequence in the reject
            table. They are still loaded, so this option does not affect any metric.
        record_rejects: Record invalid rows in the reject table as well as in the quarantine. They
            have no natural key, so reloading a feed records them again, unless both loads use the
            same ``batch_id``.
        fail_fast: Fail a strict load on over-long line ids right after writing the quarantine,
            skipping the second pass over the feed that would also count duplicate keys.
    """

    precedence: str | None = "record_id"
    strict: bool = False
    check_sequence: bool = False
    record_rejects: bool = False
    fail_fast: bool = False


@dataclass(frozen=True)
class LoadCounts:
    """Batch counts by outcome. After a load, every raw row is in exactly one other row count."""

    raw_rows: int
    quarantined_rows: int
    overlong_rows: int = 0
    late_rows: int = 0
    loaded_rows: int = 0
    duplicate_rows: int = 0
    new_lines: int = 0

    @property
    def clean_rows(self) -> int:
        return self.raw_rows - self.quarantined_rows


def _observe_counts(
    validated: DataFrame, observation: Observation, **extra_conditions: Column
) -> DataFrame:
    conditions = {
        "raw_rows": F.lit(True),
        "quarantined_rows": ~is_clean(),
        **extra_conditions,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return validated.observe(observation, *counts)


def validate_feed(feed: DataFrame, quarantine: str) -> LoadCounts:
    """Validate a feed and overwrite the quarantine with its invalid rows, without loading it."""
    observation = Observation()
    write_csv(
        get_invalid_rows(_observe_counts(validate(feed), observation)), quarantine
    )
    return LoadCounts(**observation.get)


def load_dimension(
    warehouse: Warehouse, rows: DataFrame, column: str, table: str
) -> int:
    """Append a column's new distinct values to a dimension, and return the number inserted."""
    values = rows.select(column).dropna().distinct()
    new_values = values.join(warehouse.table(table), column, "left_anti")
    observation = Observation()
    warehouse.append(table, new_values.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


@scratch_scope()
def append_rejects(
    warehouse: Warehouse,
    rows: DataFrame,
    run_time: datetime | None = None,
    batch_id: str | None = None,
) -> None:
    """Append rows that have an ``error_reason`` to the reject table, assigning sequential keys.

    A ``batch_id`` makes this idempotent: retries get the same keys and insert only missing rows.
    """
    rejects = rows.filter(F.col(ERROR_REASON_COLUMN).isNotNull()).select(
        F.substring(LINE_ID_COL, 1, MAX_LINE_ID_LENGTH).alias(LINE_ID_COL),
        F.substring("status_name", 1, MAX_STATUS_LENGTH).alias("status_name"),
        EVENT_TIME_COL,
        ERROR_REASON_COLUMN,
        timestamp_ntz_lit((run_time or datetime.now()).replace(microsecond=0)).alias(
            "rejection_timestamp"
        ),
    )
    stored_keys = warehouse.table(REJECT_TABLE).select("reject_key")
    max_key = stored_keys.agg(F.max("reject_key")).first()[0] or 0
    if batch_id is None:
        warehouse.append(
            REJECT_TABLE, number_rows(rejects, "reject_key", after=max_key)
        )
        return
    batches_folder = warehouse.folder / "_reject_batches"
    if batches_folder.read_note(batch_id) is None:
        batches_folder.write_note(batch_id, str(max_key))
    key_offset = int(batches_folder.read_note(batch_id))
    keyed_rejects = number_rows(
        rejects,
        "reject_key",
        [EVENT_TIME_COL, LINE_ID_COL, "status_name", ERROR_REASON_COLUMN],
        key_offset,
    )
    written_keys = stored_keys.filter(F.col("reject_key") > key_offset)
    warehouse.append(
        REJECT_TABLE, keyed_rejects.join(written_keys, "reject_key", "left_anti")
    )


def _record_out_of_order(
    warehouse: Warehouse, new_events: DataFrame, run_time: datetime | None
) -> None:
    """Record sequence violations in new events, continuing from each line's latest stored event."""
    violations = find_sequence_violations(
        get_latest_stored_events(warehouse).unionByName(new_events)
    )
    reason = F.lower(F.concat_ws("_after_", "status_name", "previous_status"))
    # An attempt that failed before committing may have recorded them already.
    new_violations = violations.withColumn(ERROR_REASON_COLUMN, reason).join(
        warehouse.table(REJECT_TABLE),
        [LINE_ID_COL, EVENT_TIME_COL, ERROR_REASON_COLUMN],
        "left_anti",
    )
    append_rejects(warehouse, new_violations, run_time)


class _ScreenedBatch(NamedTuple):
    counts: LoadCounts
    mark: int | None
    invalid: DataFrame
    late_lines: DataFrame
    new: DataFrame


def _materialize_validation_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize invalid rows and the line ids of clean rows as separately readable partitions."""
    invalid_row = F.when(~is_clean(), F.struct("*")).alias("row")
    projected = rows.select(LINE_ID_COL, invalid_row, is_clean().alias("is_clean"))
    # A task falls back to sorting by partition once it has this many files open. It needs only two.
    with default_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        partitioned = materialize(projected, "aside", partition_by="is_clean")
    return partitioned.filter("NOT is_clean").select("row.*"), partitioned.filter(
        "is_clean"
    ).select(LINE_ID_COL)


def _screen_feed(
    validated: DataFrame,
    high_water_mark: int | None,
    quarantine: str,
    keep_invalid: bool = False,
) -> _ScreenedBatch:
    """Classify a feed's rows by load outcome and quarantine the invalid ones.

    One pass over the feed counts its rows and splits off those that cannot be loaded. Reading the
    new events takes a second pass, unless there are none. All new events count as loaded until
    ``_finalize_counts`` subtracts the duplicates.
    """
    is_loadable = is_clean() & ~is_line_id_too_long()
    observation = Observation()
    is_late = is_loadable & ~is_after_high_water_mark(high_water_mark)
    observed = _observe_counts(
        validated,
        observation,
        overlong_rows=is_clean() & is_line_id_too_long(),
        late_rows=is_late,
        loaded_rows=is_loadable & is_after_high_water_mark(high_water_mark),
    )
    if high_water_mark is None and not keep_invalid:
        invalid_rows = observed.filter(~is_clean())
        late_lines = validated.select(LINE_ID_COL).limit(0)
    else:
        invalid_rows, late_lines = _materialize_validation_split(
            observed.filter(is_late | ~is_clean())
        )
    write_csv(get_invalid_rows(invalid_rows), quarantine)
    counts = LoadCounts(**observation.get)
    new_events = get_incremental_events(validated, high_water_mark).filter(
        F.lit(counts.loaded_rows > 0)
    )
    return _ScreenedBatch(counts, high_water_mark, invalid_rows, late_lines, new_events)


def _raise_on_batch_violations(batch: _ScreenedBatch, duplicate_count: int = 0) -> None:
    violations = {
        LINE_TOO_LONG: batch.counts.overlong_rows,
        DUPLICATE_KEY: duplicate_count,
    }
    raise_on_violations(violations, batch.counts.raw_rows, batch.mark)


def _finalize_counts(
    batch: _ScreenedBatch, distinct_count: int, strict: bool
) -> LoadCounts:
    """Adjust the counts for duplicates. In strict mode, raise on duplicates or over-long ids."""
    duplicate_count = batch.counts.loaded_rows - distinct_count
    if strict:
        _raise_on_batch_violations(batch, duplicate_count)
    return replace(
        batch.counts, loaded_rows=distinct_count, duplicate_rows=duplicate_count
    )


@scratch_scope()
def load_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    quarantine: str,
    rules: LoadRules = LoadRules(),
    run_time: datetime | None = None,
    batch_id: str | None = None,
) -> LoadCounts:
    """Incrementally load the events of a feed that are after the high-water mark.

    The high-water mark is global across lines, so reloading a feed is idempotent. An event at or
    before the mark is counted as late and skipped, but its line is still added to the dimension. To
    load such events, use ``corrections.merge_late_events``. The feed is read at most twice.
    """
    validated = validate(feed)
    recover_interrupted_change(warehouse)
    batch = _screen_feed(
        validated, warehouse.high_water_mark(), quarantine, rules.record_rejects
    )

    events = deduplicate_events(batch.new, rules.precedence)
    if rules.strict and rules.fail_fast:
        _raise_on_batch_violations(batch)
    with appending(
        warehouse, events, is_load=True, source_rows=batch.counts.loaded_rows
    ) as staged:
        counts = _finalize_counts(batch, len(staged.keys), rules.strict)
        new_line_count = staged.add_lines(
            staged.events.select(LINE_ID_COL).union(batch.late_lines)
        )
        if rules.record_rejects:
            append_rejects(warehouse, batch.invalid, run_time, batch_id)
        if rules.check_sequence and staged.keys:
            _record_out_of_order(warehouse, staged.events, run_time)
    if rules.check_sequence and staged.keys:
        # Refresh the summary now so the next batch need not rescan the partitions just written.
        get_latest_stored_events(warehouse)
    return replace(counts, new_lines=new_line_count)


@scratch_scope()
def load_into_database(
    database: Database, feed: DataFrame, quarantine: str, rules: LoadRules = LoadRules()
) -> LoadCounts:
    """Load a feed like ``load_feed``, but into a relational star schema with no reject table."""
    if rules.check_sequence or rules.record_rejects:
        raise ValueError("a relational database has no reject table to record rows in")
    batch = _screen_feed(validate(feed), database.high_water_mark(), quarantine)
    events = deduplicate_events(batch.new, rules.precedence)
    facts = number_rows(
        events,
        EVENT_KEY_COL,
        [EVENT_TIME_COL, LINE_ID_COL],
        after=database.highest_key(),
    )
    counts = _finalize_counts(batch, facts.count(), rules.strict)

    lines = facts.select(LINE_ID_COL).union(batch.late_lines).distinct()
    new_lines = materialize(
        lines.join(database.lines(), LINE_ID_COL, "left_anti"), "lines"
    )
    database.append_lines(new_lines)
    database.append_facts(facts)
    return replace(counts, new_lines=new_lines.count())
