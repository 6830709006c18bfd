"""Tests for warehouse loads and corrections: persistence, constraint enforcement and crash recovery."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from linestate.errors import ConstraintError
from linestate.operators import timeline, totals
from linestate.operators.cleaning import clean_events, deduplicate_events
from linestate.plans.corrections import (
    apply_corrections,
    compact_heartbeats,
    merge_late_events,
)
from linestate.plans.derived_tables import (
    correct_cycles,
    refresh_totals,
    store_cycles,
    read_stored_cycles,
)
from linestate.plans.fact_changes import (
    appending,
    recover_interrupted_change,
    undo_last_load,
)
from linestate.plans.load import LoadCounts, LoadRules, load_feed
from linestate.plans.strict_load import load_until_accepted
from linestate.plans.warehouse import BY_DAY, BY_MONTH, Warehouse
from linestate.queries import loads
from linestate.queries.workspace import (
    create_empty_warehouse,
    create_populated_warehouse,
)
from linestate.schema import (
    EVENT_KEY_COL,
    LINE_ID_COL,
    LINE_TABLE,
    REJECT_TABLE,
    STATUS_ID_COL,
    EVENT_TIME_COL,
)
from linestate.sources.daily_files import export_by_date, read_export
from linestate.sources.snapshots import SnapshotTable
from linestate.sources.tables import read_facts, read_feed, read_statuses
from tests.support import (
    assert_same_rows,
    at,
    make_facts,
    make_feed,
    make_table_df,
    make_raw_feed,
    read_text,
    collect_sorted_rows,
)

APRIL, MAY, JUNE = 3_000_000, 6_000_000, 9_000_000


class SimulatedCrash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a partial write by storing only STOP facts and then raising."""

    def append_facts(self, facts_df):
        super().append_facts(facts_df.filter("status_id = 3"))
        raise SimulatedCrash

    def replace_facts(self, partitions, facts_df):
        super().replace_facts(partitions, facts_df.filter("status_id = 3"))
        raise SimulatedCrash


def make_crashing_warehouse(warehouse):
    return CrashingWarehouse(warehouse.spark, warehouse.database, warehouse.folder.path)


def reopen_warehouse(warehouse):
    """Reopen the warehouse files under a new database name to simulate a restart with an empty catalog."""
    reopened = Warehouse(
        warehouse.spark, f"{warehouse.database}_again", warehouse.folder.path
    )
    reopened.set_up(define_views=False)
    return reopened


def populate_warehouse(warehouse, **timelines):
    facts_df = make_facts(warehouse.spark, **timelines)
    warehouse.append(LINE_TABLE, facts_df.select(LINE_ID_COL).distinct())
    warehouse.append_facts(facts_df)
    return facts_df


def test_incremental_load_uses_global_watermark(spark, warehouse, tmp_path):
    load_feed(warehouse, make_feed(spark, a="ON@100 START@0"), str(tmp_path))
    second_feed_df = make_feed(
        spark, a="ON@50 ON@100 STOP@200.4 ON@200", b="START@100", elevenchars="ON@300"
    )
    counts = load_feed(warehouse, second_feed_df, str(tmp_path))
    assert counts == LoadCounts(
        6, 0, overlong_rows=1, late_rows=3, loaded_rows=1, duplicate_rows=1, new_lines=1
    )
    assert load_feed(warehouse, second_feed_df, str(tmp_path)).loaded_rows == 0
    assert collect_sorted_rows(warehouse.facts()) == [
        (1, "a", 1, at(0)),
        (2, "a", 2, at(100)),
        (3, "a", 3, at(200)),
    ]
    assert collect_sorted_rows(warehouse.lines()) == [("a",), ("b",)]


def test_valid_feed_clears_quarantine(spark, warehouse, tmp_path):
    load_feed(
        warehouse,
        make_feed(spark, a="IDLE@0"),
        str(tmp_path),
        LoadRules(record_rejects=True),
    )
    assert "invalid_status" in read_text(tmp_path)
    load_feed(warehouse, make_feed(spark, a="ON@1"), str(tmp_path))
    assert "invalid_status" not in read_text(tmp_path)
    assert collect_sorted_rows(
        warehouse.table(REJECT_TABLE), "reject_key", "status_name"
    ) == [(1, "IDLE")]


def test_load_does_not_overwrite_folder_with_unrelated_files(
    spark, warehouse, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        load_feed(warehouse, make_feed(spark, a="ON@1"), str(tmp_path))
    assert (tmp_path / "notes.txt").exists() and warehouse.facts().isEmpty()


def test_setup_rejects_conflicting_database_location(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, "taken", str(tmp_path / "100% né here")).set_up(
            define_views=False
        )
    with pytest.raises(ValueError, match="is kept in"):
        Warehouse(spark, "taken", str(tmp_path / "there")).set_up(reset_tables=True)


@pytest.mark.parametrize(
    "timelines", [{"a": "ON@0 ON@0.2"}, {"a": "ON@0", "elevenchars": "ON@1"}]
)
def test_strict_load_rejects_entire_batch(spark, warehouse, tmp_path, timelines):
    with pytest.raises(ConstraintError):
        load_feed(
            warehouse,
            make_feed(spark, **timelines),
            str(tmp_path),
            LoadRules(strict=True),
        )
    assert not recover_interrupted_change(warehouse)
    assert warehouse.facts().isEmpty() and warehouse.lines().isEmpty()


@pytest.mark.parametrize(
    ("row", "violation"),
    [
        ((0, None, 1, at(1)), "null_line_id"),
        ((0, "elevenchars", 1, at(1)), "line_id_too_long"),
        ((0, "a", None, at(1)), "null_status_id"),
        ((0, "a", 1, None), "null_event_time"),
        ((0, "a", 4, at(1)), "unknown_status"),
        ((0, "a", 1, at(1.5)), "fractional_time"),
        ((0, "a", 3, at(0)), "duplicate_key"),
    ],
)
def test_staging_enforces_constraints(spark, warehouse, row, violation):
    events_df = make_table_df(spark, "fact_process_events", [(0, "a", 1, at(0)), row])
    with pytest.raises(ConstraintError, match=violation), appending(
        warehouse, events_df
    ):
        pytest.fail("the batch was staged")
    assert warehouse.facts().isEmpty()


def test_task_retries_do_not_affect_counts_or_facts(spark, awkward_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    feed_df = read_feed(spark, awkward_dir)
    rules = LoadRules(record_rejects=True)
    results = []
    for input_df in (
        feed_df,
        feed_df.repartition(3).mapInArrow(fail_on_first_attempt, feed_df.schema),
    ):
        warehouse = create_populated_warehouse(spark, awkward_dir)
        counts = load_feed(warehouse, input_df, str(tmp_path), rules)
        reject_keys = collect_sorted_rows(warehouse.table(REJECT_TABLE), "reject_key")
        results.append((counts, collect_sorted_rows(warehouse.facts()), reject_keys))
    assert results[0] == results[1]


def test_interrupted_load_is_recovered_before_next_load(spark, warehouse, tmp_path):
    populate_warehouse(warehouse, a="START@0")
    feed_df = make_feed(spark, a=f"START@5 STOP@{APRIL}", b="ON@7")
    rules = LoadRules(check_sequence=True)
    with pytest.raises(SimulatedCrash):
        load_feed(make_crashing_warehouse(warehouse), feed_df, str(tmp_path), rules)
    assert warehouse.facts().count() == 2

    warehouse = reopen_warehouse(warehouse)
    load_feed(warehouse, make_feed(spark, c=f"ON@{MAY}"), str(tmp_path), rules)
    load_feed(warehouse, feed_df, str(tmp_path), rules)
    event_times = [at(0), at(5), at(7), at(APRIL), at(MAY)]
    assert collect_sorted_rows(
        warehouse.facts(), EVENT_KEY_COL, EVENT_TIME_COL
    ) == list(enumerate(event_times, start=1))
    assert collect_sorted_rows(warehouse.lines()) == [("a",), ("b",), ("c",)]
    assert collect_sorted_rows(warehouse.table(REJECT_TABLE), "error_reason") == [
        ("start_after_start",)
    ]


def test_reset_discards_interrupted_load_and_restarts_surrogate_keys(
    spark, warehouse, tmp_path
):
    load_feed(warehouse, make_feed(spark, a="START@0 ON@1"), str(tmp_path))
    with pytest.raises(SimulatedCrash):
        load_feed(
            make_crashing_warehouse(warehouse),
            make_feed(spark, a=f"ON@2 STOP@{APRIL}"),
            str(tmp_path),
        )
    warehouse.set_up(reset_tables=True)
    warehouse = reopen_warehouse(warehouse)
    load_feed(warehouse, make_feed(spark, b="ON@0"), str(tmp_path))
    assert collect_sorted_rows(warehouse.facts()) == [(1, "b", 2, at(0))]
    assert collect_sorted_rows(warehouse.statuses()) == [
        (1, "START"),
        (2, "ON"),
        (3, "STOP"),
    ]


def test_views_match_operators_and_reflect_later_loads(spark, awkward_dir, tmp_path):
    warehouse = create_populated_warehouse(spark, awkward_dir)
    warehouse.define_views()
    warehouse.row_counts()
    load_feed(warehouse, read_feed(spark, awkward_dir), str(tmp_path))
    facts_df = warehouse.facts()
    expected = {
        "cycle_pairs": timeline.cycle_pairs(facts_df),
        "cycle_durations": timeline.cycle_durations(facts_df),
        "event_sequences": timeline.event_sequences(
            facts_df, read_statuses(spark, awkward_dir)
        ),
        "line_uptime_downtime": totals.line_uptime_downtime(facts_df),
    }
    for view_name, expected_df in expected.items():
        assert warehouse.table(view_name).dtypes == expected_df.dtypes
        assert_same_rows(warehouse.table(view_name).collect(), expected_df.collect())


def test_late_event_merge_is_idempotent_and_insert_only(spark, warehouse):
    populate_warehouse(warehouse, a="START@0 STOP@100")
    feed_df = make_feed(spark, a="ON@50 ON@100", b="ON@1")
    assert merge_late_events(warehouse, feed_df) == range(3, 5)
    assert not merge_late_events(warehouse, feed_df)
    assert collect_sorted_rows(warehouse.facts(), LINE_ID_COL, STATUS_ID_COL) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 2),
    ]
    assert collect_sorted_rows(warehouse.lines()) == [("a",), ("b",)]


@pytest.mark.parametrize(("layout", "first"), [(BY_MONTH, 202103), (BY_DAY, 20210301)])
def test_corrections_rewrite_only_affected_partitions(spark, tmp_path, layout, first):
    warehouse = create_empty_warehouse(spark, layout)
    populate_warehouse(warehouse, a=f"START@0 ON@{APRIL}")
    (first_partition_file,) = warehouse.facts([first]).inputFiles()
    corrections_df = make_facts(
        spark, a=f"START@0 STOP@{APRIL} ON@{MAY}", unknown="ON@0"
    )

    changes_df = apply_corrections(warehouse, corrections_df, str(tmp_path))
    assert collect_sorted_rows(changes_df, EVENT_TIME_COL, "outcome") == [
        (at(APRIL), "updated"),
        (at(MAY), "inserted"),
    ]
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL, STATUS_ID_COL) == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert warehouse.facts([first]).inputFiles() == [first_partition_file]
    assert reopen_warehouse(warehouse).partitioning == layout
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "error_reason") == [
        ("unknown_line",)
    ]
    assert apply_corrections(warehouse, corrections_df, str(tmp_path)).isEmpty()


def test_single_correction_preserves_files_in_other_daily_partitions(
    spark, warehouse, tmp_path
):
    populate_warehouse(warehouse, a="START@0 ON@90000 ON@180000")
    files_before = set(warehouse.facts().inputFiles())
    apply_corrections(warehouse, make_facts(spark, a="STOP@90000"), str(tmp_path))
    (replaced_file,) = files_before - set(warehouse.facts().inputFiles())
    assert "event_day=20210302" in replaced_file


def test_interrupted_correction_recovers_without_data_loss(spark, warehouse, tmp_path):
    populate_warehouse(warehouse, a="START@0 ON@10 ON@20")
    with pytest.raises(SimulatedCrash):
        apply_corrections(
            make_crashing_warehouse(warehouse),
            make_facts(spark, a="STOP@20"),
            str(tmp_path),
        )
    warehouse = reopen_warehouse(warehouse)
    assert recover_interrupted_change(warehouse)
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL, STATUS_ID_COL) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_compaction_handles_emptied_partition_and_recovers_from_crash(
    spark, warehouse, tmp_path
):
    original_df = populate_warehouse(
        warehouse,
        b="ON@0 STOP@1 ON@2 ON@3",
        a=f"START@0 ON@{JUNE} STOP@{JUNE + 9} ON@{APRIL}",
    )
    archive_path = str(tmp_path / "archive")
    with pytest.raises(SimulatedCrash):
        compact_heartbeats(make_crashing_warehouse(warehouse), at(MAY), archive_path)
    compact_heartbeats(warehouse, at(MAY), archive_path)

    archived_df = spark.read.parquet(archive_path).select(*original_df.columns)
    assert collect_sorted_rows(archived_df) == [(8, "a", 2, at(APRIL))]
    assert collect_sorted_rows(
        warehouse.facts().union(archived_df)
    ) == collect_sorted_rows(original_df)
    for metric_fn in (totals.line_uptime_downtime, timeline.cycle_durations):
        assert collect_sorted_rows(metric_fn(warehouse.facts())) == collect_sorted_rows(
            metric_fn(original_df)
        )
    assert merge_late_events(warehouse, make_feed(spark, c="ON@0")) == range(9, 10)


def test_refreshed_totals_match_full_recompute(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(
        totals.compute_line_totals(make_facts(spark, a="START@0", b="STOP@1"))
    )
    for batch in (
        {"a": "ON@9 STOP@20"},
        {"a": "STOP@20", "c": "ON@5"},
        {"b": f"STOP@{MAY}"},
    ) * 2:
        refresh_totals(table, make_facts(spark, **batch))
    all_facts_df = make_facts(spark, a="START@0 ON@9 STOP@20", b=f"STOP@1 STOP@{MAY}")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        totals.compute_line_totals(all_facts_df)
    )


def test_corrected_cycles_match_full_recompute(spark, awkward_dir, tmp_path):
    facts_df = read_facts(spark, awkward_dir).drop(EVENT_KEY_COL)
    events_df = deduplicate_events(clean_events(read_feed(spark, awkward_dir)))
    merged_df = facts_df.unionByName(
        events_df.join(facts_df, [LINE_ID_COL, EVENT_TIME_COL], "left_anti")
    )
    folder = str(tmp_path)
    store_cycles(facts_df, folder)
    for _ in range(2):
        correct_cycles(folder, facts_df, events_df)
        assert collect_sorted_rows(
            read_stored_cycles(spark, folder)
        ) == collect_sorted_rows(timeline.cycle_durations(merged_df))


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.publish(spark.range(2).filter(F.raise_error("disk full").cast("boolean")))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_export_overwrites_only_affected_date_partitions(spark, tmp_path):
    facts_df = make_facts(spark, b="ON@9 ON@1 ON@90000", a="ON@5 ON@2")
    export_by_date(facts_df, str(tmp_path))
    (first_day_file,) = Path(tmp_path, "event_date=2021-03-01").glob("part-*")
    export_by_date(make_facts(spark, c="STOP@90001"), str(tmp_path))

    first_day_rows = (
        spark.read.parquet(str(first_day_file))
        .select(LINE_ID_COL, EVENT_TIME_COL)
        .collect()
    )
    assert first_day_rows == [("a", at(2)), ("a", at(5)), ("b", at(1)), ("b", at(9))]
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path)), LINE_ID_COL, EVENT_TIME_COL
    ) == [*first_day_rows, ("c", at(90001))]


def test_load_is_idempotent_when_timestamp_rounds_past_year_9999(
    spark, warehouse, tmp_path
):
    feed_df = make_raw_feed(spark, [("a", "ON", "9999-12-31T23:59:59.9999999")])
    assert [
        load_feed(warehouse, feed_df, str(tmp_path)).loaded_rows for _ in range(2)
    ] == [1, 0]
    assert not merge_late_events(warehouse, feed_df)


def test_load_scans_feed_at_most_twice(spark, warehouse, tmp_path):
    populate_warehouse(warehouse, a="START@10")
    feed_df = make_feed(spark, a="ON@20 IDLE@21", b="ON@5")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rules = LoadRules(check_sequence=True, record_rejects=True)
    counts = load_feed(
        warehouse, feed_df.mapInArrow(count_rows, feed_df.schema), str(tmp_path), rules
    )
    assert counts == LoadCounts(3, 1, late_rows=1, loaded_rows=1, new_lines=1)
    assert rows_read.value == 2 * 3


def test_rejected_attempts_leave_fact_and_line_tables_unchanged(
    spark, warehouse, tmp_path
):
    populate_warehouse(warehouse, a="START@10")
    feed_df = make_feed(
        spark, a="ON@5 ON@5 IDLE@6", b="STOP@20 ON@20.1 ON@20", elevenchars="ON@1"
    )
    attempt_results = [
        (
            *outcome,
            warehouse.lines().count(),
            collect_sorted_rows(warehouse.facts(), STATUS_ID_COL),
        )
        for outcome in load_until_accepted(warehouse, feed_df, str(tmp_path))
        if "IDLE" in read_text(tmp_path)
    ]
    assert attempt_results == [
        ("line_too_long", 1, 1, [(1,)]),
        ("duplicate_key", 2, 1, [(1,)]),
        ("accepted", 0, 2, [(1,), (3,)]),
    ]


def test_undo_recovers_from_crash_and_rolls_back_watermark(spark, warehouse, tmp_path):
    load_feed(warehouse, make_feed(spark, a="START@0 ON@10"), str(tmp_path))
    state_before = collect_sorted_rows(warehouse.facts()), collect_sorted_rows(
        warehouse.lines()
    )
    load_feed(
        warehouse,
        make_feed(spark, a="ON@20", fast=f"ON@{MAY}", late="ON@1"),
        str(tmp_path),
    )
    with pytest.raises(SimulatedCrash):
        undo_last_load(make_crashing_warehouse(warehouse))

    warehouse = reopen_warehouse(warehouse)
    for _ in range(2):
        assert not undo_last_load(warehouse)
        assert (
            collect_sorted_rows(warehouse.facts()),
            collect_sorted_rows(warehouse.lines()),
        ) == state_before
    assert (
        load_feed(warehouse, make_feed(spark, a="ON@20"), str(tmp_path)).loaded_rows
        == 1
    )
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL) == [(1,), (2,), (5,)]


def test_undo_fails_when_last_change_is_not_a_load(spark, warehouse, tmp_path):
    load_feed(warehouse, make_feed(spark, a="ON@10"), str(tmp_path))
    merge_late_events(warehouse, make_feed(spark, a="START@0"))
    with pytest.raises(ValueError, match="not a load"):
        undo_last_load(warehouse)


def test_query_removes_temporary_database_from_catalog(spark, awkward_dir):
    databases_before = collect_sorted_rows(spark.sql("SHOW DATABASES"))
    facts_df = loads.initial_load(spark, awkward_dir)
    assert collect_sorted_rows(spark.sql("SHOW DATABASES")) == databases_before
    assert not facts_df.isEmpty()
