"""Test that incremental jobs give exact results without rereading old facts after the first run."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from linestate.functions.times import DAY
from linestate.operators.timeline import cycle_durations
from linestate.plans.corrections import compact_heartbeats, merge_late_events
from linestate.plans.derived_tables import (
    correct_cycles,
    store_cycles,
    read_stored_cycles,
)
from linestate.plans.fact_changes import undo_last_load
from linestate.plans.load import LoadRules, load_feed
from linestate.plans.summaries import get_latest_stored_events
from linestate.schema import LINE_ID_COL, REJECT_TABLE, EVENT_TIME_COL
from tests.support import at, make_facts, make_feed, collect_sorted_rows

FIRST_DAY, SECOND_DAY = 20210301, 20210302


def corrupt_partitions(warehouse, partitions):
    """Overwrite partition files with invalid Parquet, so that any job that reads them fails."""
    for file in warehouse.facts(partitions).inputFiles():
        Path(urlparse(file).path).write_bytes(b"not Parquet")


def test_load_with_sequence_check_skips_old_partitions(spark, warehouse, tmp_path):
    warehouse.append_facts(make_facts(spark, a="START@0", b="STOP@5"))
    rules = LoadRules(check_sequence=True)
    load_feed(
        warehouse,
        make_feed(spark, a=f"STOP@{DAY}", c=f"ON@{2 * DAY}"),
        str(tmp_path),
        rules,
    )
    corrupt_partitions(warehouse, [FIRST_DAY, SECOND_DAY])
    second_feed_df = make_feed(
        spark, a=f"STOP@{3 * DAY}", b=f"ON@{3 * DAY}", c=f"STOP@{3 * DAY}"
    )
    load_feed(warehouse, second_feed_df, str(tmp_path), rules)
    rejects = collect_sorted_rows(
        warehouse.table(REJECT_TABLE), LINE_ID_COL, "error_reason"
    )
    assert rejects == [("a", "stop_after_stop"), ("b", "on_after_stop")]


def test_latest_events_reflect_load_rollback_and_late_merge(spark, warehouse, tmp_path):
    warehouse.append_facts(make_facts(spark, a="START@0", b=f"ON@{DAY}"))
    load_feed(warehouse, make_feed(spark, a=f"ON@{2 * DAY}"), str(tmp_path))
    assert collect_sorted_rows(get_latest_stored_events(warehouse)) == [
        ("a", 2, at(2 * DAY)),
        ("b", 2, at(DAY)),
    ]
    undo_last_load(warehouse)
    assert collect_sorted_rows(get_latest_stored_events(warehouse)) == [
        ("a", 1, at(0)),
        ("b", 2, at(DAY)),
    ]
    merge_late_events(warehouse, make_feed(spark, a="STOP@9"))
    assert collect_sorted_rows(get_latest_stored_events(warehouse)) == [
        ("a", 3, at(9)),
        ("b", 2, at(DAY)),
    ]


def test_second_compaction_skips_compacted_partitions(spark, warehouse, tmp_path):
    archive_path = str(tmp_path / "archive")
    quarantine_path = str(tmp_path / "quarantine")
    warehouse.append_facts(
        make_facts(
            spark, a=f"START@0 ON@1 ON@{2 * DAY}", b="STOP@2", c=f"START@3 ON@{DAY}"
        )
    )
    compact_heartbeats(warehouse, at(2 * DAY), archive_path)
    new_timelines = {line: f"ON@{3 * DAY} STOP@{5 * DAY}" for line in "abc"}
    load_feed(warehouse, make_feed(spark, **new_timelines), quarantine_path)

    corrupt_partitions(warehouse, [FIRST_DAY])
    compact_heartbeats(warehouse, at(4 * DAY), archive_path)
    assert collect_sorted_rows(
        spark.read.parquet(archive_path), LINE_ID_COL, EVENT_TIME_COL
    ) == [
        ("a", at(1)),
        ("a", at(2 * DAY)),
        ("a", at(3 * DAY)),
        ("c", at(DAY)),
        ("c", at(3 * DAY)),
    ]


def test_compaction_detects_late_event_in_compacted_partition(
    spark, warehouse, tmp_path
):
    warehouse.append_facts(
        make_facts(spark, a=f"STOP@0 ON@{DAY} STOP@{DAY + 1} START@{DAY + 2}")
    )
    compact_heartbeats(warehouse, at(3 * DAY), str(tmp_path))
    merge_late_events(warehouse, make_feed(spark, a="START@5"))
    compact_heartbeats(warehouse, at(3 * DAY), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), EVENT_TIME_COL) == [
        (at(DAY),)
    ]


def test_corrects_cycles_without_facts_from_earlier_months(spark, tmp_path):
    facts_df = make_facts(
        spark, a="START@0 STOP@5 START@9", b=f"START@1 STOP@{41 * DAY}", c="STOP@2"
    )
    store_cycles(facts_df, str(tmp_path))
    batches = {
        4: make_facts(
            spark, a=f"STOP@{40 * DAY}", b=f"START@{40 * DAY}", d=f"START@{40 * DAY}"
        ),
        5: make_facts(spark, c=f"STOP@{70 * DAY}", d=f"STOP@{70 * DAY}"),
    }
    for month, events_df in batches.items():
        correct_cycles(
            str(tmp_path), facts_df.filter(F.month(EVENT_TIME_COL) >= month), events_df
        )
        facts_df = facts_df.union(events_df)
    assert collect_sorted_rows(
        read_stored_cycles(spark, str(tmp_path))
    ) == collect_sorted_rows(cycle_durations(facts_df))
