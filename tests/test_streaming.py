"""Test that streaming jobs publish after each micro-batch and are idempotent on replay."""

from functools import partial

import pytest

from linestate.operators.totals import DOWN, UP
from linestate.plans.load import LoadRules
from linestate.schema import EVENT_KEY_COL, LINE_ID_COL, REJECT_TABLE, EVENT_TIME_COL
from linestate.sources.scratch import materialize
from linestate.sources.snapshots import SnapshotTable
from linestate.streaming import events, feed, sinks
from linestate.streaming.inbox import run_available_now, read_inbox
from linestate.streaming.sinks import read_batches
from tests.support import at, make_facts, make_feed, read_text, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that processes a batch, deletes its checkpoint commits and replays it."""
    inbox = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "checkpoint"

    def get_commit_files():
        return set(checkpoint_dir.rglob("commits/*"))

    def run(job, schema):
        writers = job(read_inbox(spark, inbox, schema), checkpoint=str(checkpoint_dir))
        run_available_now(*(writers if isinstance(writers, list) else [writers]))

    def process_and_replay(job, batch_df):
        batch_df.write.parquet(inbox, mode="append")
        previous_commits = get_commit_files()
        run(job, batch_df.schema)
        assert get_commit_files() - previous_commits
        for commit in get_commit_files() - previous_commits:
            commit.unlink()
        run(job, batch_df.schema)

    return process_and_replay


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_streaming_load_is_idempotent(spark, deliver, warehouse, output):
    job = partial(feed.load_continuously, warehouse=warehouse, quarantine=output)
    deliver(job, make_feed(spark, a="START@0 IDLE@1"))
    deliver(job, make_feed(spark, a="ON@0 STOP@9 BUSY@2"))
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL, EVENT_TIME_COL) == [
        (1, at(0)),
        (2, at(9)),
    ]
    assert read_text(f"{output}/batch=0").count("IDLE") == 1
    assert read_text(f"{output}/batch=1").count("BUSY") == 1


def test_rejects_are_written_once_with_unique_keys(spark, deliver, warehouse, output):
    rules = LoadRules(record_rejects=True)
    job = partial(
        feed.load_continuously, warehouse=warehouse, quarantine=output, rules=rules
    )
    for timeline in ("START@0 IDLE@1 IDLE@1", "BUSY@2", "STOP@9 OFF@3"):
        deliver(job, make_feed(spark, a=timeline))
    rejects = collect_sorted_rows(
        warehouse.table(REJECT_TABLE), "reject_key", "status_name"
    )
    assert rejects == [(1, "IDLE"), (2, "IDLE"), (3, "BUSY"), (4, "OFF")]


def test_routes_rows_by_validity(spark, deliver, output):
    job = partial(
        feed.route_by_validity, clean=f"{output}/ok", quarantine=f"{output}/bad"
    )
    deliver(job, make_feed(spark, a="START@0 START@0 IDLE@1"))
    assert collect_sorted_rows(spark.read.parquet(f"{output}/ok"), EVENT_TIME_COL) == [
        (at(0),),
        (at(0),),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/bad"), "status_name") == [
        ("IDLE",)
    ]


def test_deduplication(spark, deliver, output):
    job = partial(feed.deduplicate, output=output)
    deliver(job, make_feed(spark, a="ON@0 ON@0.3 ON@99000000"))
    deliver(job, make_feed(spark, a="ON@0 STOP@0"))
    rows = collect_sorted_rows(spark.read.parquet(output), EVENT_TIME_COL, "status_id")
    assert rows == [(at(0), 2), (at(0), 3), (at(99_000_000), 2)]


def test_late_event_does_not_overwrite_latest_status(spark, deliver, output):
    status_table = SnapshotTable(spark, output)
    job = partial(feed.status_board, board=status_table)
    deliver(job, make_feed(spark, a="STOP@50 ON@50"))
    assert collect_sorted_rows(status_table.read()) == [
        ("a", "STOP", at(50), None, at(50))
    ]
    deliver(job, make_feed(spark, a="START@0"))
    assert collect_sorted_rows(status_table.read()) == [
        ("a", "STOP", at(50), at(0), at(50))
    ]


def test_status_board_upserts_only_changed_lines(spark, deliver, output, monkeypatch):
    status_table = SnapshotTable(spark, output)
    upserted_keys = set()

    def materialize_and_capture_keys(df, purpose):
        materialized_df = materialize(df, purpose)
        upserted_keys.update(collect_sorted_rows(materialized_df, LINE_ID_COL))
        return materialized_df

    job = partial(feed.status_board, board=status_table)
    deliver(job, make_feed(spark, a="ON@0", b="ON@0"))
    monkeypatch.setattr(sinks, "materialize", materialize_and_capture_keys)
    deliver(job, make_feed(spark, b="STOP@5"))
    assert upserted_keys == {("b",)}
    assert collect_sorted_rows(status_table.read(), LINE_ID_COL, "status_name") == [
        ("a", "ON"),
        ("b", "STOP"),
    ]


def test_late_event_updates_window_counts(spark, deliver, output):
    counts = SnapshotTable(spark, output)
    job = partial(feed.status_windows, counts=counts)
    deliver(job, make_feed(spark, a="START@0 ON@899.5"))
    deliver(job, make_feed(spark, a="STOP@899"))
    assert collect_sorted_rows(counts.read()) == [(at(0), 1, 0, 1), (at(900), 0, 1, 0)]


def test_running_totals(spark, deliver, output):
    totals = SnapshotTable(spark, output)
    job = partial(feed.running_totals, totals=totals)
    deliver(job, make_feed(spark, a="START@0 STOP@100", b="ON@0"))
    assert collect_sorted_rows(totals.read(), LINE_ID_COL, UP, DOWN) == [
        ("a", 100, 0),
        ("b", 0, 0),
    ]
    deliver(job, make_feed(spark, a="ON@50 START@130", b="ON@50"))
    assert collect_sorted_rows(totals.read(), LINE_ID_COL, UP, DOWN) == [
        ("a", 100, 30),
        ("b", 50, 0),
    ]


def test_cycle_stays_open_across_batches(spark, deliver, output):
    job = partial(events.completed_cycles, output=output)
    deliver(job, make_facts(spark, a="START@0"))
    deliver(job, make_facts(spark, a="ON@10"))
    assert read_batches(spark, output).isEmpty()
    deliver(job, make_facts(spark, a="STOP@9000000"))
    assert collect_sorted_rows(read_batches(spark, output)) == [
        ("a", at(0), at(9_000_000), 9_000_000)
    ]


def test_timeout_alert_fires_without_new_events_from_affected_line(
    spark, deliver, output
):
    job = partial(events.silence_alerts, output=output)
    deliver(job, make_facts(spark, a="ON@0", stopped="STOP@0", b="STOP@1200"))
    assert read_batches(spark, output).isEmpty()
    deliver(job, make_facts(spark, b="STOP@1201"))
    expected_alert = ("a", at(0), "ON", at(1200))
    assert collect_sorted_rows(read_batches(spark, output)) == [expected_alert]
    deliver(job, make_facts(spark, a="ON@5000"))
    assert collect_sorted_rows(read_batches(spark, output)) == [expected_alert]
