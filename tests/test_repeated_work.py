"""Test that loads avoid redundant work and still handle edge cases. All feeds are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linestate.errors import ConstraintError
from linestate.operators.cleaning import get_max_epoch_seconds
from linestate.plans import fact_changes, load
from linestate.plans.load import LoadCounts, LoadRules, load_feed
from linestate.plans.strict_load import (
    load_until_accepted,
    drop_overlong_line_ids,
    deduplicate_feed,
)
from linestate.schema import EVENT_KEY_COL, LINE_ID_COL, STATUS_ID_COL
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at,
    make_facts,
    make_feed,
    make_table_df,
    make_raw_feed,
    read_text,
    collect_sorted_rows,
)
from tests.test_warehouse import SimulatedCrash, make_crashing_warehouse


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_rejected_load_attempts_avoid_redundant_feed_scans(spark, warehouse, tmp_path):
    feed_df, rows_read = with_read_counter(
        make_feed(spark, a="ON@1 STOP@1 IDLE@2", elevenchars="ON@3")
    )
    cumulative_scans = [
        (*verdict, rows_read.value / 4)
        for verdict in load_until_accepted(warehouse, feed_df, str(tmp_path))
        if "IDLE" in read_text(tmp_path)
    ]
    assert cumulative_scans == [
        ("line_too_long", 1, 1),
        ("duplicate_key", 1, 3),
        ("accepted", 0, 5),
    ]
    assert collect_sorted_rows(warehouse.facts(), LINE_ID_COL, STATUS_ID_COL) == [
        ("a", 2)
    ]


def test_strict_load_reports_all_constraint_violations_by_default(
    spark, warehouse, tmp_path
):
    feed_df = make_feed(spark, a="ON@1 STOP@1 ON@1", elevenchars="ON@3")
    with pytest.raises(ConstraintError) as exc_info:
        load_feed(warehouse, feed_df, str(tmp_path), LoadRules(strict=True))
    assert exc_info.value.violations == {"line_too_long": 1, "duplicate_key": 2}


def test_corrections_remove_only_rows_violating_constraints(spark, many_partitions):
    def build_feed(rows):
        return make_table_df(
            spark,
            "raw_status_events",
            [(record_id, 1, BASE_TIME, *row) for record_id, *row in rows],
        )

    late_ts = at(0).isoformat()
    new_ts = at(20).isoformat()
    invalid_rows = [
        (1, None, "ON", new_ts),
        (2, "", "ON", new_ts),
        (3, "elevenchars", None, new_ts),
        (4, "elevenchars", "ON", None),
        (5, "elevenchars", "ON", "soon"),
    ]
    passthrough_rows = [*invalid_rows, (6, "a", "ON", late_ts)] * 2
    retained_rows = [
        (7, "a", "STOP", at(20.4).isoformat(), "note"),
        (9, "b", "START", new_ts),
    ]
    duplicate_rows = [
        *retained_rows,
        (8, "a", "ON", new_ts),
        (None, "a", "START", new_ts),
        (9, "b", "ON", new_ts),
    ]
    overlong_id_rows = [
        (10, "elevenchars", "ON", late_ts),
        (11, "elevenchars", "ON", new_ts),
    ]

    filtered_df = drop_overlong_line_ids(
        build_feed(overlong_id_rows + duplicate_rows + passthrough_rows + retained_rows)
    )
    assert_same_rows(
        filtered_df.collect(),
        build_feed(duplicate_rows + passthrough_rows + retained_rows).collect(),
    )
    high_watermark = get_max_epoch_seconds(make_facts(spark, a="ON@10"))
    deduplicated_df = deduplicate_feed(filtered_df, high_watermark, "record_id")
    assert_same_rows(
        deduplicated_df.collect(),
        build_feed(passthrough_rows + retained_rows).collect(),
    )
    assert deduplicate_feed(
        drop_overlong_line_ids(build_feed([])), None, "record_id"
    ).isEmpty()


def test_feed_is_partially_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(100, numPartitions=4).select(
        F.col("id").alias("record_id"),
        F.concat(F.lit("line"), F.col("id") % 2).alias(LINE_ID_COL),
        F.lit("ON").alias("status"),
        F.lit(BASE_TIME.isoformat()).alias("raw_timestamp"),
    )
    deduplicated_df = deduplicate_feed(duplicates_df, None, "record_id")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
    assert collect_sorted_rows(deduplicated_df, "record_id") == [(0,), (1,)]


@pytest.mark.parametrize(
    "statuses", ["ON STOP ON STOP", "ON ON ON ON", "STOP STOP STOP STOP"]
)
def test_crash_recovery_scans_staged_facts_once(
    spark, warehouse, tmp_path, monkeypatch, statuses
):
    feed_df = make_raw_feed(
        spark, [("a", status, str(at(n))) for n, status in enumerate(statuses.split())]
    )
    with pytest.raises(SimulatedCrash):
        load_feed(make_crashing_warehouse(warehouse), feed_df, str(tmp_path))
    entry = warehouse.journal.last_entry()
    staged_df, rows_read = with_read_counter(
        fact_changes._staged_rows(warehouse, entry)
    )
    monkeypatch.setattr(fact_changes, "_staged_rows", lambda *_: staged_df)

    assert fact_changes.recover_interrupted_change(warehouse)
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert rows_read.value == 4


def test_replay_quarantines_invalid_rows_without_rescanning_late_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    load_feed(warehouse, make_feed(spark, a="ON@9"), str(tmp_path))
    invalid_rows = [(None, "ON", str(at(1))), ("", "ON", str(at(1))), ("c", None, None)]
    feed_df = make_raw_feed(spark, invalid_rows).union(
        make_feed(spark, a="ON@1 ON@2 ON@9", b="ON@3")
    )
    captured_writes = []
    monkeypatch.setattr(
        load, "write_csv", lambda df, _: captured_writes.append((df, df.collect()))
    )

    counts = load_feed(warehouse, feed_df.union(feed_df), str(tmp_path))
    assert counts == LoadCounts(14, 6, late_rows=8, new_lines=1)
    assert collect_sorted_rows(warehouse.lines()) == [("a",), ("b",)]
    ((quarantine_df, rows),) = captured_writes
    assert_same_rows(
        [(row[LINE_ID_COL], row.status_name, row.raw_timestamp) for row in rows],
        invalid_rows * 2,
    )
    scan = quarantine_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 6


def test_staged_facts_are_appended_without_recounting(
    spark, warehouse, tmp_path, monkeypatch
):
    original_staged_rows = fact_changes._staged_rows
    counters = []

    def read_staged_rows_with_counter(*args):
        staged_df, rows_read = with_read_counter(original_staged_rows(*args))
        counters.append(rows_read)
        return staged_df

    monkeypatch.setattr(fact_changes, "_staged_rows", read_staged_rows_with_counter)
    load_feed(warehouse, make_feed(spark, a="START@1 ON@1 STOP@2"), str(tmp_path))
    assert collect_sorted_rows(warehouse.facts(), EVENT_KEY_COL, STATUS_ID_COL) == [
        (1, 1),
        (2, 3),
    ]
    assert [rows_read.value for rows_read in counters] == [2]


def test_staging_sorts_events_once(spark, warehouse, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with fact_changes.appending(warehouse, make_facts(spark, a="STOP@2 START@1")):
        assert [plan.count("Sort [") for plan in plans] == [1]


def test_staging_counts_duplicates_including_null_keys(
    spark, warehouse, many_partitions
):
    duplicate_rows = (
        [("a", 1, at(0))] * 3
        + [("a", 3, at(0))]
        + [(None, 1, at(0)), ("a", 1, None)] * 2
    )
    events_df = make_table_df(
        spark,
        "fact_process_events",
        [(0, *row) for row in [*duplicate_rows, ("b", 1, at(0))]],
    )
    with pytest.raises(ConstraintError) as exc_info, fact_changes.appending(
        warehouse, events_df
    ):
        pytest.fail("the batch was staged")
    assert exc_info.value.violations == {
        "null_line_id": 2,
        "null_event_time": 2,
        "duplicate_key": 5,
    }
