"""Test that task count scales with row count while task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from linestate import session
from linestate.functions.times import HOUR
from linestate.models import schedules
from linestate.operators.totals import compute_period_totals
from linestate.plans import strict_load
from linestate.sources.scratch import materialize
from tests.support import at, make_facts, make_feed, collect_sorted_rows


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)


def capture_materialized_tables(module, monkeypatch):
    """Patch the module's `materialize` and return a list that captures each resulting DataFrame."""
    tables = []

    def materialize_and_capture(df, purpose):
        tables.append(materialize(df, purpose))
        return tables[-1]

    monkeypatch.setattr(module, "materialize", materialize_and_capture)
    return tables


def get_max_rows_per_task(materialized_df):
    return (
        materialized_df.groupBy(F.input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def sparse_line_events(spark):
    """Build facts for 150 lines, each with three events spanning twenty hours."""
    timeline = f"START@0 STOP@{8 * HOUR} START@{20 * HOUR}"
    return make_facts(spark, **{f"line{i}": timeline for i in range(150)})


def test_bounded_tasks_restores_session_config_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ValueError, match="stopped"), session.bounded_tasks(spark, 5000):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        raise ValueError("stopped")
    assert spark.conf.getAll == original_conf


def test_period_totals_do_not_aggregate_after_exploding_gaps(spark):
    events_df = make_facts(
        spark, a=f"START@600 STOP@900 START@{2 * HOUR + 60} ON@{3 * HOUR}", b="ON@5"
    )
    hourly_totals_df = compute_period_totals(events_df, HOUR)
    plan = hourly_totals_df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Generate")]
    assert collect_sorted_rows(hourly_totals_df) == [
        ("a", at(0), 300, 2700),
        ("a", at(HOUR), 0, HOUR),
        ("a", at(2 * HOUR), HOUR - 60, 60),
    ]


def test_schedule_tasks_are_sized_by_hour_count_for_sparse_events(spark, monkeypatch):
    weekly_tables = capture_materialized_tables(schedules, monkeypatch)
    assert schedules.working_schedule(sparse_line_events(spark)).count() == 3000
    assert get_max_rows_per_task(*weekly_tables) <= 300


def test_split_downtime_uses_bounded_tasks(spark, monkeypatch):
    weekly_tables = capture_materialized_tables(schedules, monkeypatch)
    downtime_df = schedules.split_downtime(sparse_line_events(spark))
    assert (
        collect_sorted_rows(downtime_df, "planned_seconds", "unplanned_seconds")
        == [(12 * HOUR, 0)] * 150
    )
    assert get_max_rows_per_task(*weekly_tables) <= 300


@pytest.mark.parametrize(
    "model", [schedules.split_downtime, schedules.working_schedule]
)
def test_weekly_schedule_is_not_sorted_again_outside_bounded_tasks(spark, model):
    result_df = model(sparse_line_events(spark))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    assert result_df.agg(F.sum("downtime_seconds")).first()[0] == 150 * 12 * HOUR


def test_strict_load_deduplicates_and_writes_feed_in_bounded_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    corrected_tables = capture_materialized_tables(strict_load, monkeypatch)
    feed_df = make_feed(
        spark, a=" ".join(f"ON@{second}" for second in [0, *range(3000)])
    )
    verdicts = list(strict_load.load_until_accepted(warehouse, feed_df, str(tmp_path)))
    assert verdicts == [("duplicate_key", 1), ("accepted", 0)]
    fact_rows = collect_sorted_rows(warehouse.facts(), "event_key", "event_time")
    assert fact_rows == [(second + 1, at(second)) for second in range(3000)]
    assert get_max_rows_per_task(*corrected_tables) <= 300
    assert get_max_rows_per_task(warehouse.facts()) <= 300
