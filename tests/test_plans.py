"""Test physical plan properties that affect scalability: scans, shuffles, pushdown and skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linestate.functions.times import WEEK, from_epoch_seconds
from linestate.operators import graphs
from linestate.operators.feed_quality import late_events
from linestate.operators.grouping import with_group_totals
from linestate.operators.integrity import flag_orphans
from linestate.operators.stoppages import find_cascade_roots
from linestate.operators.timeline import with_next_event
from linestate.operators.totals import compute_line_totals, summarise, filter_new_events
from linestate.plans.upload_gate import filter_accepted_records
from linestate.plans.views import VIEW_NAMES
from linestate.queries import (
    availability,
    feed,
    reliability,
    timeline,
    uploads,
    warehouse,
)
from linestate.sources.scratch import materialize
from linestate.sources.tables import read_lines, read_statuses
from tests.support import make_facts, make_feed, collect_sorted_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_task_skew(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize(
    "query",
    [
        timeline.line_uptime_downtime,
        timeline.floor_time,
        timeline.top_downtime_line,
        availability.daily_line_availability,
        availability.rolling_availability,
    ],
    ids=lambda query: query.__name__,
)
def test_totals_scan_once_and_shuffle_events_and_summaries_once_each(
    spark, small_dir, query
):
    plan_text = plan(query(spark, small_dir))
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert "event_key" not in plan_text


def test_line_filter_is_pushed_down_to_every_scan(spark, small_dir):
    plan_text = plan(timeline.line_process_cycles(spark, small_dir))
    for pushed_filters in re.findall(r"PushedFilters: (.*?), ReadSchema", plan_text):
        assert (
            "EqualTo(production_line_id,zy-ax-01)" in pushed_filters
            and "In(status_id" in pushed_filters
        )
    assert "PushedFilters" in plan_text


def test_cleaning_parses_timestamps_once_without_a_shuffle(spark, small_dir):
    plan_text = plan(feed.clean_events(spark, small_dir))
    assert plan_text.count("RLIKE") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_uploads_are_parsed_in_one_pass_without_a_shuffle(spark, small_dir):
    plan_text = plan(uploads.csv_scan(spark, small_dir))
    assert plan_text.count("FileScan") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    "query", [reliability.longest_outages, availability.daily_top_downtime]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan(query(spark, small_dir)))


def test_views_do_not_shuffle_events_by_status(spark, small_dir, many_partitions):
    plan_text = plan(warehouse.analytics_views_sql(spark, small_dir))
    assert not re.search(r"hashpartitioning\((cast\()?status_id", plan_text)


def _summarise_after_a_join(events):
    totals_df = compute_line_totals(events.limit(1))
    return summarise(filter_new_events(totals_df, events))


@pytest.mark.parametrize(
    "operator", [with_next_event, summarise, _summarise_after_a_join]
)
def test_high_volume_line_does_not_cause_skew(spark, many_partitions, operator):
    events = spark.range(20_000).select(
        F.when(F.col("id") >= 0, "busy").alias("production_line_id"),
        F.lit(2).alias("status_id"),
        from_epoch_seconds(F.col("id") * (WEEK // 200)).alias("event_time"),
    )
    assert_no_task_skew(operator(events))


def test_corrections_for_high_volume_line_do_not_cause_skew(
    spark, awkward_dir, many_partitions
):
    corrections_df = spark.range(20_000).select(
        F.col("id").alias("event_key"),
        F.when(F.col("id") >= 0, "zy-ax-01").alias("production_line_id"),
        F.lit(2).alias("status_id"),
        from_epoch_seconds("id").alias("event_time"),
    )
    flagged_df = flag_orphans(
        corrections_df,
        read_lines(spark, awkward_dir),
        read_statuses(spark, awkward_dir),
    )
    assert_no_task_skew(flagged_df)
    assert_no_task_skew(
        flagged_df.groupBy("production_line_id", "event_time").agg(
            F.max("unknown_line")
        )
    )


def test_duplicate_late_events_do_not_cause_skew(spark, many_partitions):
    duplicates_df = make_feed(spark, a="ON@5").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 5000))
    )
    late_events_df = late_events(
        duplicates_df.drop("copy"), make_facts(spark, a="ON@5 STOP@9")
    )
    assert_no_task_skew(late_events_df)
    assert (
        collect_sorted_rows(late_events_df, "seconds_behind", "outcome")
        == [(4, "already_stored")] * 5000
    )


def test_large_upload_does_not_cause_skew(spark, many_partitions):
    records_df = spark.range(5000).select(
        F.least("id", F.lit(1)).alias("file_id"),
        F.lit("a").alias("production_line_id"),
        from_epoch_seconds("id").alias("event_time"),
    )
    verdicts = [(0, "duplicate_key"), (1, "accepted")]
    accepted_df = filter_accepted_records(
        records_df, spark.createDataFrame(verdicts, ["file_id", "verdict"])
    )
    assert_no_task_skew(accepted_df)
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        records_df.filter("file_id = 1")
    )


def test_stops_with_same_parent_do_not_cause_skew(spark, many_partitions, monkeypatch):
    def materialize_with_skew_check(df, purpose):
        assert_no_task_skew(df)
        return materialize(df, purpose)

    monkeypatch.setattr(graphs, "materialize", materialize_with_skew_check)
    stops_df = spark.range(5000).select(
        F.format_string("bb-bj-%04d", "id").alias("production_line_id"),
        F.lit(3).alias("status_id"),
        from_epoch_seconds(F.least("id", F.lit(1))).alias("event_time"),
    )
    assert (
        find_cascade_roots(stops_df).filter("root_line_id = 'bb-bj-0000'").count()
        == 5000
    )


def test_group_totals_for_large_group_do_not_cause_skew(spark, many_partitions):
    input_df = spark.range(6000).withColumn("group", F.least("id", F.lit(3)))
    result_df = with_group_totals(
        input_df, "group", {"rows": F.count("*")}, "id", having="rows > 1"
    )
    assert_no_task_skew(result_df)
    assert result_df.groupBy("group", "rows").count().collect() == [(3, 5997, 5997)]


def test_view_summary_scans_fact_table_four_times(spark, awkward_dir):
    plan_text = plan(warehouse.analytics_views_sql(spark, awkward_dir))
    assert len(re.findall(r"FileScan .*/fact_process_events", plan_text)) == 4
    assert all(spark.catalog.tableExists(view) for view in VIEW_NAMES)
