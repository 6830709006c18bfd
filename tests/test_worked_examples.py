"""Tests for audits and reports on small inputs with hand-calculated results."""

from datetime import datetime

from pyspark.sql import functions as F

from linestate.functions.times import HOUR, from_epoch_seconds
from linestate.operators import graphs, stoppages
from linestate.operators.availability import shift_availability
from linestate.operators.feed_quality import find_fast_clocks
from linestate.operators.integrity import audit_constraints
from linestate.operators.reliability import outages_by_duration_bucket
from linestate.operators.totals import UP, compute_period_totals
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize
from tests.support import at, make_facts, make_feed, make_table_df, collect_sorted_rows


def test_detects_clock_skew_of_one_second(spark):
    feed_df = make_feed(spark, exact="ON@-5 ON@0", slightly="ON@1", far="ON@60 ON@61")
    assert collect_sorted_rows(find_fast_clocks(feed_df)) == [
        (1, "far", 2, 61, at(61), 1),
        (1, "slightly", 1, 1, at(1), 0),
    ]


def test_audit_counts_all_dimension_constraint_violations(spark):
    lines_df = make_table_df(
        spark, "dim_production_line", [("a",), ("a",), (None,), (None,), ("x" * 15,)]
    )
    status_rows = [
        (1, "START"),
        (1, "START"),
        (None, "ON"),
        (3, None),
        (4, "STOPPED"),
        (258, "IDLE"),
    ]
    facts_df = make_facts(spark, a="START@0 ON@1")
    audit_df = audit_constraints(
        facts_df, lines_df, make_table_df(spark, "dim_status", status_rows)
    )
    assert dict(collect_sorted_rows(audit_df.filter("row_count > 0"))) == {
        "unknown_status": 1,
        "null_dimension_line_id": 2,
        "dimension_line_id_too_long": 1,
        "duplicate_line": 2,
        "null_dimension_status_id": 1,
        "dimension_status_id_out_of_range": 1,
        "duplicate_status_id": 2,
        "null_status_name": 1,
        "status_name_too_long": 1,
        "duplicate_status_name": 2,
    }


def test_night_shift_spans_midnight(spark):
    facts_df = make_facts(
        spark, a=f"START@{13 * HOUR} STOP@{17 * HOUR} START@{18 * HOUR}"
    )
    assert collect_sorted_rows(shift_availability(facts_df)) == [
        ("a", datetime(2021, 3, 1, 14), HOUR, 0, 1.0),
        ("a", datetime(2021, 3, 1, 22), 3 * HOUR, HOUR, 0.75),
    ]


def test_multi_year_gap_is_split_into_hourly_periods(spark):
    hourly_totals_df = compute_period_totals(
        make_facts(spark, a=f"START@0 ON@60 STOP@{20_000 * HOUR}"), HOUR
    )
    assert collect_sorted_rows(hourly_totals_df.groupBy(UP).count()) == [(HOUR, 20_000)]


def test_outage_duration_buckets_have_inclusive_lower_bounds(spark):
    timeline = "STOP@0 ON@299 STOP@1000 STOP@1100 ON@1300 STOP@2000 ON@3800 STOP@4000"
    assert collect_sorted_rows(
        outages_by_duration_bucket(make_facts(spark, a=timeline))
    ) == [
        ("a", "breakdown", 1, 1800),
        ("a", "fault", 1, 300),
        ("a", "micro_stop", 1, 299),
    ]


def test_cascading_stops_are_attributed_to_root_line(spark):
    timelines = {
        "bb-bj-1": "STOP@0 STOP@900",
        "bb-bj-2": "STOP@50 STOP@910",
        "bb-bj-3": "STOP@100",
    }
    cascade_roots_df = stoppages.find_cascade_roots(make_facts(spark, **timelines))
    assert collect_sorted_rows(
        stoppages.summarize_cascades_by_root_line(cascade_roots_df)
    ) == [("bb-bj-1", 2, 3, 2)]


def test_materialized_edge_count_is_linear_when_all_lines_stop_together(
    spark, monkeypatch
):
    edge_counts = []

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        edge_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    stops_df = spark.range(3 * 4000).select(
        F.format_string("bb-bj-%04d", F.expr("id div 3")).alias(LINE_ID_COL),
        F.lit(3).alias(STATUS_ID_COL),
        from_epoch_seconds(F.expr("id % 3 * 1000 + pmod(hash(id), 60)")).alias(
            EVENT_TIME_COL
        ),
    )
    groups_df = (
        stoppages.find_stoppage_groups(stops_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert collect_sorted_rows(groups_df) == [("bb-bj-0000", 4000, 4000)]
    assert max(edge_counts) < 4000
