"""Tests for cycle durations and uptime/downtime totals against hand-calculated results."""

from decimal import Decimal

import pytest

from linestate.operators import kpi, timeline, totals
from linestate.operators.availability import period_uptime_downtime
from linestate.schema import LINE_ID_COL
from tests.support import assert_same_rows, at, make_facts, collect_sorted_rows

# Each case: (timeline, cycles, strict cycles, uptime, downtime, sequence violation offsets in seconds).
TIMELINE_CASES = {
    "clean": (
        "START@0 ON@60 STOP@120 START@300 STOP@420",
        [120, 120],
        [120, 120],
        240,
        180,
        [],
    ),
    "dblstop": ("START@0 STOP@100 STOP@250", [100, 150], [100], 100, 150, [250]),
    "dblstart": ("START@0 START@50 STOP@200", [150], [150], 200, 0, [50]),
    "open": ("START@0 ON@900", [], [], 900, 0, []),
    "nostart": ("ON@0 STOP@600", [], [], 600, 0, []),
    "resume": ("START@0 STOP@60 ON@240 STOP@300", [60, 240], [60], 120, 180, [240]),
    "lone_on": ("ON@0", [], [], None, 0, []),
    "lone_stop": ("STOP@0", [], [], 0, None, []),
}


@pytest.fixture
def facts(spark):
    return make_facts(
        spark, **{line_id: case[0] for line_id, case in TIMELINE_CASES.items()}
    )


@pytest.mark.parametrize("strict", [False, True])
def test_cycle_durations(facts, strict):
    expected = [
        (line_id, seconds)
        for line_id, case in TIMELINE_CASES.items()
        for seconds in case[1 + strict]
    ]
    cycles_df = timeline.cycle_durations(facts, strict)
    assert collect_sorted_rows(cycles_df, LINE_ID_COL, "duration_seconds") == sorted(
        expected
    )


def test_uptime_and_downtime(facts):
    expected = [(line_id, case[3], case[4]) for line_id, case in TIMELINE_CASES.items()]
    assert_same_rows(totals.line_uptime_downtime(facts).collect(), expected)


def test_sequence_violations(facts):
    expected = [
        (line_id, at(seconds))
        for line_id, case in TIMELINE_CASES.items()
        for seconds in case[5]
    ]
    assert collect_sorted_rows(
        timeline.find_sequence_violations(facts), LINE_ID_COL, "event_time"
    ) == sorted(expected)


def test_floor_uptime_and_downtime(facts):
    assert collect_sorted_rows(
        kpi.floor_uptime_downtime(totals.compute_line_totals(facts))
    ) == [
        ("Total Downtime", Decimal("8.500"), Decimal("8.500")),
        ("Total Uptime", Decimal("36.000"), Decimal("15.667")),
    ]


def test_floor_cycle_time_is_null_without_cycles(spark):
    floor_df = kpi.floor_uptime_downtime(
        totals.compute_line_totals(make_facts(spark, a="START@0 ON@900"))
    )
    assert collect_sorted_rows(floor_df)[1] == ("Total Uptime", Decimal("15.000"), None)


def test_top_downtime_breaks_ties_by_line_id_and_sorts_nulls_last(facts):
    ranking = [
        row[LINE_ID_COL]
        for row in kpi.top_downtime(totals.compute_line_totals(facts), 99).collect()
    ]
    assert ranking[:4] == ["clean", "resume", "dblstop", "dblstart"]
    assert ranking[-1] == "lone_stop"


def test_large_downtime_does_not_overflow(spark):
    long_outage_df = make_facts(spark, a="STOP@-3000000000 START@1")
    assert collect_sorted_rows(
        kpi.top_downtime(totals.compute_line_totals(long_outage_df))
    ) == [("a", Decimal("50000000.0167"))]


def test_line_id_filter_prevents_sql_injection(facts):
    assert kpi.get_production_cycles(facts, "clean' OR '1'='1").isEmpty()


def test_period_without_events_infers_state_from_surrounding_events(spark):
    facts_df = make_facts(
        spark, up="ON@0 STOP@900", down="STOP@100 START@200", gone="ON@0 ON@150"
    )
    period_df = period_uptime_downtime(
        facts_df, facts_df.select(LINE_ID_COL).distinct(), at(100), at(200)
    )
    assert collect_sorted_rows(period_df) == [
        ("down", 0, 100, 0),
        ("gone", 50, 0, 50),
        ("up", 100, 0, 0),
    ]
