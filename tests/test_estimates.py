"""Test that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from linestate.queries import feed, maintenance, reliability
from linestate.queries.shared_sql import FEED_CTE, TIMELINE_CTE
from tests.support import run_duckdb_query


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, sorted_values):
    rank_tolerance = 0.005 * len(sorted_values) + 1
    for percentile in (50, 90, 99):
        estimate = row[f"p{percentile}_seconds"]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_cycle_percentiles(spark, folder):
    sql = f"""{TIMELINE_CTE}
        SELECT coalesce(production_line_id[:2], 'all'), list_sort(list(duration_seconds))
        FROM cycles WHERE is_strict GROUP BY ROLLUP (production_line_id[:2]) HAVING count(*) > 0"""
    exact = dict(run_duckdb_query(folder, sql)[1])
    rows = reliability.approx_cycle_percentiles(spark, folder).collect()
    assert sorted(row.group_id for row in rows) == sorted(exact)
    for row in rows:
        assert row.group_level == ("floor" if row.group_id == "all" else "site")
        assert row.cycles == len(exact[row.group_id])
        assert_quantiles(row, exact[row.group_id])


def test_arrival_delay(spark, folder):
    sql = f"""{FEED_CTE}
        SELECT delivery_no, list_sort(list(date_diff('second', event_time, received_at)))
        FROM clean GROUP BY delivery_no"""
    exact = dict(run_duckdb_query(folder, sql)[1])
    rows = feed.approx_arrival_delay(spark, folder).collect()
    assert sorted(row.delivery_no for row in rows) == sorted(exact)
    for row in rows:
        delays = exact[row.delivery_no]
        assert (row.clean_rows, row.max_seconds) == (len(delays), delays[-1])
        assert_quantiles(row, delays)


def test_reporting_lines(spark, folder):
    sql = """
        SELECT grain, date_trunc(grain, event_time)::DATE, count(*),
               count(DISTINCT production_line_id)
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM fact_process_events) GROUP BY ALL"""
    exact = sorted(run_duckdb_query(folder, sql)[1])
    rows = sorted(maintenance.approx_reporting_lines(spark, folder).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    for row, (*_, line_count) in zip(rows, exact):
        assert abs(row.reporting_lines - line_count) <= max(2, 0.05 * line_count)
