"""Uptime and downtime by day, hour, shift, period and part of the floor."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linestate.operators import availability
from linestate.queries.shared_sql import TIMELINE_CTE, build_period_cte
from linestate.sources.tables import read_facts, read_lines

PERIOD_START = datetime(2024, 3, 11)
PERIOD_END = datetime(2024, 3, 18)

_DAILY_TOTALS_CTE = f"""{TIMELINE_CTE}, {build_period_cte("1 day")}, days AS (
    SELECT production_line_id, period_start::DATE AS event_date, uptime_seconds, downtime_seconds
    FROM periods
)"""
_AVAILABILITY_EXPR = (
    "uptime_seconds / nullif(uptime_seconds + downtime_seconds, 0) AS availability"
)


def daily_line_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's uptime, downtime and availability per calendar day."""
    return availability.daily_availability(read_facts(spark, sf_dir))


DAILY_LINE_AVAILABILITY_SQL = (
    f"{_DAILY_TOTALS_CTE} SELECT *, {_AVAILABILITY_EXPR} FROM days"
)


def shift_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return uptime, downtime and availability per line and shift (from 06:00, 14:00 and 22:00)."""
    return availability.shift_availability(read_facts(spark, sf_dir))


SHIFT_AVAILABILITY_SQL = f"""{TIMELINE_CTE}, {build_period_cte("8 hour", shift_by="6 hour")}
SELECT * RENAME (period_start AS shift_start), {_AVAILABILITY_EXPR} FROM periods
"""


def hourly_floor_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return floor-wide uptime, downtime, running line count and availability per hour."""
    return availability.hourly_floor_availability(read_facts(spark, sf_dir))


HOURLY_FLOOR_AVAILABILITY_SQL = f"""{TIMELINE_CTE}, {build_period_cte("1 hour")}
SELECT *, {_AVAILABILITY_EXPR}
FROM (
    SELECT period_start AS hour_start, sum(uptime_seconds)::BIGINT AS uptime_seconds,
           sum(downtime_seconds)::BIGINT AS downtime_seconds,
           count(*) FILTER (uptime_seconds > 0) AS running_lines
    FROM periods
    GROUP BY period_start
)
"""


def period_uptime_downtime(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return uptime, downtime and unknown seconds for every known line in a reporting period."""
    facts = read_facts(spark, sf_dir)
    lines = read_lines(spark, sf_dir)
    return availability.period_uptime_downtime(facts, lines, start, end)


PERIOD_UPTIME_DOWNTIME_SQL = f"""{TIMELINE_CTE}, clipped AS (
    SELECT *, date_diff('second', greatest(event_time, TIMESTAMP '{PERIOD_START}'),
                        least(next_time, TIMESTAMP '{PERIOD_END}')) AS seconds
    FROM steps
    WHERE next_time > '{PERIOD_START}' AND event_time < '{PERIOD_END}'
)
SELECT production_line_id,
       coalesce(sum(seconds) FILTER (up), 0)::BIGINT AS uptime_seconds,
       coalesce(sum(seconds) FILTER (NOT up), 0)::BIGINT AS downtime_seconds,
       604800 - uptime_seconds - downtime_seconds AS unknown_seconds
FROM dim_production_line LEFT JOIN clipped USING (production_line_id)
GROUP BY production_line_id
"""


def rolling_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's rolling seven-day availability and its value one week earlier."""
    return availability.rolling_availability(read_facts(spark, sf_dir))


ROLLING_AVAILABILITY_SQL = f"""{_DAILY_TOTALS_CTE}, weekly AS (
    SELECT d.production_line_id, d.event_date,
           sum(e.uptime_seconds + e.downtime_seconds)::BIGINT AS observed_seconds,
           sum(e.uptime_seconds) / observed_seconds AS availability
    FROM days d
    JOIN days e ON e.production_line_id = d.production_line_id
               AND e.event_date BETWEEN d.event_date - 6 AND d.event_date
    GROUP BY d.production_line_id, d.event_date
)
SELECT w.*, p.availability AS previous_availability
FROM weekly w
LEFT JOIN weekly p
       ON p.production_line_id = w.production_line_id AND p.event_date = w.event_date - 7
"""


def downtime_pareto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all lines by downtime, with their cumulative share for Pareto analysis."""
    return availability.downtime_pareto(read_facts(spark, sf_dir))


DOWNTIME_PARETO_SQL = f"""{TIMELINE_CTE}
SELECT *, row_number() OVER w AS downtime_rank,
       downtime_seconds / nullif(sum(downtime_seconds) OVER (), 0) AS downtime_share,
       sum(downtime_seconds) OVER w / nullif(sum(downtime_seconds) OVER (), 0) AS cumulative_share
FROM (
    SELECT production_line_id, coalesce(floor_downtime_seconds, 0) AS downtime_seconds FROM totals
)
WINDOW w AS (ORDER BY downtime_seconds DESC, production_line_id)
"""


def daily_top_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top three lines by downtime, among lines with uptime that day."""
    return availability.daily_top_downtime(read_facts(spark, sf_dir))


DAILY_TOP_DOWNTIME_SQL = f"""{_DAILY_TOTALS_CTE}
SELECT event_date, (row_number() OVER w)::INT AS downtime_rank, production_line_id, downtime_seconds
FROM days
WHERE uptime_seconds > 0 AND downtime_seconds > 0
WINDOW w AS (PARTITION BY event_date ORDER BY downtime_seconds DESC, production_line_id)
QUALIFY downtime_rank <= 3
"""


def site_hall_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up uptime and downtime from lines to halls, sites and the whole floor."""
    return availability.site_hall_rollup(read_facts(spark, sf_dir))


SITE_HALL_ROLLUP_SQL = f"""{TIMELINE_CTE}, memberships AS (
    SELECT *, unnest(['hall', 'site', 'floor']) AS group_level,
           unnest([production_line_id[:5], production_line_id[:2], 'all']) AS group_id
    FROM totals
)
SELECT group_level, group_id, count(*) AS line_count,
       coalesce(sum(total_uptime_seconds), 0)::BIGINT AS uptime_seconds,
       coalesce(sum(floor_downtime_seconds), 0)::BIGINT AS downtime_seconds, {_AVAILABILITY_EXPR}
FROM memberships
GROUP BY group_level, group_id
"""


def running_lines_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of running lines over time, to find peaks and floor-wide outages."""
    return availability.running_lines(read_facts(spark, sf_dir))


RUNNING_LINES_TIMELINE_SQL = f"""{TIMELINE_CTE}, changes AS (
    SELECT change_time, sum(change) AS change
    FROM (
        SELECT unnest([event_time, next_time]) AS change_time, unnest([1, -1]) AS change
        FROM steps
        WHERE up AND next_time IS NOT NULL
    )
    GROUP BY change_time
)
SELECT change_time, (sum(change) OVER w)::BIGINT AS running_lines,
       date_diff('second', change_time, lead(change_time) OVER w) AS held_seconds
FROM changes
WHERE change <> 0
WINDOW w AS (ORDER BY change_time)
"""
