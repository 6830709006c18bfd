"""Reliability queries: run and outage durations, and correlated stops across lines."""

from pyspark.sql import DataFrame, SparkSession

from linestate.operators import reliability, stoppages
from linestate.queries.shared_sql import TIMELINE_CTE
from linestate.sources.tables import read_facts

_RANKED_CYCLES_CTE = f"""{TIMELINE_CTE}, ranked AS (
    SELECT *, count(*) OVER (PARTITION BY production_line_id) AS n,
           row_number() OVER (PARTITION BY production_line_id ORDER BY duration_seconds) AS place
    FROM cycles
    WHERE is_strict
)"""

_CO_STOPS_CTE = """WITH RECURSIVE stops AS (
    SELECT production_line_id AS line, production_line_id[:5] AS hall, event_time AS stop_time
    FROM fact_process_events
    WHERE status_id = 3
), links AS (
    SELECT a.line AS line_a, b.line AS line_b, count(*) AS joint_stops,
           count(*) FILTER (a.stop_time < b.stop_time) AS a_first,
           count(*) FILTER (b.stop_time < a.stop_time) AS b_first
    FROM stops a
    JOIN stops b ON a.hall = b.hall AND a.line < b.line
                AND abs(date_diff('second', a.stop_time, b.stop_time)) <= 60
    GROUP BY a.line, b.line
    HAVING count(*) >= 3
)"""


def line_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's mean uptime between stops (MTBF) and mean time to recovery (MTTR)."""
    return reliability.line_reliability(read_facts(spark, sf_dir))


LINE_RELIABILITY_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id,
       count(duration_seconds) FILTER (up) AS stops,
       avg(duration_seconds) FILTER (up) AS mean_up_seconds,
       count(duration_seconds) FILTER (NOT up) AS recoveries,
       avg(duration_seconds) FILTER (NOT up) AS mean_down_seconds
FROM stretches
GROUP BY production_line_id
"""


def longest_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three longest completed outages per line."""
    return reliability.longest_outages(read_facts(spark, sf_dir))


LONGEST_OUTAGES_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, (row_number() OVER w)::INT AS outage_rank, start_time, end_time,
       duration_seconds
FROM stretches
WHERE NOT up AND end_time IS NOT NULL
WINDOW w AS (PARTITION BY production_line_id ORDER BY duration_seconds DESC, start_time)
QUALIFY outage_rank <= 3
"""


def outage_length_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each line's outages by duration bucket: micro stop, fault, breakdown or break."""
    return reliability.outages_by_duration_bucket(read_facts(spark, sf_dir))


OUTAGE_LENGTH_BANDS_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id,
       CASE WHEN duration_seconds < 300 THEN 'micro_stop'
            WHEN duration_seconds < 1800 THEN 'fault'
            WHEN duration_seconds < 14400 THEN 'breakdown'
            ELSE 'break' END AS band,
       count(*) AS outages, sum(duration_seconds)::BIGINT AS downtime_seconds
FROM stretches
WHERE NOT up AND end_time IS NOT NULL
GROUP BY ALL
"""


def cycle_duration_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics and exact percentiles of START-to-STOP cycle duration per line."""
    return reliability.cycle_duration_stats(read_facts(spark, sf_dir))


CYCLE_DURATION_STATS_SQL = f"""{_RANKED_CYCLES_CTE}
SELECT production_line_id, count(*) AS cycles, min(duration_seconds) AS min_seconds,
       max(duration_seconds) FILTER (place = (50 * n + 99) // 100) AS median_seconds,
       max(duration_seconds) FILTER (place = (95 * n + 99) // 100) AS p95_seconds,
       max(duration_seconds) AS max_seconds, avg(duration_seconds) AS mean_seconds,
       stddev_samp(duration_seconds) AS stddev_seconds
FROM ranked
GROUP BY production_line_id
"""


def cycle_outliers(spark: SparkSession, sf_dir: str, factor: float = 3) -> DataFrame:
    """Return cycles more than ``factor`` times shorter or longer than their line's median."""
    return reliability.find_cycle_outliers(read_facts(spark, sf_dir), factor)


CYCLE_OUTLIERS_SQL = f"""{_RANKED_CYCLES_CTE}, medians AS (
    SELECT production_line_id, duration_seconds AS median_seconds
    FROM ranked
    WHERE place = (n + 1) // 2
)
SELECT production_line_id, start_timestamp, duration_seconds, median_seconds,
       if(duration_seconds < median_seconds, 'short', 'long') AS kind
FROM ranked JOIN medians USING (production_line_id)
WHERE duration_seconds * 3 < median_seconds OR duration_seconds > median_seconds * 3
"""


def approx_cycle_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate cycle duration percentiles for each site and the whole floor."""
    return reliability.cycle_quantiles_by_site(read_facts(spark, sf_dir))


def uptime_outside_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each line's uptime into complete cycles and runs missing a START or STOP."""
    return reliability.uptime_breakdown(read_facts(spark, sf_dir))


UPTIME_OUTSIDE_CYCLES_SQL = f"""{TIMELINE_CTE}, kinds AS (
    SELECT s.production_line_id, if(s.up, coalesce(s.gap, 0), 0) AS seconds,
           CASE WHEN p.status_id IS DISTINCT FROM 1 THEN 'unstarted'
                WHEN p.next_event_status_id = 3 THEN 'cycle'
                WHEN p.next_event_status_id = 1 THEN 'restarted'
                ELSE 'open' END AS kind
    FROM steps s
    ASOF LEFT JOIN pairs p
           ON p.production_line_id = s.production_line_id AND s.event_time >= p.start_timestamp
)
SELECT production_line_id,
       sum(if(kind = 'cycle', seconds, 0))::BIGINT AS cycle_seconds,
       sum(if(kind = 'restarted', seconds, 0))::BIGINT AS restarted_seconds,
       sum(if(kind = 'open', seconds, 0))::BIGINT AS open_seconds,
       sum(if(kind = 'unstarted', seconds, 0))::BIGINT AS unstarted_seconds
FROM kinds
GROUP BY production_line_id
"""


def heartbeat_coverage(
    spark: SparkSession,
    sf_dir: str,
    timeout_seconds: int = reliability.HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Return confirmed and unconfirmed uptime per line, since missed heartbeats count as uptime."""
    return reliability.heartbeat_coverage(read_facts(spark, sf_dir), timeout_seconds)


HEARTBEAT_COVERAGE_SQL = f"""{TIMELINE_CTE}
SELECT production_line_id, count(*) AS up_gaps, count(*) FILTER (gap > 1200) AS silent_gaps,
       max(gap) AS longest_gap_seconds, sum(least(gap, 1200))::BIGINT AS confirmed_seconds,
       sum(greatest(gap - 1200, 0))::BIGINT AS unconfirmed_seconds
FROM steps
WHERE up AND gap IS NOT NULL
GROUP BY production_line_id
"""


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, total duration and probability of each status transition per line."""
    return reliability.compute_status_transitions(read_facts(spark, sf_dir))


STATUS_TRANSITIONS_SQL = f"""{TIMELINE_CTE}
SELECT *, transitions / sum(transitions) OVER w AS probability
FROM (
    SELECT production_line_id, status_name AS from_status,
           ['START', 'ON', 'STOP'][next_status_id] AS to_status,
           count(*) AS transitions, sum(gap)::BIGINT AS total_seconds
    FROM steps
    WHERE gap IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY production_line_id, from_status)
"""


def run_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of run duration, with open runs right-censored."""
    return reliability.estimate_run_survival_curve(read_facts(spark, sf_dir))


RUN_SURVIVAL_CURVE_SQL = f"""{TIMELINE_CTE}, lengths AS (
    SELECT date_diff('second', start_time, coalesce(end_time, last_event_time)) AS run_seconds,
           count(*) AS runs, count(end_time) AS stopped
    FROM stretches
    WHERE up
    GROUP BY ALL
)
SELECT *, product(1 - stopped / at_risk) OVER (ORDER BY run_seconds) AS survival
FROM (
    SELECT run_seconds, (sum(runs) OVER (ORDER BY run_seconds DESC))::BIGINT AS at_risk, stopped
    FROM lengths
)
WHERE stopped > 0
"""


def co_stopping_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line pairs in a hall that stopped within a minute of each other at least 3 times."""
    return stoppages.find_co_stopping_lines(read_facts(spark, sf_dir))


CO_STOPPING_LINES_SQL = f"{_CO_STOPS_CTE} SELECT * FROM links"


def stoppage_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of co-stopping lines to reveal dependencies between them."""
    return stoppages.find_stoppage_groups(read_facts(spark, sf_dir))


STOPPAGE_GROUPS_SQL = f"""{_CO_STOPS_CTE}, reach AS (
    SELECT production_line_id, production_line_id AS reached FROM fact_process_events
    UNION
    SELECT production_line_id, if(reached = line_a, line_b, line_a)
    FROM reach JOIN links ON reached IN (line_a, line_b)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT production_line_id, min(reached) AS group_id FROM reach GROUP BY production_line_id)
"""


def stop_cascade_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each stop through the immediately preceding stops in its hall to the cascade root."""
    return stoppages.find_cascade_roots(read_facts(spark, sf_dir))


STOP_CASCADE_ROOTS_SQL = f"""{_CO_STOPS_CTE}, parents AS (
    SELECT c.line, c.stop_time, p.line AS parent_line, p.stop_time AS parent_time
    FROM stops c
    JOIN stops p ON p.hall = c.hall AND p.line <> c.line
                AND date_diff('second', p.stop_time, c.stop_time) BETWEEN 1 AND 60
    WINDOW w AS (PARTITION BY c.line, c.stop_time ORDER BY p.stop_time DESC, p.line)
    QUALIFY row_number() OVER w = 1
), traced AS (
    SELECT line, stop_time, line AS root_line_id, stop_time AS root_time, 0::BIGINT AS depth
    FROM stops ANTI JOIN parents USING (line, stop_time)
    UNION ALL
    SELECT p.line, p.stop_time, root_line_id, root_time, depth + 1
    FROM parents p JOIN traced t ON t.line = p.parent_line AND t.stop_time = p.parent_time
)
SELECT * RENAME (line AS production_line_id) FROM traced
"""


def cascade_culprits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize stop cascades by root line to show where a repair would benefit a whole hall."""
    return stoppages.summarize_cascades_by_root_line(
        stoppages.find_cascade_roots(read_facts(spark, sf_dir))
    )


CASCADE_CULPRITS_SQL = f"""
SELECT root_line_id AS production_line_id, count(*) AS cascades, sum(n)::BIGINT AS following_stops,
       max(n) AS most_following_stops
FROM (
    SELECT root_line_id, root_time, count(*) - 1 AS n FROM ({STOP_CASCADE_ROOTS_SQL}) GROUP BY ALL
)
WHERE n > 0
GROUP BY root_line_id
"""
