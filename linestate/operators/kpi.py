"""Business KPIs: production cycles, floor-wide uptime and downtime, and top lines by downtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.functions.measures import minutes
from linestate.operators.timeline import cycle_durations
from linestate.operators.totals import select_report_columns
from linestate.schema import LINE_ID_COL

UPTIME = "Total Uptime"
DOWNTIME = "Total Downtime"


def get_production_cycles(events: DataFrame, line_id: str) -> DataFrame:
    """Return the start, stop and duration in minutes of a line's production cycles, unordered."""
    cycles = cycle_durations(events.filter(F.col(LINE_ID_COL) == line_id))
    return cycles.select(
        "start_timestamp",
        "stop_timestamp",
        minutes("duration_seconds", 2).alias("duration"),
    )


def floor_uptime_downtime(totals: DataFrame) -> DataFrame:
    """Sum uptime and downtime minutes from ``compute_line_totals``, overall and for full cycles.

    All downtime falls between cycles, so both columns of the downtime row have the same value.
    """
    floor_totals = select_report_columns(totals, "cycle_seconds").agg(
        F.sum("total_uptime_seconds").alias("up"),
        F.sum("floor_downtime_seconds").alias("down"),
        F.sum("cycle_seconds").alias("in_cycles"),
    )
    metric_rows = F.stack(
        F.lit(2),
        *(F.lit(UPTIME), minutes("up", 3), minutes("in_cycles", 3)),
        *(F.lit(DOWNTIME), minutes("down", 3), minutes("down", 3)),
    )
    return floor_totals.select(
        metric_rows.alias("metric", "total_minutes", "full_cycle_minutes")
    )


def top_downtime(totals: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the top lines of ``compute_line_totals`` by downtime minutes, then by lowest id."""
    ranked = select_report_columns(totals).orderBy(
        F.desc_nulls_last("floor_downtime_seconds"), LINE_ID_COL
    )
    return ranked.limit(top_n).select(
        LINE_ID_COL, minutes("floor_downtime_seconds", 4).alias("downtime")
    )
