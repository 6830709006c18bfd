"""KPI report for the three business questions, as metrics and as formatted text.

A busy production line has too many cycles to collect to the driver, so the text is also built and
written as a DataFrame, with one row per line of text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.text import (
    format_minutes,
    format_table_header,
    format_table_row,
)
from linestate.functions.times import epoch_seconds
from linestate.operators.kpi import (
    DOWNTIME,
    UPTIME,
    floor_uptime_downtime,
    get_production_cycles,
    top_downtime,
)
from linestate.operators.ordered import along_seconds
from linestate.operators.totals import compute_line_totals
from linestate.schema import LINE_ID_COL
from linestate.sources.folders import Folder
from linestate.sources.scratch import materialize
from linestate.sources.tables import literal_table

# The titles of the three tables, and the placeholder for an empty table.
TITLES = (
    "Q1: Process Cycles for Line '{line_id}'",
    "Q2: Total Floor Uptime and Downtime",
    "Q3: Production Line with Most Downtime",
)
NO_RESULTS_MESSAGE = "No results found."


@dataclass(frozen=True)
class KpiResults:
    """Results of ``get_production_cycles``, ``floor_uptime_downtime`` and ``top_downtime``."""

    line_id: str
    cycles: DataFrame
    floor: DataFrame
    worst_lines: DataFrame


def compute_kpis(facts: DataFrame, line_id: str, top_n: int = 1) -> KpiResults:
    """Compute all three KPIs. The second and third share one pass over the facts."""
    totals = materialize(compute_line_totals(facts), "totals")
    cycles = materialize(get_production_cycles(facts, line_id), "cycles")
    return KpiResults(
        line_id, cycles, floor_uptime_downtime(totals), top_downtime(totals, top_n)
    )


def build_report_metrics(kpis: KpiResults) -> DataFrame:
    """Return one row per report metric, with columns ``question``, ``item`` and ``minutes``."""
    total_minutes = F.col("total_minutes")
    cycle_minutes = F.col("full_cycle_minutes")
    floor_metrics = F.when(
        F.col("metric") == UPTIME,
        F.create_map(
            F.lit("uptime"), total_minutes, F.lit("cycle_uptime"), cycle_minutes
        ),
    ).otherwise(F.create_map(F.lit("downtime"), total_minutes))
    metric_dfs = [
        kpis.cycles.select(
            F.lit(1), F.col("start_timestamp").cast("string"), "duration"
        ),
        kpis.floor.select(F.lit(2), F.explode(floor_metrics)),
        kpis.worst_lines.select(F.lit(3), LINE_ID_COL, "downtime"),
    ]
    metrics = reduce(DataFrame.union, metric_dfs).toDF("question", "item", "minutes")
    return metrics.withColumn("minutes", F.col("minutes").cast("decimal(20,4)"))


def _table(
    section: int, df: DataFrame, cells: Mapping[str, Column], is_empty: bool
) -> DataFrame:
    """Format one table as lines of text. ``df`` must have a 1-based ``row_no`` column."""
    header_lines = (
        F.lit([NO_RESULTS_MESSAGE]) if is_empty else format_table_header(list(cells))
    )
    single_row = df.sparkSession.range(1, numPartitions=1)
    header = single_row.select(F.posexplode(header_lines).alias("index", "text"))
    body = df.select(
        (F.col("row_no") + 1).alias("index"), format_table_row(cells).alias("text")
    )
    return header.unionByName(body).select(
        F.lit(section).alias("section"),
        (F.col("index") + 1).cast("long").alias("line_no"),
        "text",
    )


def format_table_lines(kpis: KpiResults) -> DataFrame:
    """Format the three tables as rows of ``section``, ``line_no`` and ``text``."""
    cycles = along_seconds(
        kpis.cycles, epoch_seconds("start_timestamp"), running={"row_no": F.lit(1)}
    )
    cycle_cells = {
        "start_timestamp": F.col("start_timestamp").cast("string"),
        "stop_timestamp": F.col("stop_timestamp").cast("string"),
        "duration": format_minutes("duration"),
    }
    floor_totals = kpis.floor.withColumn(
        "row_no", F.array_position(F.lit([UPTIME, DOWNTIME]), F.col("metric"))
    )
    floor_cells = {
        "Total Up/Down-time": F.col("metric"),
        "Total": format_minutes("total_minutes"),
        "In Full Cycles": format_minutes("full_cycle_minutes"),
    }
    downtime_window = Window.orderBy(F.desc_nulls_last("downtime"), LINE_ID_COL)
    ranked_lines = kpis.worst_lines.withColumn(
        "row_no", F.row_number().over(downtime_window)
    )
    downtime_cells = {
        LINE_ID_COL: F.col(LINE_ID_COL),
        "downtime": format_minutes("downtime"),
    }
    tables = [
        _table(1, cycles, cycle_cells, kpis.cycles.isEmpty()),
        _table(2, floor_totals, floor_cells, is_empty=False),
        _table(3, ranked_lines, downtime_cells, kpis.worst_lines.isEmpty()),
    ]
    return reduce(DataFrame.unionByName, tables)


def _build_headings(
    line_id: str, loaded: bool, run_time: datetime
) -> list[tuple[int, int, str]]:
    """Build the banner and section titles, numbered to sort before their tables."""
    separator = "=" * 60
    banner = [
        separator,
        "Production floor report",
        f"Run time: {run_time:%Y-%m-%d %H:%M:%S}",
        f"Load status: {'SUCCESS' if loaded else 'SKIPPED'}",
        separator,
    ]
    headings = [(0, line_no, text) for line_no, text in enumerate(banner)]
    for section, title in enumerate(TITLES, start=1):
        headings += [
            (section, -1, ""),
            (section, 0, f"--- {title.format(line_id=line_id)} ---"),
        ]
    return headings


def write_report(
    kpis: KpiResults, path: str, loaded: bool, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite the report at ``path`` and return the formatted table lines.

    Concatenating the part files in name order gives the full report. All lines are computed before
    the previous report is overwritten, so a failed KPI query leaves it intact.
    """
    Folder(kpis.cycles.sparkSession, path).require_replaceable()
    table_lines = materialize(format_table_lines(kpis), "report")
    headings = literal_table(
        table_lines.sparkSession,
        _build_headings(kpis.line_id, loaded, run_time or datetime.now()),
        "section INT, line_no BIGINT, text STRING",
    )
    report_lines = headings.unionByName(table_lines).orderBy("section", "line_no")
    report_lines.select("text").write.mode("overwrite").text(path)
    return table_lines
