"""Derived tables that are maintained incrementally, without rescanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.functions.status import is_boundary
from linestate.functions.times import from_epoch_seconds, month_number
from linestate.operators.cleaning import (
    get_min_epoch_seconds,
    is_after_high_water_mark,
    get_max_epoch_seconds,
    drop_existing_events,
)
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.operators.timeline import cycle_changes, cycle_durations, latest_events
from linestate.operators.totals import update_line_totals
from linestate.plans.warehouse import BY_MONTH
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize
from linestate.sources.snapshots import SnapshotTable

_STOP_MONTH_COL = "stop_month"
_CYCLE_SCHEMA = (
    f"{LINE_ID_COL} STRING, start_timestamp TIMESTAMP_NTZ, stop_timestamp TIMESTAMP_NTZ, "
    f"duration_seconds BIGINT, {_STOP_MONTH_COL} INT"
)
_MONTH_COL = BY_MONTH.column
_BOUNDARY_SCHEMA = f"{LINE_ID_COL} STRING, {STATUS_ID_COL} TINYINT, {EVENT_TIME_COL} TIMESTAMP_NTZ, {_MONTH_COL} INT"

# A sketch of 2 ** 14 buckets takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def refresh_totals(table: SnapshotTable, events: DataFrame) -> None:
    """Update a snapshot of ``compute_line_totals`` with a batch of loadable events.

    As in a load, only events after the global high-water mark are counted, so reprocessing a batch
    is idempotent. The fact table is not read.
    """
    totals = table.read()
    high_water_mark = get_max_epoch_seconds(totals, "last_event_time")
    table.publish(
        update_line_totals(
            totals, events.filter(is_after_high_water_mark(high_water_mark))
        )
    )


def _overwrite_month_partitions(df: DataFrame, path: str, month_col: str) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", month_col
    )


def _write_cycles(cycles: DataFrame, base_path: str) -> None:
    cycles_with_month = cycles.withColumn(
        _STOP_MONTH_COL, month_number("stop_timestamp")
    )
    _overwrite_month_partitions(
        cycles_with_month, f"{base_path}/cycles", _STOP_MONTH_COL
    )


def _write_last_boundaries(boundaries: DataFrame, base_path: str) -> None:
    last_boundaries = boundaries.groupBy(
        LINE_ID_COL, month_number(EVENT_TIME_COL).alias(_MONTH_COL)
    ).agg(
        F.max_by(STATUS_ID_COL, EVENT_TIME_COL).cast("tinyint").alias(STATUS_ID_COL),
        F.max(EVENT_TIME_COL).alias(EVENT_TIME_COL),
    )
    _overwrite_month_partitions(
        last_boundaries, f"{base_path}/last_boundaries", _MONTH_COL
    )


def store_cycles(facts: DataFrame, base_path: str) -> None:
    """Write the cycles partitioned by STOP month, and each line's last START or STOP per month."""
    _write_cycles(cycle_durations(facts), base_path)
    _write_last_boundaries(facts.filter(is_boundary()), base_path)


def read_stored_cycles(
    spark: SparkSession, base_path: str, months: list[int] | None = None
) -> DataFrame:
    """Read the cycles written by ``store_cycles``, optionally filtered to the given months."""
    cycles = spark.read.schema(_CYCLE_SCHEMA).parquet(f"{base_path}/cycles")
    if months is not None:
        cycles = cycles.filter(F.col(_STOP_MONTH_COL).isin(months))
    return cycles.drop(_STOP_MONTH_COL)


def correct_cycles(base_path: str, facts: DataFrame, events: DataFrame) -> DataFrame:
    """Incrementally update the stored cycles for loadable events being merged into ``facts``.

    Only the affected lines are recomputed, from the month of the earliest incoming START or STOP;
    ``facts`` need not contain older rows. Earlier months contribute only each line's last START or
    STOP, which is already stored. Only changed month partitions are overwritten, and none can
    become empty, because a STOP that closed a cycle always closes one. Returns the cycles that were
    ``added`` and ``removed``.
    """
    spark = facts.sparkSession
    incoming = materialize(
        events.filter(is_boundary()).select(LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL),
        "boundaries",
    )
    min_epoch_seconds = F.lit(get_min_epoch_seconds(incoming)).cast("long")
    cutoff = F.trunc(from_epoch_seconds(min_epoch_seconds).cast("date"), "month").cast(
        "timestamp_ntz"
    )
    recent_facts = facts.filter(F.col(EVENT_TIME_COL) >= cutoff).select(
        LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
    )
    inserted = materialize(drop_existing_events(incoming, recent_facts), "inserted")

    last_boundaries = spark.read.schema(_BOUNDARY_SCHEMA).parquet(
        f"{base_path}/last_boundaries"
    )
    prior_boundaries = latest_events(
        last_boundaries.filter(F.col(_MONTH_COL) < month_number(cutoff))
    )
    affected_lines = inserted.select(
        LINE_ID_COL, F.lit(True).alias("_affected")
    ).distinct()
    existing = prior_boundaries.unionByName(recent_facts.filter(is_boundary()))
    context = salted_left_join(
        existing, affected_lines, LINE_ID_COL, salt=hash_salt(EVENT_TIME_COL, 64)
    ).filter("_affected")
    changes = materialize(
        cycle_changes(materialize(context, "context"), inserted), "cycle-changes"
    )

    stored_cycles = read_stored_cycles(
        spark, base_path, BY_MONTH.of(changes, "stop_timestamp")
    )
    unchanged_cycles = stored_cycles.join(
        changes, [LINE_ID_COL, "start_timestamp"], "left_anti"
    )
    added_cycles = changes.filter(F.col("outcome") == "added").drop("outcome")
    _write_cycles(unchanged_cycles.unionByName(added_cycles), base_path)
    stale_boundaries = last_boundaries.filter(
        F.col(_MONTH_COL).isin(BY_MONTH.of(inserted))
    ).drop(_MONTH_COL)
    _write_last_boundaries(stale_boundaries.unionByName(inserted), base_path)
    return changes


def build_daily_line_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events by date into an event count and a HyperLogLog sketch of the line ids."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(LINE_ID_COL), _HLL_LG_CONFIG_K)
    return events.groupBy(F.col(EVENT_TIME_COL).cast("date").alias("event_date")).agg(
        F.count("*").alias("event_count"), sketch.alias("line_sketch")
    )


def reporting_lines(sketches: DataFrame) -> DataFrame:
    """Estimate distinct lines per day and week using only ``build_daily_line_sketches`` output."""
    periods = F.create_map(
        F.lit("day"), "event_date", F.lit("week"), F.trunc("event_date", "week")
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("line_sketch")).alias(
                "reporting_lines"
            ),
        )
    )
