"""Skew-resistant lag, lead and running sums over a timeline.

A window partitioned by line sends the largest line's entire history to one task. This module
splits each timeline into one-week slices instead:

1. Each slice is aggregated to one summary row, with map-side combining.
2. A window over the summaries (53 rows per line and year) computes the values each slice carries
   over from the preceding and following slices.
3. Those values are added as a padding row at either end of the slice. A regular window over the
   padded slice then gives the same results as one over the whole timeline.

Positions are distinct whole seconds, so no window partition exceeds 604,802 rows regardless of
skew. The input rows are shuffled once, with no joins or broadcasts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linestate.functions.times import WEEK, epoch_seconds
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL

SLICE_SECONDS = WEEK

_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62

NamedColumns = Mapping[str, Column]


def along_seconds(
    rows: DataFrame,
    position: Column,
    *,
    by: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
    previous: NamedColumns | None = None,
    following: NamedColumns | None = None,
    running: NamedColumns | None = None,
) -> DataFrame:
    """Add lag, lead and running sum columns over each timeline.

    Args:
        position: The sort key in whole seconds; must be unique within a timeline.
        by: The partition columns that identify a timeline.
        slice_seconds: Slice length. Shorter slices spread a short, dense timeline over more tasks.
        previous: New columns holding the expression's previous non-null value.
        following: New columns holding the expression's next non-null value.
        running: New columns holding the expression's running sum, including the current row.
    """
    previous, following, running = previous or {}, following or {}, running or {}

    def build_window_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        sum_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            **{
                name: F.expr(f"lag({name}) IGNORE NULLS").over(window)
                for name in previous
            },
            **{
                name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in following
            },
            **{name: F.sum(name).over(sum_window) for name in running},
        }

    def position_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("_position"))

    sliced = rows.withColumns(
        {"_position": position, **previous, **following, **running}
    )
    sliced = sliced.withColumn("_slice", F.floor(F.col("_position") / slice_seconds))
    summaries = sliced.groupBy(*by, "_slice").agg(
        *[F.max_by(name, position_if_not_null(name)).alias(name) for name in previous],
        *[F.min_by(name, position_if_not_null(name)).alias(name) for name in following],
        *[F.sum(name).alias(name) for name in running],
    )

    padding_positions = ([_BEFORE_ALL] if previous or running else []) + (
        [_AFTER_ALL] if following else []
    )
    padding = summaries.withColumns(
        build_window_columns(Window.partitionBy(*by).orderBy("_slice"), -1)
    )
    padding = padding.withColumn("_position", F.explode(F.lit(padding_positions)))

    slice_window = Window.partitionBy(*by, "_slice").orderBy("_position")
    return (
        sliced.unionByName(padding, allowMissingColumns=True)
        .withColumns(build_window_columns(slice_window, Window.currentRow))
        .filter(~F.col("_position").isin(padding_positions))
        .drop("_position", "_slice")
    )


def window_by_line(
    events: DataFrame,
    *,
    previous: NamedColumns | None = None,
    following: NamedColumns | None = None,
    running: NamedColumns | None = None,
) -> DataFrame:
    """Apply ``along_seconds`` to each production line's events, ordered by event time."""
    return along_seconds(
        events,
        epoch_seconds(EVENT_TIME_COL),
        by=[LINE_ID_COL],
        previous=previous,
        following=following,
        running=running,
    )
