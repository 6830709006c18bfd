"""Consecutive row numbers and running totals over a whole table, computed in parallel.

``row_number`` over an unpartitioned window runs in one task. Here the rows are range-partitioned on
the full sort key, so a skewed leading value spreads across several partitions, and each partition
is offset by the totals of the preceding ones.

Range boundaries are sampled and can differ between two evaluations of the same plan. The positioned
rows are therefore always materialized before partition offsets are computed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.schema import EVENT_KEY_COL, LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize

POSITION_COLUMN = "_place"

# monotonically_increasing_id holds the row's index within its partition in this many low bits.
_INDEX_BITS = 33


def with_row_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and add a position column. An empty ``order_by`` skips the shuffle."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())


def _partition_id() -> Column:
    return F.shiftright(POSITION_COLUMN, _INDEX_BITS).cast("int")


def _compute_partition_offsets(positioned: DataFrame, value: Column) -> np.ndarray:
    """Return the cumulative sum of ``value`` before each partition, followed by the grand total.

    Collects one row per task of the job that assigned the positions, regardless of data volume.
    """
    sums = dict(positioned.groupBy(_partition_id()).agg(F.sum(value)).collect())
    return np.cumsum(
        [0, *(sums.get(index, 0) for index in range(max(sums, default=0) + 1))]
    )


def _global_row_number(positioned: DataFrame, after: int) -> Column:
    partition_offset = F.lit(_compute_partition_offsets(positioned, F.lit(1)))[
        _partition_id()
    ]
    return (
        partition_offset
        + F.col(POSITION_COLUMN).bitwiseAND(2**_INDEX_BITS - 1)
        + (after + 1)
    )


def number_positioned_rows(
    positioned: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the materialized output of ``with_row_position`` from ``after + 1``, without gaps."""
    return positioned.select(
        _global_row_number(positioned, after).alias(output_col), "*"
    ).drop(POSITION_COLUMN)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
) -> DataFrame:
    """Number the rows from ``after + 1`` in the given order, or in any order if none is given."""
    return number_positioned_rows(
        materialize(with_row_position(df, order_by), "numbering"), output_col, after
    )


def with_rank_and_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` and the ``running_total`` and ``grand_total`` of an integer column."""
    positioned = materialize(with_row_position(df, order_by), "ranking")
    offsets = _compute_partition_offsets(positioned, F.col(value_col))
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(_partition_id()).orderBy(POSITION_COLUMN)
    )
    return positioned.select(
        *df.columns,
        _global_row_number(positioned, 0).alias("rank"),
        (F.lit(offsets)[_partition_id()] + local_running_total).alias("running_total"),
        F.lit(offsets[-1]).alias("grand_total"),
    )


def rebuild_event_keys(facts: DataFrame) -> DataFrame:
    """Map each event key to a new sequential key, ordered by event time and line id."""
    old_keys = facts.select(
        F.col(EVENT_KEY_COL).alias("old_event_key"), LINE_ID_COL, EVENT_TIME_COL
    )
    numbered = number_rows(old_keys, "new_event_key", [EVENT_TIME_COL, LINE_ID_COL])
    return numbered.select(
        "old_event_key", "new_event_key", LINE_ID_COL, EVENT_TIME_COL
    )
