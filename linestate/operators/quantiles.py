"""Duration quantiles, computed without collecting all of a group's values in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.schema import LINE_ID_COL

# Bounds the rank error of an approximate quantile to 1/2,000 of the group size.
SKETCH_ACCURACY = 2000


def estimated_quantiles(seconds_col: str) -> list[Column]:
    """Return approximate p50, p90 and p99 aggregates, in seconds, from one mergeable sketch."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        seconds_col, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return [estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)]


def duration_histogram(intervals: DataFrame) -> DataFrame:
    """Count intervals per line and ``duration_seconds``, with cumulative and total counts.

    A line's intervals must not overlap. Then k distinct durations take at least k * k / 2
    seconds, so a year of history has fewer than 8,000 of them per line, and the window partition
    stays small even for the busiest line.
    """
    line_window = Window.partitionBy(LINE_ID_COL)
    counts = intervals.groupBy(LINE_ID_COL, "duration_seconds").agg(
        F.count("*").alias("spans")
    )
    return counts.withColumns(
        {
            "spans_so_far": F.sum("spans").over(
                line_window.orderBy("duration_seconds")
            ),
            "all_spans": F.sum("spans").over(line_window),
        }
    )


def exact_percentile(percentile: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a line's ``duration_histogram``."""
    meets_rank = F.col("spans_so_far") * 100 >= F.col("all_spans") * percentile
    return F.min(F.when(meets_rank, F.col("duration_seconds")))
