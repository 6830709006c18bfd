"""Predict the duration of an outage at the time it starts.

An outage is either a fault, which lasts minutes, or a break between shifts, which lasts a night or
a weekend. The model classifies the outage by line and time of day, then predicts the line's typical
duration for that class. Per-line estimates are shrunk towards the floor-wide mean, so lines with
little or no history fall back on data from the other lines.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.functions.measures import zero_if_null
from linestate.functions.times import (
    MINUTE,
    WEEK,
    timestamp_ntz_lit,
    period_number,
    slot_of_day,
    weekday,
)
from linestate.operators.grouping import salted_left_join
from linestate.operators.reliability import OUTAGE_BUCKETS
from linestate.operators.timeline import outages
from linestate.schema import LINE_ID_COL
from linestate.sources.scratch import materialize

# Weight of the floor-wide prior, as an equivalent number of the line's own outages.
_FLOOR_PRIOR_WEIGHT = 1.0

# Fallback prediction when there is no training data.
_DEFAULT_SECONDS = 15 * MINUTE


def _with_shrinkage_estimate(
    train_df: DataFrame,
    df: DataFrame,
    target_col: str,
    floor_keys: list[str],
    line_keys: list[str],
) -> DataFrame:
    """Add ``estimate``: the floor-wide mean of the target plus the line's shrunken mean deviation.

    The floor-wide means are broadcast, so ``floor_keys`` must be low-cardinality columns (calendar
    fields or flags).
    """
    floor_means = F.broadcast(
        train_df.groupBy(*floor_keys).agg(F.avg(target_col).alias("_floor"))
    )
    deviation = F.sum(F.col(target_col) - F.col("_floor")) / (
        F.count("*") + _FLOOR_PRIOR_WEIGHT
    )
    line_effects = (
        train_df.join(floor_means, floor_keys)
        .groupBy(LINE_ID_COL, *line_keys)
        .agg(deviation.alias("_line"))
    )
    joined = salted_left_join(
        df,
        line_effects,
        LINE_ID_COL,
        *line_keys,
        salt=period_number("start_time", WEEK)
    )
    return joined.join(floor_means, floor_keys, "left").select(
        *df.columns, (F.col("_floor") + zero_if_null("_line")).alias("estimate")
    )


def predict_outage_durations(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on outages ending before ``cutoff`` and predict those starting at or after it."""
    history = materialize(outages(events), "outages").withColumns(
        {
            "slot": slot_of_day("start_time", 15 * MINUTE),
            "weekday": weekday("start_time"),
        }
    )
    train_df = history.filter(
        F.col("end_time") < timestamp_ntz_lit(cutoff)
    ).withColumns(
        {
            "is_break": (F.col("duration_seconds") >= OUTAGE_BUCKETS["break"]).cast(
                "int"
            ),
            "log_seconds": F.log("duration_seconds"),
        }
    )
    test_df = history.filter(F.col("start_time") >= timestamp_ntz_lit(cutoff))

    break_probs = _with_shrinkage_estimate(
        train_df, test_df, "is_break", ["slot"], ["slot"]
    )
    # Round so that a tie at 0.5 does not depend on floating-point summation order.
    is_likely_break = F.round(zero_if_null("estimate"), 6) > 0.5
    classified = break_probs.withColumn("is_break", is_likely_break.cast("int")).drop(
        "estimate"
    )
    duration_estimates = _with_shrinkage_estimate(
        train_df,
        materialize(classified, "kinds"),
        "log_seconds",
        ["is_break", "weekday"],
        ["is_break"],
    )
    global_mean = train_df.agg(F.avg("log_seconds")).scalar()
    log_seconds = F.coalesce("estimate", global_mean, F.lit(math.log(_DEFAULT_SECONDS)))
    return duration_estimates.select(
        LINE_ID_COL,
        "start_time",
        F.col("duration_seconds").alias("actual_seconds"),
        F.exp(log_seconds).alias("predicted_seconds"),
    )
