"""Estimate, at each heartbeat, the probability that the line is about to stop.

A healthy line sends heartbeats at a fixed offset within each 15-minute interval, and they tend to
lag before it stops. Features use only the line's own events up to the heartbeat, so the model can
also score lines that were not in the training data.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.functions.measures import zero_if_null
from linestate.functions.status import is_heartbeat, is_stop
from linestate.functions.times import (
    MINUTE,
    add_seconds,
    epoch_seconds,
    timestamp_ntz_lit,
    seconds_between,
    slot_of_day,
)
from linestate.operators.ordered import window_by_line
from linestate.operators.timeline import event_time_when
from linestate.schema import HEARTBEAT_SECONDS, LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize

HORIZON_SECONDS = 30 * MINUTE

# Allowed levels for each feature. All features are bucketed into small integers.
_FEATURE_LEVELS = {
    "lag": range(-9, 10),
    "drift": range(-9, 10),
    "stop_rate": range(-20, 4),
    "time_of_day": range(48),
}


def _signed_log_bucket(seconds: Column) -> Column:
    """Bucket seconds on a log2 scale, preserving the sign."""
    return zero_if_null(F.signum(seconds) * F.round(F.log2(F.abs(seconds) + 1))).cast(
        "int"
    )


def _level_index(name: str) -> Column:
    """Return a feature's zero-based level index, clamping out-of-range values."""
    levels = _FEATURE_LEVELS[name]
    return F.least(F.greatest(name, F.lit(levels[0])), F.lit(levels[-1])) - levels[0]


def _one_hot(name: str) -> Column:
    zeros = F.array_repeat(F.lit(0.0), len(_FEATURE_LEVELS[name]) - 1)
    return F.array_insert(zeros, _level_index(name) + 1, 1.0)


def build_heartbeat_features(
    events: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Build bucketed features per heartbeat and label whether a STOP followed within the horizon.

    ``lag`` is the delay relative to the line's usual offset in the interval (a circular mean).
    ``drift`` is the delay relative to the previous heartbeat's offset.
    """
    radians_per_second = 2 * math.pi / HEARTBEAT_SECONDS
    angle = (
        F.pmod(epoch_seconds(EVENT_TIME_COL), F.lit(HEARTBEAT_SECONDS))
        * radians_per_second
    )

    def to_fixed_point(value: Column) -> Column:
        return F.when(is_heartbeat(), (value * 1e6).cast("long"))

    def wrap_offset(seconds: Column) -> Column:
        half_period = HEARTBEAT_SECONDS // 2
        return F.pmod(seconds + half_period, F.lit(HEARTBEAT_SECONDS)) - half_period

    history = window_by_line(
        events,
        previous={"_last_beat": event_time_when(is_heartbeat())},
        following={"_next_stop": event_time_when(is_stop())},
        running={
            "_sin": to_fixed_point(F.sin(angle)),
            "_cos": to_fixed_point(F.cos(angle)),
            "_beats": is_heartbeat().cast("long"),
            "_stops": is_stop().cast("long"),
        },
    )
    lag = (angle - F.atan2("_sin", "_cos")) / radians_per_second
    stop_rate = (F.col("_stops") + 2) / (F.col("_beats") + 16)
    stopped = seconds_between(EVENT_TIME_COL, "_next_stop") <= horizon_seconds
    return history.filter(is_heartbeat()).select(
        LINE_ID_COL,
        EVENT_TIME_COL,
        F.coalesce(stopped, F.lit(False)).alias("stopped"),
        _signed_log_bucket(wrap_offset(lag)).alias("lag"),
        _signed_log_bucket(
            wrap_offset(seconds_between("_last_beat", EVENT_TIME_COL))
        ).alias("drift"),
        F.round(3 * F.log2(stop_rate)).cast("int").alias("stop_rate"),
        slot_of_day(EVENT_TIME_COL, 30 * MINUTE).alias("time_of_day"),
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``build_heartbeat_features`` output and return a scoring column.

    Heartbeats with identical features and labels are aggregated into one weighted example, so the
    full history is read in a single pass and the optimizer iterates over a table of bounded size.
    """
    label = F.col("stopped").cast("double").alias("label")
    examples = materialize(
        train_df.groupBy(*_FEATURE_LEVELS, label).count(), "examples"
    )
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    features = array_to_vector(F.concat(*map(_one_hot, _FEATURE_LEVELS)))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-2, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples.withColumn("features", features))

    log_odds = F.lit(model.intercept)
    weights = model.coefficients.toArray()
    for name, levels in _FEATURE_LEVELS.items():
        feature_weights = weights[: len(levels)]
        weights = weights[len(levels) :]
        log_odds += F.lit(feature_weights)[_level_index(name)]
    return 1 / (1 + F.exp(-log_odds))


def stop_risks(
    events: DataFrame, cutoff: datetime, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Train on heartbeats with labels known before ``cutoff`` and score those at or after it."""
    heartbeats = materialize(
        build_heartbeat_features(events, horizon_seconds), "heartbeats"
    )
    risk = fit_risk_model(
        heartbeats.filter(
            add_seconds(EVENT_TIME_COL, horizon_seconds) < timestamp_ntz_lit(cutoff)
        )
    )
    test_df = heartbeats.filter(F.col(EVENT_TIME_COL) >= timestamp_ntz_lit(cutoff))
    return test_df.select(LINE_ID_COL, EVENT_TIME_COL, "stopped", risk.alias("risk"))
