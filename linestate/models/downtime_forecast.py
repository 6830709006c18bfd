"""Forecast each line's downtime one day ahead from its daily history."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.times import DAY, is_weekend, timestamp_ntz_lit, weekday
from linestate.operators.availability import complete_day_totals
from linestate.operators.totals import DOWN
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL

# L2 regularization strength. It keeps the forecast close to the baseline when there are few
# training days, and has less effect as the training set grows.
_L2_PENALTY = 0.5
_NUM_FEATURES = 6


def build_daily_features(events: DataFrame) -> DataFrame:
    """Build a ``baseline`` forecast and regression ``features`` for each line and complete day.

    The baseline is the line's mean downtime on the same day of the week, falling back to the same
    day type (weekday or weekend) and then to all days. Only prior days are used.
    """

    def historical_mean(*partition_cols: Column) -> Column:
        window = Window.partitionBy(LINE_ID_COL, *partition_cols).orderBy("event_date")
        return F.avg(DOWN).over(window.rowsBetween(Window.unboundedPreceding, -1))

    daily_df = complete_day_totals(events).withColumns(
        {
            "same_weekday": historical_mean(weekday("event_date")),
            "same_kind": historical_mean(is_weekend("event_date")),
            "any_day": historical_mean(),
        }
    )
    baseline = F.coalesce("same_weekday", "same_kind", "any_day", F.lit(DAY / 2))
    weekend = is_weekend("event_date")
    is_first_of_day_type = F.col("same_kind").isNull()
    features = [
        F.lit(DAY),
        F.col("same_kind") - baseline,
        F.col("any_day") - baseline,
        F.when(is_first_of_day_type & weekend, DAY - baseline),
        F.when(is_first_of_day_type & ~weekend, F.lit(DAY)),
        F.when(is_first_of_day_type & ~weekend, baseline),
    ]
    scaled_features = F.array(
        *[F.coalesce(feature, F.lit(0.0)) / DAY for feature in features]
    )
    return daily_df.select(
        LINE_ID_COL,
        "event_date",
        DOWN,
        baseline.alias("baseline"),
        scaled_features.alias("features"),
    )


def _fit_ridge(train_df: DataFrame) -> list[float]:
    """Fit a ridge regression to the baseline residuals by solving the normal equations.

    The required sums are aggregated in a single pass and have a fixed size.
    """
    features = [F.col("features")[index] for index in range(_NUM_FEATURES)]
    residual = (F.col(DOWN) - F.col("baseline")) / DAY
    products = [
        F.coalesce(F.sum(a * b), F.lit(0.0))
        for a in features
        for b in (*features, residual)
    ]
    sums = np.reshape(train_df.agg(F.array(*products)).first()[0], (_NUM_FEATURES, -1))
    return np.linalg.solve(
        sums[:, :-1] + _L2_PENALTY * np.eye(_NUM_FEATURES), sums[:, -1]
    ).tolist()


def forecast_downtime(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual downtime for each complete day on or after ``cutoff``.

    A ridge regression trained on events before the cutoff corrects the baseline forecast.
    """
    weights = _fit_ridge(
        build_daily_features(
            events.filter(F.col(EVENT_TIME_COL) < timestamp_ntz_lit(cutoff))
        )
    )
    correction = sum(
        weight * F.col("features")[index] for index, weight in enumerate(weights)
    )
    forecast = F.col("baseline") + correction * DAY
    test_df = build_daily_features(events).filter(
        F.col("event_date") >= timestamp_ntz_lit(cutoff)
    )
    return test_df.select(
        LINE_ID_COL,
        "event_date",
        F.col(DOWN).alias("actual_seconds"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(DAY)).alias(
            "predicted_seconds"
        ),
    )
