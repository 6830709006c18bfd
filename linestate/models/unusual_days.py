"""Detect anomalies in each line's daily uptime, stop count and missed heartbeats."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linestate.functions.status import is_heartbeat, is_stop
from linestate.functions.times import MINUTE, is_weekend, weekday
from linestate.operators.availability import complete_day_totals
from linestate.operators.totals import UP
from linestate.schema import HEARTBEAT_SECONDS, LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize

# Standard threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# Weight of the prior, as an equivalent number of observed days. Low because lines vary widely.
_PRIOR_DAYS = 0.25

# 75% of a normal distribution lies within this many standard deviations of the mean.
# The more common median absolute deviation would be 0 for a line that runs only occasionally.
_SPREAD_QUANTILE, _SPREAD_SIGMAS = 0.75, 1.1503


def _min_spreads() -> dict[str, Column]:
    """Return the minimum spread for each daily metric, applied even to low-variance lines."""
    return {
        UP: F.greatest(F.col(f"usual_{UP}") / 10, F.lit(30 * MINUTE)),
        "stops": F.sqrt(F.col("usual_stops") + 1),
        "missed_heartbeats": F.lit(2),
    }


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Compute uptime, stop count and missed heartbeats for each line and complete day."""
    counts = events.groupBy(
        LINE_ID_COL, F.col(EVENT_TIME_COL).cast("date").alias("event_date")
    ).agg(
        F.count_if(is_stop()).alias("stops"),
        F.count_if(is_heartbeat()).alias("heartbeats"),
    )
    daily_df = (
        complete_day_totals(events)
        .join(counts, [LINE_ID_COL, "event_date"], "left")
        .fillna(0)
    )
    missed = F.round(F.col(UP) / HEARTBEAT_SECONDS).cast("long") - F.col("heartbeats")
    return daily_df.select(
        LINE_ID_COL, "event_date", UP, "stops", missed.alias("missed_heartbeats")
    )


def _shrink_to_prior(
    estimate: Column, prior: Column, window: WindowSpec, discounted_days: int
) -> Column:
    """Shrink an estimate towards a prior, weighting it by the number of days in the window.

    ``discounted_days`` is subtracted from the sample size because a day is not evidence for its own
    baseline, and a median needs two other days to reject it as an outlier.
    """
    sample_size = F.greatest(F.count("*").over(window) - discounted_days, F.lit(0))
    return (sample_size * estimate + _PRIOR_DAYS * prior) / (sample_size + _PRIOR_DAYS)


def _compute_floor_baselines(daily_df: DataFrame, metrics: list[str]) -> DataFrame:
    """Return each metric's floor-wide median and spread, one row each for weekdays and weekends."""
    tail = (1 - _SPREAD_QUANTILE) / 2
    aggs = []
    for name in metrics:
        # Metrics are integers bounded by the seconds in a day, so exact percentile state is bounded.
        quantiles = F.percentile(name, [tail, 0.5, 1 - tail])
        spread = (quantiles[2] - quantiles[0]) / (2 * _SPREAD_SIGMAS)
        aggs += [
            quantiles[1].alias(f"floor_{name}"),
            spread.alias(f"floor_spread_{name}"),
        ]
    return daily_df.groupBy("_weekend").agg(*aggs)


def score_daily_anomalies(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each line's complete days, using the same formula regardless of history length.

    The baseline is the line's median for that day of the week, shrunk towards its median for that
    day type (weekday or weekend), which is in turn shrunk towards the floor-wide median. The spread
    is shrunk similarly. Medians keep the baseline robust to outliers. ``score`` is the largest
    robust z-score across the metrics, and ``reason`` names that metric on anomalous days.

    The windows operate on one row per day, so their size is independent of event volume.
    """
    min_spreads = _min_spreads()
    weekday_window = Window.partitionBy(LINE_ID_COL, "_weekend", weekday("event_date"))
    day_type_window = Window.partitionBy(LINE_ID_COL, "_weekend")

    def estimate_baseline(name: str) -> Column:
        prior = _shrink_to_prior(
            F.median(name).over(day_type_window),
            F.col(f"floor_{name}"),
            day_type_window,
            1,
        )
        return _shrink_to_prior(
            F.median(name).over(weekday_window), prior, weekday_window, 2
        )

    def score_metric(name: str) -> Column:
        deviation = F.abs(F.col(name) - F.col(f"usual_{name}"))
        observed_spread = (
            F.percentile(deviation, _SPREAD_QUANTILE).over(day_type_window)
            / _SPREAD_SIGMAS
        )
        spread = _shrink_to_prior(
            observed_spread, F.col(f"floor_spread_{name}"), day_type_window, 1
        )
        z_score = deviation / F.greatest(spread, min_spreads[name])
        return F.struct(z_score.alias("score"), F.lit(name).alias("measure"))

    daily_metrics = materialize(compute_daily_metrics(events), "days")
    daily_df = daily_metrics.withColumn("_weekend", is_weekend("event_date"))
    scored = (
        daily_df.join(
            F.broadcast(_compute_floor_baselines(daily_df, list(min_spreads))),
            "_weekend",
        )
        .withColumns({f"usual_{name}": estimate_baseline(name) for name in min_spreads})
        .withColumn("_worst", F.greatest(*map(score_metric, min_spreads)))
    )
    is_anomaly = F.col("_worst.score") > threshold
    return scored.select(
        *daily_metrics.columns,
        *[f"usual_{name}" for name in min_spreads],
        "_worst.score",
        is_anomaly.alias("is_unusual"),
        F.when(is_anomaly, F.col("_worst.measure")).alias("reason"),
    )
