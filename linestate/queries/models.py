"""Clustering, prediction, anomaly detection and schedule inference on the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linestate.models.clusters import cluster_lines_by_behaviour
from linestate.models.downtime_forecast import forecast_downtime
from linestate.models.outage_duration import predict_outage_durations
from linestate.models.schedules import split_downtime, working_schedule
from linestate.models.stop_risk import stop_risks
from linestate.models.unusual_days import score_daily_anomalies
from linestate.sources.tables import read_facts

# Train/test split: models train on events before this time and score those at or after it.
CUTOFF = datetime(2024, 3, 15)


def line_behaviour_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster lines into four groups by operating hours so that similar lines can be compared."""
    return cluster_lines_by_behaviour(read_facts(spark, sf_dir))


def stop_risk_model(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the risk of a stop within 30 minutes for each heartbeat at or after the cutoff."""
    return stop_risks(read_facts(spark, sf_dir), cutoff)


def outage_duration_model(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the duration of each outage at or after the cutoff, as of its start time."""
    return predict_outage_durations(read_facts(spark, sf_dir), cutoff)


def daily_downtime_forecast(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast downtime one day ahead for each line and complete day at or after the cutoff."""
    return forecast_downtime(read_facts(spark, sf_dir), cutoff)


def unusual_line_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each line's complete days against its own baseline and flag anomalies."""
    return score_daily_anomalies(read_facts(spark, sf_dir))


def line_working_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each line's scheduled weekly operating hours from its event history."""
    return working_schedule(read_facts(spark, sf_dir))


def planned_downtime_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each line's downtime into planned (outside its schedule) and unplanned (within it)."""
    return split_downtime(read_facts(spark, sf_dir))
