"""Cluster production lines by their hourly availability profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.functions.measures import availability, zero_if_null
from linestate.functions.times import HOUR, slot_of_day
from linestate.operators.totals import DOWN, UP, compute_period_totals
from linestate.schema import LINE_ID_COL
from linestate.sources.scratch import materialize

_HOURS = range(24)
_MAX_ATTEMPTS = 4


def build_hourly_profiles(events: DataFrame) -> DataFrame:
    """Return each line's availability for all 24 hours of the day, using 0 for missing hours."""
    hourly_totals = (
        compute_period_totals(events, HOUR)
        .groupBy(LINE_ID_COL, slot_of_day("period_start", HOUR).alias("hour"))
        .agg(F.sum(UP).alias(UP), F.sum(DOWN).alias(DOWN))
    )
    profile_cols = [
        zero_if_null(F.max(F.when(F.col("hour") == hour, availability())))
        for hour in _HOURS
    ]
    return hourly_totals.groupBy(LINE_ID_COL).agg(
        F.array(*profile_cols).alias("profile")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps if a cluster is empty (rare)."""
    for attempt in range(_MAX_ATTEMPTS):
        # Unlike the default solver, the row solver handles initialization finding under k centres.
        kmeans = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=50,
            solver="row",
        )
        model = kmeans.setPredictionCol("cluster_id").fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model


def cluster_lines_by_behaviour(events: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each line's cluster ID and the squared distance from its profile to the centroid."""
    profiles = materialize(build_hourly_profiles(events), "profiles")
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.select(
            LINE_ID_COL, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    assignments = _fit_kmeans(features_df, num_clusters).transform(features_df)
    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS])
    centroids = assignments.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        LINE_ID_COL, "cluster_id", distance.alias("distance")
    )
