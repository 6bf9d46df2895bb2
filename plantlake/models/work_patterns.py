"""Cluster badge swipe times into work patterns, as a cross-check on the configured shifts."""

from datetime import datetime
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, floor, hour, lit

from plantlake.config import AS_OF
from plantlake.functions.clock import is_weekend
from plantlake.functions.logic import case_when
from plantlake.operators.checks import DataQualityError
from plantlake.plans.badges.sessions import filter_to_session_window
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import SWIPES

NUM_CLUSTERS = 5
MAX_ITERATIONS = 1000
# Time bands start at 02:00 so that their boundaries align with the shift changes at 06:00, 10:00, 14:00 and 22:00.
_FIRST_BAND_HOUR, _BAND_HOURS = 2, 4
_PROFILES_PER_TASK = 200_000
_COMPARED_FITS, _MAX_STARTS = 3, 30


def build_swipe_profiles(anonymized_swipes_df: DataFrame) -> DataFrame:
    """Build a vector per employee key: the fraction of swipes in each of six time bands, then the weekend fraction."""
    band = floor((hour("swipe_timestamp") + 24 - _FIRST_BAND_HOUR) % 24 / _BAND_HOURS)
    conditions = [
        *(col("band") == index for index in range(24 // _BAND_HOURS)),
        is_weekend("swipe_timestamp"),
    ]
    profile = array(*(count_if(condition) / count("*") for condition in conditions))
    return (
        anonymized_swipes_df.withColumn("band", band)
        .groupBy(EMPLOYEE_KEY)
        .agg(profile.alias("profile"))
    )


def _fit_until_converged(
    features_df: DataFrame, num_clusters: int, seed: int, max_iterations: int
) -> KMeansModel:
    model = KMeans(
        k=num_clusters, weightCol="people", seed=seed, maxIter=max_iterations
    ).fit(features_df)
    if model.summary.numIter >= max_iterations:
        raise DataQualityError(
            f"k-means hasn't converged after {max_iterations} iterations"
        )
    return model


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, max_iterations: int
) -> KMeansModel:
    """Return the lowest-cost of several models with no empty cluster. A single initialization may merge two patterns."""
    models = (
        _fit_until_converged(features_df, num_clusters, seed, max_iterations)
        for seed in range(_MAX_STARTS)
    )
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
    )
    candidates = list(islice(valid_models, _COMPARED_FITS))
    if not candidates:
        raise RuntimeError(f"no start gave {num_clusters} non-empty clusters")
    # Round the cost so that equivalent models tie regardless of summation order and the first one is selected.
    return min(candidates, key=lambda model: float(f"{model.summary.trainingCost:.8e}"))


def cluster_profiles(
    profiles_df: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a k-means ``cluster_id``. With at most ``num_clusters`` distinct profiles, each gets its own cluster.

    Raises ``DataQualityError`` if a fit does not converge within ``max_iterations``.
    """
    profiles_df = materialize(profiles_df)
    distinct_df = profiles_df.groupBy("profile").agg(count("*").alias("people"))
    distinct_count = distinct_df.count()
    if distinct_count <= num_clusters:
        sorted_profiles = sorted(row.profile for row in distinct_df.take(num_clusters))
        cluster_id = case_when(
            (col("profile") == lit(profile), index)
            for index, profile in enumerate(sorted_profiles)
        )
        return profiles_df.withColumn("cluster_id", cluster_id.cast("int"))

    # K-means initialization samples by row position, so partition and sort by profile to make it deterministic.
    partitioned_df = distinct_df.repartition(
        1 + distinct_count // _PROFILES_PER_TASK, "profile"
    ).sortWithinPartitions("profile")
    features = array_to_vector(col("profile"))
    model = _fit_best_kmeans(
        materialize(partitioned_df.withColumn("features", features)),
        num_clusters,
        max_iterations,
    )
    clustered_df = model.transform(profiles_df.withColumn("features", features))
    return clustered_df.select(
        *profiles_df.columns, col("prediction").alias("cluster_id")
    )


def work_pattern_clusters(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster anonymized employees in the session window by their time-of-day and weekend swipe patterns."""
    return cluster_profiles(
        build_swipe_profiles(
            anonymize(filter_to_session_window(SWIPES.read(spark, input_dir), as_of))
        ),
        num_clusters,
    )
