"""Detect lots whose three stage durations are a multivariate outlier, even if each is individually in range."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit, log, when

from plantlake.functions.clock import hours_between, timestamp_literal
from plantlake.plans.batches.phases import MAX_PLAUSIBLE_HOURS
from plantlake.plans.cycle_time.control import BASELINE_END
from plantlake.plans.cycle_time.lots import STAGES, get_boundary_milestones, read_lots
from plantlake.sources.checkpoints import materialize

# The chi-squared quantile, for three degrees of freedom, that corresponds to three sigma.
SCORE_THRESHOLD = 14.16
# Variances of log hours below this are rounding noise.
_NEGLIGIBLE_VARIANCE = 1e-14
_LOG_DURATION_COLUMNS = [f"log_{stage.step.lower()}" for stage in STAGES]


def _log_durations(lots_df: DataFrame) -> DataFrame:
    hours = [hours_between(stage.start_time, stage.end_time) for stage in STAGES]
    log_hours = [
        when((h > 0) & (h <= MAX_PLAUSIBLE_HOURS), log(h)).alias(name)
        for h, name in zip(hours, _LOG_DURATION_COLUMNS)
    ]
    return lots_df.select(
        "batch_id", "line", col(STAGES[0].start_time).alias("started"), *log_hours
    ).dropna(subset=_LOG_DURATION_COLUMNS)


def _squared_mahalanobis_distance(baseline_df: DataFrame) -> Column:
    """Return the squared Mahalanobis distance from the baseline, or null if its covariance matrix is singular."""
    count, means, covariances = baseline_df.agg(
        F.count("*"),
        array(*map(avg, _LOG_DURATION_COLUMNS)),
        array(
            *(
                covar_samp(x, y)
                for x in _LOG_DURATION_COLUMNS
                for y in _LOG_DURATION_COLUMNS
            )
        ),
    ).first()
    null_score = lit(None).cast("double")
    if count <= len(_LOG_DURATION_COLUMNS):
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(_LOG_DURATION_COLUMNS), -1))
    )
    if eigenvalues[0] <= _NEGLIGIBLE_VARIANCE * max(1.0, eigenvalues[-1]):
        return null_score
    centred = [col(name) - mean for name, mean in zip(_LOG_DURATION_COLUMNS, means)]
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    return sum(
        sum(weight * value for weight, value in zip(row, centred)) ** 2
        for row in whitening_matrix
    )


def score_lots(
    lots_df: DataFrame,
    baseline_end: datetime = BASELINE_END,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Score lots started at or after ``baseline_end`` against the log stage durations of all earlier lots."""
    durations_df = materialize(_log_durations(lots_df))
    in_baseline = col("started") < timestamp_literal(baseline_end)
    score = _squared_mahalanobis_distance(durations_df.filter(in_baseline))
    scored_df = durations_df.filter(~in_baseline).select(
        "batch_id", "line", score.alias("score")
    )
    return scored_df.withColumn(
        "special_cause_flag", (col("score") > threshold).cast("int")
    )


def lot_special_cause_scores(
    spark: SparkSession, input_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Estimate the baseline covariance of the stage durations and flag lots that are multivariate outliers."""
    return score_lots(
        read_lots(spark, input_dir, get_boundary_milestones(STAGES)), baseline_end
    )
