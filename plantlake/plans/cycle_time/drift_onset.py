"""Change point detection on stage durations: identify the lot at which each line and stage began to drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantlake.functions.clock import HOUR, MINUTE, timestamp_literal
from plantlake.functions.logic import flag
from plantlake.operators.change_points import CusumConfig, detect_first_shifts
from plantlake.operators.joins import join_lookup
from plantlake.operators.levels import SegmentationConfig, detect_levels
from plantlake.plans.cycle_time.control import (
    BASELINE_END,
    LOT_ORDER,
    EPSILON_HOURS,
    compute_baselines,
    prepare_chart_stages,
)
from plantlake.plans.cycle_time.lots import LINE_STEP_KEY, batch_stage_durations


def detect_drift_onsets(
    durations: DataFrame,
    baseline_end: datetime = BASELINE_END,
    config: CusumConfig = CusumConfig(),
) -> DataFrame:
    """Detect the first drift per line and stage with CUSUM, using plausible lots from ``baseline_end`` onward.

    The drift columns are null if no drift is detected. Stages with zero baseline variance are excluded
    because their deviations cannot be standardized.
    """
    stages = prepare_chart_stages(durations)
    valid_baselines = compute_baselines(stages, baseline_end).filter(
        col("baseline_sd") > EPSILON_HOURS
    )
    monitored_stages = join_lookup(
        stages.filter(col("start_time") >= timestamp_literal(baseline_end)),
        valid_baselines,
        LINE_STEP_KEY,
        "inner",
    )
    deviation = col("hours") - col("baseline_mean")
    return detect_first_shifts(
        monitored_stages,
        LINE_STEP_KEY,
        LOT_ORDER,
        deviation,
        col("baseline_sd"),
        config,
    ).selectExpr(
        *LINE_STEP_KEY,
        "row_count AS lot_count",
        "CASE direction WHEN 1 THEN 'slower' WHEN -1 THEN 'faster' END AS direction",
        "onset.batch_id AS onset_batch_id",
        "onset.start_time AS onset_time",
        "alarm.batch_id AS alarm_batch_id",
        "shift AS change_hours",
    )


def process_drift_onset(
    spark: SparkSession,
    input_dir: str,
    baseline_end: datetime = BASELINE_END,
    config: CusumConfig = CusumConfig(),
) -> DataFrame:
    """Report the drift onset lot for each line and stage, with the direction and magnitude of the shift."""
    return detect_drift_onsets(
        batch_stage_durations(spark, input_dir), baseline_end, config
    )


def segment_stage_levels(
    durations: DataFrame, config: SegmentationConfig = SegmentationConfig()
) -> DataFrame:
    """Split the plausible lots of each line and stage into segments of similar duration.

    Each segment is identified by its first lot. ``level_hours`` is the segment mean with isolated outliers clipped,
    and ``change_hours`` is the difference from the previous segment. No baseline period is required, and a drift
    that was later corrected appears as two change points.
    """
    duration_seconds = F.round(col("hours") * HOUR)
    return detect_levels(
        prepare_chart_stages(durations),
        LINE_STEP_KEY,
        LOT_ORDER,
        duration_seconds,
        config,
        bin_width=MINUTE,
    ).select(
        *LINE_STEP_KEY,
        col("onset.batch_id").alias("onset_batch_id"),
        col("onset.start_time").alias("onset_time"),
        col("row_count").alias("lot_count"),
        (col("mean") / HOUR).alias("level_hours"),
        (col("shift") / HOUR).alias("change_hours"),
        flag(col("is_last")).alias("is_current"),
    )


def process_level_history(
    spark: SparkSession,
    input_dir: str,
    config: SegmentationConfig = SegmentationConfig(),
) -> DataFrame:
    """Report every sustained level shift in stage duration, including recoveries, without a baseline period."""
    return segment_stage_levels(batch_stage_durations(spark, input_dir), config)
