"""Capacity analysis per line: bottleneck stage, throughput, and the float (slack) of the other stages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from plantlake.functions.clock import hours_between, seconds_between
from plantlake.operators.joins import broadcast_if_small
from plantlake.operators.percentiles import exact_percentiles
from plantlake.operators.ranking import top_per_group
from plantlake.plans.batches.rules import select_milestones
from plantlake.plans.cycle_time.lots import (
    LINE_STEP_KEY,
    STAGES,
    get_boundary_milestones,
    is_plausible,
    read_lots,
    unpivot_steps,
)
from plantlake.sources.checkpoints import materialize

HOURS_PER_WEEK = 168
WEEKS_PER_YEAR = 52.177
_BIN_SECONDS = 120


def compute_throughput(lots: DataFrame) -> DataFrame:
    """Return each line's bottleneck stage (longest mean duration), its pitch, and the annual volume.

    Pitch is the mean gap between consecutive starts, computed as their total span over the gap count to avoid a sort.
    """
    span_hours = hours_between(F.min("start_time"), F.max("start_time"))
    avg_volume = try_divide(
        F.sum("batch_volume_liters").cast("double"), count("batch_volume_liters")
    )
    stage_stats = (
        unpivot_steps(lots, STAGES, "batch_volume_liters")
        .groupBy("line", col("step").alias("constraint_step"))
        .agg(
            avg(when(is_plausible(), col("hours"))).alias("constraint_hours"),
            count("start_time").alias("start_count"),
            try_divide(span_hours, count("start_time") - 1).alias("pitch_hours"),
            avg_volume.alias("avg_volume_liters"),
        )
        .filter("constraint_hours IS NOT NULL")
    )
    # Round only for ranking, so that equal means tie regardless of floating-point summation order.
    slowest_first = [desc(F.round("constraint_hours", 10)), "constraint_step"]
    lots_per_year = try_divide(lit(HOURS_PER_WEEK), "pitch_hours") * WEEKS_PER_YEAR
    bottlenecks = top_per_group(stage_stats, ["line"], slowest_first, 1, "rank").drop(
        "rank"
    )
    return bottlenecks.withColumn(
        "annual_liters", lots_per_year * col("avg_volume_liters")
    )


def get_plausible_stages(lots: DataFrame) -> DataFrame:
    """Return each lot's plausible stages with their duration in whole ``seconds``."""
    stages = unpivot_steps(lots, STAGES).filter(is_plausible())
    return stages.select(
        "batch_id",
        *LINE_STEP_KEY,
        seconds_between("start_time", "end_time").alias("seconds")
    )


def compute_stage_floats(stages: DataFrame) -> DataFrame:
    """Compute the median duration per line and stage, and its float: the difference from the line's slowest stage."""
    baselines = exact_percentiles(
        stages, LINE_STEP_KEY, "seconds", {"baseline_seconds": 0.5}, _BIN_SECONDS
    )
    max_baseline = F.max("baseline_seconds").over(Window.partitionBy("line"))
    return baselines.drop("value_count").withColumn(
        "float_seconds", max_baseline - col("baseline_seconds")
    )


def compute_float_consumption(lots: DataFrame) -> DataFrame:
    """Split each stage's overrun of its baseline into float consumed and excess beyond the float."""
    stages = materialize(get_plausible_stages(lots))
    overrun = greatest(col("seconds") - col("baseline_seconds"), lit(0.0))
    float_consumed = least(overrun, "float_seconds")
    return stages.join(
        broadcast_if_small(compute_stage_floats(stages)), list(LINE_STEP_KEY)
    ).select(
        "batch_id",
        "step",
        "line",
        "baseline_seconds",
        "float_seconds",
        float_consumed.alias("float_taken_seconds"),
        (overrun - float_consumed).alias("float_overspent_seconds"),
    )


def line_throughput(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each line's bottleneck stage, its pitch, and the implied annual volume."""
    return compute_throughput(
        read_lots(
            spark,
            input_dir,
            [
                *get_boundary_milestones(STAGES),
                *select_milestones(["batch_volume_liters"]),
            ],
        )
    )


def batch_float(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each stage's float before it becomes the bottleneck, and how much of it each lot consumed."""
    return compute_float_consumption(
        read_lots(spark, input_dir, get_boundary_milestones(STAGES))
    )
