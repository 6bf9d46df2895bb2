"""Step duration statistics: rollups, averages, medians, percentile spread and longest waits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from plantlake.functions.clock import month_start
from plantlake.operators.percentiles import exact_percentiles
from plantlake.operators.ranking import top_per_group
from plantlake.plans.cycle_time.lots import (
    LINE_STEP_KEY,
    MICRO_STEPS,
    STEPS,
    WAITS,
    batch_stage_durations,
    batch_step_fact,
    get_boundary_milestones,
    source_event_milestone,
    is_plausible,
    read_lots,
    unpivot_steps,
)
from plantlake.plans.delays.messages import read_delays
from plantlake.sources.checkpoints import materialize

ROLLUP_KEY = ("week_start", "start_unit", "lot_type", "step", "micro_step")
TOP_WAITS_PER_MONTH = 10
_BIN_HOURS = 0.05
_PRODUCTIVE_STEPS = tuple(step for step in MICRO_STEPS if step.step_type != "cleaning")


def build_weekly_rollup(lots: DataFrame) -> DataFrame:
    """Aggregate plausible micro-step durations by the lot's start week, start unit and type."""
    return (
        unpivot_steps(lots, MICRO_STEPS, "week_start", "start_unit", "lot_type")
        .filter(is_plausible())
        .groupBy(*ROLLUP_KEY)
        .agg(
            count("*").alias("lot_count"),
            F.sum("hours").alias("total_hours"),
            avg("hours").alias("avg_hours"),
            F.min("hours").alias("min_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_stage_averages(step_fact: DataFrame) -> DataFrame:
    """Sum the mean micro-step durations per line and stage, excluding cleaning steps and outliers.

    Summing means, rather than averaging sums, lets a lot with a missing event still contribute to its other steps.
    """
    return (
        step_fact.filter("step_type != 'cleaning'")
        .groupBy(*LINE_STEP_KEY, "micro_step")
        .agg(
            avg(when(is_plausible(), col("hours"))).alias("mean_hours"),
            count_if(is_plausible()).alias("usable"),
            count_if(~is_plausible()).alias("outliers"),
        )
        .groupBy(*LINE_STEP_KEY)
        .agg(
            F.sum("mean_hours").alias("avg_hours"),
            count("mean_hours").alias("micro_steps"),
            F.sum("usable").alias("usable_rows"),
            F.sum("outliers").alias("outlier_rows"),
        )
        .filter("usable_rows > 0")
    )


def normalize_for_vessels(averages: DataFrame, vessel_usage: DataFrame) -> DataFrame:
    """Divide each stage average by its effective number of parallel vessels to get the line's time per lot.

    ``vessel_usage`` holds each lot's ``line``, ``step`` and ``vessel``; stages not in it default to one vessel.
    ``effective_vessels`` is the inverse Simpson index of the lot counts per vessel, so a standby vessel used
    once has little effect. ``is_constraint`` flags each line's slowest stage after normalization.
    """
    vessel_counts = (
        vessel_usage.filter("vessel IS NOT NULL")
        .groupBy(*LINE_STEP_KEY, "vessel")
        .agg(count("*").alias("lots"))
        .groupBy(*LINE_STEP_KEY)
        .agg(
            count("*").alias("vessel_count"),
            (F.sum("lots") ** 2 / F.sum(col("lots") ** 2)).alias("effective_vessels"),
        )
    )
    bottleneck_hours = F.max("normalized_hours").over(Window.partitionBy("line"))
    return (
        averages.select(*LINE_STEP_KEY, "avg_hours")
        .join(vessel_counts, list(LINE_STEP_KEY), "left")
        .fillna({"vessel_count": 1, "effective_vessels": 1.0})
        .withColumn("normalized_hours", col("avg_hours") / col("effective_vessels"))
        .withColumn(
            "is_constraint", (col("normalized_hours") == bottleneck_hours).cast("int")
        )
    )


def compute_undelayed_medians(durations: DataFrame, delays: DataFrame) -> DataFrame:
    """Compute the median duration per line and step, excluding lots delayed at that step.

    A line's critical path is the sum of its medians.
    """
    delayed_steps = delays.select(
        "batch_id", "step", lit(True).alias("delayed")
    ).distinct()
    flagged_durations = durations.filter(is_plausible()).join(
        delayed_steps, ["batch_id", "step"], "left"
    )
    steps = materialize(flagged_durations.select(*LINE_STEP_KEY, "hours", "delayed"))
    counts = steps.groupBy(*LINE_STEP_KEY).agg(
        count_if(col("delayed").isNull()).alias("undelayed_lots"),
        count("delayed").alias("delayed_lots"),
    )
    medians = exact_percentiles(
        steps.filter("delayed IS NULL"),
        LINE_STEP_KEY,
        "hours",
        {"median_hours": 0.5},
        _BIN_HOURS,
    )
    line_window = Window.partitionBy("line")
    critical_path = when(
        count("median_hours").over(line_window) == len(STEPS),
        F.sum("median_hours").over(line_window),
    )
    with_medians = counts.join(medians.drop("value_count"), list(LINE_STEP_KEY), "left")
    return with_medians.withColumn("critical_path_hours", critical_path)


def compute_step_percentiles(step_fact: DataFrame) -> DataFrame:
    """Compute the exact 20th, 50th and 80th percentiles of each micro step's plausible durations across all lines."""
    quantiles = {"p20_hours": 0.2, "p50_hours": 0.5, "p80_hours": 0.8}
    return (
        exact_percentiles(
            step_fact.filter(is_plausible()),
            ["step", "micro_step"],
            "hours",
            quantiles,
            _BIN_HOURS,
        )
        .withColumnRenamed("value_count", "lot_count")
        .withColumn("spread_hours", col("p80_hours") - col("p20_hours"))
    )


def get_longest_waits(
    lots: DataFrame, per_month: int = TOP_WAITS_PER_MONTH
) -> DataFrame:
    """Return the ``per_month`` longest plausible waits for each start month and wait step."""
    waits = (
        unpivot_steps(lots, WAITS)
        .filter(is_plausible())
        .withColumn("month_start", month_start("start_time"))
    )
    ranked = top_per_group(
        waits,
        ["month_start", "step"],
        [desc("hours"), "batch_id"],
        per_month,
        "idle_rank",
    )
    return ranked.select(
        "month_start", "step", "idle_rank", "batch_id", "line", "start_time", "hours"
    )


def weekly_duration_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pre-aggregate micro-step durations for dashboards and batch-to-batch comparison."""
    return build_weekly_rollup(
        read_lots(spark, input_dir, get_boundary_milestones(MICRO_STEPS))
    )


def process_step_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the average duration of each stage on each line."""
    return compute_stage_averages(
        unpivot_steps(
            read_lots(spark, input_dir, get_boundary_milestones(_PRODUCTIVE_STEPS)),
            _PRODUCTIVE_STEPS,
        )
    )


def vessel_normalized_step_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute average stage durations, normalizing precipitation (stage B) by its number of parallel vessels."""
    filling_milestone = source_event_milestone("stage_b_process_start", "filling")
    lots = materialize(
        read_lots(
            spark,
            input_dir,
            [*get_boundary_milestones(_PRODUCTIVE_STEPS), filling_milestone],
        )
    )
    vessel_usage = lots.selectExpr(
        "line", "'STAGE_B' AS step", "filling.equipment_unit AS vessel"
    )
    return normalize_for_vessels(
        compute_stage_averages(unpivot_steps(lots, _PRODUCTIVE_STEPS)), vessel_usage
    )


def process_step_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each line's critical path from the median step durations of lots without reported delays."""
    return compute_undelayed_medians(
        batch_stage_durations(spark, input_dir), read_delays(spark, input_dir)
    )


def step_spread_p20_p80(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the P20 to P80 spread of each micro step's duration to help scope improvement work."""
    return compute_step_percentiles(batch_step_fact(spark, input_dir))


def longest_idle_lots(
    spark: SparkSession, input_dir: str, per_month: int = TOP_WAITS_PER_MONTH
) -> DataFrame:
    """List each month's longest waits between stages."""
    return get_longest_waits(
        read_lots(spark, input_dir, get_boundary_milestones(WAITS)), per_month
    )
