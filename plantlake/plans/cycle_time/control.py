"""Statistical process control: control charts, comparisons with line history, and per-shift delays with drift flags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from plantlake.functions.clock import from_seconds, timestamp_literal, to_seconds
from plantlake.functions.logic import total
from plantlake.functions.shifts import PLANT_SCHEDULE, ShiftSchedule
from plantlake.operators.joins import broadcast_if_small
from plantlake.operators.ordered import Ordering, apply_ordered
from plantlake.plans.cycle_time.lots import (
    LINE_STEP_KEY,
    batch_stage_durations,
    is_plausible,
    is_stage,
)
from plantlake.plans.delays.messages import read_delays
from plantlake.sources.checkpoints import materialize

BASELINE_END = datetime(2026, 3, 1)
CONTROL_SIGMAS = 3
ROLLING_WINDOW_LOTS = 5
ROLLING_WINDOW_SHIFTS = 7
# Tolerance for floating-point error in stages with zero variance. Far below the timestamp resolution.
EPSILON_HOURS = 1e-12

LOT_ORDER = ("start_time", "batch_id")


def _with_rolling_mean(stages: DataFrame, ordering: Ordering) -> DataFrame:
    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - ROLLING_WINDOW_LOTS, Window.currentRow)
        return {
            "rolling_mean": avg("hours").over(rolling_window),
            "rolling_lots": count("*").over(rolling_window),
        }

    return ordering.with_neighbours(
        stages, build_rolling_columns, reach=ROLLING_WINDOW_LOTS - 1
    )


def prepare_chart_stages(durations: DataFrame) -> DataFrame:
    """Filter to plausible stages and materialize the columns needed for control charts."""
    return materialize(
        durations.filter(is_stage() & is_plausible()).select(
            *LINE_STEP_KEY, *LOT_ORDER, "hours"
        )
    )


def compute_baselines(
    stages: DataFrame, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Compute the mean and standard deviation of hours per line and stage with two or more lots before ``baseline_end``."""
    return (
        stages.filter(col("start_time") < timestamp_literal(baseline_end))
        .groupBy(*LINE_STEP_KEY)
        .agg(
            avg("hours").alias("baseline_mean"),
            stddev_samp("hours").alias("baseline_sd"),
        )
        .filter("baseline_sd IS NOT NULL")
    )


def build_control_chart(
    durations: DataFrame,
    baseline_end: datetime = BASELINE_END,
    sigmas: float = CONTROL_SIGMAS,
) -> DataFrame:
    """Compare plausible stages that start at or after ``baseline_end`` with their line's baseline.

    ``special_cause_flag`` marks a single lot outside the control limits, and ``drift_flag`` a rolling mean
    outside the narrower standard-error limits. Both are null with fewer than two baseline lots.
    """
    stages = prepare_chart_stages(durations)

    def flag_out_of_control(column: str, sample_size: Column) -> Column:
        limit = sigmas * col("baseline_sd") / sqrt(sample_size) + EPSILON_HOURS
        return (F.abs(col(column) - col("baseline_mean")) > limit).cast("int")

    return (
        apply_ordered(stages, LINE_STEP_KEY, LOT_ORDER, _with_rolling_mean)
        .filter(col("start_time") >= timestamp_literal(baseline_end))
        .join(
            broadcast_if_small(compute_baselines(stages, baseline_end)),
            list(LINE_STEP_KEY),
            "left",
        )
        .select(
            "batch_id",
            "step",
            "line",
            "hours",
            "baseline_mean",
            "baseline_sd",
            "rolling_mean",
            flag_out_of_control("hours", lit(1)).alias("special_cause_flag"),
            flag_out_of_control("rolling_mean", col("rolling_lots")).alias(
                "drift_flag"
            ),
        )
    )


def _with_prior_lot_totals(starts: DataFrame, ordering: Ordering) -> DataFrame:
    return ordering.with_prior(
        starts, prior_lots=(F.sum, "lots"), prior_hours=(F.sum, "total_hours")
    )


def compare_with_history(durations: DataFrame) -> DataFrame:
    """Compare each plausible step duration with the step's overall mean and the mean of its line's strictly earlier lots."""
    steps = materialize(
        durations.filter(is_plausible()).select(*LINE_STEP_KEY, *LOT_ORDER, "hours")
    )
    step_averages = steps.groupBy("step").agg(avg("hours").alias("step_avg_hours"))
    # Aggregate by start time first, so that lots with the same start are excluded from each other's running totals.
    by_start = steps.groupBy(*LINE_STEP_KEY, "start_time")
    totals_by_start = by_start.agg(
        count("*").alias("lots"), F.sum("hours").alias("total_hours")
    )
    history = apply_ordered(
        materialize(totals_by_start),
        LINE_STEP_KEY,
        ["start_time"],
        _with_prior_lot_totals,
    )
    return (
        steps.join(history, [*LINE_STEP_KEY, "start_time"])
        .join(broadcast_if_small(step_averages), "step")
        .select(
            "batch_id",
            "step",
            "line",
            "hours",
            "step_avg_hours",
            (col("hours") - col("step_avg_hours")).alias("difference_hours"),
            coalesce("prior_lots", lit(0)).alias("prior_lots"),
            (col("prior_hours") / col("prior_lots")).alias("prior_avg_hours"),
        )
    )


def aggregate_delays_by_shift(
    delays: DataFrame, durations: DataFrame, roster: ShiftSchedule = PLANT_SCHEDULE
) -> DataFrame:
    """Aggregate the delays of known lots by line, stage and the shift in which they began.

    The rolling average covers the last seven shifts that had delays. ``drift_flag`` is set if any of
    the delayed lots is flagged for drift at that stage.
    """
    stages = materialize(durations.filter(is_stage()))
    drift_flags = build_control_chart(stages).select("batch_id", "step", "drift_flag")
    minutes_by_source = {
        f"{source}_minutes": total(
            when(col("source_system") == source, col("delay_minutes"))
        )
        for source in ("floor", "erp")
    }
    rolling_window = (
        Window.partitionBy(*LINE_STEP_KEY)
        .orderBy("shift_number")
        .rowsBetween(1 - ROLLING_WINDOW_SHIFTS, Window.currentRow)
    )
    return (
        delays.groupBy(
            "batch_id",
            "step",
            roster.number_at(to_seconds("delay_start")).alias("shift_number"),
        )
        .agg(
            count("*").alias("delay_count"),
            *(value.alias(name) for name, value in minutes_by_source.items()),
        )
        .join(stages.select("batch_id", *LINE_STEP_KEY), ["batch_id", "step"])
        .join(drift_flags, ["batch_id", "step"], "left")
        .groupBy(*LINE_STEP_KEY, "shift_number")
        .agg(
            *(F.sum(name).alias(name) for name in ("delay_count", *minutes_by_source)),
            F.max("drift_flag").alias("drift_flag"),
        )
        .select(
            *LINE_STEP_KEY,
            from_seconds(roster.start_of("shift_number")).alias("shift_start"),
            roster.name_of("shift_number").alias("shift"),
            "delay_count",
            *minutes_by_source,
            avg(col("floor_minutes") + col("erp_minutes"))
            .over(rolling_window)
            .alias("rolling_avg_minutes"),
            coalesce("drift_flag", lit(0)).alias("drift_flag"),
        )
    )


def process_drift_flags(
    spark: SparkSession, input_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Flag special-cause lots and sustained drift on a control chart per line and stage."""
    return build_control_chart(batch_stage_durations(spark, input_dir), baseline_end)


def batch_vs_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each lot's step durations with the overall average and with its line's earlier lots."""
    return compare_with_history(batch_stage_durations(spark, input_dir))


def delay_shift_view(
    spark: SparkSession, input_dir: str, roster: ShiftSchedule = PLANT_SCHEDULE
) -> DataFrame:
    """Aggregate floor and ERP delays per line, stage and shift, with a rolling average and a drift flag."""
    return aggregate_delays_by_shift(
        read_delays(spark, input_dir), batch_stage_durations(spark, input_dir), roster
    )
