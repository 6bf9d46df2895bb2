"""Point-in-time line status: the latest lot at each stage and a priority ranking of running operations."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from plantlake.config import AS_OF
from plantlake.functions.clock import hours_between, timestamp_literal
from plantlake.functions.logic import case_when
from plantlake.operators.joins import broadcast_if_small
from plantlake.operators.ordered import DUPLICATE_COUNT_COLUMN, apply_ordered
from plantlake.operators.ranking import greatest_per_key
from plantlake.plans.batches.rules import ABORTED, PRESS_START_MILESTONE
from plantlake.plans.cycle_time.capacity import (
    get_plausible_stages,
    compute_stage_floats,
)
from plantlake.plans.cycle_time.lots import (
    LINE_STEP_KEY,
    STAGES,
    STEPS,
    WAITS,
    get_boundary_milestones,
    source_event_milestone,
    read_lots,
    unpivot_steps,
)
from plantlake.plans.cycle_time.step_times import compute_undelayed_medians
from plantlake.plans.delays.messages import get_current_delays, parse_reports
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DELAY_FEED

SNAPSHOT_HOURS = 72
STAGE_START_EVENTS = tuple(
    source_event_milestone(stage.start_time, f"{stage.start_time}_event")
    for stage in STAGES
)


def _value_by_step(values: dict[str, object]) -> Column:
    return case_when((col("step") == step, value) for step, value in values.items())


def _get_recent_stages(
    lots: DataFrame, as_of: datetime, window_hours: int, *lot_columns: str
) -> DataFrame:
    """Return stages started in the ``window_hours`` up to ``as_of``, with their progress and preceding wait time."""
    as_of_ts = timestamp_literal(as_of)
    wait_columns = {
        f"hours_{wait.step}": hours_between(wait.start_time, wait.end_time)
        for wait in WAITS
    }
    return (
        unpivot_steps(
            lots.withColumns(wait_columns), STAGES, *wait_columns, *lot_columns
        )
        .filter(
            col("start_time").between(
                timestamp_literal(as_of - timedelta(hours=window_hours)), as_of_ts
            )
        )
        .withColumns(
            {
                "in_progress": when(col("end_time") <= as_of_ts, 0).otherwise(1),
                "elapsed_hours": hours_between(
                    "start_time", least("end_time", as_of_ts)
                ),
                "wait_hours": _value_by_step(
                    {
                        stage.step: col(wait)
                        for stage, wait in zip(STAGES[1:], wait_columns)
                    }
                ),
            }
        )
    )


def get_latest_lot_per_stage(
    lots: DataFrame, as_of: datetime = AS_OF, window_hours: int = SNAPSHOT_HOURS
) -> DataFrame:
    """Return the most recently started lot for each line and stage. ``lots`` is read twice."""
    latest = greatest_per_key(
        _get_recent_stages(lots, as_of, window_hours),
        LINE_STEP_KEY,
        ["start_time", "batch_id"],
    )
    return latest.join(
        compute_stage_floats(get_plausible_stages(lots)), list(LINE_STEP_KEY), "left"
    ).select(
        *LINE_STEP_KEY,
        "batch_id",
        "start_time",
        "in_progress",
        "elapsed_hours",
        "wait_hours",
        "float_seconds",
    )


def _build_line_plan(lots: DataFrame, delays: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the undelayed median duration, float and total downstream duration for each line and step."""
    completed_steps = unpivot_steps(lots, STEPS).filter(
        col("end_time") <= timestamp_literal(as_of)
    )
    line_window = Window.partitionBy("line")
    step_order = _value_by_step({step.step: index for index, step in enumerate(STEPS)})
    bottleneck_hours = F.max(
        _value_by_step({stage.step: col("median_hours") for stage in STAGES})
    ).over(line_window)
    downstream_hours = F.sum("median_hours").over(
        line_window.orderBy(step_order).rowsBetween(1, Window.unboundedFollowing)
    )
    return compute_undelayed_medians(completed_steps, delays).select(
        *LINE_STEP_KEY,
        col("median_hours").alias("planned_hours"),
        (bottleneck_hours - col("median_hours")).alias("float_hours"),
        coalesce(downstream_hours, lit(0.0)).alias("later_hours"),
    )


def _get_running_stages(
    lots: DataFrame, as_of: datetime, window_hours: int
) -> DataFrame:
    """Return in-progress stages with their equipment unit, unless the lot was aborted or started a later stage."""
    exit_time = least(ABORTED.name, PRESS_START_MILESTONE.name)
    lots = lots.filter(exit_time.isNull() | (exit_time > timestamp_literal(as_of)))
    start_times = [
        when(col(stage.start_time) <= timestamp_literal(as_of), col(stage.start_time))
        for stage in STAGES
    ]
    start_events = {
        stage.step: milestone.name
        for stage, milestone in zip(STAGES, STAGE_START_EVENTS)
    }
    equipment_unit = _value_by_step(
        {step: col(event)["equipment_unit"] for step, event in start_events.items()}
    )
    with_latest_start = lots.withColumn("last_begun", greatest(*start_times))
    recent_stages = _get_recent_stages(
        with_latest_start, as_of, window_hours, "last_begun", *start_events.values()
    )
    return recent_stages.filter(
        "in_progress = 1 AND start_time = last_begun"
    ).withColumn("equipment_unit", equipment_unit)


def _with_priority_rank(running_stages: DataFrame) -> DataFrame:
    sort_keys = {
        "_slack_minutes": coalesce(F.round(col("slack_hours") * 60), lit(math.inf)),
        "_less_turnaround": -coalesce("turnaround_hours", lit(0.0)),
        "_less_wait": -coalesce("wait_hours", lit(0.0)),
    }
    ranked = apply_ordered(
        materialize(running_stages.withColumns({"_queue": lit(1), **sort_keys})),
        ["_queue"],
        [*sort_keys, "batch_id", "step"],
        lambda df, ordering: ordering.with_prior(
            df, ahead=(F.sum, DUPLICATE_COUNT_COLUMN)
        ),
    )
    return ranked.select(
        (coalesce("ahead", lit(0)) + 1).alias("priority_rank"), *running_stages.columns
    )


def prioritize_operations(
    lots: DataFrame,
    delays: DataFrame,
    as_of: datetime = AS_OF,
    window_hours: int = SNAPSHOT_HOURS,
) -> DataFrame:
    """Rank the stages running at ``as_of`` across all lines, using plans derived from steps completed by then.

    ``slack_hours`` is how much longer a stage can run before it delays its line: planned time plus float
    minus elapsed time. Stages are sorted by ascending slack, rounded to whole minutes. Ties are broken by the
    longest ``turnaround_hours`` (the lot's remaining critical path), then by the longest wait.
    Stages with no historical data rank last.

    ``lots`` must include ``STAGE_START_EVENTS``, ``ABORTED`` and ``PRESS_START_MILESTONE``,
    and is read several times.
    """
    delays_as_of = materialize(
        delays.filter(col("delay_start") <= timestamp_literal(as_of)).drop("note")
    )
    delay_totals = delays_as_of.groupBy("batch_id", "step").agg(
        F.sum("delay_minutes").alias("delay_minutes")
    )
    remaining_hours = col("planned_hours") - col("elapsed_hours")
    return _with_priority_rank(
        _get_running_stages(lots, as_of, window_hours)
        .join(delay_totals, ["batch_id", "step"], "left")
        .join(
            broadcast_if_small(_build_line_plan(lots, delays_as_of, as_of)),
            list(LINE_STEP_KEY),
            "left",
        )
        .select(
            *LINE_STEP_KEY,
            "batch_id",
            "equipment_unit",
            "start_time",
            "elapsed_hours",
            "planned_hours",
            "float_hours",
            (remaining_hours + col("float_hours")).alias("slack_hours"),
            (greatest(remaining_hours, lit(0.0)) + col("later_hours")).alias(
                "turnaround_hours"
            ),
            "wait_hours",
            coalesce("delay_minutes", lit(0)).alias("delay_minutes"),
        )
    )


def latest_batch_per_step(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    window_hours: int = SNAPSHOT_HOURS,
) -> DataFrame:
    """Snapshot the most recent lot for each line and stage, with its wait time and the stage's float."""
    return get_latest_lot_per_stage(
        materialize(read_lots(spark, input_dir, get_boundary_milestones(STEPS))),
        as_of,
        window_hours,
    )


def unit_priority_schedule(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    window_hours: int = SNAPSHOT_HOURS,
) -> DataFrame:
    """Prioritize running unit operations by slack, turnaround and wait time."""
    lots = materialize(
        read_lots(
            spark,
            input_dir,
            [
                *get_boundary_milestones(STEPS),
                *STAGE_START_EVENTS,
                ABORTED,
                PRESS_START_MILESTONE,
            ],
        )
    )
    feed_as_of = DELAY_FEED.read(spark, input_dir).filter(
        col("received_at") <= timestamp_literal(as_of)
    )
    return prioritize_operations(
        lots, get_current_delays(parse_reports(feed_as_of)), as_of, window_hours
    )
