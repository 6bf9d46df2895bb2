"""Build lots (batches that started production) and derive step durations from their milestones."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    extract,
    lit,
    struct,
    unix_date,
    weekofyear,
    when,
)

from plantlake.functions.clock import hours_between, week_start
from plantlake.functions.text import before
from plantlake.plans.batches.events import filter_events_with_batch_id, read_events
from plantlake.plans.batches.milestones import (
    Milestone,
    filter_candidate_events,
    extract_milestones,
)
from plantlake.plans.batches.phases import MAX_PLAUSIBLE_HOURS
from plantlake.plans.batches.rules import GOLD_MILESTONES, select_milestones


class Step(NamedTuple):
    """A stage or a wait between stages, with its start and end milestone names."""

    step: str
    start_time: str
    end_time: str


class MicroStep(NamedTuple):
    """A sub-step of a stage, with its start and end milestone names."""

    step: str
    micro_step: str
    step_type: str
    start_time: str
    end_time: str


# Listed in process order.
STEPS = (
    Step("STAGE_A", "stage_a_process_start", "stage_a_transfer_end"),
    Step("A_TO_B", "stage_a_post_rinse_end", "stage_b_process_start"),
    Step("STAGE_B", "stage_b_process_start", "stage_b_send_end"),
    Step("B_TO_C", "stage_b_send_end", "stage_c_separation_start"),
    Step("STAGE_C", "stage_c_separation_start", "stage_c_weighing_end"),
)
STAGES, WAITS = STEPS[0::2], STEPS[1::2]

MICRO_STEPS = (
    MicroStep(
        "STAGE_A",
        "cip",
        "cleaning",
        "stage_a_cip_init_start",
        "stage_a_cip_release_end",
    ),
    MicroStep(
        "STAGE_A", "init", "process", "stage_a_process_start", "stage_a_init_end"
    ),
    MicroStep("STAGE_A", "fill", "process", "stage_a_init_end", "stage_a_fill_end"),
    MicroStep(
        "STAGE_A", "transfer", "process", "stage_a_fill_end", "stage_a_transfer_end"
    ),
    MicroStep(
        "STAGE_A", "rinse", "cleaning", "stage_a_transfer_end", "stage_a_post_rinse_end"
    ),
    MicroStep(
        "STAGE_B",
        "cip",
        "cleaning",
        "stage_b_cip_init_start",
        "stage_b_cip_release_end",
    ),
    MicroStep(
        "STAGE_B", "receive", "process", "stage_b_process_start", "stage_b_receive_end"
    ),
    MicroStep("STAGE_B", "ph", "process", "stage_b_receive_end", "stage_b_ph_init_end"),
    MicroStep(
        "STAGE_B", "buffer", "process", "stage_b_ph_init_end", "stage_b_buffer_add_end"
    ),
    MicroStep(
        "STAGE_B", "aging", "hold", "stage_b_buffer_add_end", "stage_b_aging_end"
    ),
    MicroStep("STAGE_B", "send", "process", "stage_b_aging_end", "stage_b_send_end"),
    MicroStep(
        "STAGE_C", "cip", "cleaning", "stage_c_cip_init_start", "stage_c_cip_cycle_end"
    ),
    MicroStep(
        "STAGE_C", "init", "process", "stage_c_separation_start", "stage_c_init_end"
    ),
    MicroStep(
        "STAGE_C", "precool", "process", "stage_c_init_end", "stage_c_precool_end"
    ),
    MicroStep(
        "STAGE_C",
        "spin",
        "process",
        "stage_c_precool_end",
        "stage_c_centrifugation_end",
    ),
    MicroStep(
        "STAGE_C", "decel", "process", "stage_c_centrifugation_end", "stage_c_decel_end"
    ),
    MicroStep(
        "STAGE_C", "harvest", "process", "stage_c_decel_end", "stage_c_harvest_end"
    ),
    MicroStep(
        "STAGE_C", "weigh", "process", "stage_c_harvest_end", "stage_c_weighing_end"
    ),
)

MASTER_MILESTONES = select_milestones(
    ["batch_volume_liters", "stage_b_recipe_variant", "stage_c_weighing_end"]
)
LINE_STEP_KEY = ("line", "step")


def get_boundary_milestones(steps: Iterable[Step | MicroStep]) -> list[Milestone]:
    """Return the start and end milestones of the given steps."""
    return select_milestones(
        name for step in steps for name in (step.start_time, step.end_time)
    )


def source_event_milestone(milestone_name: str, name: str) -> Milestone:
    """Return a renamed copy of a milestone that captures its source event's ``event_time`` and ``equipment_unit``."""
    (milestone,) = select_milestones([milestone_name])
    return replace(
        milestone, name=name, value=lambda: struct("event_time", "equipment_unit")
    )


def is_stage() -> Column:
    """Return whether a step row is a stage rather than a wait."""
    return col("step").isin([stage.step for stage in STAGES])


def is_plausible() -> Column:
    """Return whether ``hours`` is between 0 and ``MAX_PLAUSIBLE_HOURS``, or null if it is missing."""
    return col("hours").between(0, MAX_PLAUSIBLE_HOURS)


def build_lots(
    events: DataFrame, milestones: Sequence[Milestone] = GOLD_MILESTONES
) -> DataFrame:
    """Build one row per batch that has an ID and a start time, with its type, start unit, line, week and milestones."""
    required_milestones = [
        *select_milestones(["process_start_time"]),
        source_event_milestone("process_start_time", "start_event"),
        *milestones,
    ]
    rules = list({rule.name: rule for rule in required_milestones}.values())
    batches = extract_milestones(
        filter_candidate_events(filter_events_with_batch_id(events), rules), rules
    ).drop("raw_event_count")
    batch_id = col("batch_id")
    start_unit = col("start_event.equipment_unit")
    lot_type = when(batch_id.startswith("BATCH_CA"), "campaign").when(
        batch_id.startswith("BATCH_A_"), "double"
    )
    return batches.filter("process_start_time IS NOT NULL").withColumns(
        {
            "lot_type": lot_type.otherwise("single"),
            "line": before(start_unit, "-"),
            "start_unit": start_unit,
            "week_start": week_start("process_start_time"),
        }
    )


def read_lots(
    spark: SparkSession,
    input_dir: str,
    milestones: Sequence[Milestone] = GOLD_MILESTONES,
) -> DataFrame:
    """Read events from ``input_dir`` and build lots with the given milestones."""
    return build_lots(read_events(spark, input_dir), milestones)


def build_lot_dimension(lots: DataFrame) -> DataFrame:
    """Build the lot dimension with each lot's attributes, start unit, ISO start week and cycle time."""
    return lots.select(
        "batch_id",
        "lot_type",
        "line",
        "start_unit",
        "process_start_time",
        extract(lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "week_start",
        "batch_volume_liters",
        "stage_b_recipe_variant",
        hours_between("process_start_time", "stage_c_weighing_end").alias(
            "cycle_hours"
        ),
    )


def unpivot_steps(
    lots: DataFrame, steps: Sequence[Step | MicroStep], *lot_columns: str
) -> DataFrame:
    """Unpivot to one row per lot and step, with start time, end time and ``hours``, which may be null or negative."""
    *label_columns, start_column, end_column = fields = steps[0]._fields
    stack_args = []
    for *labels, start_milestone, end_milestone in steps:
        stack_args += [
            *(f"'{label}'" for label in labels),
            start_milestone,
            end_milestone,
        ]
    unpivoted = lots.selectExpr(
        "*", f"stack({len(steps)}, {', '.join(stack_args)}) AS ({', '.join(fields)})"
    )
    return unpivoted.select(
        "batch_id",
        *label_columns,
        "line",
        *lot_columns,
        start_column,
        end_column,
        hours_between(start_column, end_column).alias("hours"),
    )


def compute_step_durations(lots: DataFrame, *lot_columns: str) -> DataFrame:
    """Compute the durations of each lot's three stages and two waits, with a ``quality`` status for each."""
    hours = col("hours")
    quality = (
        when(is_plausible(), "ok")
        .when(hours.isNull(), "missing")
        .when(hours < 0, "negative")
    )
    return unpivot_steps(lots, STEPS, *lot_columns).withColumn(
        "quality", quality.otherwise("unrealistic")
    )


def compute_weekly_completeness(
    lots: DataFrame, milestones: Sequence[Milestone] = GOLD_MILESTONES
) -> DataFrame:
    """Compute each milestone's weekly fill rate across lots, alongside the previous week's rate."""
    milestone_names = [milestone.name for milestone in milestones]
    previous_week_window = (
        Window.partitionBy("milestone")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        lots.groupBy("week_start")
        .agg(
            count("*").alias("lot_count"),
            *(count(name).alias(name) for name in milestone_names),
        )
        .unpivot(
            ["week_start", "lot_count"], milestone_names, "milestone", "filled_lots"
        )
        .select("week_start", "milestone", "lot_count", "filled_lots")
        .withColumn("filled_share", col("filled_lots") / col("lot_count"))
        .withColumn("previous_share", F.max("filled_share").over(previous_week_window))
    )


def lot_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lot dimension: type, line, start unit, ISO week, volume and total cycle time."""
    return build_lot_dimension(read_lots(spark, input_dir, MASTER_MILESTONES))


def batch_stage_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each lot's stage and wait durations, and flag missing, negative and unrealistic values."""
    return compute_step_durations(
        read_lots(spark, input_dir, get_boundary_milestones(STEPS))
    )


def batch_step_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the long-format fact table: one row per lot and micro step, classified by type."""
    return unpivot_steps(
        read_lots(spark, input_dir, get_boundary_milestones(MICRO_STEPS)), MICRO_STEPS
    )


def milestone_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each milestone's weekly fill rate to catch rules broken by automation changes."""
    return compute_weekly_completeness(read_lots(spark, input_dir))
