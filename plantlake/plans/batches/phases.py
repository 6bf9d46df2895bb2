"""Run intervals for every recipe phase, and equipment utilization per shift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from plantlake.functions.clock import HOUR, from_seconds, to_seconds, seconds_between
from plantlake.functions.logic import flag
from plantlake.functions.shifts import PLANT_SCHEDULE, ShiftSchedule
from plantlake.operators.ordered import DUPLICATE_COUNT_COLUMN, Ordering, apply_ordered
from plantlake.plans.batches.events import filter_events_with_batch_id, read_events
from plantlake.plans.batches.rules import COMPLETE, RUNNING
from plantlake.sources.checkpoints import materialize

# Upper bound on any phase duration; a longer run indicates a missing event.
MAX_PLAUSIBLE_HOURS = 150

_PHASE_KEY = ("batch_id", "action_path", "equipment_unit")
_UNIT_SHIFT_KEY = ("equipment_unit", "shift_number")


def _group_states_into_runs(states: DataFrame, ordering: Ordering) -> DataFrame:
    is_complete = col("completes")
    after_completion = col("after_completion")
    lagged = ordering.with_neighbours(
        states, lambda window: {"after_completion": lag(is_complete).over(window)}
    )
    flagged = lagged.withColumn(
        "opens", flag(after_completion.isNull() | (after_completion & ~is_complete))
    )
    return (
        ordering.with_prior(flagged, earlier_runs=(F.sum, "opens"))
        .groupBy(
            *_PHASE_KEY,
            (coalesce("earlier_runs", lit(0)) + col("opens")).alias("run_number"),
        )
        .agg(
            F.min(when(~is_complete, col("event_time"))).alias("run_start"),
            F.max(when(is_complete, col("event_time"))).alias("run_end"),
            F.sum(DUPLICATE_COUNT_COLUMN).alias("event_count"),
        )
    )


def build_phase_runs(events: DataFrame) -> DataFrame:
    """Return one row per run of a phase on a unit, from its earliest start to its latest completion.

    A start that follows a completion begins a new run. If the start or completion event is missing, the
    corresponding timestamp is null.
    """
    description = col("event_description")
    state_events = filter_events_with_batch_id(events).filter(
        description.startswith(RUNNING) | description.startswith(COMPLETE)
    )
    states = state_events.select(
        *_PHASE_KEY, "event_time", description.startswith(COMPLETE).alias("completes")
    )
    return apply_ordered(
        states, _PHASE_KEY, ["event_time", "completes"], _group_states_into_runs
    ).select(
        *_PHASE_KEY,
        "run_number",
        "run_start",
        "run_end",
        seconds_between("run_start", "run_end").alias("duration_seconds"),
        "event_count",
    )


def _split_runs_by_shift(runs: DataFrame, schedule: ShiftSchedule) -> DataFrame:
    """Split each run into one segment per shift, with ``begin`` and ``end`` in seconds."""
    shift_numbers = sequence(
        schedule.number_at("begin"), schedule.number_at(col("end") - 1)
    )
    return (
        runs.withColumns(
            {"begin": to_seconds("run_start"), "end": to_seconds("run_end")}
        )
        .withColumn("shift_number", explode(shift_numbers))
        .select(
            *_UNIT_SHIFT_KEY,
            "batch_id",
            greatest("begin", schedule.start_of("shift_number")).alias("begin"),
            least("end", schedule.start_of(col("shift_number") + 1)).alias("end"),
        )
    )


def compute_utilization(
    runs: DataFrame, schedule: ShiftSchedule = PLANT_SCHEDULE
) -> DataFrame:
    """Compute busy time and batch count per unit and shift, merging overlaps and excluding implausible runs."""
    plausible_runs = runs.filter(
        col("duration_seconds").between(1, MAX_PLAUSIBLE_HOURS * HOUR)
    )
    segments = materialize(_split_runs_by_shift(plausible_runs, schedule))

    # Keep only the longest segment per start second, so a window partition has at most one row per second of the shift.
    prior_window = (
        Window.partitionBy(*_UNIT_SHIFT_KEY)
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    busy_time = (
        segments.groupBy(*_UNIT_SHIFT_KEY, "begin")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "new_seconds",
            col("end") - greatest("begin", F.max("end").over(prior_window)),
        )
        .groupBy(*_UNIT_SHIFT_KEY)
        .agg(F.sum(greatest("new_seconds", lit(0))).alias("busy_seconds"))
    )
    batch_counts = segments.groupBy(*_UNIT_SHIFT_KEY).agg(
        count_distinct("batch_id").alias("batch_count")
    )
    shift_start = schedule.start_of("shift_number")
    shift_end = schedule.start_of(col("shift_number") + 1)
    return busy_time.join(batch_counts, list(_UNIT_SHIFT_KEY)).select(
        "equipment_unit",
        from_seconds(shift_start).alias("shift_start"),
        schedule.name_of("shift_number").alias("shift"),
        "busy_seconds",
        (col("busy_seconds") / (shift_end - shift_start)).alias("utilization"),
        "batch_count",
    )


def phase_run_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair start and completion events into run intervals for every phase, including those without a milestone."""
    return build_phase_runs(read_events(spark, input_dir))


def equipment_utilization_by_shift(
    spark: SparkSession, input_dir: str, schedule: ShiftSchedule = PLANT_SCHEDULE
) -> DataFrame:
    """Report the utilization of each equipment unit per shift."""
    return compute_utilization(phase_run_intervals(spark, input_dir), schedule)
