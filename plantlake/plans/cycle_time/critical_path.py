"""Critical path analysis of each lot's micro steps: float, drag and potential cycle-time savings."""

from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    rank,
    when,
)

from plantlake.functions.clock import MINUTE, seconds_between
from plantlake.functions.logic import flag
from plantlake.operators.critical_path import compute_critical_path
from plantlake.operators.joins import join_lookup
from plantlake.operators.percentiles import exact_percentiles
from plantlake.plans.cycle_time.lots import (
    MICRO_STEPS,
    MicroStep,
    get_boundary_milestones,
    is_plausible,
    read_lots,
    unpivot_steps,
)
from plantlake.sources.checkpoints import materialize

_LINE_MICRO_STEP_KEY = ("line", "step", "micro_step")


def build_precedence_graph(
    steps: Sequence[MicroStep], cross_stage_edges: Sequence[tuple[str, str]]
) -> dict[str, list[str]]:
    """Map each ``stage.micro_step`` to its predecessors: the previous step in its stage and any in ``cross_stage_edges``."""
    names = [f"{step.step}.{step.micro_step}" for step in steps]
    in_stage_edges = [
        edge
        for edge, (prev, curr) in zip(pairwise(names), pairwise(steps))
        if prev.step == curr.step
    ]
    return {
        name: [src for src, dst in (*in_stage_edges, *cross_stage_edges) if dst == name]
        for name in names
    }


# Cross-stage edges follow the product and the cleaning (CIP) skid, which moves through the stages ahead of it.
PROCESS_ORDER = build_precedence_graph(
    MICRO_STEPS,
    [
        ("STAGE_A.rinse", "STAGE_B.receive"),
        ("STAGE_B.send", "STAGE_C.init"),
        ("STAGE_A.cip", "STAGE_B.cip"),
        ("STAGE_B.cip", "STAGE_C.cip"),
    ],
)


def with_durations(micro_steps: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, imputing missing or implausible values with the line's median, or 0 if there is none.

    Imputed rows are flagged as ``estimated``. ``micro_steps`` is read twice.
    """
    measured = micro_steps.withColumn(
        "measured", when(is_plausible(), seconds_between("start_time", "end_time"))
    )
    medians = exact_percentiles(
        measured, _LINE_MICRO_STEP_KEY, "measured", {"median": 0.5}, bin_width=MINUTE
    )
    return join_lookup(
        measured, medians.drop("value_count"), _LINE_MICRO_STEP_KEY
    ).select(
        *("batch_id", "step", "micro_step", "line"),
        coalesce("measured", "median", lit(0.0)).alias("duration_seconds"),
        flag(isnull("measured")).alias("estimated"),
    )


def compute_critical_paths(
    micro_steps: DataFrame, predecessors: Mapping[str, Collection[str]] = PROCESS_ORDER
) -> DataFrame:
    """Compute the earliest start and float for each step fact row, assuming no idle time between steps."""
    durations = with_durations(micro_steps)
    return compute_critical_path(
        durations,
        ["batch_id"],
        concat_ws(".", "step", "micro_step"),
        "duration_seconds",
        predecessors,
    ).select(
        *durations.columns,
        col("earliest_start").alias("earliest_start_seconds"),
        col("path_length").alias("path_seconds"),
        col("total_float").alias("total_float_seconds"),
        col("free_float").alias("free_float_seconds"),
        flag(col("total_float") == 0).alias("is_critical"),
    )


def micro_step_critical_path(
    spark: SparkSession,
    input_dir: str,
    predecessors: Mapping[str, Collection[str]] = PROCESS_ORDER,
) -> DataFrame:
    """Find each lot's critical path, with cleaning in parallel, and the total and free float of every micro step."""
    lots = materialize(
        read_lots(spark, input_dir, get_boundary_milestones(MICRO_STEPS))
    )
    return compute_critical_paths(unpivot_steps(lots, MICRO_STEPS), predecessors)


def compute_micro_step_gains(
    durations: DataFrame,
    predecessors: Mapping[str, Collection[str]] = PROCESS_ORDER,
    target_fraction: float = 0.2,
) -> DataFrame:
    """Compute, per line and micro step, the average critical path reduction from speeding up only that micro step.

    Drag is the time saved if its duration were zero. Gain is the time saved if it were capped at ``target_seconds``,
    the ``target_fraction`` quantile of the line's measured durations; without measurements, there is no target and no
    gain. Gains are not additive across micro steps, since each may make another path critical. Equal gains share a
    ``gain_rank``. ``durations`` is the output of ``with_durations``, and is read twice.
    """
    measured = durations.filter("estimated = 0")
    percentiles = {"target_seconds": target_fraction}
    targets = exact_percentiles(
        measured,
        _LINE_MICRO_STEP_KEY,
        "duration_seconds",
        percentiles,
        bin_width=MINUTE,
    )
    node_name = concat_ws(".", "step", "micro_step")
    scheduled = compute_critical_path(
        durations, ["batch_id"], node_name, "duration_seconds", predecessors, drag=True
    )
    # Use integer milliseconds so that ranks don't depend on floating-point summation order.
    gain_ms = expr(
        "bigint(round(1000 * least(drag, greatest(duration_seconds - target_seconds, 0))))"
    )
    return (
        join_lookup(scheduled, targets.drop("value_count"), _LINE_MICRO_STEP_KEY)
        .groupBy(*_LINE_MICRO_STEP_KEY)
        .agg(
            count("*").alias("lots"),
            count_if(col("total_float") == 0).alias("critical_lots"),
            avg("duration_seconds").alias("avg_duration_seconds"),
            F.max("target_seconds").alias("target_seconds"),
            avg("drag").alias("avg_drag_seconds"),
            (F.sum(gain_ms) / count("*") / 1000).alias("avg_gain_seconds"),
        )
        .withColumn(
            "gain_rank",
            rank().over(Window.partitionBy("line").orderBy(desc("avg_gain_seconds"))),
        )
    )


def critical_path_gains(
    spark: SparkSession,
    input_dir: str,
    predecessors: Mapping[str, Collection[str]] = PROCESS_ORDER,
    target_fraction: float = 0.2,
) -> DataFrame:
    """Rank each line's micro steps by the cycle time saved by speeding them up."""
    lots = materialize(
        read_lots(spark, input_dir, get_boundary_milestones(MICRO_STEPS))
    )
    return compute_micro_step_gains(
        with_durations(unpivot_steps(lots, MICRO_STEPS)), predecessors, target_fraction
    )
