"""The gold table and its per-stage variants, each with one wide row of milestones per batch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantlake.functions.logic import total
from plantlake.operators.checks import require_unique
from plantlake.plans.batches import rules
from plantlake.plans.batches.events import (
    LOT_REWRITES,
    WINDOW_START,
    LotRewrite,
    normalize_events,
    read_events,
)
from plantlake.plans.batches.milestones import (
    Milestone,
    combine_milestones,
    extract_milestones,
)
from plantlake.plans.batches.rules import STANDARD_HOLD, AgingHold
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DOWNSTREAM_LOG
from plantlake.sources.warehouse import Warehouse

GOLD_TABLE = "batch_process_times_gold"


def batch_process_times_gold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_start: datetime = WINDOW_START,
    hold_cutoff: datetime = STANDARD_HOLD.cutoff,
    rewrites: Sequence[LotRewrite] = LOT_REWRITES,
    ignore_case: bool = False,
) -> DataFrame:
    """Publish the 41 milestones and parsed values of every batch, after validating that ``batch_id`` is unique."""
    events = read_events(spark, input_dir, window_start, rewrites, ignore_case)
    gold = materialize(
        extract_milestones(events, rules.gold_milestones(AgingHold(hold_cutoff)))
    )
    require_unique(gold, ["batch_id"], GOLD_TABLE)
    return Warehouse(spark, output_dir).publish(GOLD_TABLE, gold)


def stage_a_milestones(
    spark: SparkSession, input_dir: str, window_start: datetime = WINDOW_START
) -> DataFrame:
    """Extract each batch's cleaning, fill, transfer and rinse milestones for the thaw stage."""
    return extract_milestones(
        read_events(spark, input_dir, window_start), rules.STAGE_A
    ).drop("raw_event_count")


def stage_b_milestones(
    spark: SparkSession,
    input_dir: str,
    window_start: datetime = WINDOW_START,
    hold: AgingHold = STANDARD_HOLD,
) -> DataFrame:
    """Extract each batch's precipitation milestones, recipe variant and aging hold end time."""
    return extract_milestones(
        read_events(spark, input_dir, window_start), rules.stage_b(hold)
    ).drop("raw_event_count")


def stage_c_milestones(
    spark: SparkSession, input_dir: str, window_start: datetime = WINDOW_START
) -> DataFrame:
    """Extract each batch's separation milestones, including timestamps available only in report text."""
    return extract_milestones(
        read_events(spark, input_dir, window_start), rules.STAGE_C
    ).drop("raw_event_count")


def later_stage_milestones(
    spark: SparkSession,
    input_dir: str,
    window_start: datetime = WINDOW_START,
    later: Sequence[Milestone] = rules.LATER_STAGE_MILESTONES,
) -> DataFrame:
    """Extend the gold row with filter press, later precipitation, polishing, final volume and closeout milestones.

    ``later`` holds the additional rules for the main log; extend it with ``rules.phase_span_milestones``. A lot has
    a ``closeout_time`` only once its closeout is completed or manually confirmed, and its final volume is the
    latest parseable value. Rework lots appear only in the downstream log, so their ``raw_event_count`` is 0.
    """
    main = extract_milestones(
        read_events(spark, input_dir, window_start),
        [*rules.GOLD_MILESTONES, *later, rules.ABORTED],
    )
    downstream_events = normalize_events(
        DOWNSTREAM_LOG.read_if_present(spark, input_dir), window_start
    )
    downstream = extract_milestones(
        downstream_events, [*rules.DOWNSTREAM_MILESTONES, rules.ABORTED]
    )
    downstream_count_cols = {
        "downstream_event_count": col("raw_event_count"),
        "raw_event_count": lit(0),
    }
    extended = combine_milestones(
        main.unionByName(
            downstream.withColumns(downstream_count_cols), allowMissingColumns=True
        ),
        [*rules.GOLD_MILESTONES, *later, *rules.DOWNSTREAM_MILESTONES, rules.ABORTED],
        total("downstream_event_count").alias("downstream_event_count"),
    )
    return extended.withColumn("final_volume_liters", col("final_volume_liters.liters"))
