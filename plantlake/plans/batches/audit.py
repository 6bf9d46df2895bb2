"""Audits of the milestone rules against the event log: lineage, parsed values and rule coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from plantlake.functions.clock import seconds_between, interval_since_origin
from plantlake.functions.logic import case_when, flag
from plantlake.plans.batches.events import (
    filter_events_with_batch_id,
    read_events,
    with_event_pattern,
)
from plantlake.plans.batches.milestones import (
    Milestone,
    matches_any_milestone,
    match_events_to_milestones,
)
from plantlake.plans.batches.rules import GOLD_MILESTONES, select_milestones
from plantlake.sources.tables import EVENT_LOG

# Milestones parsed from the event description, keyed by their audit output column.
_PARSED_FIELDS = {
    "number_value": ["batch_volume_liters"],
    "code_value": ["stage_b_recipe_variant"],
    "time_value": ["stage_c_load_clean_start", "stage_c_load_clean_end"],
}
_SKETCH_MERGE_GROUPS = 256


def trace_milestones(
    events: DataFrame, milestones: Sequence[Milestone] = GOLD_MILESTONES
) -> DataFrame:
    """Return the source event of each batch's event-time milestones, with the count and time spread of all matches."""
    time_milestones = [milestone for milestone in milestones if milestone.is_event_time]
    takes_latest = col("milestone").isin(
        [milestone.name for milestone in time_milestones if milestone.takes_greatest]
    )
    sort_key = when(takes_latest, -interval_since_origin("event_time")).otherwise(
        interval_since_origin("event_time")
    )
    detail_cols = ("action_path", "event_description", "equipment_unit")
    return (
        match_events_to_milestones(filter_events_with_batch_id(events), time_milestones)
        .groupBy("batch_id", "milestone")
        .agg(
            F.min(
                struct(
                    sort_key, *detail_cols, col("event_time").alias("milestone_time")
                )
            ).alias("source"),
            count("*").alias("match_count"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "spread_seconds"
            ),
        )
        .select(
            "batch_id",
            "milestone",
            *(f"source.{name}" for name in ("milestone_time", *detail_cols)),
            "match_count",
            "spread_seconds",
        )
    )


def audit_parsed_values(events: DataFrame) -> DataFrame:
    """Return each distinct source description per batch and field, with its parsed value and a ``parse_ok`` flag."""

    def parse_value(names: list[str]) -> Column:
        return case_when(
            (col("field") == rule.name, rule.reading())
            for rule in select_milestones(names)
        )

    parsed_rules = select_milestones(
        name for names in _PARSED_FIELDS.values() for name in names
    )
    has_number_or_time = col("number_value").isNotNull() | col("time_value").isNotNull()
    return (
        match_events_to_milestones(events, parsed_rules)
        .groupBy("batch_id", col("milestone").alias("field"), "event_description")
        .agg(count("*").alias("event_count"))
        .withColumns(
            {column: parse_value(names) for column, names in _PARSED_FIELDS.items()}
        )
        .withColumn(
            "parse_ok",
            flag(has_number_or_time | col("code_value").rlike(r"\A[0-9]{2}\z")),
        )
    )


def pattern_coverage(
    events: DataFrame, milestones: Sequence[Milestone] = GOLD_MILESTONES
) -> DataFrame:
    """Count events per recipe, phase and event code, including how many match a milestone rule."""
    by_pattern = with_event_pattern(events).groupBy("recipe", "phase", "event_code")
    return by_pattern.agg(
        count("*").alias("event_count"),
        count_distinct("batch_id").alias("batch_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.sum(flag(matches_any_milestone(milestones))).alias("mapped_events"),
    )


def find_frequent_descriptions(
    log: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every description that makes up at least ``min_share`` of the log, and none below ``min_share - error``.

    A single pass builds fixed-size frequent-item sketches, so high-cardinality free text is never shuffled. The
    sketches are merged in two stages and sized so that no count is off by more than half the error tolerance.
    """
    max_items_tracked = math.ceil(8 / error)
    top_k = math.ceil(1 / (min_share - error))
    most_frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        log.filter("event_description IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(event_description, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("events"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to combine.
        .groupBy(lit(True))
        .agg(
            most_frequent.alias("most_frequent"), F.sum("events").alias("total_events")
        )
        .select(
            inline("most_frequent").alias("event_description", "approx_count"),
            "total_events",
        )
        .filter(col("approx_count") >= col("total_events") * (min_share - error / 2))
    )


def milestone_event_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each event-time milestone back to its source event."""
    return trace_milestones(read_events(spark, input_dir))


def parsed_value_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each parsed value with its source text, to help detect format changes and typos."""
    return audit_parsed_values(read_events(spark, input_dir))


def event_pattern_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the event patterns of each recipe version and their coverage by the milestone rules."""
    return pattern_coverage(read_events(spark, input_dir))


def approx_frequent_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent event descriptions in the automation log, using approximate counts."""
    return find_frequent_descriptions(EVENT_LOG.read(spark, input_dir))
