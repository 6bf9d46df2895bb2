"""Badge data quality monitoring: daily metrics, reader inactivity and rule sensitivity analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    to_date,
    try_divide,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.clock import (
    HOUR,
    SECOND,
    interval,
    rounded_hours,
    seconds_between,
    truncate_time,
)
from plantlake.functions.logic import total
from plantlake.functions.text import is_blank
from plantlake.operators.sessions import merge_spans, sessionize
from plantlake.plans.badges.sessions import (
    SessionRules,
    build_sessions,
    flag_sessions,
    filter_to_session_window,
    filter_reliable_sessions,
    build_session_spans,
)
from plantlake.plans.badges.shift_attribution import (
    DOCUMENTED_SHIFTS,
    ShiftRules,
    attribute_shifts,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY
from plantlake.sources.tables import SWIPES

# Rows that match on these columns are duplicates of the same swipe.
SWIPE_DEDUP_KEY = ("swipe_timestamp", "card_number", "door_name", "employee_id")
LATE_AFTER_HOURS = 24
MIN_INACTIVITY_HOURS = 24
COMPARED_GAP_HOURS = (4, 6, 8, 10, 12)


def _session_count_aggregates() -> list[Column]:
    return [
        count("*").alias("session_count"),
        count_if(col("swipe_count") == 1).alias("single_swipe_sessions"),
        F.sum("is_micro_session_flag").alias("micro_sessions"),
        F.sum("exceeds_max_duration_flag").alias("overlong_sessions"),
    ]


def quality_by_day(swipes: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Compute daily swipe and session quality metrics for the session window. Sessions count on their start date."""
    is_late = col("loaded_at") - col("swipe_timestamp") > interval(
        LATE_AFTER_HOURS * HOUR
    )
    swipe_metrics = (
        filter_to_session_window(swipes, as_of)
        .groupBy(*SWIPE_DEDUP_KEY)
        .agg(count("*").alias("copies"), count_if(is_late).alias("late"))
        .groupBy(to_date("swipe_timestamp").alias("swipe_date"))
        .agg(
            F.sum("copies").alias("swipe_count"),
            total(when(is_blank("employee_id"), col("copies"))).alias(
                "missing_id_swipes"
            ),
            F.sum(col("copies") - 1).alias("repeated_swipes"),
            F.sum("late").alias("late_swipes"),
        )
    )
    sessions = flag_sessions(build_session_spans(swipes, as_of))
    session_metrics = sessions.groupBy(
        to_date("begin_session_time").alias("swipe_date")
    ).agg(*_session_count_aggregates())
    return swipe_metrics.join(session_metrics, "swipe_date", "left").fillna(0)


def find_door_inactivity_gaps(
    swipes: DataFrame, min_hours: int = MIN_INACTIVITY_HOURS
) -> DataFrame:
    """Return gaps of at least ``min_hours`` between a door's swipes, along with the door's mean gap.

    Gaps are computed between per-door sessions, which avoids sorting individual swipes even for the busiest door.
    """
    valid_swipes = swipes.dropna(subset=["door_name", "swipe_timestamp"])
    swipe_times = valid_swipes.select(
        "door_name", truncate_time("swipe_timestamp", SECOND).alias("time")
    ).distinct()
    door_window = Window.partitionBy("door_name")
    span_seconds = seconds_between(
        F.min("first_time").over(door_window), F.max("last_time").over(door_window)
    )
    return (
        sessionize(swipe_times, ["door_name"], "time", min_hours * HOUR, unit=SECOND)
        .withColumn(
            "silent_until", lead("first_time").over(door_window.orderBy("first_time"))
        )
        .select(
            "door_name",
            col("last_time").alias("silent_from"),
            "silent_until",
            (seconds_between("last_time", "silent_until") / HOUR).alias("gap_hours"),
            try_divide(
                span_seconds / HOUR, F.sum("event_count").over(door_window) - 1
            ).alias("mean_gap_hours"),
        )
        .filter("silent_until IS NOT NULL")
    )


def compare_gap_thresholds(
    swipes: DataFrame,
    as_of: datetime = AS_OF,
    gap_hours: Sequence[int] = COMPARED_GAP_HOURS,
) -> DataFrame:
    """Compute session metrics for each inactivity threshold.

    Swipes are scanned once: sessions are built at the shortest threshold, then merged for the longer ones.
    """
    thresholds = explode(lit(sorted(set(gap_hours)))).alias("gap_hours")
    # Sessions stay in the partition that built them, so its bounded swipe count also bounds the exploded rows.
    base_sessions = build_session_spans(
        swipes, as_of, SessionRules(gap_minutes=min(gap_hours) * 60), bare=True
    )
    merged = merge_spans(
        base_sessions.select("*", thresholds),
        [EMPLOYEE_KEY, "gap_hours"],
        col("gap_hours") * 60,
    )
    usable_hours = when(
        col("data_quality_flag") == 0, rounded_hours("duration_seconds")
    )
    by_threshold = flag_sessions(merged).groupBy("gap_hours")
    metrics = by_threshold.agg(
        *_session_count_aggregates(), avg(usable_hours).alias("avg_usable_hours")
    )
    all_thresholds = swipes.sparkSession.range(1, numPartitions=1).select(thresholds)
    return all_thresholds.join(metrics, "gap_hours", "left").fillna(
        0, metrics.drop("avg_usable_hours").columns
    )


def compare_shift_rules(
    sessions: DataFrame, proposed: ShiftRules = DOCUMENTED_SHIFTS
) -> DataFrame:
    """Aggregate reliable sessions by their reported shift and their shift, if any, under the ``proposed`` rules."""
    attributed = attribute_shifts(
        filter_reliable_sessions(sessions).withColumnRenamed("shift", "reported_shift"),
        proposed,
    )
    reported_total = F.sum("session_count").over(Window.partitionBy("reported_shift"))
    return (
        attributed.groupBy("reported_shift", col("shift").alias("proposed_shift"))
        .agg(
            count("*").alias("session_count"),
            count_distinct(EMPLOYEE_KEY).alias("people"),
            F.sum("session_duration_hours").alias("total_hours"),
        )
        .withColumn("share_of_reported", col("session_count") / reported_total)
    )


def badge_quality_daily(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report daily counts of missing ids, duplicate and late rows, and single-swipe, micro and overlong sessions."""
    return quality_by_day(SWIPES.read(spark, input_dir), as_of)


def reader_silence_gaps(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    min_hours: int = MIN_INACTIVITY_HOURS,
) -> DataFrame:
    """Find periods within the session window when a door reader recorded no swipes."""
    return find_door_inactivity_gaps(
        filter_to_session_window(SWIPES.read(spark, input_dir), as_of), min_hours
    )


def session_gap_sensitivity(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    gap_hours: Sequence[int] = COMPARED_GAP_HOURS,
) -> DataFrame:
    """Compare inactivity thresholds to find one that separates workdays without splitting shifts."""
    return compare_gap_thresholds(SWIPES.read(spark, input_dir), as_of, gap_hours)


def shift_rule_comparison(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    proposed: ShiftRules = DOCUMENTED_SHIFTS,
) -> DataFrame:
    """Report how many sessions and hours would move between shifts under the ``proposed`` shift rules."""
    return compare_shift_rules(
        build_sessions(SWIPES.read(spark, input_dir), as_of), proposed
    )
