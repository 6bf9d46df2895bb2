"""Dwell time: the interval between a card's consecutive swipes, attributed to the area behind the first door."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    percentile_approx,
    sequence,
    to_date,
    unix_date,
)

from plantlake.config import AS_OF
from plantlake.operators.percentiles import exact_percentiles
from plantlake.plans.badges.doors import build_door_lookup
from plantlake.plans.badges.paths import build_movements
from plantlake.plans.badges.sessions import (
    SESSION_KEY,
    build_sessions,
    filter_reliable_sessions,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES

# Limits the rank error of approximate percentiles to 0.1%.
_SKETCH_ACCURACY = 1000
_BIN_HOURS = 0.01


def _join_containing_sessions(segments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each segment to its containing session. Binning the range join by day leaves few candidates per segment."""
    session_days = sequence(
        *(
            unix_date(to_date(column))
            for column in ("begin_session_time", "end_session_time")
        )
    )
    return (
        segments.withColumn("day", unix_date(to_date("origin_badge_time")))
        .join(sessions.withColumn("day", explode(session_days)), [EMPLOYEE_KEY, "day"])
        .filter(
            "origin_badge_time >= begin_session_time AND end_badge_time <= end_session_time"
        )
    )


def dwell_by_area(
    segments: DataFrame, sessions: DataFrame, doors: DataFrame
) -> DataFrame:
    """Compute total and exact median dwell time per shift and access point type, within reliable sessions."""
    areas = doors.select(
        col("door_name").alias("origin_door_name"),
        col("access_point_type").alias("area"),
    )
    dwell_segments = materialize(
        _join_containing_sessions(segments, filter_reliable_sessions(sessions))
        .join(areas, "origin_door_name", "left")
        .fillna("unknown", ["shift", "area"])
        .select("shift", "area", *SESSION_KEY, "duration_hours")
    )
    totals = dwell_segments.groupBy("shift", "area").agg(
        count("*").alias("segment_count"),
        count_distinct(*SESSION_KEY).alias("session_count"),
        F.sum("duration_hours").alias("total_hours"),
    )
    medians = exact_percentiles(
        dwell_segments,
        ["shift", "area"],
        "duration_hours",
        {"median_hours": 0.5},
        _BIN_HOURS,
    )
    return totals.join(medians, ["shift", "area"]).drop("value_count")


def dwell_distribution(segments: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate 20th, 50th and 80th percentiles of dwell time per origin door."""
    percentiles = percentile_approx("duration_hours", [0.2, 0.5, 0.8], _SKETCH_ACCURACY)
    return (
        segments.filter("origin_door_name IS NOT NULL")
        .groupBy("origin_door_name")
        .agg(
            count("*").alias("segment_count"),
            F.min("duration_hours").alias("min_hours"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p20_hours", "p50_hours", "p80_hours"))
            ),
            F.max("duration_hours").alias("max_hours"),
        )
    )


def session_dwell_by_area(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine paths and sessions to estimate dwell time per shift and access point type."""
    swipes = SWIPES.read(spark, input_dir)
    doors = build_door_lookup(swipes, DOOR_LOCATIONS.read(spark, input_dir))
    return dwell_by_area(
        build_movements(anonymize(swipes)), build_sessions(swipes, as_of), doors
    )


def approx_dwell_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the dwell time distribution per origin door over the full history."""
    return dwell_distribution(
        build_movements(anonymize(SWIPES.read(spark, input_dir), packed=True))
    )
