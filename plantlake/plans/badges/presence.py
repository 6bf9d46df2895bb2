"""Staffing reports built from sessions that pass the data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    mode,
    sequence,
    size,
    struct,
    to_date,
    when,
)

from plantlake.config import AS_OF, get_shuffle_partitions
from plantlake.functions.clock import (
    HOUR,
    from_seconds,
    is_weekend,
    to_seconds,
    seconds_between,
    week_start,
)
from plantlake.functions.logic import total
from plantlake.plans.badges.sessions import build_sessions, filter_reliable_sessions
from plantlake.plans.badges.swipes import EMPLOYEE_KEY
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import SWIPES

# Gap-fill empty hours in 30-day chunks, since one bad timestamp can put the last session centuries ahead.
_HOURS_PER_CHUNK = 720


def presence_by_shift(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, headcount and hours per date and shift. Overnight sessions count toward their start date."""
    return (
        filter_reliable_sessions(sessions)
        .groupBy(to_date("begin_session_time").alias("shift_date"), "shift")
        .agg(
            count("*").alias("session_count"),
            count_distinct(EMPLOYEE_KEY).alias("headcount"),
            F.sum("session_duration_hours").alias("total_hours"),
            avg("session_duration_hours").alias("avg_hours"),
            count("minor_shift").alias("spillover_sessions"),
        )
    )


def _compute_occupancy_deltas(sessions: DataFrame) -> DataFrame:
    """Compute arrivals and net occupancy change per clock hour and second, splitting sessions at hour boundaries.

    Splitting makes the hours independent of each other and limits each to at most 3,601 rows.
    """
    intervals = sessions.select(
        to_seconds("begin_session_time").alias("begin"),
        to_seconds("end_session_time").alias("end"),
    )
    hours = sequence(floor(col("begin") / HOUR), floor((col("end") - 1) / HOUR))
    arrival = struct(
        greatest("begin", col("hour") * HOUR).alias("second"), lit(1).alias("change")
    )
    departure = struct(
        least("end", (col("hour") + 1) * HOUR).alias("second"), lit(-1).alias("change")
    )
    return (
        intervals.filter("end > begin")
        .withColumn("hour", explode(hours))
        .select("hour", inline(array(arrival, departure)))
        .groupBy("hour", "second")
        .agg(
            count_if(col("change") > 0).alias("arrivals"),
            F.sum("change").alias("change"),
        )
    )


def headcount_by_hour(sessions: DataFrame) -> DataFrame:
    """Compute headcount, person-hours and peak occupancy per clock hour, filling gaps with zeros.

    An employee's sessions must be at least an hour apart, so that each session in an hour is a distinct person.
    """
    occupancy = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    remaining_seconds = (col("hour") + 1) * HOUR - col("second")
    hourly_stats = materialize(
        _compute_occupancy_deltas(filter_reliable_sessions(sessions))
        .withColumn("present", occupancy)
        .groupBy("hour")
        .agg(
            F.sum("arrivals").alias("headcount"),
            (F.sum(col("change") * remaining_seconds) / HOUR).alias("person_hours"),
            F.max("present").alias("peak_present"),
        )
    )
    return (
        hourly_stats.agg(
            sequence(F.min("hour"), F.max("hour"), lit(_HOURS_PER_CHUNK)), F.max("hour")
        )
        .toDF("starts", "last")
        .select(explode("starts").alias("start"), "last")
        .repartition(get_shuffle_partitions(sessions.sparkSession), "start")
        .select(
            explode(
                sequence("start", least("last", col("start") + _HOURS_PER_CHUNK - 1))
            ).alias("hour")
        )
        .join(hourly_stats, "hour", "left")
        .fillna(0)
        .select(
            from_seconds(col("hour") * HOUR).alias("hour_start"),
            "headcount",
            "person_hours",
            "peak_present",
        )
    )


def staffing_by_week(sessions: DataFrame) -> DataFrame:
    """Aggregate total hours, weekend hours, most frequent shift and shortest rest period per employee and week."""
    previous_end = lag("end_session_time").over(
        Window.partitionBy(EMPLOYEE_KEY).orderBy("session_number")
    )
    hours = col("session_duration_hours")
    return (
        filter_reliable_sessions(sessions)
        .withColumn(
            "rest_hours", seconds_between(previous_end, "begin_session_time") / HOUR
        )
        .groupBy(EMPLOYEE_KEY, week_start("begin_session_time").alias("week_start"))
        .agg(
            count("*").alias("session_count"),
            size(collect_set(to_date("begin_session_time")))
            .cast("long")
            .alias("days_present"),
            F.sum(hours).alias("total_hours"),
            total(when(is_weekend("begin_session_time"), hours)).alias("weekend_hours"),
            mode("shift", deterministic=True).alias("usual_shift"),
            F.min("rest_hours").alias("shortest_rest_hours"),
        )
    )


def shift_presence_daily(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report presence per day and shift, including the number of sessions that spill over into a second shift."""
    return presence_by_shift(build_sessions(SWIPES.read(spark, input_dir), as_of))


def hourly_headcount(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report hourly staffing coverage."""
    return headcount_by_hour(build_sessions(SWIPES.read(spark, input_dir), as_of))


def employee_weekly_staffing(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report weekly staffing metrics for each anonymized employee."""
    return staffing_by_week(build_sessions(SWIPES.read(spark, input_dir), as_of))
