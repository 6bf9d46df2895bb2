"""Join qualification status to badge presence on anonymized keys so that no employee is identified."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from plantlake.config import AS_OF
from plantlake.functions.identity import anonymous_key
from plantlake.plans.badges.sessions import build_sessions, filter_reliable_sessions
from plantlake.plans.badges.swipes import EMPLOYEE_KEY
from plantlake.plans.workforce.people import EXCLUDED_SITES
from plantlake.plans.workforce.records import read_reported_records
from plantlake.plans.workforce.status import is_overdue, is_qualified
from plantlake.sources.tables import SWIPES


def get_worst_status_per_key(records: DataFrame) -> DataFrame:
    """Return the worst status per anonymized employee key: 'overdue', 'in_training' or 'qualified'."""
    worst_status = (
        when(F.max(is_overdue()), "overdue")
        .when(F.min(is_qualified()), "qualified")
        .otherwise("in_training")
    )
    return records.groupBy(anonymous_key("employee_id").alias(EMPLOYEE_KEY)).agg(
        worst_status.alias("standing")
    )


def compute_presence_by_status(sessions: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate reliable sessions by shift and qualification status, using 'unknown' for employees without records."""
    shift_total = F.sum("total_hours").over(Window.partitionBy("shift"))
    return (
        filter_reliable_sessions(sessions)
        .groupBy(EMPLOYEE_KEY, "shift")
        .agg(
            count("*").alias("sessions"), F.sum("session_duration_hours").alias("hours")
        )
        .join(get_worst_status_per_key(records), EMPLOYEE_KEY, "left")
        .fillna({"standing": "unknown"})
        .groupBy("shift", "standing")
        .agg(
            count("*").alias("headcount"),
            F.sum("sessions").alias("session_count"),
            F.sum("hours").alias("total_hours"),
        )
        .withColumn("share_of_shift", col("total_hours") / shift_total)
    )


def qualified_presence_by_shift(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Report the share of each shift's hours from employees with overdue training. Nothing is persisted."""
    sessions = build_sessions(SWIPES.read(spark, input_dir), as_of)
    return compute_presence_by_status(
        sessions, read_reported_records(spark, input_dir, as_of, excluded_sites)
    )
