"""Sessionization of badge swipes into anonymized on-site sessions with data quality flags and shift attribution."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from plantlake.config import AS_OF
from plantlake.functions.clock import (
    HOUR,
    add_months,
    timestamp_literal,
    rounded_hours,
    seconds_between,
)
from plantlake.functions.logic import flag
from plantlake.operators.sessions import sessionize
from plantlake.plans.badges.shift_attribution import (
    DOCUMENTED_SHIFTS,
    REPORTING_SHIFTS,
    ShiftRules,
    attribute_shifts,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse

SESSION_TABLE = "badge_activity_session"
SESSION_KEY = (EMPLOYEE_KEY, "session_number")


@dataclass(frozen=True)
class SessionRules:
    """Configuration for sessionizing swipes.

    Attributes:
        history_months: Length of the lookback window, in months before the as-of date.
        gap_minutes: Minimum inactivity gap that starts a new session, measured between minute-truncated timestamps.
        min_seconds: Shorter sessions are flagged as micro sessions.
        max_hours: Longer sessions are flagged as overlong, which usually indicates a missing exit swipe.
        keep_instant_sessions: Whether to keep zero-duration sessions, such as single swipes.
        shifts: Rules for attributing sessions to shifts.
    """

    history_months: int = 3
    gap_minutes: int = 600
    min_seconds: int = 60
    max_hours: int = 15
    keep_instant_sessions: bool = False
    shifts: ShiftRules = REPORTING_SHIFTS

    def window_start(self, as_of: datetime) -> date:
        """Return the first date of the session window."""
        return add_months(as_of, -self.history_months)


REPORTING_RULES = SessionRules()
# Under the documented rules, the gap must exceed ten hours, and single-swipe sessions are kept and flagged.
DOCUMENTED_RULES = SessionRules(
    gap_minutes=601, keep_instant_sessions=True, shifts=DOCUMENTED_SHIFTS
)


def filter_to_session_window(
    swipes: DataFrame, as_of: datetime = AS_OF, rules: SessionRules = REPORTING_RULES
) -> DataFrame:
    """Keep swipes at or after the start of the session window."""
    return swipes.filter(
        col("swipe_timestamp") >= timestamp_literal(rules.window_start(as_of))
    )


def build_session_spans(
    swipes: DataFrame,
    as_of: datetime = AS_OF,
    rules: SessionRules = REPORTING_RULES,
    bare: bool = False,
) -> DataFrame:
    """Sessionize raw swipes into spans labelled with their first and last door, including single-swipe spans.

    Set ``bare`` when only counts are needed: the spans omit door labels and stay partitioned by the binary key.
    """
    recent_swipes = anonymize(
        filter_to_session_window(swipes, as_of, rules), packed=True
    )
    label_col = None if bare else "door_name"
    spans = sessionize(
        recent_swipes,
        [EMPLOYEE_KEY],
        "swipe_timestamp",
        rules.gap_minutes,
        label=label_col,
        size=swipes.count(),
    )
    return spans if bare else spans.withColumn(EMPLOYEE_KEY, F.hex(EMPLOYEE_KEY))


def flag_sessions(spans: DataFrame, rules: SessionRules = REPORTING_RULES) -> DataFrame:
    """Rename span columns to the session schema, and add ``duration_seconds`` and the data quality flags."""
    is_micro = col("duration_seconds") < rules.min_seconds
    is_overlong = col("duration_seconds") > rules.max_hours * HOUR
    column_mapping = {
        "first_time": "begin_session_time",
        "first_label": "begin_session_door_name",
        "last_time": "end_session_time",
        "last_label": "end_session_door_name",
        "event_count": "swipe_count",
    }
    flags = {
        "is_micro_session_flag": flag(is_micro),
        "exceeds_max_duration_flag": flag(is_overlong),
        "data_quality_flag": flag(is_micro | is_overlong),
    }
    with_duration = spans.withColumn(
        "duration_seconds", seconds_between("first_time", "last_time")
    )
    return with_duration.withColumnsRenamed(column_mapping).withColumns(flags)


def spans_to_sessions(
    spans: DataFrame, rules: SessionRules = REPORTING_RULES
) -> DataFrame:
    """Convert spans to session rows. Flagged sessions keep their raw duration but have null ``session_duration_hours``."""
    flagged = flag_sessions(spans, rules)
    if not rules.keep_instant_sessions:
        flagged = flagged.filter("duration_seconds > 0")
    hours = rounded_hours("duration_seconds")
    return attribute_shifts(flagged, rules.shifts).select(
        *SESSION_KEY,
        "begin_session_time",
        "begin_session_door_name",
        "end_session_time",
        "end_session_door_name",
        when(col("data_quality_flag") == 0, hours).alias("session_duration_hours"),
        hours.alias("raw_session_duration_hours"),
        "swipe_count",
        "is_micro_session_flag",
        "exceeds_max_duration_flag",
        "data_quality_flag",
        "shift",
        *rules.shifts.hours_columns,
        "minor_shift",
    )


def build_sessions(
    swipes: DataFrame, as_of: datetime = AS_OF, rules: SessionRules = REPORTING_RULES
) -> DataFrame:
    """Build the session table from raw swipes."""
    return spans_to_sessions(build_session_spans(swipes, as_of, rules), rules)


def filter_reliable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions that are neither micro nor overlong. Reports count only these."""
    return sessions.filter("data_quality_flag = 0")


def order_flagged_first(sessions: DataFrame) -> DataFrame:
    """Put flagged sessions first for storage. The flag has only two values, so a union avoids a sort."""
    materialized = materialize(sessions)
    return materialized.filter("data_quality_flag = 1").union(
        filter_reliable_sessions(materialized)
    )


def badge_activity_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    rules: SessionRules = REPORTING_RULES,
) -> DataFrame:
    """Publish anonymized presence sessions for recent months, with durations, data quality flags and shifts."""
    sessions = build_sessions(SWIPES.read(spark, input_dir), as_of, rules)
    return Warehouse(spark, output_dir).publish(
        SESSION_TABLE, order_flagged_first(sessions)
    )


def session_shift_classification(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    shifts: ShiftRules = REPORTING_SHIFTS,
) -> DataFrame:
    """Attribute each session to a primary and a minor shift by its overlap with the shift windows."""
    sessions = build_sessions(
        SWIPES.read(spark, input_dir), as_of, SessionRules(shifts=shifts)
    )
    return sessions.select(*SESSION_KEY, *shifts.hours_columns, "shift", "minor_shift")


def badge_sessions_documented_rules(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build sessions as documented: keep single swipes, limit night shifts by day of week, and assign no shift if flagged."""
    return build_sessions(SWIPES.read(spark, input_dir), as_of, DOCUMENTED_RULES)
