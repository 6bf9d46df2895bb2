"""Door badge jobs: anonymous presence sessions, movement paths and the reports built on them."""

from plantlake.plans.badges.doors import door_coordinate_mapping
from plantlake.plans.badges.dwell import approx_dwell_percentiles, session_dwell_by_area
from plantlake.plans.badges.incremental import badge_sessions_incremental
from plantlake.plans.badges.movement import (
    door_flow_matrix,
    door_traffic_rank,
    frequent_door_routes,
    impossible_movements,
)
from plantlake.plans.badges.paths import badge_path_segments, badge_pathing_points
from plantlake.plans.badges.people import (
    anon_employee_dim,
    approx_distinct_people,
    shared_card_groups,
)
from plantlake.plans.badges.presence import (
    employee_weekly_staffing,
    hourly_headcount,
    shift_presence_daily,
)
from plantlake.plans.badges.release import badge_keyed_release
from plantlake.plans.badges.sessions import (
    badge_activity_sessions,
    badge_sessions_documented_rules,
    session_shift_classification,
)
from plantlake.plans.badges.swipes import badge_swipes_anonymized
from plantlake.plans.badges.telemetry import (
    badge_quality_daily,
    reader_silence_gaps,
    session_gap_sensitivity,
    shift_rule_comparison,
)

__all__ = [
    "anon_employee_dim",
    "approx_distinct_people",
    "approx_dwell_percentiles",
    "badge_activity_sessions",
    "badge_keyed_release",
    "badge_path_segments",
    "badge_pathing_points",
    "badge_quality_daily",
    "badge_sessions_documented_rules",
    "badge_sessions_incremental",
    "badge_swipes_anonymized",
    "door_coordinate_mapping",
    "door_flow_matrix",
    "door_traffic_rank",
    "employee_weekly_staffing",
    "frequent_door_routes",
    "hourly_headcount",
    "impossible_movements",
    "reader_silence_gaps",
    "session_dwell_by_area",
    "session_gap_sensitivity",
    "session_shift_classification",
    "shared_card_groups",
    "shift_presence_daily",
    "shift_rule_comparison",
]
