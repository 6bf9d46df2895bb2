"""Cycle-time jobs: step durations, capacity, process control and scheduling, built on the milestones."""

from plantlake.plans.cycle_time.capacity import batch_float, line_throughput
from plantlake.plans.cycle_time.control import (
    batch_vs_history,
    delay_shift_view,
    process_drift_flags,
)
from plantlake.plans.cycle_time.critical_path import (
    critical_path_gains,
    micro_step_critical_path,
)
from plantlake.plans.cycle_time.drift_onset import (
    process_drift_onset,
    process_level_history,
)
from plantlake.plans.cycle_time.lots import (
    batch_stage_durations,
    batch_step_fact,
    lot_master,
    milestone_completeness,
)
from plantlake.plans.cycle_time.schedule import (
    latest_batch_per_step,
    unit_priority_schedule,
)
from plantlake.plans.cycle_time.star_schema import process_star_schema_publish
from plantlake.plans.cycle_time.step_times import (
    longest_idle_lots,
    process_step_average,
    process_step_median,
    step_spread_p20_p80,
    vessel_normalized_step_average,
    weekly_duration_rollup,
)
from plantlake.plans.cycle_time.worklist import delay_entry_worklist

__all__ = [
    "batch_float",
    "batch_stage_durations",
    "batch_step_fact",
    "batch_vs_history",
    "critical_path_gains",
    "delay_entry_worklist",
    "delay_shift_view",
    "latest_batch_per_step",
    "line_throughput",
    "longest_idle_lots",
    "lot_master",
    "micro_step_critical_path",
    "milestone_completeness",
    "process_drift_flags",
    "process_drift_onset",
    "process_level_history",
    "process_star_schema_publish",
    "process_step_average",
    "process_step_median",
    "step_spread_p20_p80",
    "unit_priority_schedule",
    "vessel_normalized_step_average",
    "weekly_duration_rollup",
]
