"""Automation log jobs that aggregate raw events into one milestone row per batch and audit the milestone rules."""

from plantlake.plans.batches.audit import (
    approx_frequent_events,
    event_pattern_coverage,
    milestone_event_trace,
    parsed_value_audit,
)
from plantlake.plans.batches.backfill import batch_history_backfill
from plantlake.plans.batches.cleaning import (
    batch_gold_linked_cleaning,
    cip_chain_resolution,
    cip_linked_milestones,
)
from plantlake.plans.batches.events import batch_events_normalized
from plantlake.plans.batches.gold import (
    batch_process_times_gold,
    later_stage_milestones,
    stage_a_milestones,
    stage_b_milestones,
    stage_c_milestones,
)
from plantlake.plans.batches.incremental import batch_medallion_refresh
from plantlake.plans.batches.phases import (
    equipment_utilization_by_shift,
    phase_run_intervals,
)
from plantlake.plans.batches.stored_rules import stored_rule_milestones
from plantlake.plans.batches.trial_rules import milestone_rule_discovery

__all__ = [
    "approx_frequent_events",
    "batch_events_normalized",
    "batch_gold_linked_cleaning",
    "batch_history_backfill",
    "batch_medallion_refresh",
    "batch_process_times_gold",
    "cip_chain_resolution",
    "cip_linked_milestones",
    "equipment_utilization_by_shift",
    "event_pattern_coverage",
    "later_stage_milestones",
    "milestone_event_trace",
    "milestone_rule_discovery",
    "parsed_value_audit",
    "phase_run_intervals",
    "stage_a_milestones",
    "stage_b_milestones",
    "stage_c_milestones",
    "stored_rule_milestones",
]
