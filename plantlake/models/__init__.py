"""Statistical and Spark ML jobs. Predictive models are trained and evaluated on a time-based split."""

from plantlake.models.delay_reasons import delay_reason_classifier
from plantlake.models.late_completion import late_completion_model
from plantlake.models.remaining_time import remaining_cycle_time_model
from plantlake.models.special_causes import lot_special_cause_scores
from plantlake.models.work_patterns import work_pattern_clusters

__all__ = [
    "delay_reason_classifier",
    "late_completion_model",
    "lot_special_cause_scores",
    "remaining_cycle_time_model",
    "work_pattern_clusters",
]
