"""Production delay jobs: unify delays from two source systems and track the reasons entered for them."""

from plantlake.plans.delays.matching import delay_cross_source_match
from plantlake.plans.delays.messages import delay_unification
from plantlake.plans.delays.quality import delay_feed_quality
from plantlake.plans.delays.reasons import delay_reason_pareto, delay_reason_upsert

__all__ = [
    "delay_cross_source_match",
    "delay_feed_quality",
    "delay_reason_pareto",
    "delay_reason_upsert",
    "delay_unification",
]
