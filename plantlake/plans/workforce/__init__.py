"""Workforce jobs: current training records, compliance reporting and access control."""

from plantlake.plans.workforce.access import (
    access_scope_row_counts,
    region_scoped_publish,
)
from plantlake.plans.workforce.assignments import assignment_method_mix
from plantlake.plans.workforce.audits import (
    assignment_tie_out,
    hris_enrichment_gaps,
    label_decode_gaps,
    phantom_overdue_audit,
)
from plantlake.plans.workforce.compliance import (
    compliance_rollup,
    manager_compliance,
    org_compliance_rollup,
    qualification_kpis,
)
from plantlake.plans.workforce.incremental import qualification_incremental_merge
from plantlake.plans.workforce.outlook import (
    certification_readiness,
    overdue_month_end_trend,
    renewal_forecast,
)
from plantlake.plans.workforce.people import worker_directory
from plantlake.plans.workforce.presence import qualified_presence_by_shift
from plantlake.plans.workforce.records import (
    current_assignments,
    qualification_documented_rules,
    qualification_status,
    workforce_qualification_gold,
)
from plantlake.plans.workforce.release import workforce_reporting_release
from plantlake.plans.workforce.star_schema import qualification_star_schema_publish
from plantlake.plans.workforce.user_measures import signed_in_user_kpis

__all__ = [
    "access_scope_row_counts",
    "assignment_method_mix",
    "assignment_tie_out",
    "certification_readiness",
    "compliance_rollup",
    "current_assignments",
    "hris_enrichment_gaps",
    "label_decode_gaps",
    "manager_compliance",
    "org_compliance_rollup",
    "overdue_month_end_trend",
    "phantom_overdue_audit",
    "qualification_documented_rules",
    "qualification_incremental_merge",
    "qualification_kpis",
    "qualification_star_schema_publish",
    "qualification_status",
    "qualified_presence_by_shift",
    "region_scoped_publish",
    "renewal_forecast",
    "signed_in_user_kpis",
    "worker_directory",
    "workforce_qualification_gold",
    "workforce_reporting_release",
]
