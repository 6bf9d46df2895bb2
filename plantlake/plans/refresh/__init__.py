"""Scheduled cross-domain jobs: gold product refresh, SQL and catalog publishing, and history archiving."""

from plantlake.plans.refresh.catalog import analytics_catalog_publish
from plantlake.plans.refresh.history import dated_history_archive
from plantlake.plans.refresh.run import gold_refresh_run
from plantlake.plans.refresh.sql_publish import gold_sql_publish

__all__ = [
    "analytics_catalog_publish",
    "dated_history_archive",
    "gold_refresh_run",
    "gold_sql_publish",
]
