"""Publish the qualification gold table and its reports atomically, using a single site exclusion list."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from plantlake.config import AS_OF
from plantlake.functions.logic import total
from plantlake.operators.checks import require_empty
from plantlake.plans.workforce import access, audits, compliance, outlook
from plantlake.plans.workforce.assignments import RECORD_KEY
from plantlake.plans.workforce.people import build_directory, in_scope
from plantlake.plans.workforce.records import (
    GOLD_TABLE,
    build_gold_rows,
    checkpoint_dated_assignments,
    read_dated_records,
    with_certification_keys,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.runs import run_concurrently
from plantlake.sources.tables import CERTIFICATIONS, EMPLOYEES, HR_RECORDS, LABELS
from plantlake.sources.warehouse import Transaction, Warehouse

# Site code prefixes excluded from the release by default.
GOVERNED_SITES = (
    "REGION_EXCLUDED_",
    "region_excluded_",
    "PLANT_K",
    "PLANT_KEL",
    "PLANT_Y",
)

# Control total column for each released table. Recipients use its sum to verify their copy.
CONTROL_COLUMNS = {
    GOLD_TABLE: "days_until_due",
    "qualification_kpis": "employees_overdue",
    "compliance_rollup": "row_count",
    "manager_compliance": "overdue_rows",
    "org_compliance_rollup": "org_rows",
    "renewal_forecast": "renewals",
    "certification_readiness": "qualified_items",
    "overdue_month_end_trend": "overdue",
    "phantom_overdue_audit": "unfiltered_rows",
    "label_decode_gaps": "affected_rows",
    "hris_enrichment_gaps": "affected_rows",
    "access_scope_row_counts": "site_rows",
}


def check_no_excluded_sites(
    tables: Sequence[DataFrame], employees: DataFrame, excluded_sites: Sequence[str]
) -> None:
    """Raise if any table references an excluded site or an employee of an excluded site."""

    def get_distinct_values(suffix: str) -> DataFrame:
        column_dfs = [
            table.select(name)
            for table in tables
            for name in table.columns
            if name.endswith(suffix)
        ]
        return (
            reduce(DataFrame.union, column_dfs, employees.select(suffix).limit(0))
            .dropna()
            .distinct()
        )

    is_excluded = ~in_scope(excluded_sites)
    require_empty(
        get_distinct_values("site_code").filter(is_excluded),
        "excluded sites in the release",
    )
    released_employees = get_distinct_values("employee_id").join(
        employees, "employee_id"
    )
    require_empty(
        released_employees.filter(is_excluded), "excluded people in the release"
    )


@dataclass(frozen=True)
class ReleaseInputs:
    """Inputs for all sites that don't depend on HR records or the exclusion list, so releases can share them.

    Attributes:
        records: Dated records with their certification label IDs, partitioned by employee.
        record_counts: The site and ``record_count`` of each employee.
        site_reports: Reports in which each row aggregates a single site's records, keyed by report name.
    """

    input_dir: str
    records: DataFrame
    record_counts: DataFrame
    site_reports: dict[str, DataFrame]


@contextmanager
def release_basis(
    spark: SparkSession, input_dir: str, as_of: datetime
) -> Iterator[ReleaseInputs]:
    """Compute the shared inputs once for all releases written inside the ``with`` block."""
    with checkpoint_dated_assignments(spark, input_dir) as assignments:
        dated_records = read_dated_records(spark, input_dir, as_of, assignments)
        records = with_certification_keys(
            dated_records, CERTIFICATIONS.read(spark, input_dir)
        )
        counts = records.groupBy("employee_id", "site_code").agg(
            count("*").alias("record_count")
        )
        reports = {
            "phantom_overdue_audit": audits.phantom_overdue_audit(
                spark, input_dir, as_of, excluded_sites=()
            ),
            "renewal_forecast": outlook.forecast_renewals(records, as_of),
            "overdue_month_end_trend": outlook.compute_month_end_trend(records, as_of),
        }
        counts, *report_dfs = run_concurrently(
            spark, *(partial(materialize, df) for df in (counts, *reports.values()))
        )
        yield ReleaseInputs(input_dir, records, counts, dict(zip(reports, report_dfs)))


def write_release(
    txn: Transaction,
    basis: ReleaseInputs,
    hr_records: DataFrame,
    excluded_sites: Sequence[str],
) -> dict[str, DataFrame]:
    """Write the gold table and its eleven reports, validate the site exclusions, and return the written tables."""
    spark, input_dir = txn.spark, basis.input_dir
    employees, certifications, labels = (
        table.read(spark, input_dir) for table in (EMPLOYEES, CERTIFICATIONS, LABELS)
    )
    directory = materialize(build_directory(hr_records))
    is_in_scope = in_scope(excluded_sites)
    records = basis.records.filter(is_in_scope)
    counts = basis.record_counts

    def drop_excluded_employees(df: DataFrame) -> DataFrame:
        return df.join(employees.filter(~is_in_scope), "employee_id", "left_anti")

    gold = txn.replace(
        GOLD_TABLE, build_gold_rows(records, directory, labels), RECORD_KEY
    )
    # Submit the org hierarchy rollup first because it needs the most iterations.
    report_builders = {
        "org_compliance_rollup": lambda: drop_excluded_employees(
            compliance.compute_organization_totals(gold, directory)
        ),
        "access_scope_row_counts": lambda: drop_excluded_employees(
            access.count_rows_per_role(
                counts,
                access.build_directs_grants(directory),
                directory,
                employees,
                excluded_sites,
            )
        ),
        "qualification_kpis": lambda: compliance.compute_kpis(gold),
        "compliance_rollup": lambda: compliance.build_status_rollup(gold),
        "manager_compliance": lambda: compliance.compute_team_compliance(gold),
        "certification_readiness": lambda: outlook.compute_certification_readiness(
            gold, certifications
        ),
        "label_decode_gaps": lambda: audits.find_unresolved_labels(records, labels),
        "hris_enrichment_gaps": lambda: audits.find_enrichment_gaps(
            counts.filter(is_in_scope), hr_records
        ),
        **{
            name: partial(df.where, is_in_scope)
            for name, df in basis.site_reports.items()
        },
    }

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, txn.replace(name, report_builders[name]())

    tables = {GOLD_TABLE: gold} | dict(
        run_concurrently(
            spark, *(partial(write_report, name) for name in report_builders)
        )
    )
    check_no_excluded_sites(list(tables.values()), employees, excluded_sites)
    return tables


def workforce_reporting_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = GOVERNED_SITES,
) -> DataFrame:
    """Atomically replace the gold table and its eleven reports, and return their control totals.

    All tables share one exclusion list and one computation of the records. Nothing is published if any table
    contains an excluded site or employee.
    """
    with release_basis(spark, input_dir, as_of) as basis, Warehouse(
        spark, output_dir
    ).change() as txn:
        tables = write_release(
            txn, basis, HR_RECORDS.read(spark, input_dir), excluded_sites
        )
    totals = [
        tables[name].agg(lit(name), count("*"), total(column))
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, totals).toDF(
        "table_name", "stored_rows", "control_total"
    )
