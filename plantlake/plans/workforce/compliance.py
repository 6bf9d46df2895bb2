"""Current compliance aggregated by site, role, manager and reporting line. All aggregations also accept gold rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.logic import case_when, flag, total
from plantlake.operators.hierarchy import subtree_totals
from plantlake.operators.joins import join_lookup
from plantlake.plans.workforce.people import (
    EXCLUDED_SITES,
    read_addresses,
    with_names,
    worker_directory,
)
from plantlake.plans.workforce.records import read_reported_records
from plantlake.plans.workforce.status import (
    RENEWAL_DUE_SOON,
    STATUS,
    is_overdue,
    is_qualified,
    status_counts,
)
from plantlake.sources.checkpoints import materialize

KPI_COUNT_COLUMNS = (
    "pair_count",
    "qualified_pairs",
    "employee_count",
    "employees_overdue",
    "employees_fully_qualified",
)
ROLLUP_LEVELS = {
    "site": ("site_code",),
    "job": ("job_title",),
    "site_job": ("site_code", "job_title"),
    "certification": ("certification_id",),
    "item": ("training_item_id",),
    "department": ("employee_attribute_10",),
    "total": (),
}


def _percent(part: str, whole: str) -> Column:
    return try_divide(col(part) * 100.0, whole)


def compute_kpi_counts_per_employee(records: DataFrame) -> DataFrame:
    """Return each employee's site, ``row_count`` and ``KPI_COUNT_COLUMNS``. All counts are additive.

    A pair is a distinct (employee, training item). It counts once regardless of how many certifications
    require it, and is qualified only if all its records are.
    """
    return (
        records.groupBy("employee_id", "site_code", "training_item_id")
        .agg(
            count("*").alias("rows"),
            F.min(is_qualified()).alias("qualified"),
            F.max(is_overdue()).alias("overdue"),
        )
        .groupBy("employee_id", "site_code")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("pair_count"),
            count_if("qualified").alias("qualified_pairs"),
            lit(1).alias("employee_count"),
            flag(F.max("overdue")).alias("employees_overdue"),
            flag(F.min("qualified")).alias("employees_fully_qualified"),
        )
    )


def kpi_columns() -> list[Column | str]:
    """Return the ``KPI_COUNT_COLUMNS`` and the two percentages derived from them."""
    return [
        "pair_count",
        "qualified_pairs",
        _percent("qualified_pairs", "pair_count").alias("pct_pairs_qualified"),
        "employee_count",
        "employees_overdue",
        "employees_fully_qualified",
        _percent("employees_fully_qualified", "employee_count").alias(
            "pct_fully_qualified"
        ),
    ]


def compute_kpis(records: DataFrame) -> DataFrame:
    """Compute the qualification KPIs per site, plus a grand total row with a null ``site_code``."""
    sum_exprs = [total(name).alias(name) for name in KPI_COUNT_COLUMNS]
    site_totals = materialize(
        compute_kpi_counts_per_employee(records).groupBy("site_code").agg(*sum_exprs)
    )
    return site_totals.unionByName(
        site_totals.agg(*sum_exprs), allowMissingColumns=True
    ).select("site_code", *kpi_columns())


def build_status_rollup(records: DataFrame) -> DataFrame:
    """Count records, employees and the five statuses at every level of ``ROLLUP_LEVELS`` in a single pass."""
    columns = list(
        dict.fromkeys(column for level in ROLLUP_LEVELS.values() for column in level)
    )

    def grouping_id(level: tuple[str, ...]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in level
        )

    level_name = case_when(
        (col("level") == grouping_id(group_cols), name)
        for name, group_cols in ROLLUP_LEVELS.items()
    )
    counts = records.groupingSets(list(ROLLUP_LEVELS.values()), *columns).agg(
        F.grouping_id().alias("level"),
        count("*").alias("row_count"),
        count_distinct("employee_id").alias("employee_count"),
        *status_counts(),
    )
    return counts.select(level_name.alias("rollup_level"), "*").drop("level")


def compute_team_compliance(named_records: DataFrame) -> DataFrame:
    """Return compliance counts and the most overdue record per site and manager name."""
    overdue_record = when(
        is_overdue(), struct("days_until_due", "employee_id", "training_item_id")
    )
    sum_columns = ("row_count", "overdue_rows", "due_soon_rows", "qualified_rows")
    return (
        named_records.groupBy("employee_id", "site_code", "manager_name")
        .agg(
            count("*").alias("row_count"),
            count_if(is_overdue()).alias("overdue_rows"),
            count_if(col(STATUS) == RENEWAL_DUE_SOON).alias("due_soon_rows"),
            count_if(is_qualified()).alias("qualified_rows"),
            F.min(overdue_record).alias("worst"),
        )
        .groupBy("site_code", "manager_name")
        .agg(
            count("*").alias("employee_count"),
            count("worst").alias("employees_overdue"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("worst").alias("worst"),
        )
        .withColumns(
            {
                "pct_qualified": _percent("qualified_rows", "row_count"),
                "worst_employee_id": col("worst.employee_id"),
                "worst_item_id": col("worst.training_item_id"),
                "worst_days_until_due": col("worst.days_until_due"),
            }
        )
        .drop("qualified_rows", "worst")
    )


def build_reporting_hierarchy(directory: DataFrame) -> DataFrame:
    """Build ``node``/``parent`` edges by manager email, using the highest employee id if an email is shared."""
    manager_lookup = directory.groupBy(col("work_email").alias("manager_email")).agg(
        F.max("employee_id").alias("manager_id")
    )
    with_managers = join_lookup(directory, manager_lookup, "manager_email")
    return with_managers.select(
        col("employee_id").alias("node"),
        nullif("manager_id", "employee_id").alias("parent"),
    )


def _collapse_leaf_workers(workers: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return managers with their ``direct_reports`` count, plus one aggregate node for each manager's leaf reports.

    This preserves manager totals and depths while letting the iterative rollup skip most of the workforce.
    """
    child_nodes = workers.filter("parent IS NOT NULL")
    direct_report_counts = child_nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_reports")
    )
    leaves_by_parent = child_nodes.join(
        direct_report_counts, "node", "left_anti"
    ).groupBy("parent")
    collapsed_leaves = leaves_by_parent.agg(
        F.min("node").alias("node"), *(F.sum(name).alias(name) for name in measures)
    )
    return workers.join(direct_report_counts, "node").unionByName(
        collapsed_leaves, allowMissingColumns=True
    )


def compute_organization_totals(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the size, depth and record counts of each manager's organization, excluding the manager."""
    employee_counts = records.groupBy(col("employee_id").alias("node")).agg(
        count("*").alias("org_rows"),
        count_if(is_overdue()).alias("overdue_rows"),
        F.max(flag(is_overdue())).alias("employees_overdue"),
    )
    measures = ["org_size", "org_rows", "overdue_rows", "employees_overdue"]
    hierarchy = build_reporting_hierarchy(directory).withColumn("org_size", lit(1))
    workers = materialize(hierarchy.join(employee_counts, "node", "left").fillna(0))
    nodes = materialize(_collapse_leaf_workers(workers, measures).hint("rebalance"))
    managers = nodes.filter("direct_reports > 0").select(
        "node", "direct_reports", struct(*measures).alias("own")
    )
    org_size, *counts = (
        (col(name) - col(f"own.{name}")).alias(name) for name in measures
    )
    return (
        subtree_totals(nodes, measures)
        .join(managers, "node")
        .withColumn("depth", col("height").cast("int"))
        .select(
            col("node").alias("employee_id"),
            org_size,
            "direct_reports",
            "depth",
            *counts,
        )
    )


def qualification_kpis(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Report the qualification KPIs per site and overall."""
    return compute_kpis(read_reported_records(spark, input_dir, as_of, excluded_sites))


def compliance_rollup(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Count records by status per site, job role, certification, item and department, and overall."""
    return build_status_rollup(
        read_reported_records(spark, input_dir, as_of, excluded_sites)
    )


def manager_compliance(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Report team compliance per manager and site, including each team's most overdue record."""
    records = read_reported_records(spark, input_dir, as_of, excluded_sites)
    return compute_team_compliance(
        with_names(records, worker_directory(spark, input_dir))
    )


def org_compliance_rollup(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Roll qualification counts up the reporting hierarchy, covering both direct and indirect reports."""
    directory = read_addresses(spark, input_dir)
    return compute_organization_totals(
        read_reported_records(spark, input_dir, as_of, excluded_sites), directory
    )
