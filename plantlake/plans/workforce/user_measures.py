"""Compute the KPIs visible to each signed-in user under each access role."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.logic import total
from plantlake.operators.joins import join_lookup
from plantlake.plans.workforce.access import (
    Role,
    build_directs_grants,
    normalize_sign_in_address,
    filter_visible_records,
)
from plantlake.plans.workforce.compliance import (
    KPI_COUNT_COLUMNS,
    kpi_columns,
    compute_kpi_counts_per_employee,
)
from plantlake.plans.workforce.people import EXCLUDED_SITES, in_scope, read_addresses
from plantlake.plans.workforce.records import (
    build_records,
    read_current_assignments,
    read_unfiltered_gold,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import EMPLOYEES
from plantlake.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("row_count", *KPI_COUNT_COLUMNS)


def _sum_counts_where(condition: str) -> Column:
    return struct(
        *(
            total(when(expr(condition), col(name))).alias(name)
            for name in _COUNT_COLUMNS
        )
    )


def compute_measures_per_role(
    records: DataFrame,
    directory: DataFrame,
    employees: DataFrame,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Compute KPIs for each role and each worker who can sign in, without expanding records per user.

    The result matches aggregating the output of ``filter_visible_records``. All counts are additive across
    employees, so they are aggregated once per team, once per site and once globally. ``team_rows`` counts the
    visible records of the user and their direct reports. ``records`` must cover all sites.
    """
    employee_counts = materialize(
        compute_kpi_counts_per_employee(records).withColumn(
            "reported", in_scope(excluded_sites)
        )
    )
    company_totals = employee_counts.agg(
        _sum_counts_where("reported"), _sum_counts_where("true")
    ).first()
    in_scope_totals, unfiltered_totals = (
        struct(*(lit(row[name]).cast("long").alias(name) for name in _COUNT_COLUMNS))
        for row in company_totals
    )
    site_totals = employee_counts.groupBy("site_code").agg(
        _sum_counts_where("reported").alias("site")
    )
    members = build_directs_grants(directory).join(employee_counts, "employee_id")
    team_totals = members.groupBy("principal").agg(
        _sum_counts_where("reported").alias("team"), F.sum("row_count").alias("all")
    )
    team_site_counts = (
        members.filter("reported")
        .groupBy("principal", "site_code")
        .agg(F.sum("row_count").alias("rows"))
    )
    counts_by_site = team_site_counts.groupBy("principal").agg(
        map_from_entries(collect_list(struct("site_code", "rows")))
    )

    users = directory.selectExpr("employee_id", "work_email AS principal").filter(
        "principal IS NOT NULL"
    )
    users = users.join(
        employees.select("employee_id", "site_code"), "employee_id", "left"
    )
    team_totals = team_totals.join(
        counts_by_site.toDF("principal", "by_site"), "principal", "left"
    )
    counts_by_role = {
        Role.DIRECTS: (col("team"), col("team.row_count")),
        Role.SITE: (col("site"), col("by_site")[col("site_code")]),
        Role.GLOBAL: (in_scope_totals, col("team.row_count")),
        Role.ADMIN: (unfiltered_totals, col("all")),
    }
    role_structs = [
        struct(
            lit(role.value).alias("access_role"),
            counts.alias("counts"),
            team_rows.alias("team_rows"),
        )
        for role, (counts, team_rows) in counts_by_role.items()
    ]
    return (
        join_lookup(
            join_lookup(users, site_totals, "site_code"), team_totals, "principal"
        )
        .select("employee_id", "principal", inline(array(*role_structs)))
        .select("*", "counts.*")
        .fillna(0)
        .select(
            "employee_id",
            "access_role",
            "principal",
            "row_count",
            "team_rows",
            *kpi_columns()
        )
    )


def signed_in_user_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
    principal: str | None = None,
    role: Role | str = Role.DIRECTS,
) -> DataFrame:
    """Write the KPIs for each signed-in user and access role.

    If ``principal`` (a sign-in address) is given, write only that user's KPIs for ``role``, along with the gold
    records visible to them.
    """
    directory = read_addresses(spark, input_dir)
    employees = EMPLOYEES.read(spark, input_dir)
    records = build_records(
        read_current_assignments(spark, input_dir), employees, as_of
    )
    measures = compute_measures_per_role(records, directory, employees, excluded_sites)
    with Warehouse(spark, output_dir).change() as txn:
        if principal is not None:
            gold = read_unfiltered_gold(spark, input_dir, as_of)
            visible_records = filter_visible_records(
                gold, Role(role), principal, directory, employees, excluded_sites
            )
            txn.replace("visible_record", visible_records)
            is_user = col("principal") == normalize_sign_in_address(principal)
            measures = measures.filter(
                is_user & (col("access_role") == Role(role).value)
            )
        return txn.replace("signed_in_user_kpis", measures)
