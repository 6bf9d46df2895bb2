"""Row-level security for qualification records: regional scope and the four access roles."""

from collections.abc import Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.logic import total
from plantlake.operators.checks import require_empty
from plantlake.operators.joins import join_lookup
from plantlake.plans.workforce.audits import read_records_per_employee
from plantlake.plans.workforce.people import (
    EXCLUDED_SITES,
    MISSING,
    in_scope,
    read_addresses,
)
from plantlake.plans.workforce.records import read_unfiltered_gold
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import EMPLOYEES
from plantlake.sources.warehouse import Warehouse


class Role(Enum):
    """A signed-in user's access level: their own and their direct reports' records, their site's, or all records.

    Only admins can see excluded sites.
    """

    DIRECTS = "directs"
    SITE = "site"
    GLOBAL = "global"
    ADMIN = "admin"


def normalize_sign_in_address(principal: str) -> str:
    """Trim and lowercase an email address to match the worker directory's format."""
    return principal.strip(" ").lower()


def build_directs_grants(directory: DataFrame) -> DataFrame:
    """Map each ``principal`` (sign-in email) to the ``employee_id`` values it can access under the directs role."""
    emails = array_distinct(array("work_email", "manager_email"))
    return directory.select(explode(emails).alias("principal"), "employee_id").filter(
        "principal IS NOT NULL"
    )


def filter_visible_records(
    records: DataFrame,
    role: Role,
    principal: str,
    directory: DataFrame,
    employees: DataFrame,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Filter ``records``, which must cover all sites, to those a signed-in user can see in the given role."""
    email = normalize_sign_in_address(principal)
    scoped_records = records.filter(in_scope(excluded_sites))
    if role is Role.DIRECTS:
        return scoped_records.join(
            build_directs_grants(directory).filter(col("principal") == email),
            "employee_id",
            "left_semi",
        )
    if role is Role.SITE:
        user_employee = employees.join(
            directory.filter(col("work_email") == email), "employee_id", "left_semi"
        )
        return scoped_records.join(
            user_employee.select("site_code"), "site_code", "left_semi"
        ).select(*records.columns)
    return {Role.GLOBAL: scoped_records, Role.ADMIN: records}[role]


def count_rows_per_role(
    record_counts: DataFrame,
    grants: DataFrame,
    directory: DataFrame,
    employees: DataFrame,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Count the rows ``filter_visible_records`` would return per user and role, without materializing them."""
    counts = materialize(
        record_counts.withColumn(
            "reported", when(in_scope(excluded_sites), col("record_count"))
        )
    )
    global_rows, admin_rows = counts.agg(
        total("reported"), total("record_count")
    ).first()
    site_counts = counts.groupBy("site_code").agg(F.sum("reported").alias("site_rows"))
    principal_counts = (
        grants.join(counts, "employee_id")
        .groupBy("principal")
        .agg(F.sum("reported").alias("directs_rows"))
    )
    return (
        directory.select("employee_id", col("work_email").alias("principal"))
        .filter("principal IS NOT NULL")
        .join(employees.select("employee_id", "site_code"), "employee_id", "left")
        .transform(join_lookup, site_counts, "site_code")
        .transform(join_lookup, principal_counts, "principal")
        .select(
            "employee_id",
            "principal",
            "directs_rows",
            "site_rows",
            lit(global_rows).cast("long").alias("global_rows"),
            lit(admin_rows).cast("long").alias("admin_rows"),
        )
        .fillna(0)
    )


def access_scope_row_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Publish the grants for the directs role, and count the records visible to each user in each role."""
    directory = read_addresses(spark, input_dir)
    grants = Warehouse(spark, output_dir).publish(
        "directs_access_grant", build_directs_grants(directory)
    )
    record_counts = read_records_per_employee(spark, input_dir)
    return count_rows_per_role(
        record_counts,
        grants,
        directory,
        EMPLOYEES.read(spark, input_dir),
        excluded_sites,
    )


def region_scoped_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Write in-scope records to the reporting table and the rest to an audit-only table, and count both per site."""
    records = materialize(read_unfiltered_gold(spark, input_dir, as_of))
    is_reportable = in_scope(excluded_sites)
    with Warehouse(spark, output_dir).change() as txn:
        reporting = txn.replace(
            "qualification_reporting", records.filter(is_reportable)
        )
        audit_only = txn.replace(
            "qualification_audit_only", records.filter(~is_reportable)
        )
        require_empty(
            reporting.filter(~is_reportable),
            "records of excluded sites in the reporting table",
        )
    return (
        reporting.withColumn("scope", lit("reporting"))
        .unionByName(audit_only.withColumn("scope", lit("audit_only")))
        .groupBy("site_code", "scope")
        .agg(
            count("*").alias("row_count"),
            count_distinct("employee_id").alias("employee_count"),
            count_if(col("employee_name") != MISSING).alias("named_rows"),
        )
    )
