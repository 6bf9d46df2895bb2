"""Publish the qualification star schema as catalog tables and build each user's team due-date calendar.

The fact table and the employee and security dimensions are bucketed and sorted by employee, so checks, joins and
aggregations on that key need no shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
)

from plantlake.config import AS_OF, get_shuffle_partitions
from plantlake.functions.clock import month_start
from plantlake.operators.checks import require_empty, require_unique
from plantlake.operators.joins import join_lookup
from plantlake.plans.workforce.assignments import RECORD_KEY
from plantlake.plans.workforce.people import EXCLUDED_SITES, in_scope, worker_directory
from plantlake.plans.workforce.records import read_unfiltered_gold
from plantlake.plans.workforce.status import is_overdue
from plantlake.sources.checkpoints import materialize
from plantlake.sources.sql_names import BucketSpec, Database
from plantlake.sources.warehouse import Warehouse

FACT = "qualification_fact"
EMPLOYEE_DIM = "employee_dim"
DATE_DIM = "date_dim"
SECURITY_DIM = "security_dim"
GRAINS = {
    FACT: RECORD_KEY,
    EMPLOYEE_DIM: ("employee_id",),
    DATE_DIM: ("due_date",),
    SECURITY_DIM: ("employee_id", "principal"),
}
# (table, foreign key column, referenced dimension). Null keys are allowed.
_FOREIGN_KEYS = (
    (FACT, "employee_id", EMPLOYEE_DIM),
    (FACT, "due_date", DATE_DIM),
    (SECURITY_DIM, "employee_id", EMPLOYEE_DIM),
)


def build_employee_dimension(fact: DataFrame) -> DataFrame:
    """Return the distinct employees in the fact table with their site, job title, name and manager name."""
    return fact.select(
        "employee_id", "site_code", "job_title", "employee_name", "manager_name"
    ).distinct()


def build_date_dimension(fact: DataFrame) -> DataFrame:
    """Return each date from the earliest to the latest due date with its month start; empty without due dates."""
    min_day, max_day = fact.agg(
        unix_date(F.min("due_date")), unix_date(F.max("due_date"))
    ).first()
    days = fact.sparkSession.range(
        *(0, 0) if min_day is None else (min_day, max_day + 1), numPartitions=1
    )
    due_date = date_from_unix_date(col("id").cast("int"))
    return days.select(
        due_date.alias("due_date"), month_start(due_date).alias("month_start")
    )


def build_security_dimension(employees: DataFrame, directory: DataFrame) -> DataFrame:
    """Map each ``principal`` to the employees they can access: themselves and their direct reports."""
    principals = array_distinct(array_compact(array("work_email", "manager_email")))
    matched_workers = directory.join(employees, "employee_id", "left_semi")
    return matched_workers.select(explode(principals).alias("principal"), "employee_id")


def check_star_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise if a table is not unique at its grain or has a foreign key that is missing from its dimension."""
    for name, grain in GRAINS.items():
        require_unique(tables[name], grain, name)
    for name, column, dimension in _FOREIGN_KEYS:
        orphan_keys = (
            tables[name]
            .select(column)
            .dropna()
            .distinct()
            .join(tables[dimension], column, "left_anti")
        )
        require_empty(orphan_keys, f"keys of {name} missing from {dimension}")


def build_team_due_calendar(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count visible records and employees by principal, site and due month (null if there is no due date)."""
    fact_with_dates = join_lookup(tables[FACT], tables[DATE_DIM], "due_date")
    return (
        fact_with_dates.groupBy("employee_id", "month_start")
        .agg(count("*").alias("records"), count_if(is_overdue()).alias("overdue"))
        .join(tables[EMPLOYEE_DIM], "employee_id")
        .join(tables[SECURITY_DIM], "employee_id")
        .groupBy("principal", "site_code", "month_start")
        .agg(
            F.sum("records").alias("row_count"),
            count("*").alias("employee_count"),
            F.sum("overdue").alias("overdue_rows"),
        )
    )


def qualification_star_schema_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
    database: str = "analytics",
    buckets: int | None = None,
) -> DataFrame:
    """Replace the qualification fact table and its three dimensions, and return each user's due-date calendar.

    The catalog is updated only after all four tables are written and validated. ``buckets`` defaults to the number
    of shuffle partitions; aim for a few hundred megabytes of fact data per bucket.
    """
    db = Database(spark, database, Warehouse(spark, output_dir).root)
    bucket_spec = BucketSpec("employee_id", buckets or get_shuffle_partitions(spark))
    directory = materialize(worker_directory(spark, input_dir))
    gold = read_unfiltered_gold(spark, input_dir, as_of, directory).filter(
        in_scope(excluded_sites)
    )
    records = gold.withColumn(
        "due_date", date_add(lit(as_of.date()), col("days_until_due").cast("int"))
    )
    with db.replacing_tables() as staging:
        fact = staging.write(FACT, records, bucket_spec)
        employee_dim = staging.write(
            EMPLOYEE_DIM, build_employee_dimension(fact), bucket_spec
        )
        date_dim = staging.write(DATE_DIM, build_date_dimension(fact))
        security_dim = staging.write(
            SECURITY_DIM, build_security_dimension(employee_dim, directory), bucket_spec
        )
        check_star_schema(
            {
                FACT: fact,
                EMPLOYEE_DIM: employee_dim,
                DATE_DIM: date_dim,
                SECURITY_DIM: security_dim,
            }
        )
    return build_team_due_calendar(
        {name: spark.table(db.sql_name(name)) for name in GRAINS}
    )
