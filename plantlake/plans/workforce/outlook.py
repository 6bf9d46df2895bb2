"""Month-end compliance trends, renewal forecasts and certification audit readiness."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.clock import add_months, month_start
from plantlake.functions.logic import flag
from plantlake.plans.workforce.people import EXCLUDED_SITES, in_scope
from plantlake.plans.workforce.records import read_dated_records, read_reported_records
from plantlake.plans.workforce.status import (
    is_overdue,
    is_qualified,
    status_counts,
    with_status,
)
from plantlake.sources.tables import CERTIFICATIONS

TREND_MONTHS = 12
FORECAST_MONTHS = 24


def compute_month_end_trend(
    dated_records: DataFrame, as_of: datetime = AS_OF, months: int = TREND_MONTHS
) -> DataFrame:
    """Count statuses per site at past month ends, using current records but ignoring later assignments and completions."""
    month_ends = [
        add_months(as_of.replace(day=1), -offset) - timedelta(days=1)
        for offset in range(months)
    ]
    completed_by_month_end = when(
        col("completed_at") <= col("month_end"), col("completed_at")
    )
    snapshots = (
        dated_records.withColumn("month_end", explode(lit(month_ends)))
        .filter("assigned_at <= month_end")
        .withColumns(
            {"completed_at": completed_by_month_end, "due_at": col("training_due_at")}
        )
    )
    return (
        with_status(snapshots, col("month_end"))
        .groupBy("month_end", "site_code")
        .agg(
            count("*").alias("row_count"),
            *status_counts(),
            count_distinct(when(is_overdue(), col("employee_id"))).alias(
                "employees_overdue"
            ),
        )
    )


def forecast_renewals(
    records: DataFrame, as_of: datetime = AS_OF, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast renewals per site and month, assuming the backlog clears on ``as_of`` and the rest complete when due."""
    as_of_date = lit(as_of.date())
    horizon_end = lit(add_months(as_of, months) - timedelta(days=1))
    first_due_date = greatest("renewal_due_at", as_of_date)
    last_cycle = coalesce(
        try_divide(datediff(horizon_end, first_due_date), "renewal_days").cast("int"),
        lit(0),
    )
    due_date = date_add(first_due_date, col("cycle") * col("renewal_days"))
    return (
        records.filter(col("renewal_due_at") <= horizon_end)
        .withColumn("cycle", explode(sequence(lit(0), last_cycle)))
        .groupBy("site_code", month_start(due_date).alias("month_start"))
        .agg(
            count("*").alias("renewals"),
            count_if((col("cycle") == 0) & (col("renewal_due_at") < as_of_date)).alias(
                "backlog_renewals"
            ),
            count_distinct("employee_id").alias("employee_count"),
        )
    )


def compute_certification_readiness(
    records: DataFrame, certifications: DataFrame
) -> DataFrame:
    """Return required, qualified and unassigned item counts and the expiry date per employee and certification."""
    item_ids = array_distinct(array_compact("training_map.training_item_id"))
    requirements = certifications.select("certification_id", item_ids.alias("required"))
    is_required = array_contains("required", col("training_item_id"))
    is_certified = (col("required_items") > 0) & (
        col("qualified_items") == col("required_items")
    )
    return (
        records.filter("certification_id IS NOT NULL")
        .join(requirements, "certification_id", "left")
        .groupBy("employee_id", "certification_id")
        .agg(
            coalesce(F.max(array_size("required")), lit(0))
            .cast("long")
            .alias("required_items"),
            count_if(is_required).alias("assigned_items"),
            count_if(is_required & is_qualified()).alias("qualified_items"),
            F.min(when(is_required, col("renewal_due_at"))).alias("next_renewal"),
        )
        .select(
            "employee_id",
            "certification_id",
            "required_items",
            "qualified_items",
            (col("required_items") - col("assigned_items")).alias("unassigned_items"),
            flag(is_certified).alias("certified"),
            when(is_certified, col("next_renewal")).alias("expires_on"),
        )
    )


def overdue_month_end_trend(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    months: int = TREND_MONTHS,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Report each site's compliance trend by evaluating current records as of recent month ends."""
    return compute_month_end_trend(
        read_dated_records(spark, input_dir, as_of).filter(in_scope(excluded_sites)),
        as_of,
        months,
    )


def renewal_forecast(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    months: int = FORECAST_MONTHS,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Forecast retraining volume per site and month from current renewal dates and intervals."""
    return forecast_renewals(
        read_reported_records(spark, input_dir, as_of, excluded_sites), as_of, months
    )


def certification_readiness(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Audit whether each employee is qualified in every item that a certification requires."""
    records = read_reported_records(spark, input_dir, as_of, excluded_sites)
    return compute_certification_readiness(
        records, CERTIFICATIONS.read(spark, input_dir)
    )
