"""Employee reference data: sites and attributes from the learning system, and names from HR."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, lower, replace, trim

from plantlake.functions.patterns import starts_with_like
from plantlake.functions.text import substring_after_last, before, null_if_empty
from plantlake.operators.ranking import greatest_per_key
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import HR_RECORDS

# Site code prefixes whose employees must not appear in reports.
EXCLUDED_SITES = ("REGION_EXCLUDED_",)
MISSING = "Missing"
ATTRIBUTE_COLUMNS = {
    number: f"employee_attribute_{number}" for number in range(10, 71, 10)
}

# Markers that HR adds to names, stripped in this order.
_NAME_MARKERS = ("[Confidential]", "(On Leave)")
HR_RECENCY_ORDER = (
    "record_time",
    "loaded_at",
    "employee_name",
    "manager_name",
    "work_email",
    "manager_email",
)


def in_scope(excluded_sites: Sequence[str] = EXCLUDED_SITES) -> Column:
    """Return a predicate for reportable sites. Null sites are excluded because they could be regulated."""
    return col("site_code").isNotNull() & ~starts_with_like("site_code", excluded_sites)


def with_attributes(employees: DataFrame) -> DataFrame:
    """Pivot the reported custom attributes into columns, taking the maximum value if an attribute repeats."""

    def get_attribute_value(number: int) -> Column:
        entries = F.filter(
            "custom_attributes", lambda entry: entry.attribute_number == number
        )
        return array_max(entries["attribute_value"])

    columns = {
        name: get_attribute_value(number) for number, name in ATTRIBUTE_COLUMNS.items()
    }
    return employees.withColumns(columns).drop("custom_attributes")


def filter_eligible_hr_records(hr_records: DataFrame) -> DataFrame:
    """Return active HR rows with a non-blank id and name, plus their effective time. Values are not cleaned."""
    with_id_and_name = hr_records.filter(
        "trim(employee_network_id) != '' AND trim(employee_name) != ''"
    )
    eligible = with_id_and_name.filter("active_employee_flag = 'Y'")
    with_record_time = eligible.withColumn(
        "record_time", coalesce("updated_at", "loaded_at")
    )
    return with_record_time.select(
        col("employee_network_id").alias("employee_id"), *HR_RECENCY_ORDER
    )


def clean_display_name(column: str) -> Column:
    """Strip HR markers and leading and trailing spaces from a name column."""
    name = col(column)
    for marker in _NAME_MARKERS:
        name = replace(name, lit(marker))
    return trim(name).alias(column)


def build_directory(hr_records: DataFrame) -> DataFrame:
    """Return the latest eligible HR record per worker, with names and emails normalized."""
    emails = [
        null_if_empty(lower(trim(column))).alias(column)
        for column in ("work_email", "manager_email")
    ]
    latest = greatest_per_key(
        filter_eligible_hr_records(hr_records), ["employee_id"], HR_RECENCY_ORDER
    )
    names = [clean_display_name("employee_name"), clean_display_name("manager_name")]
    return latest.select("employee_id", *names, *emails, "record_time")


def with_names(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add full and last names for the employee ('First Last') and manager ('Last, First'), keeping unmatched rows."""
    return (
        df.join(
            directory.select("employee_id", "employee_name", "manager_name"),
            "employee_id",
            "left",
        )
        .fillna(MISSING, ["employee_name", "manager_name"])
        .withColumns(
            {
                "employee_last_name": substring_after_last("employee_name", " "),
                "manager_last_name": trim(before("manager_name", ",")),
            }
        )
    )


def worker_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the HR history to one display-ready record per active worker."""
    return build_directory(HR_RECORDS.read(spark, input_dir))


def read_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each worker's sign-in email and their manager's, materialized for jobs that read them repeatedly."""
    return materialize(
        worker_directory(spark, input_dir).select(
            "employee_id", "work_email", "manager_email"
        )
    )
