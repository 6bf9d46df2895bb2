"""Build qualification records, one per employee, certification and training item, and publish the gold table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantlake.config import AS_OF, estimate_partitions
from plantlake.operators.joins import join_catalog
from plantlake.plans.workforce.assignments import (
    ITEM_REVISION,
    RECORD_KEY,
    get_current_versions,
    read_assignments,
    with_assignment_method,
    with_renewal_interval,
    with_training_due_date,
)
from plantlake.plans.workforce.people import (
    ATTRIBUTE_COLUMNS,
    EXCLUDED_SITES,
    MISSING,
    in_scope,
    with_attributes,
    with_names,
    worker_directory,
)
from plantlake.plans.workforce.status import STATUS, with_display_columns, with_status
from plantlake.sources.checkpoints import kept
from plantlake.sources.sql_names import sync_catalog, record_views
from plantlake.sources.tables import (
    CERTIFICATIONS,
    COMPLIANCE_EVENTS,
    EMPLOYEES,
    LABELS,
    TRAINING_ITEMS,
)
from plantlake.sources.warehouse import Warehouse

GOLD_TABLE = "workforce_qualification_gold"
REPORT_LOCALE = "English"

# Maps each decoded field to the column that holds its label id.
LABEL_KEYS = {
    "training_item_title": "training_title_key",
    "certification_title": "certification_title_key",
    "certification_description": "certification_description_key",
    "completion_status": "completion_status_id",
}

_STATUS_FIELDS = ("source_system_compliance_status", STATUS, "days_until_due")
_GOLD_COLUMNS = (
    *("employee_id", "site_code", "job_title"),
    *(
        "training_item_type",
        "training_item_id",
        "revision_number",
        "revision_number_numeric",
        "revision_date",
    ),
    "training_item_title",
    *(
        "certification_id",
        "certification_title_key",
        "certification_title",
        "certification_description",
    ),
    *("assigned_at", "training_due_at", "completed_at", "renewal_due_at"),
    *("renewal_due_display", "assignment_due_date_display", "completion_status"),
    *_STATUS_FIELDS,
    *(
        "assigned_by_type",
        "assigned_by_user",
        "assignment_method",
        "assignment_method_group",
    ),
    *ATTRIBUTE_COLUMNS.values(),
    *("employee_name", "manager_name", "employee_last_name", "manager_last_name"),
)


def read_current_assignments(
    spark: SparkSession, input_dir: str, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Read current assignments with their renewal intervals, including those of unknown employees."""
    assignments = get_current_versions(
        read_assignments(spark, input_dir), TRAINING_ITEMS.read(spark, input_dir), key
    )
    return with_renewal_interval(assignments, CERTIFICATIONS.read(spark, input_dir))


def build_records(
    assignments: DataFrame, employees: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Inner join current assignments to employee profiles and derive their status at ``as_of``."""
    return with_status(
        assignments.join(with_attributes(employees), "employee_id"), lit(as_of.date())
    )


def read_reported_records(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Build the gold table's rows without finalized due dates, labels or names, which most reports don't need."""
    employees = EMPLOYEES.read(spark, input_dir).filter(in_scope(excluded_sites))
    return build_records(read_current_assignments(spark, input_dir), employees, as_of)


def read_dated_assignments(
    spark: SparkSession, input_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Read current assignments with finalized due dates, independent of reporting time, excluded sites and HR data."""
    return with_training_due_date(
        read_current_assignments(spark, input_dir),
        COMPLIANCE_EVENTS.read(spark, input_dir),
        tasks=num_partitions,
    )


def checkpoint_dated_assignments(
    spark: SparkSession, input_dir: str
) -> AbstractContextManager[DataFrame]:
    """Checkpoint the dated assignments, partitioned by employee so that employee joins don't shuffle them."""
    row_count = (
        read_assignments(spark, input_dir).count()
        + COMPLIANCE_EVENTS.read(spark, input_dir).count()
    )
    return kept(
        read_dated_assignments(spark, input_dir, estimate_partitions(spark, row_count))
    )


def read_dated_records(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Build records with display columns for all sites. Dated assignments are read from ``input_dir`` by default."""
    dated_assignments = (
        read_dated_assignments(spark, input_dir) if assignments is None else assignments
    )
    return with_display_columns(
        build_records(dated_assignments, EMPLOYEES.read(spark, input_dir), as_of)
    )


def with_certification_keys(records: DataFrame, certifications: DataFrame) -> DataFrame:
    """Add the label ids of each record's certification."""
    return join_catalog(
        records, certifications.drop("training_map"), "certification_id"
    )


def with_labels(
    records: DataFrame, labels: DataFrame, locale: str = REPORT_LOCALE
) -> DataFrame:
    """Decode the four label ids, keeping records whose labels are missing."""
    label_lookup = labels.filter(col("locale") == locale).select(
        "label_id", "label_value"
    )
    for field, key in LABEL_KEYS.items():
        records = join_catalog(records, label_lookup.toDF(key, field), key)
    return records.fillna(MISSING, ["certification_title", "certification_description"])


def build_gold_rows(
    keyed_records: DataFrame, directory: DataFrame, labels: DataFrame
) -> DataFrame:
    """Enrich dated records and project them to the gold schema. The input must include certification label ids."""
    return with_assignment_method(
        with_labels(with_names(keyed_records, directory), labels)
    ).select(*_GOLD_COLUMNS)


def read_unfiltered_gold(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    directory: DataFrame | None = None,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Build gold rows for all sites. The directory and dated assignments are read from ``input_dir`` by default."""
    dated_records = read_dated_records(spark, input_dir, as_of, assignments)
    keyed_records = with_certification_keys(
        dated_records, CERTIFICATIONS.read(spark, input_dir)
    )
    directory = worker_directory(spark, input_dir) if directory is None else directory
    return build_gold_rows(keyed_records, directory, LABELS.read(spark, input_dir))


def current_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both assignment types and keep the current version per employee, certification and item."""
    return read_dated_records(spark, input_dir).select(
        *RECORD_KEY,
        *(
            "training_item_type",
            "revision_date",
            "revision_number",
            "revision_number_numeric",
        ),
        *(
            "site_code",
            "job_title",
            "assigned_by_type",
            "assigned_by_user",
            "assignment_type",
        ),
        *(
            "assigned_at",
            "training_due_at",
            "completed_at",
            "completion_status_id",
            "updated_at",
        ),
        "renewal_interval",
    )


def qualification_status(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive renewal date, compliance status and days until due for every current assignment, at all sites."""
    return read_dated_records(spark, input_dir, as_of).select(
        *RECORD_KEY,
        "renewal_due_at",
        "renewal_due_display",
        *_STATUS_FIELDS,
        "assignment_due_date_display",
    )


def qualification_documented_rules(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Build records using the documented rules: item revision grain, fallback due dates and dates for open renewals."""
    key = ("employee_id", "certification_id", *ITEM_REVISION)
    events = COMPLIANCE_EVENTS.read(spark, input_dir)
    employees = EMPLOYEES.read(spark, input_dir)
    dated_assignments = with_training_due_date(
        read_current_assignments(spark, input_dir, key), events, fall_back=True
    )
    records = build_records(
        dated_assignments, employees.filter(in_scope(excluded_sites)), as_of
    )
    return with_display_columns(records, show_open_renewals=True).select(
        *key,
        "training_due_at",
        "completed_at",
        "renewal_due_at",
        *_STATUS_FIELDS,
        "assignment_due_date_display",
    )


def workforce_qualification_gold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
    database: str | None = None,
) -> DataFrame:
    """Publish every in-scope employee's current records, validate their grain, and point the gold view at them.

    The view is session-scoped. If ``database`` is set, a persistent view is also registered there and is
    repointed by this run and every later run on the same output directory.
    """
    gold = read_unfiltered_gold(spark, input_dir, as_of).filter(
        in_scope(excluded_sites)
    )
    warehouse = Warehouse(spark, output_dir)
    published = warehouse.publish(GOLD_TABLE, gold, key=RECORD_KEY)
    published.createOrReplaceTempView(GOLD_TABLE)
    if database:
        record_views(warehouse, database, {GOLD_TABLE: GOLD_TABLE})
    sync_catalog(warehouse)
    return published
