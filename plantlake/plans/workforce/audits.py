"""Gold table reconciliation audits: dropped rows, false overdue records, and missing labels and names."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.logic import case_when
from plantlake.functions.text import is_blank
from plantlake.operators.ranking import greatest_per_key
from plantlake.plans.workforce.assignments import (
    ITEM_REVISION,
    RECORD_KEY,
    filter_mandated_assignments,
    read_assignments,
    recency_order,
    with_renewal_interval,
)
from plantlake.plans.workforce.people import EXCLUDED_SITES, build_directory, in_scope
from plantlake.plans.workforce.records import (
    LABEL_KEYS,
    REPORT_LOCALE,
    build_records,
    read_reported_records,
    with_certification_keys,
)
from plantlake.plans.workforce.status import is_overdue
from plantlake.sources.tables import (
    CERTIFICATIONS,
    EMPLOYEES,
    HR_RECORDS,
    LABELS,
    TRAINING_ITEMS,
)


def count_records_per_employee(
    assignments: DataFrame, items: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each employee's site and ``record_count``. Counting distinct keys avoids ranking their versions."""
    keys = (
        filter_mandated_assignments(assignments.filter("active"), items)
        .select(*RECORD_KEY)
        .distinct()
    )
    counts = keys.groupBy("employee_id").agg(count("*").alias("record_count"))
    return employees.select("employee_id", "site_code").join(counts, "employee_id")


def read_records_per_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the source tables and count records per employee across all sites."""
    items = TRAINING_ITEMS.read(spark, input_dir)
    employees = EMPLOYEES.read(spark, input_dir)
    return count_records_per_employee(
        read_assignments(spark, input_dir), items, employees
    )


def reconcile_source_rows(
    assignments: DataFrame,
    items: DataFrame,
    employees: DataFrame,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Count source rows by site and outcome, applying the rules in the same order as the gold build."""
    assigner_type = col("assigned_by_type")
    rejection_reason = case_when(
        [
            (~col("active"), "inactive"),
            (assigner_type == "USER", "self_assigned"),
            (assigner_type.isNull(), "no_assigner"),
        ]
    )
    unmatched_reason = case_when(
        [
            (col("reportable").isNull(), "unknown_employee"),
            (col("catalogued").isNull(), "unknown_item"),
        ]
    )

    def build_outcome_struct(default_outcome: Column, row_count: Column) -> Column:
        outcome = coalesce("refused", unmatched_reason, default_outcome)
        return struct(outcome.alias("outcome"), row_count.cast("long").alias("rows"))

    employee_sites = employees.select(
        "employee_id", "site_code", in_scope(excluded_sites).alias("reportable")
    )
    latest_outcome = when(col("reportable"), "reported").otherwise("out_of_scope")
    outcome_counts = array(
        build_outcome_struct(latest_outcome, lit(1)),
        build_outcome_struct(lit("superseded"), col("count") - 1),
    )
    return (
        assignments.join(
            items.select(*ITEM_REVISION, lit(True).alias("catalogued")),
            list(ITEM_REVISION),
            "left",
        )
        .groupBy(*RECORD_KEY, "catalogued", rejection_reason.alias("refused"))
        .count()
        .join(employee_sites, "employee_id", "left")
        .select("site_code", inline(outcome_counts))
        .groupBy("site_code", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
    )


def count_false_overdues(candidates: DataFrame) -> DataFrame:
    """Count total and overdue records per site, with and without the active filter.

    ``candidates`` holds the latest active and latest inactive version of each key, with their statuses.
    """
    overdue_in_gold = col("overdue_in_gold")
    overdue_unfiltered = col("overdue_unfiltered")
    return (
        candidates.groupBy(*RECORD_KEY, "site_code")
        .agg(
            F.max(when(col("active"), is_overdue())).alias("overdue_in_gold"),
            max_by(is_overdue(), struct(*recency_order())).alias("overdue_unfiltered"),
        )
        .groupBy("site_code")
        .agg(
            count(overdue_in_gold).alias("gold_rows"),
            count_if(overdue_in_gold).alias("gold_overdue"),
            count("*").alias("unfiltered_rows"),
            count_if(overdue_unfiltered).alias("unfiltered_overdue"),
            count_if(overdue_unfiltered & ~overdue_in_gold.eqNullSafe(True)).alias(
                "phantom_overdue"
            ),
        )
    )


def find_unresolved_labels(
    keyed_records: DataFrame, labels: DataFrame, locale: str = REPORT_LOCALE
) -> DataFrame:
    """Return the referenced label ids with missing or blank text in ``locale``, per field and with the reason."""
    in_locale = col("locale") == locale
    label_coverage = labels.groupBy("label_id").agg(
        F.max(when(in_locale, is_blank("label_value"))).alias("blank"),
        count_if(~in_locale).alias("other_locales"),
    )
    problem = (
        when(col("other_locales").isNull(), "absent")
        .when(col("blank").isNull(), "other_locale_only")
        .when(col("blank"), "empty")
    )
    return (
        keyed_records.unpivot(
            [],
            [col(key).alias(field) for field, key in LABEL_KEYS.items()],
            "field",
            "label_id",
        )
        .filter("label_id IS NOT NULL")
        .groupBy("field", "label_id")
        .agg(count("*").alias("affected_rows"))
        .join(label_coverage, "label_id", "left")
        .select(
            "field",
            "label_id",
            problem.alias("problem"),
            "affected_rows",
            "other_locales",
        )
        .filter("problem IS NOT NULL")
        .fillna(0)
    )


def find_enrichment_gaps(record_counts: DataFrame, hr_records: DataFrame) -> DataFrame:
    """Return employees with no name or manager in the HR data, with the reason and affected record count."""
    directory = build_directory(hr_records).select(
        "employee_id", "employee_name", "manager_name"
    )
    id_variants_expr = "stack(2, employee_network_id, true, trim(employee_network_id), false) AS (employee_id, exact)"
    id_variants = (
        hr_records.selectExpr(id_variants_expr)
        .groupBy("employee_id")
        .agg(F.max("exact").alias("exact"))
    )
    in_directory = col("employee_name").isNotNull()
    matched_reason = when(col("employee_name") == "", "empty_name").when(
        is_blank("manager_name"), "no_manager"
    )
    unmatched_reason = (
        when(col("exact"), "no_eligible_record")
        .when(~col("exact"), "padded_id")
        .otherwise("no_record")
    )
    return (
        record_counts.join(directory, "employee_id", "left")
        .join(id_variants, "employee_id", "left")
        .select(
            "employee_id",
            "site_code",
            when(in_directory, matched_reason)
            .otherwise(unmatched_reason)
            .alias("reason"),
            col("record_count").alias("affected_rows"),
        )
        .filter("reason IS NOT NULL")
    )


def assignment_tie_out(
    spark: SparkSession, input_dir: str, excluded_sites: Sequence[str] = EXCLUDED_SITES
) -> DataFrame:
    """Count assignment rows by site and outcome to reconcile the gold table with the learning system."""
    items = TRAINING_ITEMS.read(spark, input_dir)
    employees = EMPLOYEES.read(spark, input_dir)
    return reconcile_source_rows(
        read_assignments(spark, input_dir), items, employees, excluded_sites
    )


def phantom_overdue_audit(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Measure how much inactive audit rows would inflate each site's overdue count if they weren't filtered out."""
    versions = filter_mandated_assignments(
        read_assignments(spark, input_dir), TRAINING_ITEMS.read(spark, input_dir)
    )
    latest = greatest_per_key(versions, [*RECORD_KEY, "active"], recency_order())
    with_intervals = with_renewal_interval(
        latest, CERTIFICATIONS.read(spark, input_dir)
    )
    employees = EMPLOYEES.read(spark, input_dir).filter(in_scope(excluded_sites))
    return count_false_overdues(build_records(with_intervals, employees, as_of))


def label_decode_gaps(
    spark: SparkSession, input_dir: str, excluded_sites: Sequence[str] = EXCLUDED_SITES
) -> DataFrame:
    """List the label keys that fail to decode, with the number of reported records that each affects."""
    records = read_reported_records(spark, input_dir, excluded_sites=excluded_sites)
    keyed_records = with_certification_keys(
        records, CERTIFICATIONS.read(spark, input_dir)
    )
    return find_unresolved_labels(keyed_records, LABELS.read(spark, input_dir))


def hris_enrichment_gaps(
    spark: SparkSession, input_dir: str, excluded_sites: Sequence[str] = EXCLUDED_SITES
) -> DataFrame:
    """List in-scope employees with no name or manager in the HR data, with the reason."""
    record_counts = read_records_per_employee(spark, input_dir).filter(
        in_scope(excluded_sites)
    )
    return find_enrichment_gaps(record_counts, HR_RECORDS.read(spark, input_dir))
