"""Standalone and certification-linked training assignments, deduplicated to the current version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    posexplode,
    when,
)

from plantlake.functions.logic import case_when
from plantlake.functions.text import before, parse_number
from plantlake.operators.joins import join_catalog
from plantlake.operators.ranking import greatest_per_key
from plantlake.sources.tables import CERTIFICATION_ASSIGNMENTS, TRAINING_ASSIGNMENTS

RECORD_KEY = ("employee_id", "certification_id", "training_item_id")
ITEM_REVISION = ("training_item_type", "training_item_id", "revision_date")

# Renewal intervals below the first threshold are in years; from there up to the second they are in days.
_YEARS_BELOW, _DAYS_BELOW = 10, 1_000_000

# Display names for automated assignment processes, and label prefixes for each type of human assigner.
_SYSTEM_METHODS = {"CONNECTOR": "Connector", "ASSIGNMENT_PROFILE": "Assignment Profile"}
_PERSONAL_METHODS = {"MANAGER": "Manager: ", "ADMIN": "Admin: ", "USER": "User: "}
_UNKNOWN_METHOD = "Assigned - Unknown Source"

_TIE_BREAKERS = (
    "training_item_type",
    "assigned_by_type",
    "assigned_by_user",
    "assigned_at",
    "due_at",
    "completion_status_id",
    "completed_at",
    "assignment_type",
)


def union_assignments(
    standalone: DataFrame, certification_linked: DataFrame
) -> DataFrame:
    """Union both assignment tables. Standalone rows have a null ``certification_id`` and are always ``active``."""
    is_active = col("active_flag").eqNullSafe("Y").alias("active")
    linked = certification_linked.select(
        *standalone.columns, "certification_id", is_active
    )
    return standalone.withColumn("active", lit(True)).unionByName(
        linked, allowMissingColumns=True
    )


def read_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and union both assignment tables from ``input_dir``, including inactive assignments."""
    return union_assignments(
        TRAINING_ASSIGNMENTS.read(spark, input_dir),
        CERTIFICATION_ASSIGNMENTS.read(spark, input_dir),
    )


def filter_mandated_assignments(assignments: DataFrame, items: DataFrame) -> DataFrame:
    """Drop self-assigned training and inner join the remaining assignments to their catalog revision."""
    revisions = items.withColumn(
        "revision_number_numeric", parse_number("revision_number")
    )
    return join_catalog(
        assignments.filter("assigned_by_type != 'USER'"),
        revisions,
        ITEM_REVISION,
        "inner",
    )


def recency_order() -> list[Column]:
    """Return the sort keys for picking the latest version. A newer revision takes precedence over a later update."""
    secondary_keys = map(col, ("revision_date", "updated_at", *_TIE_BREAKERS))
    return [coalesce("revision_number_numeric", lit(-1.0)), *secondary_keys]


def get_current_versions(
    assignments: DataFrame, items: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return the latest active, mandated assignment per key. Deduplicating first keeps downstream joins small."""
    return greatest_per_key(
        filter_mandated_assignments(assignments.filter("active"), items),
        key,
        recency_order(),
    )


def with_renewal_interval(records: DataFrame, certifications: DataFrame) -> DataFrame:
    """Add the certification's ``renewal_interval`` for the revision, and ``renewal_days`` if it renews.

    The interval copied onto the assignment is often stale, so only the catalog value is used.
    """
    interval = parse_number("renewal_interval", "decimal(34,24)")
    days = F.round(when(interval < _YEARS_BELOW, interval * 365).otherwise(interval))
    interval_lookup = (
        certifications.select(
            "certification_id", posexplode("training_map").alias("position", "entry")
        )
        .select("certification_id", "position", "entry.*")
        .groupBy("certification_id", *ITEM_REVISION)
        .agg(min_by("renewal_interval", "position").alias("renewal_interval"))
        .withColumn(
            "renewal_days",
            when((interval > 0) & (interval < _DAYS_BELOW), days.cast("int")),
        )
    )
    return join_catalog(records, interval_lookup, ["certification_id", *ITEM_REVISION])


def with_training_due_date(
    records: DataFrame,
    events: DataFrame,
    fall_back: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``training_due_at``: ``due_at`` for open assignments, and the finalized due date for completed ones.

    The finalized due date is the latest due date among the assignment's compliance events. If there are none, it is
    null, or the assignment's own ``due_at`` when ``fall_back`` is set. If ``tasks`` is set, records and events are
    combined in a shuffle that repartitions them by employee into that many partitions.
    """
    join_keys = [column for column in events.columns if column != "due_at"]
    if tasks:
        event_due_dates = events.dropna().select(
            *join_keys, col("due_at").alias("_event_due_at")
        )
        combined = records.unionByName(
            event_due_dates, allowMissingColumns=True
        ).repartition(tasks, "employee_id")
        latest_due_at = F.max("_event_due_at").over(Window.partitionBy(*join_keys))
        enriched = (
            combined.withColumn("final_due_at", latest_due_at)
            .filter("_event_due_at IS NULL")
            .drop("_event_due_at")
        )
    else:
        enriched = records.join(
            events.groupBy(*join_keys).agg(F.max("due_at").alias("final_due_at")),
            join_keys,
            "left",
        )
    final_due_at = (
        coalesce("final_due_at", "due_at") if fall_back else col("final_due_at")
    )
    training_due_at = when(col("completed_at").isNull(), col("due_at")).otherwise(
        final_due_at
    )
    return enriched.withColumn("training_due_at", training_due_at).drop("final_due_at")


def with_assignment_method(assignments: DataFrame) -> DataFrame:
    """Add ``assignment_method``, which names the assigning process or person, and ``assignment_method_group``."""
    assigner_type = col("assigned_by_type")
    user = col("assigned_by_user")
    method_group = when(
        (assigner_type == "SYSTEM") & user.isin(*_SYSTEM_METHODS), user
    ).when(assigner_type.isin(*_PERSONAL_METHODS), assigner_type)
    system_cases = [
        ((assigner_type == "SYSTEM") & (user == process), name)
        for process, name in _SYSTEM_METHODS.items()
    ]
    person_cases = [
        (assigner_type == role, concat(lit(prefix), before(user, ",")))
        for role, prefix in _PERSONAL_METHODS.items()
    ]
    return assignments.withColumns(
        {
            "assignment_method": coalesce(
                case_when(system_cases + person_cases), lit(_UNKNOWN_METHOD)
            ),
            "assignment_method_group": method_group.otherwise("UNKNOWN"),
        }
    )


def assignment_method_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active assignments by assignment method, including self-assigned training and superseded versions."""
    return (
        with_assignment_method(read_assignments(spark, input_dir).filter("active"))
        .groupBy("assignment_method_group", "assignment_method")
        .agg(
            count("*").alias("assignment_count"),
            count("certification_id").alias("certification_rows"),
            count_distinct("employee_id").alias("employee_count"),
        )
    )
