"""Incrementally upsert changed assignments and refresh qualification statuses as of the reporting date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plantlake.config import AS_OF
from plantlake.operators.checks import require_unique
from plantlake.operators.ranking import greatest_per_key
from plantlake.plans.workforce.assignments import (
    RECORD_KEY,
    get_current_versions,
    read_assignments,
    recency_order,
    with_renewal_interval,
    with_training_due_date,
)
from plantlake.plans.workforce.records import build_records
from plantlake.plans.workforce.status import STATUS
from plantlake.sources.incremental import KeyedTable
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import (
    CERTIFICATIONS,
    COMPLIANCE_EVENTS,
    EMPLOYEES,
    TRAINING_ITEMS,
)
from plantlake.sources.warehouse import Transaction, Warehouse

ASSIGNMENT_LOADS = build_load_windows(datetime(2026, 1, 1), datetime(2026, 4, 1))
_STATUS_AS_OF_KEY = "records aged to"


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest row per key, breaking ties in favor of the earliest load."""
    with_first_load = rows.withColumn(
        "first_load", F.min("first_load").over(Window.partitionBy(*RECORD_KEY))
    )
    return greatest_per_key(
        with_first_load, RECORD_KEY, [*recency_order(), -col("winning_load")]
    )


ASSIGNMENTS = KeyedTable("current_assignment", _get_latest_records)
RECORDS = KeyedTable("qualification_record", _get_latest_records)


def merge_assignments(
    txn: Transaction, assignments: DataFrame, items: DataFrame, load_number: int
) -> DataFrame:
    """Upsert and return the latest version of each assignment in a load, tagged with the load number."""
    lineage_columns = {"first_load": lit(load_number), "winning_load": lit(load_number)}
    upserted = ASSIGNMENTS.upsert(
        txn, get_current_versions(assignments, items).withColumns(lineage_columns)
    )
    require_unique(upserted, RECORD_KEY, ASSIGNMENTS.name)
    return upserted


def qualification_incremental_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = ASSIGNMENT_LOADS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge pending assignment loads, windowed by ``updated_at``, and keep every record's status current.

    Statuses depend on the date, so the first run for a reporting date does a full refresh using the current
    contents of the other tables. Later loads for the same date upsert only the affected records.
    """
    assignments = read_assignments(spark, input_dir)
    items = TRAINING_ITEMS.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    as_of_date = str(as_of.date())

    def derive_records(current_assignments: DataFrame) -> DataFrame:
        with_intervals = with_renewal_interval(
            current_assignments, CERTIFICATIONS.read(spark, input_dir)
        )
        dated_assignments = with_training_due_date(
            with_intervals, COMPLIANCE_EVENTS.read(spark, input_dir)
        )
        return build_records(dated_assignments, EMPLOYEES.read(spark, input_dir), as_of)

    def merge_load(txn: Transaction, load: LoadWindow) -> None:
        upserted = merge_assignments(
            txn, assignments.filter(load.contains("updated_at")), items, load.number
        )
        if txn.progress(_STATUS_AS_OF_KEY) == as_of_date:
            RECORDS.upsert(txn, derive_records(upserted))
        else:
            txn.record(_STATUS_AS_OF_KEY, None)

    apply_loads(warehouse, "assignments", loads, merge_load)
    if warehouse.progress(_STATUS_AS_OF_KEY) != as_of_date:
        with warehouse.change() as txn:
            txn.replace(
                RECORDS.stored_name, derive_records(ASSIGNMENTS.read(txn)), RECORD_KEY
            )
            txn.record(_STATUS_AS_OF_KEY, as_of_date)
    return RECORDS.read(warehouse).select(
        *RECORD_KEY,
        *(
            "revision_date",
            "updated_at",
            "training_due_at",
            "completed_at",
            "renewal_due_at",
        ),
        *(STATUS, "days_until_due", "first_load", "winning_load"),
    )
