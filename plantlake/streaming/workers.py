"""SCD Type 2 history of each worker's name and manager, built from out-of-order HR changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lead, struct

from plantlake.operators.ordered import Ordering, apply_ordered
from plantlake.operators.ranking import greatest_per_key
from plantlake.plans.workforce.people import (
    HR_RECENCY_ORDER,
    clean_display_name,
    filter_eligible_hr_records,
)
from plantlake.sources.incremental import KeyedTable
from plantlake.sources.tables import HR_RECORDS
from plantlake.sources.warehouse import TableSnapshot, Warehouse
from plantlake.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream


def _deduplicate_hr_records(records: DataFrame) -> DataFrame:
    return greatest_per_key(records, ["employee_id", "record_time"], HR_RECENCY_ORDER)


# Stores every record, not just name changes, because a late record can split a validity period at any point.
HISTORY = KeyedTable("live_worker_history", _deduplicate_hr_records)


def _build_validity_periods(records: DataFrame, ordering: Ordering) -> DataFrame:
    with_previous_names = ordering.with_neighbours(
        records, lambda window: {"names_before": lag("names").over(window)}
    )
    changes = with_previous_names.filter(~col("names").eqNullSafe(col("names_before")))
    return ordering.with_neighbours(
        changes, lambda window: {"valid_to": lead("valid_from").over(window)}
    )


def build_name_history(records: DataFrame) -> DataFrame:
    """Build validity periods for the cleaned employee and manager names. Expects one record per worker and time."""
    names = struct(
        clean_display_name("employee_name"), clean_display_name("manager_name")
    ).alias("names")
    name_records = records.select(
        "employee_id", col("record_time").alias("valid_from"), names
    )
    periods = apply_ordered(
        name_records, ["employee_id"], ["valid_from"], _build_validity_periods
    )
    return periods.select("employee_id", "valid_from", "valid_to", "names.*")


def read_stored_history(snapshot: TableSnapshot) -> DataFrame:
    """Read the stored history table and return its validity periods."""
    return build_name_history(HISTORY.read(snapshot))


def stream_worker_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each worker's name and manager history from the HR stream."""
    records = filter_eligible_hr_records(
        HR_RECORDS.read_stream(spark, input_dir, pace.max_files)
    )
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        records,
        warehouse,
        HISTORY.name,
        lambda txn, batch_df: HISTORY.upsert(txn, _deduplicate_hr_records(batch_df)),
        pace,
    )
    return read_stored_history(warehouse)
