"""Incremental loads of the bronze (raw), silver (normalized) and gold batch tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plantlake.plans.batches.events import WINDOW_START, normalize_events
from plantlake.plans.batches.milestones import combine_milestones, extract_milestones
from plantlake.plans.batches.rules import GOLD_MILESTONES
from plantlake.sources.incremental import KeyedTable
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import EVENT_LOG
from plantlake.sources.warehouse import Transaction, Warehouse

LOG_LOADS = build_load_windows(datetime(2026, 3, 1), datetime(2026, 4, 1))


def _combine_loads(rows: DataFrame) -> DataFrame:
    load_aggs = [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    return combine_milestones(rows, GOLD_MILESTONES, *load_aggs)


BATCH_GOLD = KeyedTable("batch_gold", _combine_loads)


def apply_log_load(
    txn: Transaction, log_rows: DataFrame, load: LoadWindow, window_start: datetime
) -> None:
    """Append raw rows to bronze and normalized events to silver, then upsert the affected batches into gold.

    Milestones are min/max aggregates, so late-arriving events merge into a batch without reading existing data.
    """
    bronze = txn.append("batch_event_bronze", log_rows, load.part)
    silver = txn.append(
        "batch_event_silver", normalize_events(bronze, window_start), load.part
    )
    lineage_cols = {"first_load": lit(load.number), "last_load": lit(load.number)}
    BATCH_GOLD.upsert(
        txn, extract_milestones(silver, GOLD_MILESTONES).withColumns(lineage_cols)
    )


def batch_medallion_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = LOG_LOADS,
    window_start: datetime = WINDOW_START,
) -> DataFrame:
    """Apply pending event log loads, selected by ``loaded_at``, to the bronze, silver and gold tables."""
    log = EVENT_LOG.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    apply_loads(
        warehouse,
        "batch medallion",
        loads,
        lambda txn, load: apply_log_load(
            txn, log.filter(load.contains("loaded_at")), load, window_start
        ),
        settings=f"window from {window_start}",
    )
    return BATCH_GOLD.read(warehouse)
