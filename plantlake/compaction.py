"""Scheduled job that compacts the appended changes of keyed tables to keep reads fast.

Loads never rewrite keyed tables. Run this between loads, only as often as read performance requires.
"""

from pyspark.sql import SparkSession

from plantlake.plans.badges.incremental import SPAN_COUNTS
from plantlake.plans.batches.incremental import BATCH_GOLD
from plantlake.plans.delays.reasons import REASONS
from plantlake.plans.workforce.incremental import ASSIGNMENTS, RECORDS
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming.production import BOARD
from plantlake.streaming.workers import HISTORY

KEYED_TABLES = (SPAN_COUNTS, BATCH_GOLD, REASONS, ASSIGNMENTS, RECORDS, BOARD, HISTORY)


def compact_tables(spark: SparkSession, output_dir: str) -> list[str]:
    """Compact each keyed table in ``output_dir`` to its current rows and return the names of the rewritten tables."""
    warehouse = Warehouse(spark, output_dir)
    fragmented_tables = [
        table for table in KEYED_TABLES if len(warehouse.folders(table.stored_name)) > 1
    ]
    for table in fragmented_tables:
        with warehouse.change() as txn:
            table.compact(txn)
    return [table.name for table in fragmented_tables]
