"""Swipe and automation history partitioned by event date, and two readers that use partition pruning."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, to_date

from plantlake.config import AS_OF
from plantlake.functions.clock import add_months, timestamp_literal
from plantlake.functions.logic import total
from plantlake.plans.badges.paths import (
    MAP_POINT_TABLE,
    MAP_WINDOW_DAYS,
    check_durations,
    in_map_window,
    swipes_to_map_points,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, with_anonymous_key
from plantlake.plans.batches.events import NORMALIZED_TABLE, normalize_events
from plantlake.sources.archive import LOAD_NUMBER, Archive
from plantlake.sources.dated import EVENT_DATE
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import DOOR_LOCATIONS, EVENT_LOG, SWIPES
from plantlake.sources.warehouse import Transaction, TableSnapshot, Warehouse

HISTORY_LOADS = build_load_windows(datetime(2026, 3, 1), datetime(2026, 4, 1))
BACKFILL_MONTH = date(2026, 2, 1)

SWIPE_ARCHIVE = Archive(
    SWIPES.name, SWIPES.schema.replace("employee_id", EMPLOYEE_KEY), "swipe_timestamp"
)
EVENT_ARCHIVE = Archive(EVENT_LOG.name, EVENT_LOG.schema, "event_time")


def archive_loads(
    warehouse: Warehouse,
    swipes: DataFrame,
    event_log: DataFrame,
    loads: Sequence[LoadWindow],
) -> None:
    """Archive the pending loads of both raw logs, windowed by ``loaded_at``. Employee IDs in swipes are anonymized."""

    def append_load(txn: Transaction, load: LoadWindow) -> None:
        in_load_window = load.contains("loaded_at")
        SWIPE_ARCHIVE.add(
            txn,
            with_anonymous_key(swipes.filter(in_load_window)).drop("swipe_date"),
            load.number,
        )
        EVENT_ARCHIVE.add(txn, event_log.filter(in_load_window), load.number)

    apply_loads(warehouse, "history archive", loads, append_load)
    SWIPE_ARCHIVE.settle(warehouse)
    EVENT_ARCHIVE.settle(warehouse)


def read_archived_map_points(
    snapshot: TableSnapshot,
    locations: DataFrame,
    as_of: datetime = AS_OF,
    window_days: int = MAP_WINDOW_DAYS,
) -> DataFrame:
    """Build the movement map as of any point in time, reading only the archive partitions in its window."""
    swipes = SWIPE_ARCHIVE.read_between(
        snapshot, as_of - timedelta(days=window_days), as_of
    )
    return swipes_to_map_points(
        swipes.filter(in_map_window(as_of, window_days) & isnotnull(EMPLOYEE_KEY)),
        locations,
    )


def read_archived_events(snapshot: TableSnapshot, month: date) -> DataFrame:
    """Return normalized automation events for the month containing ``month``, pruning the archive by date."""
    start = date(month.year, month.month, 1)
    end = add_months(start, 1)
    event_log = EVENT_ARCHIVE.read_between(snapshot, start, end)
    return normalize_events(
        event_log.filter(col("event_time") < timestamp_literal(end)), start
    )


def _compute_daily_counts(
    snapshot: TableSnapshot, archive: Archive, result: DataFrame, time_col: str
) -> DataFrame:
    load_counts = (
        archive.read(snapshot)
        .groupBy(EVENT_DATE, LOAD_NUMBER)
        .agg(count("*").alias("archived"))
    )
    result_counts = result.groupBy(to_date(time_col).alias(EVENT_DATE)).agg(
        count("*").alias("used")
    )
    return (
        load_counts.unionByName(result_counts, allowMissingColumns=True)
        .groupBy(lit(archive.name).alias("source_table"), EVENT_DATE)
        .agg(
            F.sum("archived").alias("row_count"),
            count(LOAD_NUMBER).alias("load_count"),
            total("used").alias("window_rows"),
        )
    )


def dated_history_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = HISTORY_LOADS,
    as_of: datetime = AS_OF,
    month: date = BACKFILL_MONTH,
) -> DataFrame:
    """Archive swipes and automation events by date, so the map and a monthly backfill can prune partitions.

    The map up to ``as_of`` and the normalized events for ``month`` are then built from the archive and written.
    Returns, per log and date, the number of archived rows, contributing loads, and rows in those two outputs.
    """
    warehouse = Warehouse(spark, output_dir)
    archive_loads(
        warehouse,
        SWIPES.read(spark, input_dir),
        EVENT_LOG.read(spark, input_dir),
        loads,
    )
    locations = DOOR_LOCATIONS.read(spark, input_dir)
    with warehouse.change() as txn:
        points = txn.replace(
            MAP_POINT_TABLE, read_archived_map_points(txn, locations, as_of)
        )
        check_durations(points)
        events = txn.replace(NORMALIZED_TABLE, read_archived_events(txn, month))
    swipe_counts = _compute_daily_counts(warehouse, SWIPE_ARCHIVE, points, "point_time")
    return swipe_counts.union(
        _compute_daily_counts(warehouse, EVENT_ARCHIVE, events, "event_time")
    )
