"""Resumable backfill of multi-year gold history.

The log is aggregated one event month at a time, and each month's partial milestones are written and
checkpointed. Milestones are min/max aggregates, so the partial rows of a batch that spans several months
can be merged into one complete row, which is published to the partition for the month of its first event.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantlake.functions.clock import add_months, timestamp_literal, month_start
from plantlake.operators.checks import require_empty
from plantlake.operators.joins import semi_join_keys
from plantlake.plans.batches.events import normalize_events
from plantlake.plans.batches.milestones import (
    combine_milestones,
    extract_milestones,
    first,
)
from plantlake.plans.batches.rules import GOLD_MILESTONES
from plantlake.sources.loads import require_same_settings
from plantlake.sources.tables import EVENT_LOG
from plantlake.sources.warehouse import Warehouse

HISTORY_START = datetime(2022, 1, 1)
HISTORY_TABLE = "batch_history"
PARTIAL_TABLE = "batch_history_partial"
_STAGING_TABLE = "batch_history_staging"
_BACKFILL_MILESTONES = (*GOLD_MILESTONES, first("first_event_time"))
# Progress keys that track the pending months of each step: aggregate, combine and publish.
_TO_AGGREGATE = "backfill to aggregate"
_TO_COMBINE = "backfill to combine"
_TO_PUBLISH = "backfill to publish"
_ALL_MONTHS = "all"


def _get_distinct_months(df: DataFrame, time_col: str) -> set[str]:
    return {
        str(month) for (month,) in df.select(month_start(time_col)).distinct().collect()
    }


def _list_month_partitions(warehouse: Warehouse, table: str) -> set[str]:
    return {part.partition("=")[2] for part in warehouse.parts(table)}


def _get_source_months(warehouse: Warehouse, start_months: set[str]) -> set[str]:
    """Return the known event months of batches starting in ``start_months``, plus the next months they may extend into."""
    next_months = {
        str(add_months(date.fromisoformat(month), 1)) for month in start_months
    }
    partial_rows = warehouse.read(PARTIAL_TABLE)
    batch_starts = partial_rows.groupBy("batch_id").agg(
        month_start(F.min("first_event_time")).cast("string").alias("month")
    )
    affected_rows = semi_join_keys(
        partial_rows,
        batch_starts.filter(col("month").isin(start_months)).select("batch_id"),
    )
    return (
        start_months
        | next_months
        | _get_distinct_months(affected_rows, "first_event_time")
    )


def _plan_backfill(
    warehouse: Warehouse,
    read_full_log: Callable[[], DataFrame],
    rewrite_months: set[str],
    settings: str,
) -> None:
    """Record the pending months for a new run, merged with any left by an interrupted run."""
    to_aggregate, *pending_downstream = (
        set(warehouse.progress(step) or ())
        for step in (_TO_AGGREGATE, _TO_COMBINE, _TO_PUBLISH)
    )
    if rewrite_months and warehouse.has(HISTORY_TABLE):
        to_aggregate |= _get_source_months(warehouse, rewrite_months)
    else:
        to_aggregate |= _get_distinct_months(
            read_full_log(), "event_time"
        ) | _list_month_partitions(warehouse, PARTIAL_TABLE)
        rewrite_months = {_ALL_MONTHS}
    with warehouse.change() as txn:
        txn.record(_TO_AGGREGATE, sorted(to_aggregate))
        txn.record(_TO_COMBINE, sorted(rewrite_months.union(*pending_downstream)))
        txn.record("backfill settings", settings)


def _write_pending_months(
    warehouse: Warehouse,
    step: str,
    table: str,
    partition_col: str,
    build_partition: Callable[[date], DataFrame],
) -> None:
    while pending := warehouse.progress(step):
        with warehouse.change() as txn:
            txn.replace(
                table,
                build_partition(date.fromisoformat(pending[0])),
                part=f"{partition_col}={pending[0]}",
            )
            txn.record(step, pending[1:])


def _require_no_boundary_crossings(
    existing: DataFrame, staged: DataFrame, months: set[str]
) -> None:
    """Raise if a batch moved into or out of the rewritten partitions, since it would be duplicated or lost."""
    is_rewritten = col("first_event_month").cast("string").isin(months)
    moved_out = semi_join_keys(
        existing.filter(is_rewritten), staged.filter(~is_rewritten).select("batch_id")
    )
    moved_in = semi_join_keys(
        existing.filter(~is_rewritten), staged.filter(is_rewritten).select("batch_id")
    )
    require_empty(
        moved_out.unionByName(moved_in),
        "batches that moved to or from a month that must be rewritten too",
    )


def _combine_partial_history(
    warehouse: Warehouse, partial_rows: DataFrame, months: set[str]
) -> None:
    gold = combine_milestones(partial_rows, _BACKFILL_MILESTONES).withColumn(
        "first_event_month", month_start("first_event_time")
    )
    with warehouse.change() as txn:
        sorted_gold = gold.drop("first_event_time").sortWithinPartitions(
            "first_event_month"
        )
        staged = txn.replace(_STAGING_TABLE, sorted_gold, key=["batch_id"])
        if _ALL_MONTHS in months:
            months = _get_distinct_months(
                staged, "first_event_month"
            ) | _list_month_partitions(warehouse, HISTORY_TABLE)
        else:
            _require_no_boundary_crossings(
                warehouse.read(HISTORY_TABLE), staged, months
            )
        txn.record(_TO_COMBINE, [])
        txn.record(_TO_PUBLISH, sorted(months))


def batch_history_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_start: datetime = HISTORY_START,
    rewrite_months: Sequence[date] = (),
) -> DataFrame:
    """Backfill gold history partitioned by first event month, either in full or only for ``rewrite_months``.

    An interrupted backfill resumes with its pending months and does not re-read events from completed ones.
    A rewrite reads only the months its batches span, and prunes other partitions if the log is partitioned by date.
    """
    warehouse = Warehouse(spark, output_dir)
    settings = f"window from {window_start}"
    event_time = col("event_time")

    def read_full_log() -> DataFrame:
        return EVENT_LOG.read(spark, input_dir).filter(
            event_time >= timestamp_literal(window_start)
        )

    def aggregate_month(month: date) -> DataFrame:
        next_month = add_months(month, 1)
        log = EVENT_LOG.read_around(spark, input_dir, month, next_month)
        month_log = log.filter(
            (event_time >= timestamp_literal(month))
            & (event_time < timestamp_literal(next_month))
        )
        return extract_milestones(
            normalize_events(month_log, window_start), _BACKFILL_MILESTONES
        )

    def read_staged_month(month: date) -> DataFrame:
        return warehouse.read(_STAGING_TABLE).filter(col("first_event_month") == month)

    has_pending_work = any(map(warehouse.progress, (_TO_COMBINE, _TO_PUBLISH)))
    if has_pending_work or rewrite_months:
        require_same_settings(warehouse, "backfill settings", settings)
    if rewrite_months or not has_pending_work:
        _plan_backfill(
            warehouse,
            read_full_log,
            {f"{month:%Y-%m-01}" for month in rewrite_months},
            settings,
        )
    _write_pending_months(
        warehouse, _TO_AGGREGATE, PARTIAL_TABLE, "event_month", aggregate_month
    )
    if months := warehouse.progress(_TO_COMBINE):
        partial_rows = (
            warehouse.read(PARTIAL_TABLE)
            if warehouse.has(PARTIAL_TABLE)
            else aggregate_month(window_start)
        )
        _combine_partial_history(warehouse, partial_rows, set(months))
    _write_pending_months(
        warehouse, _TO_PUBLISH, HISTORY_TABLE, "first_event_month", read_staged_month
    )
    return warehouse.read(
        HISTORY_TABLE if warehouse.has(HISTORY_TABLE) else _STAGING_TABLE
    )
