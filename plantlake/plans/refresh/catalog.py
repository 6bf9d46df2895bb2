"""Publish analyst-facing tables under stable catalog names such as ``analytics.lot_master``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantlake.config import AS_OF
from plantlake.plans.batches.events import normalize_events
from plantlake.plans.cycle_time.lots import build_lots
from plantlake.plans.cycle_time.star_schema import (
    GRAINS,
    STAR_MILESTONES,
    write_star_schema,
)
from plantlake.plans.cycle_time.worklist import WORKLIST_TABLE, build_delay_worklist
from plantlake.plans.delays.messages import DELAY_KEY, get_current_delays, parse_reports
from plantlake.plans.delays.reasons import (
    get_coded_delays,
    get_latest_valid_entries,
    parse_entries,
    with_reasons,
)
from plantlake.plans.refresh.products import RefreshContext
from plantlake.plans.workforce.people import EXCLUDED_SITES
from plantlake.plans.workforce.release import (
    CONTROL_COLUMNS,
    GOVERNED_SITES,
    ReleaseInputs,
    release_basis,
    write_release,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.runs import resumable_run, run_concurrently
from plantlake.sources.sql_names import Database
from plantlake.sources.tables import DELAY_FEED, EVENT_LOG, HR_RECORDS
from plantlake.sources.warehouse import Transaction, Warehouse
from plantlake.streaming.production import build_batch_board

CODED_DELAY_TABLE = "delay_reason_upsert"
BOARD_TABLE = "stream_batch_progress"
PUBLISHED_TABLES = (
    *CONTROL_COLUMNS,
    *GRAINS,
    CODED_DELAY_TABLE,
    WORKLIST_TABLE,
    BOARD_TABLE,
)
_COUNT_TABLE = "catalog_count"


@dataclass(frozen=True)
class Replay:
    """The settings of an earlier refresh to replay: its arrival cutoff and its excluded sites."""

    arrived_before: datetime
    excluded_sites: Sequence[str]


REPLAYS = (Replay(datetime(2026, 4, 12), EXCLUDED_SITES),)


def _write_cycle_times(
    change: Transaction, refresh: RefreshContext, events: DataFrame
) -> None:
    feed = refresh.loaded_rows(DELAY_FEED, "received_at")
    lots = materialize(build_lots(events, STAR_MILESTONES))
    star_tables = write_star_schema(
        change, lots, get_current_delays(parse_reports(feed)), refresh.as_of
    )
    delays = with_reasons(
        star_tables["delay_unification"], get_latest_valid_entries(parse_entries(feed))
    )
    change.replace(CODED_DELAY_TABLE, get_coded_delays(delays), key=DELAY_KEY)
    change.replace(WORKLIST_TABLE, build_delay_worklist(lots, delays))


def write_published_tables(
    change: Transaction, refresh: RefreshContext, basis: ReleaseInputs
) -> None:
    """Write and validate the qualification release, cycle-time model, coded delays, worklist and batch board."""
    events = normalize_events(refresh.loaded_rows(EVENT_LOG))
    run_concurrently(
        change.spark,
        lambda: write_release(
            change, basis, refresh.loaded_rows(HR_RECORDS), refresh.excluded_sites
        ),
        lambda: _write_cycle_times(change, refresh, events),
        lambda: change.replace(BOARD_TABLE, build_batch_board(events)),
    )


def count_rows_and_nulls(spark: SparkSession, sql_names: dict[str, str]) -> DataFrame:
    """Count the rows and null values of each table, querying it only by its catalog name in the given session."""

    def build_count_query(table: str, sql_name: str) -> str:
        null_count_expr = " + ".join(
            f"count(*) - count(`{column}`)" for column in spark.table(sql_name).columns
        )
        return f"SELECT '{table}' AS table_name, count(*) AS row_count, {null_count_expr} AS null_cells FROM {sql_name}"

    return spark.sql(
        " UNION ALL ".join(
            build_count_query(*name_pair) for name_pair in sql_names.items()
        )
    )


def _write_counts(change: Transaction, database: Database, number: int) -> None:
    counts = count_rows_and_nulls(
        change.spark.newSession(),
        {name: database.sql_name(name) for name in PUBLISHED_TABLES},
    )
    change.replace(
        _COUNT_TABLE,
        counts.selectExpr(f"{number} AS refresh_number", "*"),
        part=str(number),
    )


def analytics_catalog_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = GOVERNED_SITES,
    database: str = "analytics",
    replays: Sequence[Replay] = REPLAYS,
) -> DataFrame:
    """Publish 21 tables as persistent SQL views and return their row and null counts as seen from a new session.

    Each refresh writes and validates all tables before repointing any view. The ``replays`` run first, followed by
    a refresh over all rows; scheduled runs pass no replays. An interrupted run resumes where it stopped and returns
    the same counts.
    """
    warehouse = Warehouse(spark, output_dir)
    catalog_db = Database(spark, database, warehouse.root)
    refreshes = [
        RefreshContext(
            spark, input_dir, as_of, replay.excluded_sites, replay.arrived_before
        )
        for replay in replays
    ]
    refreshes.append(RefreshContext(spark, input_dir, as_of, excluded_sites))
    with (
        resumable_run(
            warehouse, "catalog", "; ".join(refresh.settings for refresh in refreshes)
        ) as run_step,
        release_basis(spark, input_dir, as_of) as release_inputs,
    ):
        for number, refresh in enumerate(refreshes, start=1):
            run_step(
                f"write {number}",
                partial(write_published_tables, refresh=refresh, basis=release_inputs),
            )
            catalog_db.point_views(warehouse, PUBLISHED_TABLES)
            run_step(
                f"count {number}",
                partial(_write_counts, database=catalog_db, number=number),
            )
    return warehouse.read(
        _COUNT_TABLE, [str(number + 1) for number in range(len(refreshes))]
    )
