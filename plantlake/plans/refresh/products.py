"""Definitions of the four gold products: build function, grain and data quality checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from plantlake.functions.clock import timestamp_literal
from plantlake.operators.checks import require_unique
from plantlake.plans.badges import paths, sessions
from plantlake.plans.batches import gold as batch_gold
from plantlake.plans.batches.events import normalize_events
from plantlake.plans.batches.milestones import extract_milestones
from plantlake.plans.batches.rules import GOLD_MILESTONES
from plantlake.plans.workforce import records
from plantlake.plans.workforce.assignments import RECORD_KEY
from plantlake.plans.workforce.people import build_directory, in_scope
from plantlake.plans.workforce.status import is_overdue
from plantlake.sources.fixed_folders import FixedPathTable
from plantlake.sources.tables import (
    DOOR_LOCATIONS,
    EVENT_LOG,
    HR_RECORDS,
    SWIPES,
    WORKFORCE_TABLES,
    RawTable,
)
from plantlake.sources.warehouse import TableSnapshot


@dataclass(frozen=True)
class RefreshContext:
    """The inputs and settings of one refresh. If ``loaded_before`` is set, only rows ingested before it are read.

    The dated ``assignments`` don't depend on that cutoff, so they can be shared across refreshes.
    """

    spark: SparkSession
    input_dir: str
    as_of: datetime
    excluded_sites: Sequence[str]
    loaded_before: datetime | None = None
    assignments: DataFrame | None = None

    @property
    def settings(self) -> str:
        """Everything that determines the results apart from the input data, serialized for the run state."""
        sites = sorted(set(self.excluded_sites))
        return f"{self.input_dir} before {self.loaded_before}, as of {self.as_of}, without {sites}"

    def require_declared_schemas(self) -> None:
        """Raise if any input's schema differs from its declared schema."""
        for table in (SWIPES, DOOR_LOCATIONS, EVENT_LOG, *WORKFORCE_TABLES):
            table.require_declared_schema(self.spark, self.input_dir)

    def loaded_rows(self, table: RawTable, arrival_col: str = "loaded_at") -> DataFrame:
        """Read a table, keeping only rows whose ``arrival_col`` is before the ``loaded_before`` cutoff, if set."""
        df = table.read(self.spark, self.input_dir)
        return (
            df.filter(col(arrival_col) < timestamp_literal(self.loaded_before))
            if self.loaded_before
            else df
        )


@dataclass(frozen=True)
class DataProduct:
    """A gold table. The first ``key`` column identifies its entity; ``needs_attention`` flags rows for review."""

    name: str
    table: str
    key: tuple[str, ...]
    build: Callable[[RefreshContext], DataFrame]
    needs_attention: Callable[[], Column]
    checks: tuple[Callable[[DataFrame], None], ...] = ()

    def check(self, df: DataFrame) -> None:
        """Raise unless ``df`` is unique on the product's key and passes its data quality checks."""
        require_unique(df, self.key, self.table)
        for check in self.checks:
            check(df)

    @property
    def folder(self) -> FixedPathTable:
        """The fixed-path table from which SQL tools read the product."""
        return FixedPathTable(self.name)

    def offer_to_sql(self, snapshot: TableSnapshot) -> None:
        """Swap the published data into the product's fixed path, if not already there, and register its temp view."""
        self.folder.swap_in(snapshot).createOrReplaceTempView(self.name)


def _build_map_points(refresh: RefreshContext) -> DataFrame:
    locations = DOOR_LOCATIONS.read(refresh.spark, refresh.input_dir)
    return paths.build_map_points(refresh.loaded_rows(SWIPES), locations, refresh.as_of)


def _build_sessions(refresh: RefreshContext) -> DataFrame:
    return sessions.order_flagged_first(
        sessions.build_sessions(refresh.loaded_rows(SWIPES), refresh.as_of)
    )


def _build_batch_times(refresh: RefreshContext) -> DataFrame:
    return extract_milestones(
        normalize_events(refresh.loaded_rows(EVENT_LOG)), GOLD_MILESTONES
    )


def _build_qualifications(refresh: RefreshContext) -> DataFrame:
    directory = build_directory(refresh.loaded_rows(HR_RECORDS))
    gold = records.read_unfiltered_gold(
        refresh.spark, refresh.input_dir, refresh.as_of, directory, refresh.assignments
    )
    return gold.filter(in_scope(refresh.excluded_sites))


PRODUCTS = (
    DataProduct(
        "badge_pathing_points",
        paths.MAP_POINT_TABLE,
        paths.MAP_POINT_KEY,
        _build_map_points,
        needs_attention=lambda: col("has_coordinates") == 0,
        checks=(paths.check_durations,),
    ),
    DataProduct(
        "badge_activity_sessions",
        sessions.SESSION_TABLE,
        sessions.SESSION_KEY,
        _build_sessions,
        needs_attention=lambda: col("data_quality_flag") == 1,
    ),
    DataProduct(
        "batch_process_times_gold",
        batch_gold.GOLD_TABLE,
        ("batch_id",),
        _build_batch_times,
        needs_attention=lambda: col("process_start_time").isNull(),
    ),
    DataProduct(
        "workforce_qualification_gold",
        records.GOLD_TABLE,
        RECORD_KEY,
        _build_qualifications,
        needs_attention=is_overdue,
    ),
)
