"""Apply a source's numbered incremental loads to the stored tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from plantlake.functions.clock import timestamp_literal
from plantlake.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class LoadWindow:
    """The arrival time window ``[start, end)`` of one load. A bound of None leaves that side unbounded."""

    number: int
    start: datetime | None
    end: datetime | None

    @property
    def part(self) -> str:
        """Partition name in append-only tables, shared by all loads that start on the same date."""
        return f"loaded_from={self.start.date()}" if self.start else "loaded_first"

    def contains(self, arrival_col: str) -> Column:
        """Return whether a row belongs to this load. Rows with a null arrival time belong to the first load."""
        arrival_ts = col(arrival_col)
        before_end = (
            lit(True) if self.end is None else arrival_ts < timestamp_literal(self.end)
        )
        return (
            before_end | arrival_ts.isNull()
            if self.start is None
            else before_end & (arrival_ts >= timestamp_literal(self.start))
        )


def build_load_windows(
    *cutoffs: datetime, with_rest: bool = True
) -> tuple[LoadWindow, ...]:
    """Build consecutive load windows that end at the given cutoffs.

    ``with_rest`` adds a final open-ended window. A recurring schedule should disable it and pass one more
    cutoff on each run.
    """
    if list(cutoffs) != sorted(set(cutoffs)):
        raise ValueError("cuts must rise")
    ends = (*cutoffs, None) if with_rest else cutoffs
    return tuple(
        LoadWindow(number, *bounds)
        for number, bounds in enumerate(zip((None, *cutoffs), ends), start=1)
    )


def require_same_settings(
    warehouse: Warehouse, progress_key: str, settings: str
) -> None:
    """Raise if the existing tables were built with different settings."""
    if warehouse.progress(progress_key) not in (None, settings):
        raise ValueError(
            f"{warehouse.root} was built with {warehouse.progress(progress_key)}, not {settings}"
        )


def apply_loads(
    warehouse: Warehouse,
    job: str,
    loads: Sequence[LoadWindow],
    apply_load: Callable[[Transaction, LoadWindow], None],
    settings: str = "",
) -> None:
    """Apply pending loads, committing each one atomically with its progress record.

    Progress is the range of arrival times loaded so far, and loads within that range are skipped. A partial overlap
    would duplicate rows and a gap would lose rows, so both raise an error. Numbering continues from the last
    committed load, so a schedule only needs to pass the previous cutoff and the new one.
    """
    require_same_settings(warehouse, f"{job} settings", settings)
    for load in loads:
        start = str(load.start or datetime.min)
        end = str(load.end or datetime.max)
        progress = warehouse.progress(f"{job} loads") or {
            "number": load.number - 1,
            "start": start,
            "end": start,
        }
        if progress["start"] <= start and end <= progress["end"]:
            continue
        if start != progress["end"]:
            raise ValueError(
                f"a load from {start} doesn't continue the finished ones, which end at {progress['end']}"
            )
        with warehouse.change() as txn:
            apply_load(txn, replace(load, number=progress["number"] + 1))
            txn.record(
                f"{job} loads",
                {**progress, "number": progress["number"] + 1, "end": end},
            )
            txn.record(f"{job} settings", settings)
