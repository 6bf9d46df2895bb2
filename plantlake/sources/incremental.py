"""Two incremental table types whose cost per load does not grow with the table's history."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, to_date

from plantlake.functions import ColumnOrName
from plantlake.operators.joins import broadcast_if_small, anti_join_keys
from plantlake.operators.ordered import distinct_in_ranges, in_ranges
from plantlake.sources.warehouse import Transaction, TableSnapshot

Transformation = Callable[[DataFrame], DataFrame]


def _date_partition_value(time: ColumnOrName) -> Column:
    return to_date(time).cast("string")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def filter_by_days(rows: DataFrame, time: str, days: Collection[str]) -> DataFrame:
    """Return the rows whose ``time`` column falls on one of ``days``."""
    return rows.filter(_date_partition_value(time).isin(list(days)))


def collect_distinct_days(rows: DataFrame, *time_cols: ColumnOrName) -> set[str]:
    """Collect the distinct dates across ``time_cols``, formatted as ``DailyTable`` partition names."""
    return {
        day
        for (day,) in rows.select(
            explode(array(*map(_date_partition_value, time_cols)))
        )
        .distinct()
        .collect()
    }


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the date of its non-null ``time``. A load reads and rewrites only affected partitions.

    Attributes:
        order: Sort columns within each file. Long keys compress well only when repeated values are adjacent.
            A large day is range-partitioned on these columns, with one file per range.
        pack: Converts stored rows to the compact format used for incoming rows and for the shuffle.
        unpack: Converts the compact format to the storage format after repartitioning by day.
        distinct: Whether to deduplicate identical rows.
        load_size: Estimated number of rows per load, for cases where counting would recompute them.
    """

    name: str
    time: str
    order: tuple[str, ...] = ()
    pack: Transformation = _identity
    unpack: Transformation = _identity
    distinct: bool = False
    load_size: int | None = None

    def days_since(
        self, snapshot: TableSnapshot, rows: DataFrame, time: Column
    ) -> list[str]:
        """Return the stored days on or after the date of the earliest ``time`` in ``rows``; empty without rows."""
        stored_days = snapshot.parts(self.name)
        min_day = (
            stored_days and rows.agg(_date_partition_value(F.min(time))).first()[0]
        )
        return [day for day in stored_days if min_day and day >= min_day]

    def revise(
        self, txn: Transaction, days: Collection[str], rows: DataFrame
    ) -> DataFrame:
        """Overwrite the partitions for ``days`` with ``rows``. Rows on other days must belong to new partitions."""
        repartitioned_df = self.unpack(self._by_day(txn, days, rows))
        return txn.replace_parts(
            self.name,
            repartitioned_df,
            _date_partition_value(self.time),
            days,
            self.order,
        )

    def merge(
        self, txn: Transaction, rows: DataFrame, combine: Transformation = _identity
    ) -> DataFrame:
        """Rewrite affected partitions by applying ``combine`` to existing and new rows. May re-evaluate ``rows``."""
        if not txn.parts(self.name):
            return self.revise(txn, [], combine(rows))
        days = collect_distinct_days(rows, self.time)
        return self.revise(
            txn, days, combine(self.pack(txn.read(self.name, days)).unionByName(rows))
        )

    def replace_keys(
        self, txn: Transaction, days: Collection[str], keys: DataFrame, rows: DataFrame
    ) -> None:
        """Within ``days``, delete the existing rows that match ``keys`` (null-safe), then insert ``rows``."""
        if set(days) & set(txn.parts(self.name)):
            existing_df = self.pack(txn.read(self.name, days))
            rows = rows.unionByName(
                anti_join_keys(existing_df, broadcast_if_small(keys.distinct()))
            )
        self.revise(txn, days, rows)

    def _size(
        self, snapshot: TableSnapshot, days: Collection[str], rows: DataFrame
    ) -> int:
        if self.load_size is None:
            return rows.count()
        return self.load_size + (
            snapshot.read(self.name, days).count() if snapshot.has(self.name) else 0
        )

    def _by_day(
        self, snapshot: TableSnapshot, days: Collection[str], rows: DataFrame
    ) -> DataFrame:
        dated_df = rows.withColumn("_day", to_date(self.time))
        if self.distinct or self.order:
            range_partition = distinct_in_ranges if self.distinct else in_ranges
            return range_partition(
                dated_df, self._size(snapshot, days, rows), "_day", *self.order
            ).drop("_day")
        return dated_df.hint("rebalance", "_day").drop("_day")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of per-key state: upserts append to a change log, which ``combine`` resolves.

    ``combine`` runs on every read and compaction, so it must return the same result even if parts of its input
    were already combined. Latest-version, min and sum aggregations all satisfy this.
    """

    name: str
    combine: Transformation

    @property
    def stored_name(self) -> str:
        """Name of the underlying change log table."""
        return f"{self.name}_changes"

    def upsert(self, txn: Transaction, rows: DataFrame) -> DataFrame:
        """Upsert rows by appending them to the change log, and return the written rows."""
        return txn.append(self.stored_name, rows)

    def compact(self, txn: Transaction) -> None:
        """Replace the change log with the current state. This rewrites the whole table."""
        txn.replace(self.stored_name, self.read(txn).hint("rebalance"))

    def read(self, snapshot: TableSnapshot) -> DataFrame:
        """Return the current state by applying ``combine`` to the change log."""
        return self.combine(snapshot.read(self.stored_name))
