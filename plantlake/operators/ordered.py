"""Skew-tolerant window computations over ordered groups.

A Spark window sorts each group in a single task. That is fastest for typical groups but does not scale
to one that holds a large share of the table. ``apply_ordered`` detects these hot groups and splits them
into slices, which are windowed in parallel and recombined using their boundary rows and totals.
Both code paths produce the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from plantlake.config import get_hot_group_rows, estimate_partitions
from plantlake.functions import ColumnOrName, as_column
from plantlake.sources.checkpoints import materialize

DUPLICATE_COUNT_COLUMN = "copies"

_SLICE_COLUMN = "_slice"
# Both values apply to a group exactly at the hot group threshold.
_SAMPLED_ROWS_PER_HOT_GROUP = 200
_SLICES_PER_HOT_GROUP = 5
# Any group outside the largest 10,000 holds under 0.01% of the rows, which a regular window can handle.
_MAX_HOT_GROUPS = 10_000

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
PriorAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Ordering:
    """Window operations over rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]

    def with_neighbours(
        self, rows: DataFrame, build_columns: WindowColumns, reach: int = 1
    ) -> DataFrame:
        """Add new window columns that look at most ``reach`` rows back or ahead."""
        return rows.withColumns(
            build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )

    def with_prior(self, rows: DataFrame, **aggregates: PriorAggregate) -> DataFrame:
        """Add ``name=(F.sum, value)``, or ``F.min`` or ``F.max``, over all preceding rows; null if there are none."""
        preceding = _preceding_rows_window(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return rows.withColumns(
            {
                name: agg_fn(value).over(preceding)
                for name, (agg_fn, value) in aggregates.items()
            }
        )


class _SlicedOrdering(Ordering):
    """An ``Ordering`` for hot groups whose rows have been assigned slice numbers."""

    def _spread(self, rows: DataFrame) -> DataFrame:
        # Sorted rows of one key compress so well that Spark's size-based coalescing would merge the slices again.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(num_partitions, *self.keys, _SLICE_COLUMN)

    def with_neighbours(
        self, rows: DataFrame, build_columns: WindowColumns, reach: int = 1
    ) -> DataFrame:
        # Rows near a slice boundary are recomputed in a window over the boundary rows of all slices. That
        # window takes rows up to 2 * reach from each boundary, so it includes all their neighbours.
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )

        def is_near_boundary(offset: int) -> Column:
            preceding, following = (
                offset_fn(lit(True), offset).over(slice_window)
                for offset_fn in (lag, lead)
            )
            return preceding.isNull() | following.isNull()

        flagged = self._spread(rows).withColumns(
            {
                **build_columns(slice_window),
                "_at_edge": is_near_boundary(reach),
                "_seen_from_edge": is_near_boundary(2 * reach),
            }
        )
        boundary_rows = (
            super()
            .with_neighbours(flagged.filter("_seen_from_edge"), build_columns)
            .filter("_at_edge")
        )
        return (
            flagged.filter("NOT _at_edge")
            .unionByName(boundary_rows)
            .drop("_at_edge", "_seen_from_edge")
        )

    def with_prior(self, rows: DataFrame, **aggregates: PriorAggregate) -> DataFrame:
        # Prepend a carry-over row to each slice, holding the aggregates of all preceding slices.
        def running_aggregates(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(_preceding_rows_window(window))
                for name, (agg_fn, _) in aggregates.items()
            }

        values = rows.withColumns(
            {name: as_column(value) for name, (_, value) in aggregates.items()}
        )
        carry_rows = (
            values.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {
                    **running_aggregates(
                        Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
                    ),
                    "_carried": lit(True),
                }
            )
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            desc_nulls_last("_carried"), *self.order
        )
        return (
            self._spread(values.unionByName(carry_rows, allowMissingColumns=True))
            .withColumns(running_aggregates(slice_window))
            .filter("_carried IS NULL")
            .drop("_carried")
        )


def find_hot_groups(
    rows: DataFrame, group_hash: Column, threshold: int | None = None
) -> list[int]:
    """Return the hashes of groups that are too large for one task or reach ``threshold`` rows, based on a small sample.

    The sample only selects the execution strategy; every row is processed regardless.
    """
    threshold = min(threshold or math.inf, get_hot_group_rows(rows.sparkSession))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sample_counts = (
        rows.sample(fraction, seed=0).groupBy(group_hash.alias("group")).count()
    )
    hot_groups = sample_counts.filter(col("count") >= fraction * threshold).orderBy(
        desc("count")
    )
    return [row.group for row in hot_groups.take(_MAX_HOT_GROUPS)]


def in_ranges(rows: DataFrame, size: int, *order: str) -> DataFrame:
    """Range-partition about ``size`` rows so that each partition can be sorted in memory. ``rows`` is scanned twice.

    Spark would size partitions by compressed bytes, which greatly underestimates memory use for long, repeated keys.
    """
    return rows.repartitionByRange(estimate_partitions(rows.sparkSession, size), *order)


def distinct_in_ranges(rows: DataFrame, size: int, *order: str) -> DataFrame:
    """Deduplicate rows and range-partition them like ``in_ranges``, using the same shuffle for both.

    ``rows`` is scanned several times. Heavily duplicated rows are deduplicated first so they can't overload one task.
    """
    row_hash = xxhash64(*rows.columns)
    if hot_hashes := find_hot_groups(rows, row_hash):
        rows = rows.filter(~row_hash.isin(hot_hashes)).union(
            rows.filter(row_hash.isin(hot_hashes)).distinct()
        )
    return in_ranges(
        rows, size, *order, *(name for name in rows.columns if name not in order)
    ).distinct()


def _split_into_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows with a count and assign consecutive rows to slices that are evenly sized regardless of skew."""
    rows_per_slice = math.ceil(
        get_hot_group_rows(rows.sparkSession) / _SLICES_PER_HOT_GROUP
    )
    deduplicated = rows.groupBy(*rows.columns).agg(
        count("*").alias(DUPLICATE_COUNT_COLUMN)
    )
    sliced = deduplicated.orderBy(*keys, *order).withColumn(
        _SLICE_COLUMN, floor(monotonically_increasing_id() / rows_per_slice)
    )
    # Slice numbers depend on how Spark range-partitioned the sort, so materialize them before use.
    return materialize(sliced)


def apply_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[DataFrame, Ordering], DataFrame],
    size: int | None = None,
) -> DataFrame:
    """Run ``compute(rows, ordering)`` over all groups, distributing hot groups across many tasks.

    ``compute`` must run its window operations through the ``Ordering`` and must not drop columns until they are
    finished. Its input has an extra count column, ``copies``: identical rows in a hot group are deduplicated so
    that even many duplicates at one timestamp can't overload a task. ``size`` is the approximate row count,
    used to bound the partition size for the remaining groups.
    """
    group_hash = xxhash64(*keys)
    hot_hashes = find_hot_groups(rows, group_hash)

    def compute_unsliced(df: DataFrame) -> DataFrame:
        df = (
            df.repartition(estimate_partitions(rows.sparkSession, size), *keys)
            if size
            else df
        )
        return compute(
            df.withColumn(DUPLICATE_COUNT_COLUMN, lit(1).cast("long")),
            Ordering(keys, order),
        ).drop(DUPLICATE_COUNT_COLUMN)

    if not hot_hashes:
        return compute_unsliced(rows)
    is_hot = group_hash.isin(hot_hashes)
    hot_result = compute(
        _split_into_slices(rows.filter(is_hot), keys, order),
        _SlicedOrdering(keys, order),
    )
    return compute_unsliced(rows.filter(~is_hot)).unionByName(
        hot_result.drop(DUPLICATE_COUNT_COLUMN, _SLICE_COLUMN)
    )
