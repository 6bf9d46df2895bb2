"""Add group-level aggregates to each row, with skew handling for hot groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, struct, xxhash64

from plantlake.operators.ordered import find_hot_groups


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    hot_threshold: int | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add ``name=aggregate`` over each row's whole group. Null keys form one group. Aggregates must be fixed-size.

    Regular groups use a window. Groups estimated by sampling to have at least ``hot_threshold`` rows avoid the shuffle:
    they are aggregated separately, and the result, one row for each of a bounded number of groups, is broadcast.
    ``rows`` is scanned more than once.
    """
    group_hash = xxhash64(*keys)
    hot_hashes = find_hot_groups(rows, group_hash, hot_threshold)
    group_window = Window.partitionBy(*keys)
    window_columns = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    if not hot_hashes:
        return rows.withColumns(window_columns)
    is_hot = group_hash.isin(hot_hashes)
    hot_rows = rows.filter(is_hot).withColumn("_group", struct(*keys))
    hot_totals = hot_rows.groupBy("_group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_result = hot_rows.join(broadcast(hot_totals), "_group").drop("_group")
    return rows.filter(~is_hot).withColumns(window_columns).unionByName(hot_result)
