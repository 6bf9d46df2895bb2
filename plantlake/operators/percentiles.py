"""Exact percentiles for groups too large for one task.

Spark's ``percentile`` holds a group's distinct values in one task's memory. This module uses a histogram
to find the bins containing the target ranks, and sorts only the distinct values in those bins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from plantlake.functions import ColumnOrName, as_column
from plantlake.sources.checkpoints import materialize


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based ``rank`` falls in the range ``[_below, _below + _rows)``."""
    return (col("_below") <= rank) & (rank < col("_below") + col("_rows"))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fractions: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Return ``value_count`` and one percentile column per named fraction for each group with non-null values.

    Percentiles are linearly interpolated between adjacent values. Null values are ignored; keys must not be
    null. ``bin_width`` affects only performance: aim for a few thousand bins across the value range.
    """
    value_counts = materialize(
        df.select(*keys, as_column(value).cast("double").alias("_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_rows"))
        .withColumn("_bin", floor(col("_value") / bin_width))
    )
    target_ranks = {
        name: (col("value_count") - 1) * fraction
        for name, fraction in fractions.items()
    }
    is_target_bin = reduce(
        or_,
        (
            _contains_rank(round_fn(rank))
            for rank in target_ranks.values()
            for round_fn in (floor, ceil)
        ),
    )

    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_below", F.sum("_rows").over(group_window.orderBy("_bin")) - col("_rows")
        )
        .withColumn("value_count", F.sum("_rows").over(group_window))
        .filter(is_target_bin)
        .drop("_rows")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    ranked = value_counts.join(target_bins, [*keys, "_bin"]).withColumn(
        "_below", col("_below") + F.sum("_rows").over(bin_window) - col("_rows")
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.max(when(_contains_rank(round_fn(rank)), col("_value")))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (rank - floor(rank))

    return ranked.groupBy(*keys, "value_count").agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )
