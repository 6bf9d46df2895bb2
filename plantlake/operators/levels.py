"""Detect sustained level shifts (change points) in each series by binary segmentation (Scott and Knott, 1974).

Each row gets a ``mark``: the prefix count and sum of the values before it. The gain from splitting a segment at a row
depends only on the prefix statistics of that row and of the segment's bounds. Finding the best split of every segment
is therefore one hash aggregation, regardless of length, and only segments that were split enter the next iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    ln,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from plantlake.operators.joins import Lookup, join_lookup
from plantlake.operators.ordered import Ordering, apply_ordered
from plantlake.operators.percentiles import exact_percentiles
from plantlake.sources.checkpoints import materialize

# The median absolute difference between two draws from a normal distribution, in standard deviations.
_MEDIAN_ABS_DIFF_PER_SD = 0.954
_NUM_NEIGHBOURS = 2


@dataclass(frozen=True)
class SegmentationConfig:
    """Change point thresholds. Noise is estimated from successive differences, which are robust to level shifts.

    Attributes:
        penalty: Squared error that a split must remove, in units of noise variance times log(series length).
        fewest_rows: Minimum number of rows in a level.
        outlier_limit: Values are clipped to this many standard deviations from the centred five-row rolling median.
    """

    penalty: float = 4.0
    fewest_rows: int = 5
    outlier_limit: float = 2.0

    def __post_init__(self) -> None:
        if self.fewest_rows < 1:
            raise ValueError("a level needs at least one row")


def _clip_outliers(
    series: DataFrame, config: SegmentationConfig, bin_width: float
) -> DataFrame:
    """Clip outliers and add ``sd``, the estimated noise standard deviation of each series (at least 1)."""

    def rolling_columns(window: WindowSpec) -> dict[str, Column]:
        sorted_values = sort_array(
            collect_list("value").over(
                window.rowsBetween(-_NUM_NEIGHBOURS, _NUM_NEIGHBOURS)
            )
        )
        return {
            "near": sorted_values,
            "step": F.abs(col("value") - lag("value").over(window)),
        }

    def with_rolling_columns(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_neighbours(df, rolling_columns, _NUM_NEIGHBOURS)

    windowed = apply_ordered(series, ["key"], ["place"], with_rolling_columns)
    with_median = materialize(
        windowed.selectExpr(
            "* EXCEPT (near)", "near[int((size(near) - 1) / 2)] AS median"
        )
    )
    noise = exact_percentiles(
        with_median, ["key"], "step", {"median_step": 0.5}, bin_width
    )
    sd = greatest(col("median_step") / _MEDIAN_ABS_DIFF_PER_SD, lit(1.0))
    max_deviation = ceil(sd * config.outlier_limit)
    clipped = greatest(
        col("median") - max_deviation, least(col("median") + max_deviation, "value")
    )
    return join_lookup(with_median, noise, "key").select(
        "key", "place", clipped.alias("value"), sd.alias("sd")
    )


def _with_cumulative_stats(series: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Compute each row's prefix statistics (``mark``), series totals (``end``) and gain threshold (``needed``)."""

    def with_prefix_sums(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_prior(df, n=(F.sum, lit(1)), total=(F.sum, "value"))

    series_totals = series.groupBy("key").agg(
        expr("struct(count(*) AS n, sum(value) AS total) AS end")
    )
    return join_lookup(
        apply_ordered(series, ["key"], ["place"], with_prefix_sums),
        series_totals,
        "key",
    ).select(
        *("key", "place", "end"),
        expr("struct(nvl(n, 0) AS n, nvl(total, 0) AS total) AS mark"),
        (col("sd") * col("sd") * config.penalty * ln("end.n")).alias("needed"),
    )


def _find_best_splits(df: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Return the best split (``cut``) of each segment from ``low`` to ``high``, if its gain exceeds the threshold."""
    n, n_left = (
        (col(f"{bound}.n") - col("low.n")).cast("double") for bound in ("high", "mark")
    )
    total, total_left = (
        col(f"{bound}.total") - col("low.total") for bound in ("high", "mark")
    )
    scaled_cusum = total_left * n - total * n_left
    gain = try_divide(scaled_cusum * scaled_cusum, n * n_left * (n - n_left))
    best_split = max_by(struct("place", "mark", "end"), struct(gain, -n_left)).alias(
        "cut"
    )
    is_valid_split = (least(n_left, n - n_left) >= config.fewest_rows) & (
        gain > col("needed")
    )
    return df.filter(is_valid_split).groupBy("key", "low").agg(best_split)


def _find_level_starts(
    prefix_stats: DataFrame, config: SegmentationConfig
) -> DataFrame:
    """Split segments until no valid split remains, and return the first row of every level."""
    start_dfs = [
        prefix_stats.filter("mark.n = 0").select("key", "place", "mark", "end")
    ]
    active_rows = prefix_stats.selectExpr(
        "*", "struct(0L AS n, 0L AS total) AS low", "end AS high"
    )
    new_bounds = {
        "low": "if(mark < cut.mark, low, cut.mark)",
        "high": "if(mark < cut.mark, cut.mark, high)",
    }
    while not (
        splits := Lookup(_find_best_splits(active_rows, config), ["key", "low"])
    ).rows.isEmpty():
        start_dfs.append(splits.rows.select("key", "cut.*"))
        split_rows = splits.join(active_rows, "inner").withColumns(
            {name: expr(sql) for name, sql in new_bounds.items()}
        )
        active_rows = materialize(split_rows.drop("cut"))
    return reduce(DataFrame.union, start_dfs)


def _with_adjacent_levels(level_starts: DataFrame) -> DataFrame:
    """Add the ``previous`` and ``next`` levels' prefix statistics, and the means ``before`` and ``after`` each start."""

    def adjacent_bounds(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": lag("mark").over(window),
            "next": coalesce(lead("mark").over(window), "end"),
        }

    def segment_mean(low: str, high: str) -> Column:
        return expr(f"({high}.total - {low}.total) / ({high}.n - {low}.n)")

    with_bounds = apply_ordered(
        level_starts,
        ["key"],
        ["place"],
        lambda df, ordering: ordering.with_neighbours(df, adjacent_bounds),
    )
    return with_bounds.withColumns(
        {
            "before": segment_mean("previous", "mark"),
            "after": segment_mean("mark", "next"),
        }
    )


def _refine_change_points(
    level_starts: DataFrame, prefix_stats: DataFrame, config: SegmentationConfig
) -> DataFrame:
    """Move each change point to the nearby row that best separates its two adjacent levels.

    A split tends to be slightly off if its segment contained other changes. Each moves by at most ``fewest_rows``,
    and takes at most half of the rows that a level has beyond the minimum length.
    """

    def max_offset(low: str, high: str) -> Column:
        half_slack = floor(
            (col(f"{high}.n") - col(f"{low}.n") - config.fewest_rows) / 2
        )
        return when(isnull("previous"), 0).otherwise(
            least(half_slack, lit(config.fewest_rows))
        )

    positions = sequence(
        col("mark.n") - max_offset("previous", "mark"),
        col("mark.n") + max_offset("mark", "next"),
    )
    candidates = _with_adjacent_levels(level_starts).select(
        "key",
        col("mark").alias("cut"),
        "before",
        "after",
        explode(positions).alias("n"),
    )
    gain = expr(
        "(before - after) * (mark.total - cut.total - (n - cut.n) * (before + after) / 2)"
    )
    best_split = max_by(struct("place", "mark", "end"), struct(gain, -col("n"))).alias(
        "best"
    )
    candidate_stats = candidates.join(prefix_stats.select("*", "mark.n"), ["key", "n"])
    return materialize(
        candidate_stats.groupBy("key", "cut").agg(best_split).select("key", "best.*")
    )


def detect_levels(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    config: SegmentationConfig = SegmentationConfig(),
    bin_width: float = 1.0,
) -> DataFrame:
    """Return one row per level of each series, with its ``onset`` (the ``order`` columns), ``row_count`` and ``mean``.

    ``shift`` is the change from the previous level (null for the first), and ``is_last`` flags the current level.
    Means are computed after clipping outliers. ``value`` must be an integer; rows where it is null are dropped.
    ``order`` must be unique within a series. Ties between splits go to the earliest. Null is a valid key.
    ``bin_width`` is passed to ``exact_percentiles`` for the absolute differences between successive values.
    """
    columns = struct(*keys), struct(*order), value.cast("long")
    clipped = _clip_outliers(
        df.select(*columns).toDF("key", "place", "value").dropna(), config, bin_width
    )
    prefix_stats = materialize(_with_cumulative_stats(clipped, config))
    return _with_adjacent_levels(
        _refine_change_points(
            _find_level_starts(prefix_stats, config), prefix_stats, config
        )
    ).selectExpr(
        "key.*",
        "place AS onset",
        "next.n - mark.n AS row_count",
        "after AS mean",
        "after - before AS shift",
        "next = end AS is_last",
    )
