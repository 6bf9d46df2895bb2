"""Detect the first sustained shift in each series with a two-sided CUSUM (Page, "Continuous inspection schemes", 1954).

A cumulative sum that resets whenever it falls below zero equals the running total minus its running minimum.
Both are window aggregates, so no sequential scan is needed and a very long series can be split across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from plantlake.operators.ordered import Ordering, apply_ordered

# Totals use fixed-point arithmetic, so that a sum which returns to zero does so without rounding error.
_FIXED_POINT_SCALE = 2**40
_DIRECTIONS = {"up": 1, "down": -1}


@dataclass(frozen=True)
class CusumConfig:
    """CUSUM alarm parameters, in standard deviations.

    Attributes:
        slack: Allowance that a score must exceed to increase the sum; about half the shift to be detected.
        threshold: The cumulative sum above which an alarm is raised.
        score_limit: Scores are clipped to this magnitude, so that a single outlier cannot raise an alarm.
    """

    slack: float = 1.0
    threshold: float = 4.5
    score_limit: float = 3.0


def detect_first_shifts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    deviation: Column,
    stddev: Column,
    config: CusumConfig = CusumConfig(),
) -> DataFrame:
    """Return each series' ``row_count`` and first alarm. The alarm fields are null if there is no alarm.

    ``direction`` is 1 or -1. ``alarm`` holds the ``order_by`` columns of the row at which a sum exceeded the threshold,
    and ``onset`` those of the first row since that sum was last zero. ``shift`` is the mean ``deviation`` from onset to
    alarm. ``order_by`` must be unique within a series, and ``stddev`` must be positive. ``df`` is read more than once.
    """
    score = greatest(
        lit(-config.score_limit), least(lit(config.score_limit), deviation / stddev)
    )
    increments = [
        ((sign * score - config.slack) * _FIXED_POINT_SCALE)
        .cast("long")
        .cast("decimal(20,0)")
        .alias(name)
        for name, sign in _DIRECTIONS.items()
    ]
    scored_df = df.select(
        *keys,
        *order_by,
        lit(1).alias("rows"),
        deviation.alias("deviation"),
        *increments,
    )

    def prior_sum(name: str) -> Column:
        return coalesce(f"{name}_before", lit(0))

    def build_run_start(name: str) -> Column:
        """Build a struct whose minimum is the run's start: the row with the lowest prior total, the latest on ties."""
        negated_index = (-prior_sum("rows")).alias("back")
        order_key = struct(*order_by).alias("place")
        return struct(
            prior_sum(name).alias("total"),
            negated_index,
            prior_sum("deviation").alias("deviation"),
            order_key,
        )

    def with_run_starts(series_df: DataFrame, ordering: Ordering) -> DataFrame:
        sum_aggs = {
            f"{name}_before": (F.sum, name)
            for name in ("rows", "deviation", *_DIRECTIONS)
        }
        min_aggs = {
            f"{name}_start": (F.min, build_run_start(name)) for name in _DIRECTIONS
        }
        cumulative_df = ordering.with_prior(
            ordering.with_prior(series_df, **sum_aggs), **min_aggs
        )
        return cumulative_df.withColumns(
            {
                f"{name}_start": least(f"{name}_start", build_run_start(name))
                for name in _DIRECTIONS
            }
        )

    def build_alarm(name: str) -> Column:
        run_start = col(f"{name}_start")
        shift = (prior_sum("deviation") + col("deviation") - run_start["deviation"]) / (
            prior_sum("rows") + 1 + run_start["back"]
        )
        alarm = struct(
            struct(*order_by).alias("alarm"),
            lit(_DIRECTIONS[name]).alias("direction"),
            run_start["place"].alias("onset"),
            shift.alias("shift"),
        )
        return when(
            prior_sum(name) + col(name) - run_start["total"]
            > round(config.threshold * _FIXED_POINT_SCALE),
            alarm,
        )

    first_alarm = F.min(coalesce(*map(build_alarm, _DIRECTIONS))).alias("earliest")
    summary_df = (
        apply_ordered(scored_df, keys, order_by, with_run_starts)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), first_alarm)
    )
    return summary_df.select(*keys, "row_count", "earliest.*")
