"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into tumbling windows (periods) as long as the gap, so no session boundary can fall
inside one. This happens before the shuffle and leaves at most one row per key and period. Only those rows
are sorted, so the work per key is bounded by the time range rather than the event count.

Periods and sessions are both *spans*, with the columns ``first_time``, ``first_label``, ``last_time``,
``last_label`` and ``event_count``. Spans can be merged without the raw events, which incremental jobs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    window,
)

from plantlake.config import get_hot_group_rows, estimate_partitions
from plantlake.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    from_micros,
    interval,
    to_micros,
    period_index,
)
from plantlake.operators.joins import Lookup
from plantlake.sources.checkpoints import materialize

_SPAN_COLUMNS = ("first_time", "first_label", "last_time", "last_label", "event_count")
# If this many tasks can sort all events, the extra pass to dictionary-encode the labels isn't worth it.
_MAX_SORT_TASKS = 8


def _aggregate_spans(spans: GroupedData) -> DataFrame:
    # Aggregate times and labels separately so that Spark can prune the costlier label aggregates when unused.
    return spans.agg(
        F.min("first_time").alias("first_time"),
        F.min(struct("first_time", "first_label"))["first_label"].alias("first_label"),
        F.max("last_time").alias("last_time"),
        F.max(struct("last_time", "last_label"))["last_label"].alias("last_label"),
        F.sum("event_count").alias("event_count"),
    )


def earliest_mergeable_end(first_time: str, gap: int, unit: int = MINUTE) -> Column:
    """Return a lower bound on the end time of any span that can merge with one starting at ``first_time``."""
    return col(first_time) - interval(gap * unit)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int | Column, unit: int = MINUTE
) -> DataFrame:
    """Merge each key's spans that overlap or are less than ``gap`` units apart, and number the sessions from 1."""
    time_window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        period_index("first_time", unit) - period_index(previous_end, unit) < gap
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = spans.withColumn("_opens", when(is_same_session, 0).otherwise(1))
    numbered = flagged.withColumn(
        "session_number", F.sum("_opens").over(running_window)
    )
    return _aggregate_spans(numbered.groupBy(*keys, "session_number"))


def _aggregate_by_period(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    period_seconds: int,
    label: str | None,
) -> DataFrame:
    label_value = col(label) if label else lit(None).cast("string")
    event_spans = events.select(
        *keys,
        window(time_column, f"{period_seconds} seconds")["start"].alias("_period"),
        col(time_column).alias("first_time"),
        label_value.alias("first_label"),
        col(time_column).alias("last_time"),
        label_value.alias("last_label"),
        lit(1).alias("event_count"),
    )
    return _aggregate_spans(event_spans.groupBy("_period", *keys))


def _ranks_per_microsecond(period_seconds: int) -> int:
    """Return how many distinct ranks can be packed into a long together with a microsecond offset into the period."""
    return (2**63 - 1) // (period_seconds * MICROS_PER_SECOND)


def _rank_labels(
    events: DataFrame, label: str, period_seconds: int
) -> DataFrame | None:
    """Map each distinct label to its 1-based sort ``_rank``; return None if there are too many to broadcast or pack."""
    labels = Lookup(events.select(label).dropna().distinct(), label)
    if not labels.is_small or labels.rows.count() >= _ranks_per_microsecond(
        period_seconds
    ):
        return None
    return broadcast(
        materialize(
            labels.rows.withColumn("_rank", row_number().over(Window.orderBy(label)))
        )
    )


def _aggregate_ranked_by_period(
    events: DataFrame, keys: Sequence[str], time_column: str, period_seconds: int
) -> DataFrame:
    """Aggregate events into periods, using their ``_rank`` (0 for null) as the label.

    Aggregating strings forces a sort aggregation. Packing time and rank into one long allows a hash aggregation.
    """
    period_micros = period_seconds * MICROS_PER_SECOND
    num_ranks = _ranks_per_microsecond(period_seconds)
    offset = pmod("_micros", lit(period_micros))
    sort_key = offset * num_ranks + coalesce("_rank", lit(0))
    with_micros = events.select(*keys, "_rank", to_micros(time_column).alias("_micros"))
    packed_events = with_micros.select(
        *keys, (col("_micros") - offset).alias("_period"), sort_key.alias("_place")
    )
    periods = packed_events.groupBy("_period", *keys).agg(
        F.min("_place").alias("_first"),
        F.max("_place").alias("_last"),
        F.sum(lit(1)).alias("event_count"),
    )
    times = {
        f"{bound}_time": from_micros(expr(f"_period + _{bound} div {num_ranks}"))
        for bound in ("first", "last")
    }
    labels = {
        f"{bound}_label": col(f"_{bound}") % num_ranks for bound in ("first", "last")
    }
    return periods.withColumns(times | labels).select(*keys, *_SPAN_COLUMNS)


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: int,
    unit: int = MINUTE,
    label: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Return one span per session, with its ``session_number``. Timestamps must not be null.

    A new session starts when two consecutive timestamps, truncated to ``unit`` seconds, are ``gap`` or more units
    apart. Events with the same timestamp are ordered by ``label``, nulls first.

    ``size`` is the approximate event count and does not affect the result. It bounds the periods per partition and,
    when there are too many events to sort, enables dictionary-encoding the labels as integer ranks.
    """
    spark = events.sparkSession
    period_seconds = gap * unit

    def merge_periods(periods: DataFrame) -> DataFrame:
        partitioned = (
            periods.repartition(estimate_partitions(spark, size), *keys)
            if size
            else periods
        )
        return merge_spans(partitioned, keys, gap, unit)

    is_large_input = size and size > get_hot_group_rows(spark) * _MAX_SORT_TASKS
    label_ranks = (
        _rank_labels(events, label, period_seconds)
        if label and is_large_input
        else None
    )
    if label_ranks is None:
        return merge_periods(
            _aggregate_by_period(events, keys, time_column, period_seconds, label)
        )
    sessions = merge_periods(
        _aggregate_ranked_by_period(
            events.join(label_ranks, label, "left"), keys, time_column, period_seconds
        )
    )
    for name in ("first_label", "last_label"):
        label_lookup = label_ranks.toDF(name, "_rank")
        sessions = (
            sessions.withColumnRenamed(name, "_rank")
            .join(label_lookup, "_rank", "left")
            .drop("_rank")
        )
    return sessions.select(*keys, "session_number", *_SPAN_COLUMNS)
