"""Incremental updates to the session table that avoid rereading old swipes or unaffected sessions.

Session spans, including single-swipe spans, are stored alongside the sessions, and both tables are partitioned by
end date. Each load's spans are merged with the stored spans they could affect, so a late-arriving swipe can extend
a session, merge two sessions or renumber later ones. A span count per employee provides the numbering offset.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from plantlake.config import AS_OF
from plantlake.operators.joins import semi_join_keys
from plantlake.operators.sessions import earliest_mergeable_end, merge_spans
from plantlake.plans.badges.sessions import (
    REPORTING_RULES,
    SESSION_TABLE,
    SessionRules,
    spans_to_sessions,
    build_session_spans,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY
from plantlake.sources.checkpoints import materialize
from plantlake.sources.incremental import (
    DailyTable,
    KeyedTable,
    collect_distinct_days,
    filter_by_days,
)
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Transaction, Warehouse

SWIPE_LOADS = build_load_windows(datetime(2026, 3, 1), datetime(2026, 4, 1))

SESSIONS = DailyTable(SESSION_TABLE, "end_session_time")
_SPANS_TABLE = DailyTable("badge_session_span", "last_time")
SPAN_COUNTS = KeyedTable(
    "badge_span_count",
    lambda df: df.groupBy(EMPLOYEE_KEY).agg(F.sum("spans").alias("spans")),
)


def _to_span_count_deltas(spans: DataFrame, sign: int) -> DataFrame:
    return spans.select(EMPLOYEE_KEY, lit(sign).cast("long").alias("spans"))


def merge_swipes(
    txn: Transaction, swipes: DataFrame, as_of: datetime, rules: SessionRules
) -> None:
    """Merge new raw swipes into their employees' stored spans and sessions, rewriting only the days that change."""
    updated_spans = new_spans = materialize(build_session_spans(swipes, as_of, rules))
    employee_keys = new_spans.select(EMPLOYEE_KEY)
    count_deltas = _to_span_count_deltas(new_spans, 1)
    days = _SPANS_TABLE.days_since(
        txn, new_spans, earliest_mergeable_end("first_time", rules.gap_minutes)
    )
    if txn.has(_SPANS_TABLE.name):
        existing_spans = semi_join_keys(
            txn.read(_SPANS_TABLE.name, days), employee_keys
        )
        offsets = SPAN_COUNTS.combine(
            semi_join_keys(SPAN_COUNTS.read(txn), employee_keys).union(
                _to_span_count_deltas(existing_spans, -1)
            )
        )
        merged = merge_spans(
            existing_spans.unionByName(new_spans), [EMPLOYEE_KEY], rules.gap_minutes
        ).join(offsets, EMPLOYEE_KEY, "left")
        session_number = col("session_number") + coalesce("spans", lit(0))
        updated_spans = materialize(
            merged.withColumn("session_number", session_number).drop("spans")
        )
        count_deltas = _to_span_count_deltas(updated_spans, 1).union(
            _to_span_count_deltas(existing_spans, -1)
        )
        changed_spans = (
            updated_spans.unionByName(existing_spans)
            .groupBy(*updated_spans.columns)
            .count()
            .filter("count = 1")
        )
        days = collect_distinct_days(changed_spans, "last_time")
        updated_spans = filter_by_days(updated_spans, "last_time", days)
    _SPANS_TABLE.replace_keys(txn, days, employee_keys, updated_spans)
    SESSIONS.replace_keys(
        txn, days, employee_keys, spans_to_sessions(updated_spans, rules)
    )
    SPAN_COUNTS.upsert(txn, SPAN_COUNTS.combine(count_deltas))


def badge_sessions_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = SWIPE_LOADS,
    as_of: datetime = AS_OF,
    rules: SessionRules = REPORTING_RULES,
) -> DataFrame:
    """Merge pending swipe loads, selected by ``loaded_at``, into the stored session table.

    ``as_of`` only determines the start of the session window and must not change between runs.
    """
    swipes = SWIPES.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    apply_loads(
        warehouse,
        "badge sessions",
        loads,
        lambda txn, load: merge_swipes(
            txn, swipes.filter(load.contains("loaded_at")), as_of, rules
        ),
        settings=f"window from {rules.window_start(as_of)}, {rules}",
    )
    return warehouse.read(SESSION_TABLE)
