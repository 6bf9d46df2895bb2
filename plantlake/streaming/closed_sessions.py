"""Emit each closed presence session exactly once and quarantine late swipes.

Two streaming queries are chained. The first validates the feed and forwards only on-time swipes. The second keeps
open sessions in Spark's state store and appends each to a Parquet directory once the watermark passes it.
A watermark silently drops late rows, so the first query quarantines them beforehand.
"""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from plantlake.config import AS_OF
from plantlake.functions.clock import HOUR, MINUTE, interval, period_index
from plantlake.functions.logic import case_when
from plantlake.plans.badges.sessions import (
    REPORTING_RULES,
    SessionRules,
    filter_to_session_window,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize
from plantlake.sources.renames import apply_pending_renames, plan_renames
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Transaction, TableSnapshot, Warehouse
from plantlake.streaming.runner import TriggerConfig, run_stream

CLOSED_SESSION_TABLE = "closed_badge_session"
QUARANTINE_TABLE = "badge_swipe_set_aside"
ALLOWED_LATENESS_HOURS = 24
CLOSED_SESSION_SCHEMA = f"{EMPLOYEE_KEY} string, begin_time timestamp_ntz, end_time timestamp_ntz, swipe_count bigint"
# Existing files may be in any order, so a catch-up run processes them all in one micro-batch.
UNLIMITED_TRIGGER = TriggerConfig(max_files=None)

_TIMELY = "timely_badge_swipe"
_LATEST_MINUTE = "latest timely minute"


def screen_swipes(
    change: Transaction, anonymous_swipes: DataFrame, lateness_hours: int
) -> None:
    """Append late or future-dated swipes to the quarantine table with a ``reason``, and forward the rest.

    A swipe is ``out_of_order`` if it was loaded on time but its file arrived after the watermark had passed it.
    """
    load_delay = col("loaded_at") - col("swipe_timestamp")
    event_minute = period_index("swipe_timestamp", MINUTE)
    latest_minute = change.progress(_LATEST_MINUTE) or 0
    quarantine_rules = [
        (
            load_delay.isNull() | (load_delay > interval(lateness_hours * HOUR)),
            "loaded_late",
        ),
        (load_delay < interval(0), "clock_ahead"),
        (
            event_minute < latest_minute - lateness_hours * HOUR // MINUTE,
            "out_of_order",
        ),
    ]
    flagged_swipes = anonymous_swipes.withColumn("reason", case_when(quarantine_rules))
    batch_dir = f"{_TIMELY}/{uuid4().hex}"
    change.append(QUARANTINE_TABLE, flagged_swipes.filter("reason IS NOT NULL"))
    flagged_swipes.filter("reason IS NULL").select(
        EMPLOYEE_KEY, "swipe_timestamp"
    ).write.parquet(f"{change.root}/next/{batch_dir}")
    plan_renames(change, _TIMELY, [(f"next/{batch_dir}", batch_dir)])
    batch_max_minute = (
        change.spark.read.parquet(f"{change.root}/next/{batch_dir}")
        .agg(F.max(event_minute))
        .first()[0]
    )
    change.record(_LATEST_MINUTE, max(latest_minute, batch_max_minute or 0))


def build_closed_sessions(
    on_time_swipes: DataFrame, gap_minutes: int, lateness_hours: int
) -> DataFrame:
    """Aggregate a stream of swipes into sessions, emitted once no on-time swipe can extend them.

    Swipes are partially aggregated by key and minute before the shuffle, so a hot key shuffles few rows.
    """
    # Treat wall-clock minutes as instants to avoid any time zone conversion.
    event_time = timestamp_seconds(period_index("swipe_timestamp", MINUTE) * MINUTE)
    # Subtract one second: Spark merges events exactly one gap apart, but here they belong to separate sessions.
    session_window = F.session_window("clock", f"{gap_minutes * MINUTE - 1} seconds")
    return (
        on_time_swipes.withColumn("clock", event_time)
        .withWatermark("clock", f"{lateness_hours} hours")
        .groupBy(EMPLOYEE_KEY, session_window)
        .agg(
            F.min("swipe_timestamp").alias("begin_time"),
            F.max("swipe_timestamp").alias("end_time"),
            count("*").alias("swipe_count"),
        )
        .drop("session_window")
    )


def _start_session_query(
    snapshot: TableSnapshot, pace: TriggerConfig, gap_minutes: int, lateness_hours: int
) -> StreamingQuery:
    reader = snapshot.spark.readStream.schema(
        f"{EMPLOYEE_KEY} string, swipe_timestamp timestamp_ntz"
    )
    sessions = build_closed_sessions(
        reader.parquet(f"{snapshot.root}/{_TIMELY}/*"), gap_minutes, lateness_hours
    )
    checkpoint_dir = f"{snapshot.root}/_streams/{CLOSED_SESSION_TABLE}"
    writer = sessions.writeStream.trigger(**pace.trigger).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.start(f"{snapshot.root}/{CLOSED_SESSION_TABLE}", "parquet", "append")


def read_closed_session_output(snapshot: TableSnapshot) -> DataFrame:
    """Return the union of closed sessions and quarantined swipe counts per key and timestamp."""
    sessions = snapshot.spark.read.schema(CLOSED_SESSION_SCHEMA).parquet(
        f"{snapshot.root}/{CLOSED_SESSION_TABLE}"
    )
    quarantine_counts = (
        snapshot.read(QUARANTINE_TABLE).groupBy(EMPLOYEE_KEY, "swipe_timestamp").count()
    )
    return sessions.selectExpr("'session' AS record_type", "*").union(
        quarantine_counts.selectExpr(
            "'set_aside'", EMPLOYEE_KEY, "swipe_timestamp", "swipe_timestamp", "count"
        )
    )


def stream_closed_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = UNLIMITED_TRIGGER,
    as_of: datetime = AS_OF,
    rules: SessionRules = REPORTING_RULES,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
) -> DataFrame:
    """Append each presence session exactly once when it closes, and quarantine late swipes.

    A swipe is on time if it was loaded within ``lateness_hours`` after its event time. A session closes once the latest
    on-time swipe across all keys is ``lateness_hours`` plus one session gap past its end. Consumers can read
    ``<output>/closed_badge_session`` as a table or as a stream.
    """
    swipes = anonymize(
        filter_to_session_window(
            SWIPES.read_stream(spark, input_dir, pace.max_files), as_of, rules
        )
    )
    warehouse = Warehouse(spark, output_dir)
    session_queries = []

    def forward_on_time_swipes() -> None:
        apply_pending_renames(warehouse, _TIMELY)
        if pace.interval and not session_queries:
            session_queries.append(
                _start_session_query(warehouse, pace, rules.gap_minutes, lateness_hours)
            )
        if session_queries and (error := session_queries[0].exception()):
            raise error

    process_batch = partial(screen_swipes, lateness_hours=lateness_hours)
    settings = f"window from {rules.window_start(as_of)}, gap {rules.gap_minutes}, {lateness_hours} hours of lateness"
    try:
        run_stream(
            swipes,
            warehouse,
            QUARANTINE_TABLE,
            process_batch,
            pace,
            settings,
            on_published=forward_on_time_swipes,
        )
        if not pace.interval:
            session_queries.append(
                _start_session_query(warehouse, pace, rules.gap_minutes, lateness_hours)
            )
            session_queries[0].awaitTermination()
    finally:
        for query in session_queries:
            query.stop()
    return read_closed_session_output(warehouse)
