"""Streaming jobs that build sessions, path segments and door traffic from the live swipe feed."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    lower,
    sha2,
    to_date,
    unhex,
)

from plantlake.config import AS_OF
from plantlake.functions.clock import (
    HOUR,
    interval,
    rounded_hours,
    seconds_between,
    truncate_time,
)
from plantlake.functions.text import is_blank
from plantlake.operators.joins import semi_join_keys
from plantlake.operators.sessions import earliest_mergeable_end, merge_spans, sessionize
from plantlake.plans.badges.doors import build_door_lookup
from plantlake.plans.badges.paths import (
    CARD_KEY,
    MAX_SEGMENT_HOURS,
    SWIPE_ORDER,
    build_movements,
    with_coordinates,
)
from plantlake.plans.badges.sessions import (
    REPORTING_RULES,
    SessionRules,
    flag_sessions,
    filter_to_session_window,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize
from plantlake.sources.checkpoints import materialize
from plantlake.sources.incremental import DailyTable, collect_distinct_days
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES
from plantlake.sources.warehouse import Transaction, Warehouse
from plantlake.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

SESSION_TABLE = "live_badge_session"
SEGMENT_TABLE = "live_path_segment"
TRAFFIC_TABLE = "live_door_traffic"


def _with_binary_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(EMPLOYEE_KEY, unhex(EMPLOYEE_KEY))


def _with_hex_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(EMPLOYEE_KEY, F.hex(EMPLOYEE_KEY))


def _compact_segments(segments: DataFrame) -> DataFrame:
    """Add ``origin_date`` and drop the coordinates and duration, which can be derived from doors and timestamps."""
    endpoint_cols = (
        f"{endpoint}_{suffix}"
        for endpoint in ("origin", "end")
        for suffix in ("badge_time", "door_name")
    )
    return segments.select(
        *CARD_KEY, *endpoint_cols, to_date("origin_badge_time").alias("origin_date")
    )


def _expand_segments(bare_segments: DataFrame, doors: DataFrame) -> DataFrame:
    suffixes = ("badge_time", "door_name", "latitude", "longitude")
    return with_coordinates(_with_hex_key(bare_segments), doors).select(
        *CARD_KEY,
        *(
            f"{endpoint}_{suffix}"
            for endpoint in ("origin", "end")
            for suffix in suffixes
        ),
        rounded_hours(seconds_between("origin_badge_time", "end_badge_time")).alias(
            "duration_hours"
        ),
        "has_coordinates",
        "origin_date",
    )


_SESSIONS = DailyTable(SESSION_TABLE, "end_session_time")
_SEGMENTS = DailyTable(
    SEGMENT_TABLE,
    "origin_date",
    (*CARD_KEY, "origin_badge_time"),
    lambda rows: _compact_segments(_with_binary_key(rows)),
)
_TRAFFIC = DailyTable(TRAFFIC_TABLE, "hour_start")
_CARD_SWIPES = DailyTable(
    "live_card_swipe",
    "swipe_date",
    (*CARD_KEY, *SWIPE_ORDER),
    _with_binary_key,
    _with_hex_key,
)
_COUNTED_SWIPES = DailyTable(
    "live_counted_swipe",
    "swipe_timestamp",
    order=("id_digest", "swipe_timestamp"),
    pack=lambda rows: rows.withColumn("id_digest", unhex("id_digest")),
    unpack=lambda rows: rows.withColumn("id_digest", lower(F.hex("id_digest"))),
    distinct=True,
)
_TRAFFIC_KEY = ("hour_start", "door_name_pattern")


def update_sessions(
    txn: Transaction,
    anonymized_swipes: DataFrame,
    rules: SessionRules = REPORTING_RULES,
) -> None:
    """Merge new swipes with stored sessions that have the same key and are within the session gap."""

    def spans_to_sessions(spans: DataFrame) -> DataFrame:
        return flag_sessions(spans, rules).select(
            EMPLOYEE_KEY,
            "begin_session_time",
            "end_session_time",
            "swipe_count",
            "duration_seconds",
            "data_quality_flag",
        )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        spans = sessions.selectExpr(
            EMPLOYEE_KEY,
            "begin_session_time AS first_time",
            "end_session_time AS last_time",
            "swipe_count AS event_count",
            "'' AS first_label",
            "'' AS last_label",
        )
        return spans_to_sessions(merge_spans(spans, [EMPLOYEE_KEY], rules.gap_minutes))

    new_sessions = materialize(
        spans_to_sessions(
            sessionize(
                anonymized_swipes, [EMPLOYEE_KEY], "swipe_timestamp", rules.gap_minutes
            )
        )
    )
    days = _SESSIONS.days_since(
        txn,
        new_sessions,
        earliest_mergeable_end("begin_session_time", rules.gap_minutes),
    )
    affected_keys = new_sessions.select(EMPLOYEE_KEY)
    updated_sessions = (
        merge_sessions(
            semi_join_keys(txn.read(SESSION_TABLE, days), affected_keys).unionByName(
                new_sessions
            )
        )
        if days
        else new_sessions
    )
    _SESSIONS.replace_keys(txn, days, affected_keys, updated_sessions)


def _get_segment_table(
    swipes: DataFrame, locations: DataFrame, max_rows: int
) -> DailyTable:
    """Return the segment table configured to load up to ``max_rows`` compact segments built from ``swipes``."""
    return replace(
        _SEGMENTS,
        unpack=partial(_expand_segments, doors=build_door_lookup(swipes, locations)),
        load_size=max_rows,
    )


def update_segments(
    txn: Transaction, anonymized_swipes: DataFrame, locations: DataFrame
) -> None:
    """Store new swipes and rebuild segments for the affected cards and dates only.

    A swipe can only start, end or split movements that began in the twelve hours up to it, and a movement
    always ends on the day it began or the next day.
    """
    # Sort by card because keys only compress in shuffles when a card's swipes are adjacent.
    new_swipes = materialize(
        _with_binary_key(anonymized_swipes).sortWithinPartitions(
            *CARD_KEY, *SWIPE_ORDER
        )
    )
    stored_swipes = _CARD_SWIPES.merge(txn, new_swipes)
    if not txn.has(SEGMENT_TABLE):
        swipe_count = stored_swipes.count()
        _get_segment_table(stored_swipes, locations, swipe_count).merge(
            txn, _compact_segments(build_movements(new_swipes, swipe_count))
        )
        return

    earliest_date = to_date(col("swipe_timestamp") - interval(MAX_SEGMENT_HOURS * HOUR))
    affected_date = explode(array(earliest_date, "swipe_date")).alias("origin_date")
    affected_keys = materialize(new_swipes.select(*CARD_KEY, affected_date).distinct())
    lookup_keys = affected_keys.select(
        *CARD_KEY,
        explode(array("origin_date", date_add("origin_date", 1))).alias("swipe_date"),
    )
    candidate_swipes = txn.read(
        _CARD_SWIPES.name, collect_distinct_days(lookup_keys, "swipe_date")
    )
    matched_swipes = materialize(
        semi_join_keys(_with_binary_key(candidate_swipes), lookup_keys)
    )
    swipe_count = matched_swipes.count()
    rebuilt_segments = semi_join_keys(
        _compact_segments(build_movements(matched_swipes, swipe_count)), affected_keys
    )
    _get_segment_table(candidate_swipes, locations, swipe_count).replace_keys(
        txn,
        collect_distinct_days(affected_keys, "origin_date"),
        affected_keys,
        rebuilt_segments,
    )


def _hash_employee_ids(swipes: DataFrame) -> DataFrame:
    return swipes.select(
        "swipe_timestamp",
        "card_number",
        "door_name",
        # Hash the raw, unnormalized ID so that swipes can be deduplicated without storing it.
        sha2("employee_id", 256).alias("id_digest"),
        is_blank("employee_id").alias("is_guest"),
    )


def update_traffic(txn: Transaction, swipes: DataFrame, locations: DataFrame) -> None:
    """Deduplicate and store new swipes, then recompute hourly traffic for the affected days."""
    # Re-read the swipes instead of checkpointing them, because their hashes don't compress in arrival order.
    deduped_swipes = _COUNTED_SWIPES.merge(txn, _COUNTED_SWIPES.pack(swipes))
    door_counts = deduped_swipes.groupBy(
        truncate_time("swipe_timestamp", HOUR).alias("hour_start"), "door_name"
    ).agg(count("*").alias("swipe_count"), count_if("is_guest").alias("guest_swipes"))
    enriched_counts = door_counts.join(
        build_door_lookup(deduped_swipes, locations), "door_name", "left"
    )
    traffic = enriched_counts.groupBy(*_TRAFFIC_KEY).agg(
        *(F.sum(name).alias(name) for name in ("swipe_count", "guest_swipes"))
    )
    _TRAFFIC.revise(
        txn, collect_distinct_days(deduped_swipes, "swipe_timestamp"), traffic
    )


def stream_badge_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    as_of: datetime = AS_OF,
    rules: SessionRules = REPORTING_RULES,
) -> DataFrame:
    """Maintain presence sessions, including open and single-swipe ones. ``as_of`` determines the window start."""
    swipes = anonymize(
        filter_to_session_window(
            SWIPES.read_stream(spark, input_dir, pace.max_files), as_of, rules
        )
    )
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        swipes.select(EMPLOYEE_KEY, "swipe_timestamp"),
        warehouse,
        SESSION_TABLE,
        lambda txn, rows: update_sessions(txn, rows, rules),
        pace,
        settings=f"window from {rules.window_start(as_of)}, {rules}",
    )
    return warehouse.read(SESSION_TABLE)


def stream_path_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain movement segments, rebuilding them when a late swipe falls between two existing swipes."""
    swipes = anonymize(SWIPES.read_stream(spark, input_dir, pace.max_files)).select(
        *CARD_KEY, *SWIPE_ORDER, "swipe_date"
    )
    locations = DOOR_LOCATIONS.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        swipes,
        warehouse,
        SEGMENT_TABLE,
        lambda txn, rows: update_segments(txn, rows, locations),
        pace,
    )
    return warehouse.read(SEGMENT_TABLE).drop("origin_date")


def stream_door_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain hourly traffic per mapped access point, deduplicating redelivered swipes."""
    valid_swipes = SWIPES.read_stream(spark, input_dir, pace.max_files).filter(
        "swipe_timestamp IS NOT NULL"
    )
    locations = DOOR_LOCATIONS.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)

    def process_batch(txn: Transaction, swipes: DataFrame) -> None:
        # Hash inside the micro-batch so that passes that only count swipes skip the hashing.
        update_traffic(txn, _hash_employee_ids(swipes), locations)

    run_stream(
        valid_swipes.drop("loaded_at"), warehouse, TRAFFIC_TABLE, process_batch, pace
    )
    return warehouse.read(TRAFFIC_TABLE)
