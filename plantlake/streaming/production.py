"""Streaming jobs that track batch progress and match delay reports to equipment holds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from plantlake.functions.clock import MINUTE, interval, seconds_between, period_index
from plantlake.functions.logic import case_when
from plantlake.plans.batches.events import normalize_events, filter_events_with_batch_id
from plantlake.plans.batches.milestones import (
    combine_milestones,
    extract_milestones,
    last,
)
from plantlake.plans.batches.rules import select_milestones
from plantlake.plans.delays.messages import (
    DELAY_KEY,
    DELAY_STEPS,
    MESSAGE_COLUMNS,
    parse_reports,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.incremental import DailyTable, KeyedTable, collect_distinct_days
from plantlake.sources.tables import DELAY_FEED, EVENT_LOG
from plantlake.sources.warehouse import Transaction, Warehouse
from plantlake.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

MATCH_TABLE = "live_delay_hold_match"
_MATCHES = DailyTable(MATCH_TABLE, "delay_start")
_REPORTS = DailyTable("live_delay_report", "delay_start")
_HOLDS = DailyTable("live_equipment_hold", "hold_time")

# A hold confirms a delay if it occurs within this many seconds before or after the delay starts.
MATCH_WINDOW_SECONDS = 30 * MINUTE

# Maps each milestone to the state a batch enters on reaching it, in process order.
_PROGRESS_BY_MILESTONE = {
    "stage_a_process_start": "STAGE_A",
    "stage_a_transfer_end": "A_TO_B",
    "stage_b_process_start": "STAGE_B",
    "stage_b_send_end": "B_TO_C",
    "stage_c_separation_start": "STAGE_C",
    "stage_c_weighing_end": "DONE",
}
_GOLD_COLUMNS = ("process_start_time", *_PROGRESS_BY_MILESTONE, "batch_volume_liters")
_BOARD_MILESTONES = (*select_milestones(_GOLD_COLUMNS), last("last_event_time"))
_REPORT_COLUMNS = (*DELAY_KEY, "batch_id", "step", "delay_start")


def _select_board_columns(batches: DataFrame) -> DataFrame:
    progress_cases = (
        (col(milestone).isNotNull(), state)
        for milestone, state in reversed(_PROGRESS_BY_MILESTONE.items())
    )
    progress = case_when(progress_cases, "NOT_STARTED").alias("progress")
    return batches.select(
        "batch_id", *_GOLD_COLUMNS, "raw_event_count", "last_event_time", progress
    )


BOARD = KeyedTable(
    "live_batch_board",
    lambda df: _select_board_columns(combine_milestones(df, _BOARD_MILESTONES)),
)


def build_batch_board(events: DataFrame) -> DataFrame:
    """Compute each batch's milestones and progress state from normalized events."""
    return _select_board_columns(
        extract_milestones(filter_events_with_batch_id(events), _BOARD_MILESTONES)
    )


def update_board(change: Transaction, events: DataFrame) -> None:
    """Upsert the board rows for batches that have new events."""
    BOARD.upsert(change, build_batch_board(events))


def extract_equipment_holds(events: DataFrame) -> DataFrame:
    """Return ``batch_id``, ``step`` and ``hold_time`` for each hold, with one row per step in its action path."""
    return (
        events.filter(col("event_description").startswith("STATE_HELD"))
        .withColumn("step", explode(lit(list(DELAY_STEPS))))
        .filter(col("action_path").contains(col("step")))
        .select("batch_id", "step", col("event_time").alias("hold_time"))
    )


def _join_within_window(reports: DataFrame, holds: DataFrame, how: str) -> DataFrame:
    """Range join reports to holds on batch, step and time. Time buckets avoid a cross product within a busy batch."""
    window_start = col("hold_time") - interval(MATCH_WINDOW_SECONDS)
    window_end = col("hold_time") + interval(MATCH_WINDOW_SECONDS)
    time_buckets = array(
        period_index(window_start, 2 * MATCH_WINDOW_SECONDS),
        period_index(window_end, 2 * MATCH_WINDOW_SECONDS),
    )
    bucketed_holds = holds.toDF("held_batch", "held_step", "hold_time").withColumn(
        "slot", explode(time_buckets)
    )
    join_conditions = [
        col("batch_id") == col("held_batch"),
        col("step") == col("held_step"),
        period_index("delay_start", 2 * MATCH_WINDOW_SECONDS) == col("slot"),
        col("delay_start").between(window_start, window_end),
    ]
    return reports.join(bucketed_holds, join_conditions, how)


def match_holds(reports: DataFrame, holds: DataFrame) -> DataFrame:
    """Return one row per report and distinct matching hold time. Unmatched reports get a null ``hold_time``."""
    offset = seconds_between("delay_start", "hold_time").alias("offset_seconds")
    return (
        _join_within_window(reports, holds, "left")
        .select("message_id", "hold_time", *_REPORT_COLUMNS, offset)
        .distinct()
    )


def _collect_match_window_days(df: DataFrame, time_col: str) -> set[str]:
    return collect_distinct_days(
        df,
        col(time_col) - interval(MATCH_WINDOW_SECONDS),
        col(time_col) + interval(MATCH_WINDOW_SECONDS),
    )


def update_matches(change: Transaction, arrivals: DataFrame) -> None:
    """Store new reports and holds, then recompute matches for reports that are new or within a new hold's window."""
    arrivals = materialize(arrivals)
    valid_reports = parse_reports(arrivals.select(*MESSAGE_COLUMNS)).filter(
        "problem IS NULL"
    )
    new_reports = valid_reports.select("message_id", *_REPORT_COLUMNS)
    new_holds = arrivals.select("batch_id", "step", "hold_time").dropna()
    _REPORTS.merge(change, new_reports, DataFrame.distinct)
    _HOLDS.merge(change, new_holds, DataFrame.distinct)

    reports = change.read(
        _REPORTS.name, _collect_match_window_days(new_holds, "hold_time")
    )
    affected_reports = materialize(
        new_reports.unionByName(
            _join_within_window(reports, new_holds.distinct(), "left_semi")
        ).distinct()
    )
    holds = change.read(
        _HOLDS.name, _collect_match_window_days(affected_reports, "delay_start")
    )
    matches = match_holds(affected_reports, holds)
    _MATCHES.replace_keys(
        change,
        collect_distinct_days(affected_reports, "delay_start"),
        affected_reports.select("message_id"),
        matches,
    )


def stream_batch_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the batch progress board from the event stream. Late events still update a batch's milestones."""
    events = normalize_events(EVENT_LOG.read_stream(spark, input_dir, pace.max_files))
    warehouse = Warehouse(spark, output_dir)
    run_stream(events, warehouse, BOARD.name, update_board, pace)
    return BOARD.read(warehouse)


def stream_delay_hold_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Match delay reports to equipment holds regardless of arrival order, retaining unconfirmed delays."""
    holds = extract_equipment_holds(
        normalize_events(EVENT_LOG.read_stream(spark, input_dir, pace.max_files))
    )
    messages = DELAY_FEED.read_stream(spark, input_dir, pace.max_files)
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        messages.unionByName(holds, allowMissingColumns=True),
        warehouse,
        MATCH_TABLE,
        update_matches,
        pace,
    )
    return warehouse.read(MATCH_TABLE)
