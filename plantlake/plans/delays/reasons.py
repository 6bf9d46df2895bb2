"""Delay reason codes that technicians enter, correct and retract."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    row_number,
    trim,
    try_divide,
    upper,
    when,
)

from plantlake.functions.logic import case_when
from plantlake.operators.joins import join_lookup
from plantlake.operators.ranking import greatest_per_key
from plantlake.plans.delays.messages import (
    ARRIVAL_ORDER,
    DELAY_KEY,
    MESSAGE_COLUMNS,
    is_malformed_json,
    parse_json_payload,
    parse_reports,
    read_delays,
    get_rejected_messages,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.incremental import KeyedTable
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import DELAY_FEED
from plantlake.sources.warehouse import Transaction, TableSnapshot, Warehouse

REASON_CODES = (
    "EQUIPMENT",
    "MATERIAL",
    "STAFFING",
    "QUALITY",
    "AUTOMATION",
    "UTILITIES",
)
ENTRY_LOADS = build_load_windows(datetime(2026, 3, 15))
_ENTRY_LOG_TABLE = "delay_entry"


def parse_entries(feed: DataFrame) -> DataFrame:
    """Parse entry messages into ``delay_id``, ``reason_code`` (null for a retraction) and ``problem`` (null if valid)."""
    code = upper(trim("parsed.reason_code"))
    error_cases = [
        (is_malformed_json(col("parsed")), "malformed_payload"),
        (~code.isin(*REASON_CODES), "unknown_code"),
    ]
    return materialize(
        feed.filter("source_system = 'entry'")
        .withColumn("parsed", parse_json_payload("delay_id string, reason_code string"))
        .withColumns({"reason_code": code, "problem": case_when(error_cases)})
        .select(*MESSAGE_COLUMNS, "parsed.delay_id", "reason_code", "problem")
    )


def _get_latest_per_delay(entries: DataFrame) -> DataFrame:
    return greatest_per_key(
        entries.select("delay_id", "reason_code", *ARRIVAL_ORDER),
        ["delay_id"],
        ARRIVAL_ORDER,
    )


def get_latest_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry for each delay ID, including retractions."""
    return _get_latest_per_delay(entries.filter("problem IS NULL"))


def with_reasons(delays: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Add ``reason_code`` (null for an uncoded delay) and its ``entered_at`` timestamp."""
    codes = latest_entries.select(
        "delay_id", "reason_code", col("received_at").alias("entered_at")
    )
    return delays.join(codes, "delay_id", "left")


def read_delays_with_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the current delays from ``input_dir`` with their latest reason codes."""
    entries = parse_entries(DELAY_FEED.read(spark, input_dir))
    return with_reasons(
        read_delays(spark, input_dir), get_latest_valid_entries(entries)
    )


def _get_latest_per_delay_key(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, DELAY_KEY, ARRIVAL_ORDER)


# For each delay ID, holds the latest report from each source system and the latest valid entry (source "entry").
REASONS = KeyedTable("delay_reason", _get_latest_per_delay_key)


def merge_messages(txn: Transaction, messages: DataFrame) -> None:
    """Upsert new messages into the reasons table. A retraction is stored as a null code (soft delete).

    Reports and entries are stored as separate rows. An entry quarantined for referencing an unknown delay therefore
    takes effect once that delay is reported, and a corrected delay keeps its code.
    """
    entries = txn.append(_ENTRY_LOG_TABLE, parse_entries(messages))
    reports = parse_reports(messages).filter("problem IS NULL")
    updates = reports.select(
        *DELAY_KEY, "batch_id", "step", "delay_minutes", *ARRIVAL_ORDER
    ).unionByName(
        entries.filter("problem IS NULL").select(
            *DELAY_KEY, "reason_code", *ARRIVAL_ORDER
        ),
        allowMissingColumns=True,
    )
    REASONS.upsert(txn, _get_latest_per_delay_key(updates))


def get_coded_delays(delays_with_reasons: DataFrame) -> DataFrame:
    """Return the delays that have a reason code, in the schema of the coded delays table."""
    coded = delays_with_reasons.filter("reason_code IS NOT NULL")
    return coded.select(
        *DELAY_KEY, "batch_id", "step", "delay_minutes", "reason_code", "entered_at"
    )


def read_stored_reasons(snapshot: TableSnapshot) -> DataFrame:
    """Read the coded delays from a warehouse snapshot."""
    latest = REASONS.read(snapshot)
    is_entry = col("source_system") == "entry"
    return get_coded_delays(
        with_reasons(
            latest.filter(~is_entry).drop("reason_code"), latest.filter(is_entry)
        )
    )


def read_quarantined_entries(snapshot: TableSnapshot) -> DataFrame:
    """Read the stored entries that are invalid or reference an unknown delay, with the rejection ``reason``."""
    entries = snapshot.read(_ENTRY_LOG_TABLE)
    reports = snapshot.read(REASONS.stored_name).filter("source_system != 'entry'")
    joined = join_lookup(
        entries,
        reports.select("delay_id", lit(True).alias("known")).distinct(),
        "delay_id",
    )
    return get_rejected_messages(
        joined.withColumn(
            "problem", coalesce("problem", when(isnull("known"), "unknown_delay"))
        )
    )


def build_reason_pareto(delays_with_reasons: DataFrame) -> DataFrame:
    """Rank each step's reasons by minutes lost and compute their shares. Delays without a code count as ``UNCODED``."""
    step_window = Window.partitionBy("step")
    rank_window = step_window.orderBy(desc("total_minutes"), "reason_code")
    step_total = F.sum("total_minutes").over(step_window)
    return (
        delays_with_reasons.fillna({"reason_code": "UNCODED"})
        .groupBy("step", "reason_code")
        .agg(
            count("*").alias("delay_count"),
            count_distinct("batch_id").alias("lot_count"),
            F.sum("delay_minutes").alias("total_minutes"),
        )
        .withColumns(
            {
                "reason_rank": row_number().over(rank_window),
                "share": try_divide("total_minutes", step_total),
                "cumulative_share": try_divide(
                    F.sum("total_minutes").over(rank_window), step_total
                ),
            }
        )
    )


def delay_reason_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = ENTRY_LOADS,
) -> DataFrame:
    """Upsert the pending loads of entries, windowed by ``received_at``, into the coded delays table."""
    feed = DELAY_FEED.read(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    apply_loads(
        warehouse,
        "delay reasons",
        loads,
        lambda txn, load: merge_messages(
            txn, feed.filter(load.contains("received_at"))
        ),
    )
    return read_stored_reasons(warehouse)


def delay_reason_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank delay reasons by the minutes lost at each step."""
    return build_reason_pareto(read_delays_with_reasons(spark, input_dir))
