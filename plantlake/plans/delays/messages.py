"""Parse, validate and unify delay reports from the shop-floor and work-order (ERP) systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    split,
    struct,
    translate,
    trim,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.types import StructType

from plantlake.functions.clock import ORIGIN, timestamp_literal
from plantlake.functions.logic import case_when
from plantlake.functions.text import null_if_empty, parse_number, parse_timestamp
from plantlake.operators.ranking import greatest_per_key
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DELAY_FEED
from plantlake.sources.warehouse import Warehouse

DELAY_KEY = ("source_system", "delay_id")
DELAY_STEPS = ("STAGE_A", "STAGE_B", "STAGE_C")
ARRIVAL_ORDER = ("received_at", "message_id")
MESSAGE_COLUMNS = ("message_id", "source_system", "received_at", "payload")

FLOOR_SCHEMA = "delay_id string, batch_id string, step string, delay_start string, delay_minutes bigint, note string"
ERP_SCHEMA = "work_order string, lot string, operation string, reported_at string, lost_hours string, note string"


def parse_json_payload(schema: str) -> Column:
    """Parse the JSON payload into a struct with the given schema, capturing corrupt records in ``unreadable``."""
    options = {"columnNameOfCorruptRecord": "unreadable", "allowSingleQuotes": "false"}
    return from_json("payload", f"{schema}, unreadable string", options)


def is_malformed_json(parsed: Column) -> Column:
    """Return true unless the payload parsed by ``parse_json_payload`` is exactly one object matching its schema."""
    # from_json stops after the first object, so trailing content must be checked separately.
    value_count = json_array_length(concat(lit("["), "payload", lit("]")))
    is_single_object = value_count.eqNullSafe(1) & col("payload").rlike(r"\}\s*\z")
    return parsed.isNull() | parsed["unreadable"].isNotNull() | ~is_single_object


def _parse_floor_reports(feed: DataFrame) -> DataFrame:
    return (
        feed.filter("source_system = 'floor'")
        .withColumn("parsed", parse_json_payload(FLOOR_SCHEMA))
        .select(
            *MESSAGE_COLUMNS,
            is_malformed_json(col("parsed")).alias("malformed"),
            "parsed.delay_id",
            "parsed.batch_id",
            "parsed.step",
            parse_timestamp("parsed.delay_start", with_seconds=True).alias(
                "delay_start"
            ),
            "parsed.delay_minutes",
            "parsed.note",
        )
    )


def _parse_delimited_payload(schema: str) -> Column:
    """Parse an unquoted, pipe-delimited payload into a struct, or null if the field count doesn't match the schema."""
    fields = split("payload", r"\|")
    struct_type = StructType.fromDDL(schema)
    raw_struct = struct(*(fields[index] for index in range(len(struct_type))))
    return when(array_size(fields) == len(struct_type), raw_struct.cast(struct_type))


def _parse_erp_reports(feed: DataFrame) -> DataFrame:
    """Parse ERP work orders, converting their end time and hours to the start time and minutes used elsewhere."""
    delay_minutes = F.round(
        parse_number("parsed.lost_hours", "decimal(34,20)") * 60
    ).cast("long")
    delay_start = try_subtract(
        parse_timestamp("parsed.reported_at", with_seconds=True),
        delay_minutes.try_cast("interval minute"),
    )
    return (
        feed.filter("source_system = 'erp'")
        .withColumn("parsed", _parse_delimited_payload(ERP_SCHEMA))
        .select(
            *MESSAGE_COLUMNS,
            col("parsed").isNull().alias("malformed"),
            col("parsed.work_order").alias("delay_id"),
            col("parsed.lot").alias("batch_id"),
            col("parsed.operation").alias("step"),
            delay_start.alias("delay_start"),
            delay_minutes.alias("delay_minutes"),
            "parsed.note",
        )
    )


def parse_reports(feed: DataFrame) -> DataFrame:
    """Parse floor and ERP messages into a common schema, with the first validation error, if any, in ``problem``."""
    normalized_columns = {
        "delay_id": null_if_empty("delay_id"),
        "batch_id": null_if_empty(upper(trim("batch_id"))),
        "step": translate(upper("step"), " ", "_"),
        "note": null_if_empty("note"),
    }
    validation_rules = [
        (col("malformed"), "malformed_payload"),
        (col("delay_id").isNull(), "missing_delay_id"),
        (col("batch_id").isNull(), "missing_lot"),
        (col("step").isNull() | ~col("step").isin(*DELAY_STEPS), "unknown_step"),
        (col("delay_minutes").isNull() | (col("delay_minutes") < 0), "bad_length"),
        (
            col("delay_start").isNull()
            | (col("delay_start") < timestamp_literal(ORIGIN)),
            "bad_time",
        ),
    ]
    reports = (
        _parse_floor_reports(feed)
        .unionByName(_parse_erp_reports(feed))
        .withColumns(normalized_columns)
    )
    # Materialize to block predicate pushdown on ``problem``, which would re-parse each payload once per check.
    return materialize(
        reports.withColumn("problem", case_when(validation_rules)).drop("malformed")
    )


def get_current_delays(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each delay, so corrections supersede earlier reports."""
    latest = greatest_per_key(
        reports.filter("problem IS NULL"), DELAY_KEY, ARRIVAL_ORDER
    )
    return latest.select(
        *DELAY_KEY,
        "batch_id",
        "step",
        "delay_start",
        "delay_minutes",
        "note",
        "message_id",
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with the validation error as ``reason``."""
    return messages.filter("problem IS NOT NULL").select(
        *MESSAGE_COLUMNS, col("problem").alias("reason")
    )


def read_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the delay feed from ``input_dir`` and return the current version of each delay."""
    return get_current_delays(parse_reports(DELAY_FEED.read(spark, input_dir)))


def delay_unification(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both systems' delay reports to one validated table and quarantine invalid messages."""
    reports = parse_reports(DELAY_FEED.read(spark, input_dir))
    with Warehouse(spark, output_dir).change() as transaction:
        transaction.replace("delay_report_quarantine", get_rejected_messages(reports))
        return transaction.replace("delay_unification", get_current_delays(reports))
