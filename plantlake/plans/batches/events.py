"""Automation log normalization: filter events and map campaign and double-lot ids to individual lot ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    right,
    substring,
    substring_index,
    upper,
)

from plantlake.functions.clock import timestamp_literal
from plantlake.functions.logic import case_when
from plantlake.functions.patterns import matches_any
from plantlake.functions.text import before
from plantlake.sources.tables import EVENT_LOG
from plantlake.sources.warehouse import Warehouse

WINDOW_START = datetime(2026, 1, 1)
NORMALIZED_TABLE = "batch_event_normalized"


@dataclass(frozen=True)
class LotRewrite:
    """A rule that rewrites an event's batch id to the lot id ``<id prefix><letter><serial>``.

    It applies when the batch id and action path match their patterns and, if ``descriptions`` is set, the
    description matches one of them. The serial is the id's trailing digits, or its last ``serial_length``
    characters if set.
    """

    letter: str
    batch_id: str
    action_path: str
    descriptions: tuple[str, ...] = ()
    kept_characters: int = 8
    serial_length: int | None = None

    def applies(self) -> Column:
        """Return whether a raw event matches this rule."""
        matches = matches_any("batch_id", [self.batch_id]) & matches_any(
            "action_path", [self.action_path]
        )
        return (
            matches_any("event_description", self.descriptions) & matches
            if self.descriptions
            else matches
        )

    def lot_id(self) -> Column:
        """Build the rewritten lot id for a matching event."""
        if self.serial_length is None:
            serial = regexp_extract("batch_id", r"[0-9]+\z", 0)
        else:
            serial = right("batch_id", lit(self.serial_length))
        return concat(
            substring("batch_id", 1, self.kept_characters), lit(self.letter), serial
        )


# First match wins: the two lots of a campaign, then changeover prompts logged under an A lot that belong to its B lot.
LOT_REWRITES = (
    LotRewrite("B", "BATCH_CAMPAIGN_%", "%:1-2\\%"),
    LotRewrite("A", "BATCH_CAMPAIGN_%", "%:1-1\\%"),
    LotRewrite(
        "B",
        "BATCH_A_%",
        "%PROCESS_STAGE_C_HARVEST%",
        ("PROMPT_INTER_LOT_RINSE_SELECT%", "PROMPT_PLATFORM_CLEAR_BEFORE_CLOSE%"),
    ),
)


def normalize_events(
    log: DataFrame,
    window_start: datetime = WINDOW_START,
    rewrites: Sequence[LotRewrite] = LOT_REWRITES,
) -> DataFrame:
    """Filter to in-window events with a valid equipment unit and a numbered phase instance, then apply lot rewrites.

    ``raw_batch_id`` and ``rewrite_rule`` (the matching rule's 1-based index, or 0 if none) provide an audit trail.
    """
    valid_events = log.filter(
        (col("event_time") >= timestamp_literal(window_start))
        & reduce(
            or_, (col("action_path").endswith(f"{digit}\\") for digit in range(1, 10))
        )
        & ~col("equipment_unit").startswith("NULL")
    )
    conditions = [rule.applies() for rule in rewrites]
    lot_ids = [rule.lot_id() for rule in rewrites]
    return valid_events.select(
        case_when(zip(conditions, lot_ids), col("batch_id")).alias("batch_id"),
        col("batch_id").alias("raw_batch_id"),
        case_when(zip(conditions, count(1)), 0).alias("rewrite_rule"),
        "event_time",
        "event_description",
        "action_path",
        "equipment_unit",
    )


def read_events(
    spark: SparkSession,
    input_dir: str,
    window_start: datetime = WINDOW_START,
    rewrites: Sequence[LotRewrite] = LOT_REWRITES,
    ignore_case: bool = False,
) -> DataFrame:
    """Read and normalize the event log in ``input_dir``.

    ``ignore_case`` upper-cases all string columns first, for logs exported from a case-insensitive database.
    """
    log = EVENT_LOG.read(spark, input_dir)
    if ignore_case:
        log = log.withColumns(
            {
                name: upper(name)
                for name, data_type in log.dtypes
                if data_type == "string"
            }
        )
    return normalize_events(log, window_start, rewrites)


def filter_events_with_batch_id(events: DataFrame) -> DataFrame:
    """Keep normalized events that have a batch id. Filtering on the raw id enables predicate pushdown."""
    return events.filter("raw_batch_id IS NOT NULL")


def with_event_pattern(events: DataFrame) -> DataFrame:
    """Add the ``recipe``, ``phase`` and ``event_code`` columns that classify each normalized event."""
    last_segment = before(substring_index("action_path", "\\", -2), "\\")
    return events.withColumns(
        {
            "recipe": before("action_path", "\\"),
            "phase": before(last_segment, ":"),
            "event_code": before("event_description", " "),
        }
    )


def batch_events_normalized(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_start: datetime = WINDOW_START,
    rewrites: Sequence[LotRewrite] = LOT_REWRITES,
    ignore_case: bool = False,
) -> DataFrame:
    """Publish the filtered automation log with lot ids and an audit trail of the rewrites."""
    events = read_events(spark, input_dir, window_start, rewrites, ignore_case)
    return Warehouse(spark, output_dir).publish(NORMALIZED_TABLE, events)
