"""Table-driven milestone rules, which let process owners add milestones without a code change.

Each rule has a milestone name, a pick (``first`` or ``last`` matching event), and patterns for the event's
description, path and equipment unit. See ``plantlake.functions.stored_patterns`` for the pattern syntax.
"""

from collections import defaultdict
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    stack,
    struct,
    to_json,
    transform,
    xxhash64,
)

from plantlake.functions.stored_patterns import like_to_regex, literal_parts
from plantlake.operators.checks import require_empty
from plantlake.operators.joins import join_lookup
from plantlake.operators.pattern_lookup import matching_patterns
from plantlake.plans.batches.events import (
    WINDOW_START,
    filter_events_with_batch_id,
    read_events,
)
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import RawTable
from plantlake.sources.warehouse import Warehouse

RULES_TABLE = RawTable(
    "milestone_rule",
    "milestone string, pick string, description_pattern string, path_pattern string, unit_pattern string",
)
# Default rules, used until a plant supplies its own.
SEED_RULES = (
    ("first_hold", "first", "STATE[_-]HELD%", "%STAGE[_][A-C]%", "%"),
    ("last_alarm", "last", "%ALARM[_]%raised", "%", "%-[^S]___[1-9]"),
    ("cleaning_end", "last", "STATE_COMPLETE%", "%[_]CIP[_]%", "%SKID[12]"),
    ("cleaning_end", "last", "%", "%CIP_RELEASE%:1-[1-2]\\%", "%"),
)
# Up to this many rules are inlined as scan predicates. Larger rule sets use an index join, with the same result.
MAX_INLINE_RULES = 100

_PATTERN_COLUMN_BY_FIELD = {
    "action_path": "path_pattern",
    "equipment_unit": "unit_pattern",
    "event_description": "description_pattern",
}


def validate_rules(rules: DataFrame) -> None:
    """Raise unless every milestone has a name and all its rules share the same pick, ``first`` or ``last``."""
    pick_checks = rules.groupBy("milestone").agg(
        expr("every(pick <=> 'first') OR every(pick <=> 'last') AS is_clear")
    )
    require_empty(
        pick_checks.filter("milestone IS NULL OR NOT is_clear"),
        "milestones without a name or without one pick",
    )


def _matches_pattern(column: str, regex: str, literals: list[str]) -> Column:
    """Match ``regex``, first rejecting most events with cheap checks for the prefix and the longest other literal."""
    longest_literal = max(literals[1:], key=len, default="")
    return (
        col(column).startswith(literals[0])
        & col(column).contains(longest_literal)
        & col(column).rlike(regex)
    )


def _match_rules_by_scan(events: DataFrame, rules: DataFrame) -> DataFrame:
    parsed_patterns = [
        struct(like_to_regex(pattern_col), literal_parts(pattern_col))
        for pattern_col in _PATTERN_COLUMN_BY_FIELD.values()
    ]
    conditions = defaultdict(list)
    for milestone, pick, *patterns in rules.select(
        "milestone", "pick", *parsed_patterns
    ).collect():
        predicates = [
            _matches_pattern(field, *pattern)
            for field, pattern in zip(_PATTERN_COLUMN_BY_FIELD, patterns)
        ]
        conditions[milestone, pick].append(reduce(and_, predicates))
    stack_args = [
        arg
        for key, predicates in conditions.items()
        for arg in (*map(lit, key), reduce(or_, predicates))
    ]
    match_results = stack(lit(len(conditions)), *stack_args).alias(
        "milestone", "pick", "matches"
    )
    return events.select("batch_id", "event_time", match_results).filter("matches")


def _match_rules_by_index(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each distinct path, unit and description once, then intersect the three sets of matching rules."""
    entry = col("_entry")
    rule_key = struct(
        entry["milestone"].alias("milestone"),
        entry["pick"].alias("pick"),
        xxhash64(to_json(entry)),
    )
    events = events.select("batch_id", "event_time", *_PATTERN_COLUMN_BY_FIELD)
    for field, pattern_col in _PATTERN_COLUMN_BY_FIELD.items():
        matches = matching_patterns(
            events.select(field).distinct(),
            field,
            rules,
            pattern_col,
            bracket_classes=True,
        )
        joined = join_lookup(
            events,
            matches.groupBy(field).agg(collect_set(rule_key).alias("fitting")),
            field,
            "inner",
        )
        remaining_rules = (
            array_intersect("rules", "fitting")
            if "rules" in events.columns
            else col("fitting")
        )
        events = materialize(
            joined.withColumn("rules", remaining_rules)
            .filter("size(rules) > 0")
            .drop(field, "fitting")
        )
    milestones = array_distinct(
        transform("rules", lambda rule: struct(rule["milestone"], rule["pick"]))
    )
    return events.select(
        "batch_id", "event_time", inline(milestones).alias("milestone", "pick")
    )


def extract_rule_milestones(
    events: DataFrame, rules: DataFrame, rules_in_plan: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return the first or last event time and the match count for each batch and milestone with a matching event.

    An event matches a rule if it matches all three patterns, and counts once per milestone even if several rules match.
    A rule with a null pattern matches nothing.
    """
    validate_rules(rules)
    complete_rules = rules.select(
        "milestone", "pick", *_PATTERN_COLUMN_BY_FIELD.values()
    ).dropna()
    match_rules = (
        _match_rules_by_scan
        if 0 < complete_rules.count() <= rules_in_plan
        else _match_rules_by_index
    )
    milestone_time = expr("if(pick = 'first', min(event_time), max(event_time))").alias(
        "milestone_time"
    )
    grouped_matches = match_rules(
        filter_events_with_batch_id(events), complete_rules
    ).groupBy("batch_id", "milestone", "pick")
    return grouped_matches.agg(milestone_time, count("*").alias("match_count")).drop(
        "pick"
    )


def stored_rule_milestones(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_start: datetime = WINDOW_START,
) -> DataFrame:
    """Extract the milestones defined in the stored rule table, supporting equipment patterns and bracket classes.

    If ``input_dir`` contains ``milestone_rule.parquet``, its rules are validated and replace the rule table in
    ``output_dir``. Otherwise the existing table is used, initialized from ``SEED_RULES`` on the first run.
    """
    warehouse = Warehouse(spark, output_dir)
    input_rules = RULES_TABLE.read_if_present(spark, input_dir)
    if input_rules.inputFiles():
        RULES_TABLE.require_declared_schema(spark, input_dir)
        validate_rules(input_rules)
        warehouse.publish(RULES_TABLE.name, input_rules)
    elif not warehouse.has(RULES_TABLE.name):
        warehouse.publish(
            RULES_TABLE.name,
            spark.createDataFrame(SEED_RULES, RULES_TABLE.schema).repartition(1),
        )
    return extract_rule_milestones(
        read_events(spark, input_dir, window_start), warehouse.read(RULES_TABLE.name)
    )
