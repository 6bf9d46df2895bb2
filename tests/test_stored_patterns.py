"""Tests for LIKE patterns with character classes, the pattern index, and milestones defined by stored rules."""

import random
import re
from functools import cache
from pathlib import Path

import pytest

from plantlake.operators.checks import DataQualityError
from plantlake.operators.pattern_lookup import (
    match_best_pattern,
    join_candidate_patterns,
    matching_patterns,
)
from plantlake.plans.batches import stored_rule_milestones
from plantlake.plans.batches.events import read_events
from plantlake.plans.batches.stored_rules import (
    RULES_TABLE,
    SEED_RULES,
    extract_rule_milestones,
)
from plantlake.sources.tables import EVENT_LOG
from tests.log_rows import make_event
from tests.support import add_input_file, assert_matches_sql, at, values


def in_character_class(char, char_class):
    if char_class.startswith("-") or char_class.endswith("-"):
        return char == "-" or in_character_class(char, char_class.strip("-"))
    if char_class[1:2] == "-":
        return char_class[0] <= char <= char_class[2] or in_character_class(
            char, char_class[3:]
        )
    return bool(char_class) and (
        char == char_class[0] or in_character_class(char, char_class[1:])
    )


@cache
def matches(text, pattern):
    """Return whether the text matches the pattern, using brute-force backtracking."""
    if pattern.startswith("%"):
        return any(
            matches(text[offset:], pattern[1:]) for offset in range(len(text) + 1)
        )
    if not text or not pattern:
        return text == pattern
    if class_match := re.match(r"\[(\^?)([^\]]*)\]", pattern):
        return in_character_class(text[0], class_match[2]) != bool(
            class_match[1]
        ) and matches(text[1:], pattern[class_match.end() :])
    return pattern[0] in ("_", text[0]) and matches(text[1:], pattern[1:])


def test_indexed_matching_equals_brute_force(frame):
    rng = random.Random(6)
    alphabet = "aab1-_%\\\n^.&é🙂"
    char_classes = [
        "[1-9]",
        "[^a]",
        "[_-]",
        "[-a]",
        "[%\\]",
        "[a-b&&]",
        "[b-a]",
        "[]",
        "[^]",
        "[^^\n]",
        "[é-🙂]",
        "[[]",
    ]
    tokens = [*alphabet, "%", "%", "%", "ab", "abababab1", *char_classes]
    patterns = {
        "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(500)
    } | {"a[", "%[a"}
    names = {
        "".join(rng.choices([*alphabet, "[", "abababab1"], k=rng.randrange(5)))
        for _ in range(400)
    } | {"a["}
    input_dfs = frame("name string", zip([*names, None])), frame(
        "pattern string", zip([*patterns, None])
    )
    result_df = matching_patterns(
        input_dfs[0], "name", input_dfs[1], "pattern", bracket_classes=True
    )
    expected = sorted(
        (name, pattern)
        for name in names
        for pattern in patterns
        if matches(name, pattern)
    )
    assert values(result_df, "name", "_entry.pattern") == expected


def test_brackets_are_character_classes_only_when_enabled(frame):
    names_df = frame("name string", [("GATE-7",), ("GATE-[1-9]",)])
    patterns_df = frame("pattern string", [("%-[1-9]",)])
    for bracket_classes, expected_counts in ((False, [0, 1]), (True, [1, 0])):
        result_df = match_best_pattern(
            names_df, "name", patterns_df, "pattern", bracket_classes
        )
        assert [
            count for _, count in values(result_df, "name", "matching_patterns")
        ] == expected_counts


def test_candidate_count_scales_linearly_for_leading_wildcard_patterns(spark):
    def count_candidates(num_rows):
        names_df = spark.range(num_rows).selectExpr(
            "format_string('PLANT-HALL-ROOM-%05d-1', id) AS name"
        )
        patterns_df = spark.range(num_rows).selectExpr(
            "format_string('%%-HALL-ROOM-%05d-[1-9]', id) AS pattern"
        )
        return (
            join_candidate_patterns(
                names_df, "name", patterns_df, "pattern", bracket_classes=True
            )
            .dropna()
            .count()
        )

    assert (count_candidates(1000), count_candidates(5000)) == (1000, 5000)


def test_indexed_rule_evaluation_matches_reference_sql(spark, frame, tiny_dir):
    result_df = extract_rule_milestones(
        read_events(spark, tiny_dir),
        frame(RULES_TABLE.schema, SEED_RULES),
        rules_in_plan=0,
    )
    assert_matches_sql(result_df, "stored_rule_milestones", tiny_dir)


def test_input_rules_replace_stored_rules_unless_ambiguous(spark, inputs, output_dir):
    events = [
        make_event(
            f"2026-02-02 0{n}:00", "NOTE\nsample taken", "MIX", unit=f"L1-TANK{n}"
        )
        for n in (1, 2, 2, 7)
    ]
    rules = [
        ("sampled", "last", "%sample%", "%", "%TANK[1-3]"),
        ("sampled", "last", "NOTE_s%", "%", "%[^7]"),
    ]

    def run_job(input_rules=()):
        input_dir = inputs(
            {EVENT_LOG: [*events, make_event("2026-02-02 09:00", None, "MIX")]}
        )
        if input_rules:
            add_input_file(Path(input_dir), RULES_TABLE, input_rules)
        return values(stored_rule_milestones(spark, input_dir, output_dir))

    expected = [("BATCH_S_1", "sampled", at("2026-02-02 02:00"), 3)]
    assert run_job([*rules, ("never", "first", None, "%", "%")]) == expected
    with pytest.raises(DataQualityError, match="one pick"):
        run_job([*rules, ("sampled", "first", "%", "%", "%")])
    assert run_job() == expected
