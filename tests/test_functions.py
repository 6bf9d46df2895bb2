import itertools
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, lit, rlike, struct

from plantlake.functions import clock, identity, patterns, text
from plantlake.functions.shifts import PLANT_SCHEDULE, ShiftSchedule, Shift
from plantlake.functions.stored_patterns import like_to_regex
from tests.support import at, key_of


def evaluate(frame, data_type, inputs, expression):
    return [
        row[0]
        for row in frame(f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    ]


def test_truncation_ignores_daylight_saving_and_works_before_1970(frame):
    timestamps = [at("2026-03-08 00:30:59.9"), at("1969-12-31 23:59:59.5"), None]
    assert evaluate(
        frame,
        "timestamp_ntz",
        timestamps,
        clock.truncate_time("x", clock.MINUTE).cast("string"),
    ) == [
        "2026-03-08 00:30:00",
        "1969-12-31 23:59:00",
        None,
    ]


def test_seconds_between_counts_boundaries_and_hours_between_is_exact(frame):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2026-03-07 23:59:59.9"), at("2026-03-08 02:00:00.1"))],
    )
    seconds, hours = df.select(
        clock.seconds_between("a", "b"), clock.hours_between("b", "a")
    ).first()
    assert (seconds, hours) == (7201, pytest.approx(-7200.2 / 3600, abs=1e-12))


def test_rounded_hours_matches_decimal_rounding(frame):
    durations = range(0, 400_000, 37)
    expected = [
        float((Decimal(seconds) / 3600).quantize(Decimal("1e-6"), ROUND_HALF_UP))
        for seconds in durations
    ]
    assert evaluate(frame, "bigint", durations, clock.rounded_hours("x")) == expected


def test_add_months_clamps_to_month_end():
    assert clock.add_months(date(2026, 5, 31), -3) == date(2026, 2, 28)
    assert clock.add_months(at("2026-01-15 12:00"), -3) == date(2025, 10, 15)


def test_anonymous_key_ignores_spaces_case_and_excess_length_but_not_tabs(frame):
    ids = [" w1 ", "W1\t", "é" * 60, "", None]
    assert evaluate(frame, "string", ids, identity.anonymous_key("x")) == [
        key_of("W1"),
        key_of("W1\t"),
        key_of("É" * 50),
        key_of(""),
        None,
    ]


def test_id_that_is_blank_after_truncation_is_invalid(frame):
    assert evaluate(
        frame, "string", [" " * 50 + "W1", "\t", None], identity.is_valid_id("x")
    ) == [False, True, None]


def matches_like_pattern(value, pattern):
    return bool(
        re.fullmatch(
            re.escape(pattern).replace("%", ".*").replace("_", "."), value, re.DOTALL
        )
    )


def test_like_patterns_match_reference_implementation(frame):
    fragments = ["", "ONE", "TWO", "_", "\\", "\n", "😀", "."]
    texts = sorted({"".join(parts) for parts in itertools.product(fragments, repeat=4)})
    like_patterns = [
        "ONE_TWO%",
        "%ONE_TWO%",
        "%TWO",
        "ONE",
        "",
        "%",
        "_",
        "%\\%",
        "ONE%TWO_",
        "%.%ONE%",
        "\\_%",
    ]
    pattern_groups = [[pattern] for pattern in like_patterns] + [
        ["%ONE_TWO%", "%ONE_ONE%"],
        ["ONE%", "ONE_TWO"],
        ["TWO_%", "%ONE"],
        [],
    ]
    columns = [patterns.matches_any("x", group) for group in pattern_groups]
    columns += [rlike("x", like_to_regex(lit(pattern))) for pattern in like_patterns]
    for value, actual in zip(texts, evaluate(frame, "string", texts, array(*columns))):
        expected = [
            any(matches_like_pattern(value, pattern) for pattern in group)
            for group in pattern_groups
        ] + [matches_like_pattern(value, pattern) for pattern in like_patterns]
        assert actual == expected, repr(value)


def test_parse_number_returns_null_for_invalid_formats(frame):
    valid_inputs = [" 3 ", "2.0", "-.5", "1e2"]
    invalid_inputs = ["rev 4", "1,000", "NaN", "Infinity", "1d", "", "3\t", None]
    actual = evaluate(
        frame, "string", valid_inputs + invalid_inputs, text.parse_number("x")
    )
    assert actual == [3, 2, -0.5, 100] + [None] * len(invalid_inputs)


def test_parse_timestamp_requires_valid_datetime_and_exact_format(frame):
    invalid_inputs = [
        "2026-02-30 01:00",
        "2026-1-5 01:00",
        "2026-01-05 24:00",
        "2026-01-05T01:00",
        "0000-01-01 00:00",
        "",
    ]
    actual = evaluate(
        frame,
        "string",
        ["2026-03-08 00:30", *invalid_inputs],
        text.parse_timestamp("x", with_seconds=False),
    )
    assert actual == [at("2026-03-08 00:30")] + [None] * len(invalid_inputs)


def test_text_between_requires_both_delimiters_in_order(frame):
    texts = ["V 12 UNITS L", "V 12", "V UNITS L", "V", None]
    assert evaluate(frame, "string", texts, text.between("x", " ", " UNITS ")) == [
        "12",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "roster",
    [PLANT_SCHEDULE, ShiftSchedule((Shift("Early", 0, 12), Shift("Late", 12, 0)))],
)
def test_shift_schedule_maps_each_timestamp_to_containing_shift(frame, roster):
    timestamps = [
        at("2026-03-01") + timedelta(minutes=30 * step) for step in range(24 * 2 * 15)
    ]
    shift_number = roster.number_at(clock.to_seconds("x"))
    assigned_shift = struct(
        roster.name_of(shift_number), clock.from_seconds(roster.start_of(shift_number))
    )
    shifts_by_name = {shift.name: shift for shift in roster.shifts}
    for timestamp, (name, start) in zip(
        timestamps, evaluate(frame, "timestamp_ntz", timestamps, assigned_shift)
    ):
        assert (
            start.hour == shifts_by_name[name].start_hour
            and start.weekday() in shifts_by_name[name].days
        )
        assert start <= timestamp < start + timedelta(hours=shifts_by_name[name].hours)


def test_shift_schedule_rejects_coverage_gaps():
    with pytest.raises(ValueError, match="every hour"):
        ShiftSchedule((Shift("Day", 6, 18),))
