from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantlake.functions.shifts import Shift
from plantlake.operators.checks import DataQualityError
from plantlake.plans import badges
from plantlake.plans.badges.paths import check_durations
from plantlake.plans.badges.sessions import SessionRules
from plantlake.plans.badges.shift_attribution import ShiftRules
from plantlake.sources.loads import build_load_windows
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES
from plantlake.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_text_not_stored,
    at,
    key_of,
    values,
)


def swipe(time, person="PERSON-1", door="S-GATE", card="C1", loaded="2026-04-15"):
    return time and at(time), card, door, person, at(loaded)


def make_stays(*spans):
    """Build swipe rows for each tuple of timestamps, using its index as the person ID suffix."""
    return [
        swipe(time, f"PERSON-{index}")
        for index, span in enumerate(spans)
        for time in span
    ]


def collect_rows_per_stay(df, *columns):
    rows_by_key = {
        row.anon_employee_key: tuple(row[column] for column in columns)
        for row in df.collect()
    }
    return [rows_by_key[key_of(f"PERSON-{index}")] for index in range(len(rows_by_key))]


def test_session_gap_uses_truncated_minutes_and_single_swipes_leave_numbering_gaps(
    spark, inputs
):
    times = [
        "2026-02-02 08:00",
        "2026-02-02 17:59:59",
        "2026-02-03 03:59",
        "2026-02-04 08:00",
        "2026-02-04 09:00",
    ]
    input_dir = inputs({SWIPES: map(swipe, times)})
    assert values(
        badges.badge_activity_sessions(spark, input_dir),
        "session_number",
        "swipe_count",
    ) == [(1, 2), (3, 2)]
    documented = badges.badge_sessions_documented_rules(spark, input_dir)
    assert values(documented, "session_number", "swipe_count") == [(1, 3), (2, 2)]


def test_duration_flag_boundaries_and_flagged_sessions_are_stored_first(spark, inputs):
    rows = make_stays(
        ("2026-02-02 08:00:00", "2026-02-02 08:00:59.999"),
        ("2026-02-02 08:00:00.9", "2026-02-02 08:01:00"),
        ("2026-02-02 06:00", "2026-02-02 13:00", "2026-02-02 21:00:00"),
        ("2026-02-02 06:00", "2026-02-02 13:00", "2026-02-02 21:00:01"),
    )
    sessions = badges.badge_activity_sessions(spark, inputs({SWIPES: rows}))
    assert collect_rows_per_stay(
        sessions,
        "is_micro_session_flag",
        "exceeds_max_duration_flag",
        "session_duration_hours",
    ) == [
        (1, 0, None),
        (0, 0, 0.016667),
        (0, 0, 15.0),
        (0, 1, None),
    ]
    stored_rows = [
        row
        for file in sorted(sessions.inputFiles())
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["data_quality_flag"] for row in stored_rows] == [1, 1, 0, 0]


def test_shift_classification_under_reporting_and_documented_rules(spark, inputs):
    monday_tie = ("2026-02-02 10:00", "2026-02-02 18:00")
    monday_night = ("2026-02-02 22:00", "2026-02-03 07:00")
    saturday_evening = ("2026-02-07 16:00", "2026-02-07 23:00")
    sunday_night = ("2026-02-08 22:30", "2026-02-09 05:00")
    micro_session = ("2026-02-02 15:00:50", "2026-02-02 15:01:10")
    input_dir = inputs(
        {
            SWIPES: make_stays(
                monday_tie, monday_night, saturday_evening, sunday_night, micro_session
            )
        }
    )
    assert collect_rows_per_stay(
        badges.session_shift_classification(spark, input_dir), "shift", "minor_shift"
    ) == [
        ("Day", "Swing"),
        ("Weekend Night", None),
        ("Weekend Swing", "Weekend Night"),
        ("Night", None),
        ("Day", None),
    ]
    assert collect_rows_per_stay(
        badges.badge_sessions_documented_rules(spark, input_dir), "shift", "minor_shift"
    ) == [
        ("Day", "Swing"),
        ("Night", None),
        ("Weekend Swing", "Weekend Night"),
        (None, None),
        (None, None),
    ]


def test_window_gap_and_shifts_are_configurable(spark, inputs):
    times = [
        "2025-05-31 23:00",
        "2025-06-02 17:00",
        "2025-06-02 20:00",
        "2025-06-03 01:00",
    ]
    input_dir = inputs({SWIPES: map(swipe, times)})
    rules = SessionRules(
        1,
        gap_minutes=240,
        shifts=ShiftRules((Shift("Light", 6, 18), Shift("Dark", 18, 6))),
    )
    sessions = badges.badge_activity_sessions(
        spark, input_dir, as_of=at("2025-07-01 09:00"), rules=rules
    )
    assert values(
        sessions, "session_number", "shift", "minor_shift", "hours_in_dark"
    ) == [(1, "Dark", "Light", 2.0)]


def test_pathing_points_keep_blank_ids_and_skip_ties_and_gaps_over_twelve_hours(
    spark, inputs, either_scale
):
    rows = [
        swipe("2026-04-05 11:59:59"),
        *[
            swipe("2026-04-05 12:00", door=door)
            for door in ("S-LAB", None, "S-GATE", "S-LAB")
        ],
        swipe("2026-04-06 00:00"),
        swipe("2026-04-06 12:00:00.001"),
        *[
            swipe(time, " ", "ELSEWHERE", None)
            for time in ("2026-04-15 10:00", "2026-04-15 11:00", "2026-04-15 12:00")
        ],
        *[swipe(time, None) for time in ("2026-04-10 10:00", "2026-04-10 11:00")],
    ]
    input_dir = inputs(
        {SWIPES: rows, DOOR_LOCATIONS: [("S-%", 1.0, 1.0), ("S-LAB%", 2.0, 2.0)]}
    )
    points = badges.badge_pathing_points(spark, input_dir)
    assert values(
        points,
        "card_number",
        "point_sequence",
        "door_name",
        "latitude",
        "duration_hours",
    ) == [
        (None, 11, "ELSEWHERE", None, 1.0),
        (None, 12, "ELSEWHERE", None, 1.0),
        ("C1", 41, "S-LAB", 2.0, 12.0),
        ("C1", 42, "S-GATE", 1.0, 12.0),
    ]


@pytest.mark.parametrize("hours", [-0.1, 12.1, None])
def test_check_durations_rejects_out_of_range_and_null_values(frame, hours):
    with pytest.raises(DataQualityError):
        check_durations(frame("duration_hours double", [(1.0,), (hours,)]))


def test_invalid_swipes_are_quarantined_without_raw_ids(spark, inputs, output_dir):
    rows = [
        swipe("2026-02-02"),
        swipe("2026-02-02"),
        swipe(None),
        swipe("2026-02-02", None),
        swipe(None, "  "),
    ]
    assert (
        badges.badge_swipes_anonymized(
            spark, inputs({SWIPES: rows}), output_dir
        ).count()
        == 2
    )
    quarantine = Warehouse(spark, output_dir).read("badge_swipe_quarantine")
    assert values(quarantine, "reason") == [
        ("blank_id",),
        ("missing_id",),
        ("missing_time",),
    ]
    assert_text_not_stored(output_dir, "PERSON")


def test_headcount_treats_adjacent_sessions_as_non_overlapping_and_includes_empty_hours(
    spark, inputs
):
    rows = make_stays(
        ("2026-03-07 23:00", "2026-03-07 23:30"),
        ("2026-03-07 23:30", "2026-03-08 00:00"),
        ("2026-03-08 01:15", "2026-03-08 02:00"),
        ("2026-03-08 01:30", "2026-03-08 01:45"),
    )
    assert values(badges.hourly_headcount(spark, inputs({SWIPES: rows}))) == [
        (at("2026-03-07 23:00"), 2, 1.0, 1),
        (at("2026-03-08 00:00"), 0, 0.0, 0),
        (at("2026-03-08 01:00"), 2, 1.0, 2),
    ]


def test_reader_silence_requires_24_hours_between_truncated_timestamps(spark, inputs):
    times = ["2026-02-01 10:00:00.9", "2026-02-01 10:00:00.1", "2026-02-02 10:00"]
    times += ["2026-02-03 09:59:59", "2026-02-03 10:00"]
    gaps = badges.reader_silence_gaps(
        spark, inputs({SWIPES: [swipe(time, None) for time in times]})
    )
    assert values(gaps) == [
        ("S-GATE", at("2026-02-01 10:00"), at("2026-02-02 10:00"), 24.0, 16.0)
    ]


def test_gap_sensitivity_reports_every_threshold_for_empty_input(spark, inputs):
    assert values(
        badges.session_gap_sensitivity(spark, inputs({}), gap_hours=[2, 5])
    ) == [
        (2, 0, 0, 0, 0, None),
        (5, 0, 0, 0, 0, None),
    ]


def test_door_patterns_can_ignore_case(spark, inputs):
    input_dir = inputs(
        {
            SWIPES: [swipe(None, door="s-Gate")],
            DOOR_LOCATIONS: [("S-GA%", 1.0, 1.0), ("s-%", 2.0, 2.0)],
        }
    )
    columns = ("door_name", "door_name_pattern", "matching_patterns")
    assert values(badges.door_coordinate_mapping(spark, input_dir), *columns) == [
        ("s-Gate", "s-%", 1)
    ]
    assert values(
        badges.door_coordinate_mapping(spark, input_dir, ignore_case=True), *columns
    ) == [("s-Gate", "S-GA%", 2)]


def test_impossible_movements_require_card_number_and_exceed_distance_and_speed_thresholds(
    spark, inputs
):
    doors = [
        ("A-IN", 10.0, 20.0),
        ("A-OUT", 10.0001, 20.0),
        ("A-LAB", 10.001, 20.0),
        ("B-IN", 11.0, 20.0),
    ]
    route = {
        "07:59": "UNMAPPED",
        "08:00:00": "A-OUT",
        "08:00:01": "A-IN",
        "08:30:01": "B-IN",
    }
    route |= {"10:00:00": "A-IN", "10:00:10": "A-LAB"}
    rows = [
        swipe(f"2026-02-02 {time}", door=door, card=card)
        for time, door in route.items()
        for card in ("C1", None)
    ]
    movements = badges.impossible_movements(
        spark, inputs({SWIPES: rows, DOOR_LOCATIONS: doors})
    )
    assert values(
        movements, "card_number", "end_door_name", "distance_km", "speed_kmh"
    ) == [
        (
            "C1",
            "A-LAB",
            pytest.approx(0.111, abs=0.001),
            pytest.approx(40.03, abs=0.01),
        ),
        (
            "C1",
            "B-IN",
            pytest.approx(111.195, abs=0.001),
            pytest.approx(222.39, abs=0.01),
        ),
    ]


def test_impossible_movements_include_zero_and_long_time_gaps(
    spark, inputs, either_scale
):
    doors = [
        ("A-IN", 10.0, 20.0),
        ("A-NEAR", 10.0001, 20.0),
        ("A-LAB", 10.001, 20.0),
        ("FAR-IN", 40.0, 20.0),
    ]
    routes = {
        "at once": [(8, "A-IN"), (8, "A-LAB"), (8, "A-LAB")],
        "flown": [(8, "A-IN"), (21, "FAR-IN")],
    }
    routes["next door"] = [(8, "A-IN"), (8, "A-NEAR")]
    rows = [
        swipe(f"2026-02-02 {hour:02}:00", door=door, card=card)
        for card in routes
        for hour, door in routes[card] * 2
    ]
    input_dir = inputs({SWIPES: rows, DOOR_LOCATIONS: doors})
    assert values(
        badges.impossible_movements(spark, input_dir),
        "card_number",
        "reason",
        "speed_kmh",
    ) == [
        ("at once", "same_instant", None),
        ("flown", "too_fast", pytest.approx(30 * 111.195 / 13, abs=0.01)),
    ]
    assert badges.impossible_movements(spark, input_dir, min_distance_km=0).count() == 3


def test_shared_card_groups_ignore_blank_and_null_cards(spark, inputs):
    person_cards = [
        ("A", "1"),
        ("B", "1"),
        ("B", "2"),
        ("C", "2"),
        ("C", " "),
        ("D", " "),
        ("D", None),
        ("A", None),
    ]
    rows = [swipe("2026-02-02", person, card=card) for person, card in person_cards]
    groups = badges.shared_card_groups(spark, inputs({SWIPES: rows}))
    abc_group = (min(map(key_of, "ABC")), 3, 2)
    assert values(groups) == sorted(
        [
            (key_of("D"), key_of("D"), 1, 0),
            *((key_of(person), *abc_group) for person in "ABC"),
        ]
    )


def test_late_swipes_merge_extend_and_renumber_stored_sessions(
    spark, inputs, output_dir, stop_before_publishing
):
    on_time = [
        "2026-02-02 06:00",
        "2026-02-02 07:00",
        "2026-02-02 18:00",
        "2026-02-02 19:00",
        "2026-02-05 08:00",
    ]
    late = ["2026-02-02 12:00", "2026-02-05 09:00", "2026-01-20 08:00"]
    rows = [swipe(time, loaded="2026-02-06") for time in on_time] + [
        swipe(time, loaded="2026-03-20") for time in late
    ]
    rows += [swipe(time, "PERSON-2", loaded="2026-02-06") for time in on_time]
    input_dir = inputs({SWIPES: rows})

    stop_before_publishing(2)
    with pytest.raises(Stopped):
        badges.badge_sessions_incremental(spark, input_dir, output_dir)
    after_first_load = Warehouse(spark, output_dir).read("badge_activity_session")
    assert values(after_first_load, "session_number", "swipe_count") == [
        (1, 2),
        (1, 2),
        (2, 2),
        (2, 2),
    ]

    assert_matches_sql(
        badges.badge_sessions_incremental(spark, input_dir, output_dir),
        "badge_activity_sessions",
        input_dir,
    )
    files_before_rerun = set(Path(output_dir).rglob("*"))
    badges.badge_sessions_incremental(spark, input_dir, output_dir)
    assert set(Path(output_dir).rglob("*")) == files_before_rerun
    assert_text_not_stored(output_dir, "PERSON")


def test_incremental_sessions_are_independent_of_load_boundaries(spark, tiny_dir):
    sessions = badges.badge_sessions_incremental(
        spark, tiny_dir, loads=build_load_windows(at("2026-02-11 09:30"))
    )
    assert_matches_sql(sessions, "badge_activity_sessions", tiny_dir)
