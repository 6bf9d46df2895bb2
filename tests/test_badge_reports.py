"""Tests for badge reports using small, hand-verifiable datasets. 2 February 2026 is a Monday."""

from datetime import date

import pytest

from plantlake import streaming
from plantlake.plans import badges
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES
from tests.support import at, key_of, values

DOORS = [("S-GATE%", 1.0, 2.0, "perimeter"), ("S-LAB", 3.0, None, None)]


def walk(person, *swipes, card="C1", loaded="02-03 08:00"):
    """Build swipe rows from 'MM-DD HH:MM door' strings. The door defaults to S-GATE; '-' means null."""
    parts = [(*swipe.split(), "S-GATE") for swipe in swipes]
    doors = [None if part[2] == "-" else part[2] for part in parts]
    return [
        (at(f"2026-{p[0]} {p[1]}"), card, door, person, at(f"2026-{loaded}"))
        for p, door in zip(parts, doors)
    ]


@pytest.fixture
def report(spark, inputs):
    return lambda job, *swipe_lists: job(
        spark, inputs({SWIPES: sum(swipe_lists, []), DOOR_LOCATIONS: DOORS})
    )


def test_employee_dim_normalizes_ids_and_has_row_for_blank_ids(report):
    dimension = report(
        badges.anon_employee_dim,
        walk("a", "04-10 08:00", "04-10 09:00", "04-10 09:00"),
        walk(" A", "01-02 08:00", card=None),
        walk("", "04-10 08:00") + walk(" ", "04-10 09:00") + walk(None, "04-10 10:00"),
    )
    assert {row[0]: row[1:] for row in values(dimension)} == {
        key_of("A"): (at("2026-01-02 08:00"), at("2026-04-10 09:00"), 4, 1, 2, 1, 1),
        key_of(""): (at("2026-04-10 08:00"), at("2026-04-10 09:00"), 2, 1, 2, 0, 1),
    }


def test_segments_keep_numbering_gaps_and_flag_durations_over_twelve_hours(report):
    swipes = [
        "02-02 08:00",
        "02-02 08:00 -",
        "02-02 20:00 S-GATE2",
        "02-03 08:00:00.5 S-LAB",
    ]
    segments = report(
        badges.badge_path_segments,
        walk("A", *swipes),
        walk("A", "02-02 09:00", card="C2"),
    )
    columns = "segment_order origin_door_name end_latitude duration_hours unrealistic_gap_flag has_coordinates".split()
    assert values(segments, *columns) == [
        (2, "S-GATE", 1.0, 12.0, 0, 1),
        (3, "S-GATE2", 3.0, 12.0, 1, 0),
    ]


def test_daily_quality_counts_each_issue_type(report):
    quality = report(
        badges.badge_quality_daily,
        walk("LONE", "01-14 08:00", "02-02 07:59"),
        walk("TWICE", "02-02 08:00", "02-02 08:00"),
        walk("LONG", "02-02 12:00", "02-02 20:00", "02-03 03:01"),
        walk(" ", "02-02 09:00") + walk(None, "02-02 09:00", "02-02 09:00"),
    )
    assert values(quality) == [
        (date(2026, 2, 2), 8, 3, 2, 1, 3, 1, 2, 1),
        (date(2026, 2, 3), 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_presence_excludes_flagged_sessions_and_assigns_night_shift_to_start_date(
    report,
):
    presence = report(
        badges.shift_presence_daily,
        walk("A", "02-02 06:00", "02-02 15:00"),
        walk("B", "02-02 10:00", "02-02 14:00"),
        walk("MICRO", "02-02 08:00", "02-02 08:00:30"),
        walk("NIGHT", "02-02 22:00", "02-03 06:00"),
    )
    assert values(presence) == [
        (date(2026, 2, 2), "Day", 2, 2, 13, 6.5, 1),
        (date(2026, 2, 2), "Night", 1, 1, 8, 8, 0),
    ]


def test_weekly_staffing_breaks_ties_by_name_and_measures_rest_across_weeks(report):
    swipes = [
        "02-06 14:00",
        "02-06 20:00",
        "02-08 12:00",
        "02-08 20:00",
        "02-09 07:00",
        "02-09 09:00",
    ]
    assert values(
        report(badges.employee_weekly_staffing, walk("A", *swipes)).drop(
            "anon_employee_key"
        )
    ) == [
        (date(2026, 2, 2), 2, 2, 14, 8, "Swing", 40),
        (date(2026, 2, 9), 1, 1, 2, 0, "Day", 11),
    ]


def test_door_flows_are_directed_and_skip_long_gaps_and_null_doors(report):
    flows = report(
        badges.door_flow_matrix,
        walk(
            "A",
            "02-02 08:00 X",
            "02-02 09:00 Y",
            "02-02 09:00 Y",
            "02-02 10:00 X",
            "02-02 11:00 X",
            "02-03 11:00 Z",
        ),
        walk("B", "02-02 08:00 X", "02-02 11:00 Y", "02-02 12:00 -"),
    )
    assert values(flows) == [
        ("X", "X", 1, 1, 1, 1 / 3),
        ("X", "Y", 2, 2, 2, 2 / 3),
        ("Y", "X", 1, 1, 1, 1),
    ]


def test_routes_overlap_and_split_at_simultaneous_swipes(report):
    routes = report(
        badges.frequent_door_routes,
        walk(
            "A",
            *(
                f"02-02 0{hour}:00 {door}"
                for hour, door in enumerate(["s-1", "T", "s-1", "T", "s-1"])
            ),
        ),
        walk(
            "B",
            "02-02 01:00 S-2",
            "02-02 02:00 T",
            "02-02 03:00 U",
            "02-02 03:00 V",
            "02-02 04:00 W",
        ),
    )
    assert values(routes) == [
        ("S", 1, "s-1", "T", "s-1", 2, 1),
        ("S", 2, "S-2", "T", "U", 1, 1),
        ("T", 1, "T", "s-1", "T", 1, 1),
    ]


def test_dwell_counts_only_segments_within_unflagged_sessions(report):
    dwell = report(
        badges.session_dwell_by_area,
        walk(
            "A",
            "02-02 06:00",
            "02-02 07:00 S-LAB",
            "02-02 09:00",
            "02-02 13:00",
            "02-03 00:00",
        ),
        walk("MICRO", "02-02 08:00", "02-02 08:00:36"),
    )
    assert values(dwell) == [
        ("Day", "perimeter", 2, 1, 5, 2.5),
        ("Day", "unknown", 1, 1, 2, 2),
    ]


def test_overrunning_weekday_night_is_weekend_night_only_under_reporting_rules(report):
    comparison = report(
        badges.shift_rule_comparison,
        walk("MONDAY", "02-02 22:00", "02-03 07:00"),
        walk("FRIDAY", "02-06 23:00", "02-07 07:00"),
        walk("DAY", "02-02 08:00", "02-02 10:00"),
    )
    assert values(comparison) == [
        ("Day", "Day", 1, 1, 2, 1),
        ("Weekend Night", "Night", 1, 1, 9, 0.5),
        ("Weekend Night", "Weekend Night", 1, 1, 8, 0.5),
    ]


def test_traffic_deduplicates_resent_swipes_and_groups_unmapped_doors(report):
    traffic = report(
        streaming.stream_door_traffic,
        walk("A", "02-02 08:00", "02-02 08:59:59 S-GATE2", "02-02 09:00 -")
        + walk("a", "02-02 08:00"),
        walk("A", "02-02 08:00", loaded="03-01 00:00")
        + walk(" ", "02-02 09:30 ELSEWHERE"),
    )
    assert values(traffic) == [
        (at("2026-02-02 08:00"), "S-GATE%", 3, 0),
        (at("2026-02-02 09:00"), None, 2, 1),
    ]
