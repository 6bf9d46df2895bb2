"""Test the production reports on inputs small enough to verify by hand. 2 February 2026 is a Monday."""

from datetime import date, timedelta

import pytest

from plantlake import streaming
from plantlake.plans import batches, cycle_time
from plantlake.sources.tables import DELAY_FEED, EVENT_LOG
from tests.log_rows import (
    COMPLETE,
    RUNNING,
    make_erp_message,
    make_event,
    make_floor_message,
    make_lot_events,
)
from tests.support import at, values

DAY = "2026-02-02"
FIRST, LAST = 0, 1
# Stage -> list of (milestone, whether the first or last event sets it, a matching event code, a matching phase).
SIGNALS = {
    "a": [
        ("cip_init_start", FIRST, RUNNING, "CIP_SKID_SELECT"),
        ("cip_cycle_start", LAST, "PROMPT_BEGIN_CIP", "CIP_INIT"),
        ("cip_cycle_end", LAST, COMPLETE, "CIP_CYCLE"),
        ("cip_release_end", LAST, "STATE-COMPLETE", "CIP_RELEASE"),
        ("process_start", FIRST, "PROMPT_LOT_VERIFY_ENTRY", "INIT_VARIANT"),
        ("init_end", LAST, "PROMPT_STAGE_A_INIT_CONFIRM", "INIT_ALTERNATE"),
        ("fill_start", FIRST, "PROMPT_STAGE_A_FILL_READY", "INIT_PRIMARY"),
        ("fill_end", FIRST, RUNNING, "RECEIVE_INIT"),
        ("transfer_end", LAST, RUNNING, "POST_RINSE"),
        ("post_rinse_end", LAST, COMPLETE, "POST_RINSE"),
    ],
    "b": [
        ("cip_init_start", FIRST, RUNNING, "CIP_SELECT_PRIMARY"),
        ("cip_cycle_start", LAST, "PROMPT_BEGIN_CIP", "CIP_INIT_ALTERNATE"),
        ("cip_cycle_end", LAST, COMPLETE, "CIP_CYCLE_PRIMARY"),
        ("cip_release_end", LAST, COMPLETE, "CIP_RELEASE_ALTERNATE"),
        ("process_start", FIRST, RUNNING, "RECEIVE_INIT_PRIMARY"),
        ("receive_end", LAST, COMPLETE, "RECEIVE_INIT_ALTERNATE"),
        (
            "ph_init_start",
            LAST,
            "PROMPT_STAGE_B_PH_SAMPLE_CONFIRM",
            "PH_PROMPTS_PRIMARY",
        ),
        ("ph_init_end", LAST, COMPLETE, "PH_INIT_ALTERNATE"),
        ("buffer_add_end", LAST, COMPLETE, "BUFFER_ADD_PRIMARY"),
        ("send_end", LAST, COMPLETE, "SEND_ALTERNATE"),
    ],
    "c": [
        ("cip_init_start", FIRST, RUNNING, "CIP_SKID_SELECT"),
        ("cip_cycle_start", FIRST, "PROMPT_BEGIN_CIP", "CIP_INIT"),
        ("cip_cycle_end", FIRST, "PROMPT_CIP_RELEASE_CONFIRM", "CIP_RELEASE"),
        ("cip_reassembly_start", FIRST, "PROMPT_REASSEMBLY_INSPECT", "REASSEMBLY"),
        ("cip_reassembly_end", LAST, COMPLETE, "REASSEMBLY"),
        ("separation_start", FIRST, RUNNING, "CENT_INIT"),
        ("init_end", LAST, COMPLETE, "CENT_INIT"),
        ("precool_end", FIRST, RUNNING, "CENTRIFUGATION"),
        ("centrifugation_end", LAST, COMPLETE, "CENTRIFUGATION"),
        ("decel_end", LAST, COMPLETE, "DECEL"),
        ("harvest_start", FIRST, "PROMPT_LOCKOUT_CONFIRM_BEFORE_HARVEST", "HARVEST"),
        ("harvest_end", LAST, "PROMPT_DRAIN_CONNECTION_CONFIRM_B", "HARVEST"),
        ("weighing_end", LAST, COMPLETE, "HARVEST"),
    ],
}


@pytest.fixture
def report(spark, inputs):
    return lambda job, *events, delays=(): job(
        spark, inputs({EVENT_LOG: sum(events, []), DELAY_FEED: delays})
    )


def make_thawing_lot_events(batch_id, start, init_hours, fill_hours=None, line="L1"):
    """Build events for a lot that has completed the init micro step and, optionally, the fill micro step."""
    init_end = at(start) + timedelta(hours=init_hours)
    step_ends = [(init_end, COMPLETE, "STAGE_A_INIT_PRIMARY")]
    if fill_hours is not None:
        step_ends.append(
            (init_end + timedelta(hours=fill_hours), RUNNING, "STAGE_A_RECEIVE_INIT")
        )
    return make_lot_events(batch_id, start, (), line) + [
        make_event(*step_end, batch_id) for step_end in step_ends
    ]


@pytest.mark.parametrize("stage", SIGNALS)
def test_each_milestone_uses_its_first_or_last_matching_event(report, stage):
    def get_event_time(index, offset):
        return at(DAY) + timedelta(hours=index, minutes=offset)

    rows = [
        make_event(
            get_event_time(index, offset), description, f"STAGE_{stage.upper()}_{phase}"
        )
        for index, (_, _, code, phase) in enumerate(SIGNALS[stage])
        for offset, description in [
            (-1, code.lower()),
            (FIRST, code),
            (LAST, f"{code} again"),
            (2, None),
        ]
    ]
    (actual,) = report(getattr(batches, f"stage_{stage}_milestones"), rows).collect()
    expected = {
        f"stage_{stage}_{name}": get_event_time(index, offset)
        for index, (name, offset, *_) in enumerate(SIGNALS[stage])
    }
    assert {name: actual[name] for name in expected} == expected


def test_event_trace_breaks_timestamp_ties_by_smallest_description_and_unit(report):
    end_events = [
        ("01:00", "a", "U9"),
        ("02:00", "c", "U1"),
        ("02:00", "b", "U3"),
        ("02:00", "b", "U2"),
    ]
    rows = [
        make_event(f"{DAY} {time}", f"{COMPLETE} {text}", "STAGE_C_DECEL", unit=unit)
        for time, text, unit in end_events
    ]
    assert values(
        report(
            batches.milestone_event_trace,
            rows,
            [make_event(DAY, COMPLETE, "STAGE_C_DECEL", None)],
        )
    ) == [
        (
            "BATCH_S_1",
            "stage_c_decel_end",
            at(f"{DAY} 02:00"),
            rows[0][3],
            f"{COMPLETE} b",
            "U2",
            4,
            3600,
        )
    ]


def test_coverage_reports_patterns_unmatched_by_any_rule(report):
    code = "PROMPT_STAGE_A_FILL_READY"
    next_day = "2026-02-03"
    rows = [
        make_event(DAY, f"{code} yes", "STAGE_A_INIT_PRIMARY"),
        make_event(next_day, code, "STAGE_A_INIT_PRIMARY", None),
    ]
    rows += [
        make_event(DAY, code, "STAGE_A_INIT_ALTERNATE"),
        make_event(DAY, None, "OTHER"),
    ]
    assert values(report(batches.event_pattern_coverage, rows)) == [
        ("R4", "OTHER", None, 1, 1, at(DAY), at(DAY), 0),
        ("R4", "STAGE_A_INIT_ALTERNATE", code, 1, 1, at(DAY), at(DAY), 0),
        ("R4", "STAGE_A_INIT_PRIMARY", code, 2, 1, at(DAY), at(next_day), 2),
    ]


def test_completeness_compares_only_with_previous_calendar_week(report):
    lots = [
        make_lot_events("1", DAY, [5]),
        make_lot_events("2", "2026-02-08 23:59", []),
        make_lot_events("3", "2026-02-09", [5]),
        make_lot_events("4", "2026-02-23", []),
    ]
    weekly_rows = values(report(cycle_time.milestone_completeness, *lots))
    assert len(weekly_rows) == 3 * 41
    assert [
        (week.day, *rest)
        for week, milestone, *rest in weekly_rows
        if milestone == "stage_a_transfer_end"
    ] == [
        (2, 2, 1, 0.5, None),
        (9, 1, 1, 1.0, 0.5),
        (23, 1, 0, 0.0, None),
    ]


def test_rollup_assigns_lot_to_start_week_and_drops_out_of_range_durations(report):
    lots = [
        make_thawing_lot_events(str(hours), "2026-02-08", hours)
        for hours in (-1, 0, 150, 151)
    ]
    assert values(
        report(
            cycle_time.weekly_duration_rollup,
            *lots,
            make_thawing_lot_events("BATCH_A_1", DAY, 2),
        )
    ) == [
        (date(2026, 2, 2), "L1-THAW", "double", "STAGE_A", "init", 1, 2, 2, 2, 2),
        (date(2026, 2, 2), "L1-THAW", "single", "STAGE_A", "init", 2, 150, 75, 0, 150),
    ]


def test_step_average_sums_micro_step_means_excluding_cleaning(report):
    cleaning_events = [
        make_event(DAY, RUNNING, "STAGE_A_CIP_SKID_SELECT", "1"),
        make_event("2026-02-03", COMPLETE, "STAGE_A_CIP_RELEASE", "1"),
    ]
    lots = [
        make_thawing_lot_events("1", DAY, 1, 10),
        make_thawing_lot_events("2", DAY, 3),
        make_thawing_lot_events("3", DAY, 200, -1),
        make_thawing_lot_events("4", DAY, 200, line="L2"),
    ]
    assert values(report(cycle_time.process_step_average, cleaning_events, *lots)) == [
        ("L1", "STAGE_A", 12, 2, 3, 2)
    ]


def test_medians_exclude_only_delayed_step_and_critical_path_requires_all_five_steps(
    report,
):
    lots = [
        make_lot_events("1", DAY, (4, 1, 8, 1, 6)),
        make_lot_events("2", DAY, (7, 2)),
        make_lot_events("3", DAY, (50, 9)),
        make_lot_events("4", DAY, [5], "L2"),
    ]
    delays = [
        make_floor_message(1, batch_id="3"),
        make_floor_message(2, batch_id="3"),
        make_floor_message(3, batch_id="4"),
    ]
    assert values(report(cycle_time.process_step_median, *lots, delays=delays)) == [
        ("L1", "A_TO_B", 3, 0, 2, 22.5),
        ("L1", "B_TO_C", 1, 0, 1, 22.5),
        ("L1", "STAGE_A", 2, 1, 5.5, 22.5),
        ("L1", "STAGE_B", 1, 0, 8, 22.5),
        ("L1", "STAGE_C", 1, 0, 6, 22.5),
        ("L2", "STAGE_A", 0, 1, None, None),
    ]


def test_percentiles_interpolate_and_count_duplicate_values(report):
    lots = [
        make_thawing_lot_events(str(i), DAY, hours, line=f"L{i}")
        for i, hours in enumerate([1, 6, 6, 16, 151])
    ]
    (spread,) = values(report(cycle_time.step_spread_p20_p80, *lots))
    assert spread == ("STAGE_A", "init", 4, *map(pytest.approx, (4, 6, 10, 6)))


def test_top_ten_idle_periods_are_ranked_within_start_month(report):
    lots = [
        make_lot_events(f"B{i:02}", DAY, (5, hours))
        for i, hours in enumerate([2] * 11 + [3, 151])
    ]
    ranked_df = report(
        cycle_time.longest_idle_lots,
        *lots,
        make_lot_events("MARCH", "2026-02-28 20:00", (5, 1)),
    )
    assert values(
        ranked_df.selectExpr("month(month_start)", "idle_rank", "batch_id", "hours")
    ) == [
        (2, 1, "B11", 3),
        *((2, i + 2, f"B{i:02}", 2) for i in range(9)),
        (3, 1, "MARCH", 1),
    ]


def test_snapshot_window_bounds_are_inclusive(report):
    lots = [
        make_lot_events("A", "2026-04-15 06:00", (4, 2, 8)),
        make_lot_events("B", "2026-04-15 06:00", [6]),
        make_lot_events("C", "2026-04-15 12:01", []),
    ]
    lots += [
        make_lot_events("EDGE", "2026-04-12 12:00", [], "L2"),
        make_lot_events("OLD", "2026-04-12 11:59", [], "L3"),
    ]
    assert values(
        report(cycle_time.latest_batch_per_step, *lots).drop("start_time")
    ) == [
        ("L1", "STAGE_A", "B", 0, 6, None, 3 * 3600),
        ("L1", "STAGE_B", "A", 1, 0, 2, 0),
        ("L2", "STAGE_A", "EDGE", 1, 72, None, None),
    ]


def test_delays_are_assigned_to_shift_by_start_time(report):
    start_times = ["2026-02-02 06:00:00", "2026-02-07 09:59:59"]
    delays = [
        make_floor_message(i, delay_start=start) for i, start in enumerate(start_times)
    ] + [make_floor_message(5, batch_id="UNKNOWN")]
    delays.append(
        make_erp_message(6, "WO1| batch_s_1 |Stage A|2026-02-02 14:20:00|0.5|")
    )
    assert values(
        report(
            cycle_time.delay_shift_view,
            make_lot_events("BATCH_S_1", DAY),
            delays=delays,
        )
    ) == [
        ("L1", "STAGE_A", at("2026-02-02 06:00"), "Day", 2, 10, 30, 40, 0),
        ("L1", "STAGE_A", at("2026-02-06 22:00"), "Weekend Night", 1, 10, 0, 25, 0),
    ]


def test_batch_progress_uses_furthest_milestone_even_if_earlier_ones_are_missing(
    report,
):
    lots = [
        make_lot_events(f"B{completed_steps}", DAY, [1] * completed_steps)
        for completed_steps in range(6)
    ]
    edge_case_events = [
        make_event(DAY, "x", "P", "IDLE"),
        make_event(DAY, "x", "P", None),
        make_event(DAY, RUNNING, "STAGE_C_CENT_INIT", "LOST"),
    ]
    progress_rows = values(
        report(streaming.stream_batch_progress, *lots, edge_case_events * 2),
        "batch_id",
        "progress",
        "raw_event_count",
    )
    assert [row[1:] for row in progress_rows] == [
        *[
            ("STAGE_A", 2),
            ("A_TO_B", 4),
            ("STAGE_B", 5),
            ("B_TO_C", 6),
            ("STAGE_C", 7),
            ("DONE", 8),
        ],
        *[("NOT_STARTED", 2), ("STAGE_C", 2)],
    ]
