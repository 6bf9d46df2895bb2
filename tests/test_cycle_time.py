from datetime import date

import pytest

from plantlake.config import HOT_GROUP_ROWS
from plantlake.operators.checks import DataQualityError
from plantlake.plans import cycle_time
from plantlake.plans.cycle_time.star_schema import GRAINS, check_foreign_keys
from plantlake.sources.tables import DELAY_FEED, EVENT_LOG
from plantlake.sources.warehouse import Warehouse
from tests.log_rows import (
    RUNNING,
    make_entry_message,
    make_event,
    make_floor_message,
    make_lot_events,
)
from tests.support import values


def test_lot_master_derives_line_from_start_event(spark, inputs):
    rows = [
        make_event(
            "2027-01-01 08:00", RUNNING, "PROCESS_INIT_PATH_C", "BATCH_A_1", "ZED"
        ),
        make_event(
            "2027-01-01 09:00", RUNNING, "PROCESS_INIT_PATH_A", "BATCH_A_1", "A-THAW"
        ),
        make_event("2027-01-01 09:00", RUNNING, "PROCESS_INIT_PATH_A", None),
        make_event("2027-01-01 09:00", RUNNING, "OTHER", "NEVER_STARTED"),
    ]
    lots_df = cycle_time.lot_master(spark, inputs({EVENT_LOG: rows}))
    assert values(
        lots_df, "lot_type", "line", "iso_year", "iso_week", "week_start", "cycle_hours"
    ) == [("double", "ZED", 2026, 53, date(2026, 12, 28), None)]


def test_invalid_durations_are_flagged_not_dropped(spark, inputs):
    durations_df = cycle_time.batch_stage_durations(
        spark,
        inputs({EVENT_LOG: make_lot_events("B", "2026-02-02", (150, -1, 151, 0))}),
    )
    assert values(durations_df, "step", "hours", "quality") == [
        ("A_TO_B", -1.0, "negative"),
        ("B_TO_C", 0.0, "ok"),
        ("STAGE_A", 150.0, "ok"),
        ("STAGE_B", 151.0, "unrealistic"),
        ("STAGE_C", None, "missing"),
    ]


def test_throughput_and_float_are_based_on_bottleneck_stage(spark, inputs):
    rows = [
        *make_lot_events("1", "2026-02-02", (5, 1, 8, 1, 6), volume=1000),
        *make_lot_events("2", "2026-02-03", (5, 1, 8, 1, 6), volume=2000),
        *make_lot_events("3", "2026-02-04", (5, 1, 8, 1, 9)),
        *make_lot_events("alone", "2026-02-04", (4, 1, 4, 1, 4), line="L2", volume=500),
    ]
    input_dir = inputs({EVENT_LOG: rows})
    assert values(cycle_time.line_throughput(spark, input_dir)) == [
        ("L1", "STAGE_B", 8.0, 3, 24.0, 1500.0, pytest.approx(7 * 52.177 * 1500)),
        ("L2", "STAGE_A", 4.0, 1, None, 500.0, None),
    ]
    overrun_df = cycle_time.batch_float(spark, input_dir).filter(
        "float_taken_seconds > 0"
    )
    assert values(overrun_df) == [
        ("3", "STAGE_C", "L1", 6 * 3600, 2 * 3600, 2 * 3600, 3600)
    ]


def test_normalizing_by_vessel_count_can_change_bottleneck(spark, inputs):
    rows = [
        row
        for lot_number in range(4)
        for row in make_lot_events(
            str(lot_number), "2026-02-02", vessel=f"TANK{lot_number % 2}"
        )
    ]
    rows += [
        make_event(
            "2026-02-02 14:00", "STATE_COMPLETE", "STAGE_B_RECEIVE_INIT_PRIMARY", "0"
        )
    ]
    rows += [
        make_event("2026-02-02 05:00", "STATE_COMPLETE", "STAGE_A_INIT_PRIMARY", "0")
    ]
    assert values(
        cycle_time.vessel_normalized_step_average(spark, inputs({EVENT_LOG: rows}))
    ) == [
        ("L1", "STAGE_A", 5.0, 1, 1.0, 5.0, 1),
        ("L1", "STAGE_B", 8.0, 2, 2.0, 4.0, 0),
    ]


def test_control_chart_distinguishes_spike_from_drift_and_requires_baseline(
    spark, inputs
):
    baseline_rows = [
        row
        for day, hours in enumerate((4, 5, 6), 1)
        for row in make_lot_events(f"b{day}", f"2026-02-0{day}", [hours])
    ]
    monitored_rows = [
        row
        for day, hours in enumerate((9, 7, 7), start=1)
        for row in make_lot_events(f"m{day}", f"2026-03-0{day}", [hours])
    ]
    new_line_rows = [
        *make_lot_events("n0", "2026-02-01", [5], "L2"),
        *make_lot_events("n1", "2026-03-01", [7], "L2"),
    ]
    chart_df = cycle_time.process_drift_flags(
        spark, inputs({EVENT_LOG: baseline_rows + monitored_rows + new_line_rows})
    )
    assert values(
        chart_df, "batch_id", "rolling_mean", "special_cause_flag", "drift_flag"
    ) == [
        ("m1", 6.0, 1, 0),
        ("m2", 6.2, 0, 0),
        ("m3", 6.8, 0, 1),
        ("n1", 6.0, None, None),
    ]


def test_prior_lots_exclude_lots_with_same_start_time(spark, inputs):
    rows = [
        *make_lot_events("1", "2026-02-01", [2]),
        *make_lot_events("2", "2026-02-01", [4]),
        *make_lot_events("3", "2026-02-02", [9]),
    ]
    comparison_df = cycle_time.batch_vs_history(spark, inputs({EVENT_LOG: rows}))
    assert values(
        comparison_df, "batch_id", "difference_hours", "prior_lots", "prior_avg_hours"
    ) == [
        ("1", -3.0, 0, None),
        ("2", -1.0, 0, None),
        ("3", 4.0, 2, 3.0),
    ]


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_schedule_ranks_running_operations_by_least_slack(
    spark, inputs, configure, hot_rows
):
    configure({HOT_GROUP_ROWS: hot_rows})
    missing_end_rows = [
        row
        for row in make_lot_events("LOST_END", "2026-04-13 08:00")
        if "POST_RINSE" not in row[3]
    ]
    rows = [
        *make_lot_events("HISTORY", "2026-04-01"),
        *make_lot_events("DELAYED", "2026-04-02", (50, 1, 8, 1, 6)),
        *missing_end_rows,
        *make_lot_events("THAWING", "2026-04-15 09:00"),
        *make_lot_events("OVERRUNNING", "2026-04-14 20:00", (5, 1)),
        *make_lot_events("ABANDONED", "2026-03-01", ()),
        *make_lot_events("FIRST_OF_LINE", "2026-04-15 11:00", (), line="L2"),
    ]
    delays = [
        make_floor_message(1, batch_id="DELAYED"),
        make_floor_message(2, batch_id="OVERRUNNING", step="STAGE_B", delay_minutes=45),
    ]
    schedule_df = cycle_time.unit_priority_schedule(
        spark, inputs({EVENT_LOG: rows, DELAY_FEED: delays})
    )
    columns = "line priority_rank batch_id equipment_unit slack_hours turnaround_hours delay_minutes".split()
    assert values(schedule_df, *columns) == [
        ("L1", 1, "OVERRUNNING", "L1-TANK1", -2.0, 7.0, 45),
        ("L1", 2, "THAWING", "L1-THAW", 5.0, 18.0, 0),
        ("L2", 3, "FIRST_OF_LINE", "L2-THAW", None, None, 0),
    ]


def test_schedule_excludes_aborted_and_pressed_lots_and_ignores_data_after_as_of_time(
    spark, inputs
):
    last_events = {
        "ABORTED": ("12:00", "STATE_ABORTED", "LOT_CONTROL"),
        "ABORTED_LATER": ("12:01", "STATE_ABORTED", "LOT_CONTROL"),
        "PRESSED": ("11:00", RUNNING, "STAGE_D_PRESS"),
        "PRESSED_LATER": ("13:00", RUNNING, "STAGE_D_PRESS"),
    }
    rows = [
        row
        for batch_id in last_events
        for row in make_lot_events(batch_id, "2026-04-14 12:00", (5, 1, 8, 1))
    ]
    rows += [
        make_event(f"2026-04-15 {time}", *rest, batch_id)
        for batch_id, (time, *rest) in last_events.items()
    ]
    rows.append(
        make_event("2026-04-15 14:00", "STATE_ABORTED", "LOT_CONTROL", "ABORTED")
    )
    delay_fields = {"batch_id": "ABORTED_LATER", "step": "STAGE_C"}
    delays = [
        make_floor_message(1, "2026-04-15 12:00", **delay_fields),
        make_floor_message(2, "2026-04-15 12:01", **delay_fields),
    ]
    delays.append(
        make_floor_message(
            3, "2026-04-15 12:01", delay_id="FD1", delay_minutes=99, **delay_fields
        )
    )
    schedule_df = cycle_time.unit_priority_schedule(
        spark, inputs({EVENT_LOG: rows, DELAY_FEED: delays})
    )
    assert values(schedule_df, "batch_id", "step", "delay_minutes") == [
        ("ABORTED_LATER", "STAGE_C", 10),
        ("PRESSED_LATER", "STAGE_C", 0),
    ]


def test_worklist_includes_uncoded_delays_and_unexplained_overruns(spark, inputs):
    hours_by_batch = {
        "A": 5,
        "B": 5,
        "C": 5,
        "D": 5,
        "EXPLAINED": 6,
        "SILENT": 6,
        "PARTLY": 7,
    }
    rows = [
        row
        for batch_id in hours_by_batch
        for row in make_lot_events(batch_id, "2026-02-02", [hours_by_batch[batch_id]])
    ]
    delays = [
        make_floor_message(1, batch_id="EXPLAINED"),
        make_floor_message(2, batch_id="PARTLY"),
        make_floor_message(3, batch_id="UNKNOWN"),
    ]
    delays += [
        make_floor_message(4, batch_id="A"),
        make_floor_message(5, batch_id="A", step="STAGE_C"),
    ] * 2
    reason_entries = [
        make_entry_message(10, "FD1", "QUALITY"),
        make_entry_message(11, "FD2", "QUALITY"),
        make_entry_message(12, "FD4", "QUALITY"),
        make_entry_message(13, "FD4", None),
    ]
    worklist_df = cycle_time.delay_entry_worklist(
        spark, inputs({EVENT_LOG: rows, DELAY_FEED: delays + reason_entries})
    )
    assert values(worklist_df.drop("line", "start_time", "end_time")) == [
        ("A", "STAGE_A", 0, 1, 10, 1, 0),
        ("A", "STAGE_C", None, 1, 10, 1, None),
        ("PARTLY", "STAGE_A", 7200, 1, 10, 0, 6600),
        ("SILENT", "STAGE_A", 3600, 0, 0, 0, 3600),
    ]


def test_star_schema_keeps_orphan_delays_and_rejects_other_foreign_key_violations(
    spark, inputs, output_dir
):
    input_dir = inputs(
        {
            EVENT_LOG: make_lot_events("BATCH_S_1", "2026-02-02"),
            DELAY_FEED: [
                make_floor_message(1),
                make_floor_message(2, batch_id="UNKNOWN"),
            ],
        }
    )
    assert values(
        cycle_time.process_star_schema_publish(spark, input_dir, output_dir)
    ) == [
        ("batch_step_fact", 18, 1, 0),
        ("delay_unification", 2, 2, 1),
        ("latest_batch_per_step", 0, 0, 0),
        ("lot_master", 1, 1, 0),
        ("micro_step_lookup", 18, None, None),
        ("weekly_duration_rollup", 1, None, None),
    ]
    tables = {name: Warehouse(spark, output_dir).read(name) for name in GRAINS}
    with pytest.raises(DataQualityError, match="missing from lot_master"):
        check_foreign_keys(
            {**tables, "lot_master": tables["lot_master"].filter("false")}
        )
