from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from plantlake.operators.checks import DataQualityError
from plantlake.plans import batches
from plantlake.plans.batches.events import LotRewrite
from plantlake.plans.batches.rules import (
    GOLD_MILESTONES,
    LATER_STAGE_MILESTONES,
    phase_span_milestones,
)
from plantlake.sources.tables import DOWNSTREAM_LOG, EVENT_LOG
from plantlake.sources.warehouse import Warehouse
from tests.log_rows import COMPLETE, RUNNING, make_event, make_lot_events
from tests.support import Stopped, add_input_file, assert_matches_sql, at, values

DAY = "2026-02-02"


def test_normalization_filters_by_phase_instance_unit_and_time_window(spark, inputs):
    valid_rows = [
        make_event("2026-01-01", "a", "P"),
        make_event(DAY, None, "P", batch=None, instance="19", unit="null"),
    ]
    invalid_rows = [
        make_event("2025-12-31 23:59:59", "b", "P"),
        make_event(None, "b", "P"),
        make_event(DAY, "b", "P", instance="10"),
    ]
    invalid_rows += [make_event(DAY, "b", "P", unit=unit) for unit in ("NULL-1", None)]
    events = batches.batch_events_normalized(
        spark, inputs({EVENT_LOG: valid_rows + invalid_rows})
    )
    assert values(events, "event_description") == [(None,), ("a",)]


def test_lot_rewrites_preserve_full_serial_and_are_configurable(spark, inputs):
    rows = [
        make_event(DAY, "x", "P", "BATCH_CAMPAIGN_00001012", instance=instance)
        for instance in "123"
    ]
    prompts = ("PROMPT-INTER-LOT-RINSE-SELECT", None)
    rows += [
        make_event(DAY, prompt, "PROCESS_STAGE_C_HARVEST", "BATCH_A_7")
        for prompt in prompts
    ]
    rows += [make_event(DAY, "x", "P", "BATCH_CAMPAIGN_X")]
    input_dir = inputs({EVENT_LOG: rows})
    assert values(
        batches.batch_events_normalized(spark, input_dir), "rewrite_rule", "batch_id"
    ) == [
        (0, "BATCH_A_7"),
        (0, "BATCH_CAMPAIGN_00001012"),
        (1, "BATCH_CAB00001012"),
        (2, "BATCH_CAA"),
        (2, "BATCH_CAA00001012"),
        (3, "BATCH_A_B7"),
    ]
    third_lot = batches.batch_events_normalized(
        spark, input_dir, rewrites=[LotRewrite("C", "%CAMPAIGN%", "%:1-3\\")]
    )
    assert values(third_lot.filter("rewrite_rule > 0"), "batch_id") == [
        ("BATCH_CAC00001012",)
    ]


def test_supports_case_insensitive_matching_and_fixed_length_serials(spark, inputs):
    input_dir = inputs(
        {
            EVENT_LOG: [
                make_event(
                    DAY, "state_running", "process_init_path_a", "batch_campaign_1012"
                )
            ]
        }
    )
    rewrites = [LotRewrite("A", "BATCH_CAMPAIGN_%", "%", serial_length=3)]
    case_sensitive, case_insensitive = (
        batches.batch_process_times_gold(
            spark, input_dir, rewrites=rewrites, ignore_case=ignore_case
        ).first()[:2]
        for ignore_case in (False, True)
    )
    assert (case_sensitive, case_insensitive) == (
        ("batch_campaign_1012", None),
        ("BATCH_CAA012", at(DAY)),
    )


def test_parses_values_from_text_and_ignores_malformed_values(spark, inputs):
    # The malformed values are synthetic examples written for this test.
    volumes = [
        "4200.005 UNITS L",
        "5000 UNITS L",
        "1,000.5 UNITS L",
        "12",
        "pending UNITS L",
        "9" * 30 + " UNITS L",
    ]
    manual_timestamps = [
        "2026-02-01 04:05 by hand",
        "2026-02-01 05:00",
        "2026-01-32 00:00",
        "n/a",
    ]
    rows = [
        make_event(DAY, f"REPORT_BATCH_VOLUME {text}", "VOLUME_ENTRY_PATH_B")
        for text in volumes
    ]
    for code in ("REPORT_LOAD_CLEAN_START", "REPORT_LOAD_CLEAN_END"):
        rows += [
            make_event(DAY, f"{code} {text}", "STAGE_C_REASSEMBLY")
            for text in manual_timestamps
        ]
    prompts = [
        "PROMPT_SELECT_RECIPE_VARIANT".ljust(95, ".") + "07 accepted",
        "PROMPT_SELECT_RECIPE_VARIANT skipped",
    ]
    input_dir = inputs(
        {
            EVENT_LOG: rows
            + [
                make_event(DAY, prompt, "STAGE_B_PH_INIT_ALTERNATE")
                for prompt in prompts
            ]
        }
    )

    gold = batches.batch_process_times_gold(spark, input_dir).first()
    assert (gold.batch_volume_liters, gold.stage_b_recipe_variant) == (
        Decimal("4200.01"),
        "07",
    )
    assert gold.stage_c_load_clean_start == at("2026-02-01 04:05")
    assert gold.stage_c_load_clean_end == at("2026-02-01 05:00")
    assert values(
        batches.parsed_value_audit(spark, input_dir).groupBy("parse_ok").count()
    ) == [(0, 9), (1, 7)]


def test_aging_hold_is_chosen_per_event(spark, inputs):
    rows = [
        make_event(time, COMPLETE, "STAGE_B_BUFFER_ADD_PRIMARY")
        for time in ("2026-02-02 00:00", "2026-02-02 01:00")
    ]
    gold = batches.batch_process_times_gold(
        spark, inputs({EVENT_LOG: rows}), hold_cutoff=at(DAY)
    ).first()
    assert (gold.stage_b_buffer_add_end, gold.stage_b_aging_end) == (
        at(f"{DAY} 01:00"),
        at(f"{DAY} 05:00"),
    )


def test_later_stage_milestones_extend_gold_row(spark, inputs):
    rows = [
        *make_lot_events("BATCH_S_1", DAY),
        make_event(
            "2026-02-03 01:00", RUNNING, "UP_PRESS\\STAGE_D_PRESS", unit="L1-PRESS2"
        ),
        make_event(
            "2026-02-03 01:05", RUNNING, "UP_PRESS\\STAGE_D_PRESS", unit="L1-PRESS2"
        ),
        make_event("2026-02-03 03:00", COMPLETE, "UP_PRESS\\STAGE_D_PRESS"),
        make_event("2026-02-03 03:30", COMPLETE, "UP_PRESS\\LINE_FLUSH"),
        make_event("2026-02-03 09:00", COMPLETE, "UP_TANK\\LINE_FLUSH"),
        make_event("2026-02-03 10:00", COMPLETE, "POLISH"),
        make_event(
            "2026-02-04 10:00", "STATE_ABORTED by operator", "LOT_CONTROL", batch=None
        ),
    ]
    input_dir = inputs({EVENT_LOG: rows})
    milestones = [*LATER_STAGE_MILESTONES, *phase_span_milestones("polish", "POLISH")]
    extended = batches.later_stage_milestones(spark, input_dir, later=milestones)
    aborted, pressed = sorted(extended.collect(), key=lambda row: row.raw_event_count)
    assert (pressed.stage_d_press_start, pressed.stage_d_press_end) == (
        at("2026-02-03 01:00"),
        at("2026-02-03 03:00"),
    )
    assert (pressed.stage_d_line_flush_end, pressed.closeout_time) == (
        at("2026-02-03 03:30"),
        None,
    )
    assert (pressed.stage_d_press_unit, pressed.aborted_time) == ("L1-PRESS2", None)
    assert pressed.polish_end == at("2026-02-03 10:00")
    assert aborted.aborted_time == at("2026-02-04 10:00")
    gold = extended.select(
        "batch_id", *(rule.name for rule in GOLD_MILESTONES), "raw_event_count"
    )
    assert_matches_sql(gold, "batch_process_times_gold", input_dir)


def test_closeout_time_requires_completed_or_confirmed_closeout(spark, inputs):
    press_steps = [
        (RUNNING, "UP_PRESS\\STAGE_D_PRESS"),
        (COMPLETE, "UP_PRESS\\SAMPLE_DRAW"),
    ]
    volume_steps = [
        (f"REPORT_FINAL_VOLUME {text} UNITS L", "FINAL_SEND")
        for text in ("900", "1104.5", "1000", "pending")
    ]
    polishing_steps = [
        (RUNNING, "POLISHING_ALTERNATE"),
        (COMPLETE, "POLISHING_ALTERNATE"),
    ] * 2
    steps_by_batch = {
        "BY_HAND": [
            (RUNNING, "LOT_CLOSEOUT"),
            ("PROMPT_CLOSEOUT_CONFIRM", "LOT_CLOSEOUT"),
        ],
        "CLOSED": [*polishing_steps, *volume_steps, (COMPLETE, "LOT_CLOSEOUT")],
        "STOPPED": [(RUNNING, "LOT_CLOSEOUT"), ("STATE_ABORTED", "LOT_CLOSEOUT")],
    }
    downstream_rows = [
        make_event(f"{DAY} 0{hour}:00", *step, batch)
        for batch in steps_by_batch
        for hour, step in enumerate(steps_by_batch[batch])
    ]
    main_rows = [
        make_event(DAY, *step, batch)
        for step in press_steps
        for batch in ("CLOSED", "PRESSING")
    ]
    extended = batches.later_stage_milestones(
        spark, inputs({EVENT_LOG: main_rows, DOWNSTREAM_LOG: downstream_rows})
    )
    hour_exprs = [
        f"hour({name})"
        for name in (
            "polishing_start",
            "polishing_end",
            "closeout_time",
            "aborted_time",
        )
    ]
    metric_columns = (
        "final_volume_liters",
        "raw_event_count",
        "downstream_event_count",
    )
    assert values(extended.selectExpr("batch_id", *hour_exprs, *metric_columns)) == [
        ("BY_HAND", None, None, 1, None, None, 0, 2),
        ("CLOSED", 0, 3, 8, None, 1000, 2, 9),
        ("PRESSING", None, None, None, None, None, 2, 0),
        ("STOPPED", None, None, None, 1, None, 0, 2),
    ]


def make_cip_parent_event(number, parent, time=DAY):
    return make_event(
        time, f"REPORT_CIP_PARENT {parent} confirmed", "CIP_LINK", f"BATCH_CIP_{number}"
    )


def test_cip_linking_follows_one_hop_and_chain_resolution_finds_root(spark, inputs):
    rows = [
        make_event(DAY, "x", "P"),
        *[
            make_cip_parent_event(1, "BATCH_S_9"),
            make_cip_parent_event(1, "BATCH_S_1", "2026-02-03"),
            make_cip_parent_event(2, "BATCH_CIP_1"),
            make_cip_parent_event(3, "NONE"),
        ],
        *[
            make_cip_parent_event(4, "BATCH_CIP_5"),
            make_cip_parent_event(5, "BATCH_CIP_5"),
            make_cip_parent_event(6, "BATCH_CIP_7"),
        ],
        *[
            make_event(DAY, COMPLETE, "STAGE_A_CIP_CYCLE", f"BATCH_CIP_{number}")
            for number in (1, 7)
        ],
    ]
    input_dir = inputs({EVENT_LOG: rows})
    linked = batches.cip_linked_milestones(spark, input_dir).filter(
        "batch_id RLIKE '_[12]$'"
    )
    assert values(
        linked,
        "batch_id",
        "stage_a_cip_cycle_end",
        "linked_cip_batches",
        "raw_event_count",
    ) == [
        ("BATCH_CIP_2", None, 0, 1),
        ("BATCH_S_1", at(DAY), 1, 4),
    ]
    assert [
        (row[2], row[4])
        for row in values(batches.cip_chain_resolution(spark, input_dir))
    ] == [
        *[("resolved", 1), ("resolved", 2), ("unknown_parent", None)],
        *[("cycle", None), ("cycle", None), ("unreported", None), ("unreported", None)],
    ]
    gold = batches.batch_gold_linked_cleaning(spark, input_dir)
    assert values(
        gold,
        "batch_id",
        "stage_a_cip_cycle_end",
        "linked_cip_batches",
        "raw_event_count",
    ) == [
        *((f"BATCH_CIP_{number}", None, 0, 1) for number in (3, 4, 5, 6)),
        ("BATCH_CIP_7", at(DAY), 0, 1),
        ("BATCH_S_1", at(DAY), 2, 5),
    ]


def test_phase_runs_handle_missing_duplicate_and_simultaneous_events(
    spark, inputs, either_scale
):
    states = [
        (1, COMPLETE),
        (2, RUNNING),
        (2, RUNNING),
        (3, RUNNING),
        (3, COMPLETE),
        (4, COMPLETE),
        (5, RUNNING),
    ]
    rows = [make_event(f"{DAY} 0{hour}:00", state, "P") for hour, state in states] + [
        make_event(DAY, RUNNING, "P", batch=None)
    ]
    runs = batches.phase_run_intervals(spark, inputs({EVENT_LOG: rows}))
    assert values(runs, "run_number", "duration_seconds", "event_count") == [
        (1, None, 1),
        (2, 7200, 5),
        (3, None, 1),
    ]


def test_utilization_merges_overlapping_runs_and_splits_at_shift_boundaries(
    spark, inputs
):
    friday_runs = [
        ("A", "18:00", "23:00"),
        ("B", "19:00", "20:00"),
        ("C", "21:00", "22:00"),
        ("D", "15:00", "15:00"),
    ]
    rows = [
        make_event(f"2026-02-06 {time}", state, "P", batch)
        for batch, *times in friday_runs
        for time, state in zip(times, (RUNNING, COMPLETE))
    ]
    assert values(
        batches.equipment_utilization_by_shift(spark, inputs({EVENT_LOG: rows}))
    ) == [
        ("L1-U1", at("2026-02-06 14:00"), "Swing", 4 * 3600, 0.5, 3),
        ("L1-U1", at("2026-02-06 22:00"), "Weekend Night", 3600, 1 / 12, 1),
    ]


def test_medallion_refresh_resumes_without_losing_or_duplicating_events(
    spark, inputs, output_dir, stop_before_publishing
):
    rows = [
        *make_lot_events("BATCH_S_1", DAY),
        *[make_event("2026-02-01", RUNNING, "PROCESS_INIT_PATH_C", loaded="2026-03-10")]
        * 2,
        *[
            make_event(DAY, "x", "P", batch=None, loaded=loaded_at)
            for loaded_at in ("2026-03-10", "2026-04-10")
        ],
        make_event(DAY, "x", "P", unit=None),
    ]
    input_dir = inputs({EVENT_LOG: rows})
    stop_before_publishing(2)
    with pytest.raises(Stopped):
        batches.batch_medallion_refresh(spark, input_dir, output_dir)
    gold = batches.batch_medallion_refresh(spark, input_dir, output_dir)
    assert values(
        gold,
        "batch_id",
        "process_start_time",
        "raw_event_count",
        "first_load",
        "last_load",
    ) == [
        (None, None, 2, 2, 3),
        ("BATCH_S_1", at("2026-02-01"), 10, 1, 2),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert (
        warehouse.read("batch_event_bronze").count(),
        warehouse.read("batch_event_silver").count(),
    ) == (13, 12)


def test_backfill_resumes_and_rewrites_individual_month_partitions(
    spark, inputs, output_dir, stop_before_publishing
):
    def list_partition_files(month):
        return (
            Warehouse(spark, output_dir)
            .read("batch_history", [f"first_event_month={month}"])
            .inputFiles()
        )

    input_dir = inputs(
        {
            EVENT_LOG: [
                *make_lot_events("OLD", "2022-03-31 20:00"),
                *make_lot_events("NEW", DAY),
            ]
        }
    )
    # Fail after publishing the plan, three months of events, their combined result and the first gold partition.
    stop_before_publishing(7)
    with pytest.raises(Stopped):
        batches.batch_history_backfill(spark, input_dir, output_dir)
    completed_files = list_partition_files("2022-03-01")
    assert completed_files and not list_partition_files("2026-02-01")
    assert_matches_sql(
        batches.batch_history_backfill(spark, input_dir, output_dir),
        "batch_history_backfill",
        input_dir,
    )

    add_input_file(Path(input_dir), EVENT_LOG, [make_event(DAY, "late", "P", "NEW")])
    rewritten = batches.batch_history_backfill(
        spark, input_dir, output_dir, rewrite_months=[date(2026, 2, 1)]
    )
    assert values(rewritten, "batch_id", "raw_event_count") == [("NEW", 9), ("OLD", 8)]
    assert list_partition_files("2022-03-01") == completed_files

    add_input_file(
        Path(input_dir), EVENT_LOG, [make_event("2026-01-05", "earlier", "P", "NEW")]
    )
    with pytest.raises(DataQualityError, match="moved"):
        batches.batch_history_backfill(
            spark, input_dir, output_dir, rewrite_months=[date(2026, 1, 1)]
        )


def test_resumed_backfill_does_not_reaggregate_completed_months(
    spark, inputs, output_dir, stop_before_publishing
):
    events = make_lot_events("SPANNING", "2022-03-31 20:00")
    stop_before_publishing(3)
    with pytest.raises(Stopped):
        batches.batch_history_backfill(
            spark, input_dir := inputs({EVENT_LOG: events}), output_dir
        )
    input_dir_without_march = inputs(
        {EVENT_LOG: [row for row in events if row[1] >= at("2022-04-01")]}
    )
    resumed = batches.batch_history_backfill(spark, input_dir_without_march, output_dir)
    assert values(resumed, "first_event_month", "raw_event_count") == [
        (date(2022, 3, 1), 8)
    ]
    assert_matches_sql(resumed, "batch_history_backfill", input_dir)
