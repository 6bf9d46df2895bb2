from datetime import date

import pytest

from plantlake.plans import delays
from plantlake.plans.delays.reasons import read_quarantined_entries
from plantlake.sources.loads import build_load_windows
from plantlake.sources.tables import DELAY_FEED
from plantlake.sources.warehouse import Warehouse
from tests.log_rows import make_entry_message, make_erp_message, make_floor_message
from tests.support import (
    Stopped,
    add_input_file,
    assert_matches_sql,
    at,
    expected_rows,
    values,
)


def test_work_orders_are_normalized_and_invalid_corrections_are_ignored(spark, inputs):
    rows = [
        make_erp_message(1, "WO1| batch_s_1  |Stage B|2026-03-08 01:00:00|1.025|"),
        *[make_floor_message(2, note="first")] * 2,
        make_floor_message(3, delay_id="FD2", delay_minutes=0, note=" corrected "),
        make_floor_message(4, "2026-02-09", delay_id="FD2", delay_minutes=-5),
    ]
    assert values(delays.delay_unification(spark, inputs({DELAY_FEED: rows}))) == [
        ("erp", "WO1", "BATCH_S_1", "STAGE_B", at("2026-03-07 23:58"), 62, None, 1),
        (
            "floor",
            "FD2",
            "BATCH_S_1",
            "STAGE_A",
            at("2026-02-02 08:00"),
            0,
            " corrected ",
            3,
        ),
    ]


def test_invalid_reports_are_quarantined_with_their_reason(spark, inputs, output_dir):
    # These payloads are deliberately corrupted for the test.
    valid_json = make_floor_message(0)[3]
    malformed_payloads = [
        None,
        "",
        valid_json[:-1],
        valid_json + "]",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "null",
    ]
    cases = [
        ((0, "floor", at("2026-02-02"), payload), "malformed_payload")
        for payload in malformed_payloads
    ] + [
        (make_floor_message(0, delay_minutes=1.5), "malformed_payload"),
        (
            make_erp_message(0, "WO|b|Stage A|2026-02-02 08:00:00|1|a|b"),
            "malformed_payload",
        ),
        (make_erp_message(0, None), "malformed_payload"),
        (make_floor_message(0, delay_id=""), "missing_delay_id"),
        (make_floor_message(0, batch_id="  "), "missing_lot"),
        (make_floor_message(0, step=None), "unknown_step"),
        (make_floor_message(0, delay_start="2026-02-30 08:00:00"), "bad_time"),
        (make_floor_message(0, delay_minutes=None), "bad_length"),
        (make_erp_message(0, "WO|b|Stage A|2026-02-02 08:00:00|-0.5|"), "bad_length"),
        (make_erp_message(0, "WO|b|Stage A|2026-02-02 08:00:00|1e99|"), "bad_length"),
        (
            make_erp_message(0, "WO|b|Stage A|2026-02-02 08:00:00|99999999999999|"),
            "bad_time",
        ),
        (make_erp_message(0, "WO|b|Stage A|2026-02-02 08:00:00|99999999|"), "bad_time"),
    ]
    input_dir = inputs(
        {
            DELAY_FEED: [
                (message_id, *message[1:])
                for message_id, (message, _) in enumerate(cases)
            ]
        }
    )
    assert delays.delay_unification(spark, input_dir, output_dir).isEmpty()
    quarantine_df = Warehouse(spark, output_dir).read("delay_report_quarantine")
    assert values(quarantine_df, "message_id", "reason") == [
        (message_id, reason) for message_id, (_, reason) in enumerate(cases)
    ]


def test_reason_upsert_applies_inserts_updates_and_deletes_after_restart(
    spark, inputs, output_dir, stop_before_publishing
):
    later_date = "2026-03-20"
    rows = [make_floor_message(number) for number in (1, 2, 3, 4)]
    rows += [
        make_entry_message(10 + number, f"FD{number}", "QUALITY")
        for number in (1, 2, 3)
    ]
    rows += [
        make_entry_message(21, "FD1", " staffing ", later_date),
        make_entry_message(22, "FD2", None, later_date),
        make_entry_message(23, "FD3", "TBD", later_date),
    ]
    rows += [make_entry_message(24, "FD4", "MATERIAL", later_date)] * 2
    rows += [
        make_entry_message(25, "FD9", "MATERIAL", later_date),
        make_entry_message(26, "FD3", "", later_date),
    ]
    input_dir = inputs({DELAY_FEED: rows})

    stop_before_publishing(2)
    with pytest.raises(Stopped):
        delays.delay_reason_upsert(spark, input_dir, output_dir)
    reasons_df = delays.delay_reason_upsert(spark, input_dir, output_dir)
    assert values(reasons_df, "delay_id", "reason_code") == [
        ("FD1", "STAFFING"),
        ("FD3", "QUALITY"),
        ("FD4", "MATERIAL"),
    ]
    assert_matches_sql(reasons_df, "delay_reason_upsert", input_dir)
    quarantine_df = read_quarantined_entries(Warehouse(spark, output_dir))
    rejection_reasons = dict(values(quarantine_df, "message_id", "reason"))
    assert rejection_reasons == {
        23: "unknown_code",
        25: "unknown_delay",
        26: "unknown_code",
    }


def test_late_arriving_reports_update_stored_reasons(spark, tmp_path, output_dir):
    def run_upsert(rows, *window_ends):
        load_windows = build_load_windows(*map(at, window_ends), with_rest=False)
        reasons_df = delays.delay_reason_upsert(
            spark,
            add_input_file(tmp_path / "input", DELAY_FEED, rows),
            output_dir,
            load_windows,
        )
        return values(reasons_df, "delay_id", "delay_minutes")

    assert run_upsert(
        [
            make_floor_message(1),
            make_entry_message(2, "FD1", "QUALITY"),
            make_entry_message(3, "FD5", "QUALITY"),
        ],
        "2026-03-01",
    ) == [("FD1", 10)]
    late_reports = [
        make_floor_message(4, "2026-03-02", delay_id="FD1", delay_minutes=25),
        make_floor_message(5, "2026-03-02"),
    ]
    assert run_upsert(late_reports, "2026-03-01", "2026-04-01") == [
        ("FD1", 25),
        ("FD5", 10),
    ]


def test_pareto_shares_are_null_when_total_delay_is_zero(spark, inputs):
    rows = [
        make_floor_message(1, delay_minutes=30),
        make_floor_message(2),
        make_floor_message(3, step="STAGE_B", delay_minutes=0),
        make_entry_message(4, "FD2", "QUALITY"),
    ]
    assert values(delays.delay_reason_pareto(spark, inputs({DELAY_FEED: rows}))) == [
        ("STAGE_A", "QUALITY", 1, 1, 10, 2, 0.25, 1.0),
        ("STAGE_A", "UNCODED", 1, 1, 30, 1, 0.75, 0.75),
        ("STAGE_B", "UNCODED", 1, 1, 0, 1, None, None),
    ]


def test_feed_quality_counts_all_messages_and_redeliveries(spark, inputs):
    rows = [
        make_floor_message(1),
        make_floor_message(1),
        make_floor_message(2),
        make_floor_message(3),
        make_floor_message(4, step="STAGE_X"),
        make_floor_message(5, "2026-02-09"),
    ]
    rows += [
        make_entry_message(6, "FD1", "TBD"),
        (7, None, at("2026-02-08"), None),
        (8, "FLOOR", at("2026-02-08"), ""),
    ]
    week_start = date(2026, 2, 2)
    assert values(delays.delay_feed_quality(spark, inputs({DELAY_FEED: rows}))) == [
        (week_start, "entry", "unknown_code", 1, 0, 1.0),
        (week_start, "floor", "readable", 3, 1, 0.75),
        (week_start, "floor", "unknown_step", 1, 0, 0.25),
        (week_start, "other", "unknown_source", 2, 0, 1.0),
        (date(2026, 2, 9), "floor", "readable", 1, 0, 1.0),
    ]


def test_feed_quality_reconciles_with_feed_and_valid_report_counts(spark, sample_dir):
    rows = delays.delay_feed_quality(spark, sample_dir).collect()
    assert (
        sum(row.message_count + row.redeliveries for row in rows)
        == DELAY_FEED.read(spark, sample_dir).count()
    )
    valid_report_count = sum(
        row.message_count
        for row in rows
        if row.outcome == "readable" and row.source_system != "entry"
    )
    assert valid_report_count == len(expected_rows(sample_dir, "valid_delay_reports"))
