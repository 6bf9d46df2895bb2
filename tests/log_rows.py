"""Builders for synthetic automation events and delay messages."""

import json
from datetime import timedelta

from tests.support import at

RUNNING = "STATE_RUNNING"
COMPLETE = "STATE_COMPLETE"


def make_event(
    event_time,
    description,
    phase,
    batch="BATCH_S_1",
    unit="L1-U1",
    instance="1",
    loaded="2026-02-20",
):
    event_time = at(event_time) if isinstance(event_time, str) else event_time
    return (
        batch,
        event_time,
        description,
        f"R4\\UP\\{phase}:1-{instance}\\",
        unit,
        at(loaded),
    )


def make_lot_events(
    batch, start, hours=(5, 1, 8, 1, 6), line="L1", vessel="TANK1", volume=None
):
    """Build a lot's events from its stage and wait durations in hours; fewer than five leave the lot unfinished."""
    start = at(start) if isinstance(start, str) else start
    boundary_events = [
        [
            (RUNNING, "PROCESS_INIT_PATH_A", "THAW"),
            (RUNNING, "STAGE_A_PROCESS_PRIMARY", "THAW"),
        ],
        [
            (RUNNING, "STAGE_A_POST_RINSE", "THAW"),
            (COMPLETE, "STAGE_A_POST_RINSE", "THAW"),
        ],
        [(RUNNING, "STAGE_B_RECEIVE_INIT_PRIMARY", vessel)],
        [(COMPLETE, "STAGE_B_SEND_PRIMARY", vessel)],
        [(RUNNING, "STAGE_C_CENT_INIT", "SPIN")],
        [(COMPLETE, "PROCESS_STAGE_C_HARVEST", "SPIN")],
    ]
    if volume is not None:
        boundary_events[0].append(
            (f"REPORT_BATCH_VOLUME {volume} UNITS L", "VOLUME_ENTRY_PATH_A", "THAW")
        )
    return [
        make_event(
            start + timedelta(hours=sum(hours[:boundary_index])),
            description,
            phase,
            batch,
            f"{line}-{unit}",
        )
        for boundary_index in range(len(hours) + 1)
        for description, phase, unit in boundary_events[boundary_index]
    ]


def make_floor_message(number, received_at="2026-02-02", **fields):
    defaults = {"delay_id": f"FD{number}", "batch_id": "BATCH_S_1", "step": "STAGE_A"}
    timing = {"delay_start": "2026-02-02 08:00:00", "delay_minutes": 10}
    return (
        number,
        "floor",
        at(received_at),
        json.dumps({**defaults, **timing, **fields}),
    )


def make_erp_message(number, payload, received_at="2026-02-02"):
    return number, "erp", at(received_at), payload


def make_entry_message(number, delay_id, reason_code, received_at="2026-02-03"):
    return (
        number,
        "entry",
        at(received_at),
        json.dumps({"delay_id": delay_id, "reason_code": reason_code}),
    )
