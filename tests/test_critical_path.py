import random
from functools import cache
from graphlib import CycleError

import pytest
from pyspark.sql.functions import col

from plantlake.operators.critical_path import compute_critical_path
from plantlake.plans.cycle_time.critical_path import (
    compute_critical_paths,
    compute_micro_step_gains,
)
from tests.support import at, values

TASK_SCHEMA = "project int, task string, days int"


def compute_earliest_starts(durations, predecessors):
    earliest_start = cache(
        lambda task: max(
            (earliest_start(pred) + durations[pred] for pred in predecessors[task]),
            default=0,
        )
    )
    return {task: earliest_start(task) for task in durations}, max(
        earliest_start(task) + durations[task] for task in durations
    )


def brute_force_floats(task, durations, predecessors):
    """Return the task's total float and free float by trying every delay.

    Total float is the longest delay that leaves the project end unchanged. Free float also leaves every start unchanged.
    """
    baseline = compute_earliest_starts(durations, predecessors)
    delayed_schedules = {
        delay: compute_earliest_starts(
            durations | {task: durations[task] + delay}, predecessors
        )
        for delay in range(baseline[1] + 1)
    }
    total_float = max(
        delay for delay, (_, end) in delayed_schedules.items() if end == baseline[1]
    )
    return total_float, max(
        delay for delay, schedule in delayed_schedules.items() if schedule == baseline
    )


@pytest.mark.parametrize("density", [0.0, 0.25, 0.7])
def test_total_and_free_float_match_brute_force(frame, density):
    rng = random.Random(4)
    task_names = list("jbhdaicfge")
    predecessors = {
        task: [other for other in task_names[:n] if rng.random() < density]
        for n, task in enumerate(task_names)
    }
    projects = [{task: rng.randrange(6) for task in task_names} for _ in range(30)]
    tasks_df = frame(
        TASK_SCHEMA,
        [
            (project_id, *task)
            for project_id, durations in enumerate(projects)
            for task in durations.items()
        ],
    )
    expected = [
        (
            project_id,
            task,
            durations[task],
            end,
            starts[task],
            *brute_force_floats(task, durations, predecessors),
        )
        for project_id, durations in enumerate(projects)
        for starts, end in [compute_earliest_starts(durations, predecessors)]
        for task in task_names
    ]
    assert values(
        compute_critical_path(tasks_df, ["project"], col("task"), "days", predecessors)
    ) == sorted(expected)


def test_missing_tasks_have_zero_duration_unknown_tasks_have_null_float_and_cycles_raise(
    frame,
):
    tasks_df = frame(
        TASK_SCHEMA, [(None, "a", 2), (None, "c", None), (None, "stranger", 9)]
    )
    schedule_df = compute_critical_path(
        tasks_df, ["project"], col("task"), "days", {"b": ["a"], "c": ["b"]}
    )
    assert values(
        schedule_df, "task", "path_length", "earliest_start", "total_float"
    ) == [
        ("a", 2, 0, 0),
        ("c", 2, 2, 0),
        ("stranger", 2, None, None),
    ]
    with pytest.raises(CycleError):
        compute_critical_path(
            tasks_df, ["project"], col("task"), "days", {"a": ["b"], "b": ["a"]}
        )


def test_long_cleaning_becomes_critical_and_missing_duration_is_estimated(frame):
    def make_row(lot, step, micro_step, end):
        start = at("2026-02-02")
        end = end and at(f"2026-02-02 {end}")
        return (
            lot,
            step,
            micro_step,
            "L1",
            start,
            end,
            end and (end - start).total_seconds() / 3600,
        )

    cleaning_end_times = {"QUICK": "00:00:04.9", "SLOW": "00:00:15", "UNKNOWN": None}
    rows = [
        make_row(lot, "STAGE_B", "cip", end) for lot, end in cleaning_end_times.items()
    ]
    rows += [make_row(lot, "STAGE_A", "fill", "00:00:10") for lot in cleaning_end_times]
    rows += [make_row(lot, "STAGE_B", "send", "00:00:20") for lot in cleaning_end_times]
    time_fields = "start_time timestamp_ntz, end_time timestamp_ntz, hours double"
    result_df = compute_critical_paths(
        frame(
            f"batch_id string, step string, micro_step string, line string, {time_fields}",
            rows,
        )
    )
    columns = (
        "batch_id",
        "micro_step",
        "duration_seconds",
        "estimated",
        "path_seconds",
        "total_float_seconds",
    )
    assert values(result_df.filter("micro_step != 'send'"), *columns) == [
        *[("QUICK", "cip", 4, 0, 30, 6), ("QUICK", "fill", 10, 0, 30, 0)],
        *[("SLOW", "cip", 15, 0, 35, 0), ("SLOW", "fill", 10, 0, 35, 5)],
        *[("UNKNOWN", "cip", 9.5, 1, 30, 0.5), ("UNKNOWN", "fill", 10, 0, 30, 0)],
    ]


@pytest.mark.parametrize("density", [0.0, 0.25, 0.7, 1.0])
def test_drag_equals_time_saved_when_task_duration_is_zero(frame, density):
    rng = random.Random(5)
    task_names = list("jbhdaicfge")
    predecessors = {
        task: [other for other in task_names[:n] if rng.random() < density]
        for n, task in enumerate(task_names)
    }
    projects = [{task: rng.randrange(6) for task in task_names} for _ in range(60)]
    tasks_df = frame(
        TASK_SCHEMA,
        [
            (project_id, *task)
            for project_id, durations in enumerate(projects)
            for task in durations.items()
        ],
    )
    expected = [
        (
            project_id,
            task,
            compute_earliest_starts(durations, predecessors)[1]
            - compute_earliest_starts(durations | {task: 0}, predecessors)[1],
        )
        for project_id, durations in enumerate(projects)
        for task in task_names
    ]
    schedule_df = compute_critical_path(
        tasks_df, ["project"], col("task"), "days", predecessors, drag=True
    )
    assert values(schedule_df, "project", "task", "drag") == sorted(expected)


def test_gain_is_capped_when_parallel_cleaning_becomes_critical(frame, either_scale):
    predecessors = {"A.send": ["A.fill", "A.cip"], "A.weigh": ["A.send"]}
    durations_by_lot = {
        "FAST": {"fill": 10, "cip": 12, "send": 20},
        "SLOW": {"fill": 50, "cip": 46, "send": 26},
    }
    rows = [
        (lot, "A", micro_step, "L1", float(seconds), 0)
        for lot, durations in durations_by_lot.items()
        for micro_step, seconds in durations.items()
    ]
    rows += [(lot, "A", "weigh", "L1", 3.0, 1) for lot in durations_by_lot]
    schema = "batch_id string, step string, micro_step string, line string, duration_seconds double, estimated int"
    gains_df = compute_micro_step_gains(
        frame(schema, rows), predecessors, target_fraction=0
    )
    columns = (
        "micro_step",
        "critical_lots",
        "target_seconds",
        "avg_drag_seconds",
        "avg_gain_seconds",
        "gain_rank",
    )
    assert values(gains_df, *columns) == [
        ("cip", 1, 12, 1, 0, 3),
        ("fill", 1, 10, 2, 2, 2),
        ("send", 2, 20, 23, 3, 1),
        ("weigh", 2, None, 3, 0, 3),
    ]
