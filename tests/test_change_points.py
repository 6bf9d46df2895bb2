import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from plantlake.config import HOT_GROUP_ROWS
from plantlake.operators.change_points import detect_first_shifts
from plantlake.plans.cycle_time import process_drift_onset
from plantlake.sources.tables import EVENT_LOG
from tests.log_rows import make_lot_events
from tests.support import at, get_physical_plan, values


def detect_shifts(frame, series):
    rows = [
        (key, n, float(value))
        for key, deviations in enumerate(series)
        for n, value in enumerate(deviations)
    ]
    shifts = detect_first_shifts(
        frame("key int, n int, x double", rows), ["key"], ["n"], col("x"), lit(1.0)
    )
    return shifts.select("key", "row_count", "direction", "onset.n", "alarm.n", "shift")


def walk(deviations):
    cusums, onsets = {1: 0, -1: 0}, {}
    for n, value in enumerate(deviations):
        for sign, previous_sum in cusums.items():
            onsets[sign] = onsets[sign] if previous_sum > 0 else n
            cusums[sign] = max(0, previous_sum + sign * max(-3, min(3, value)) - 1)
            if cusums[sign] > 4.5:
                return (
                    sign,
                    onsets[sign],
                    n,
                    pytest.approx(fmean(deviations[onsets[sign] : n + 1])),
                )
    return None, None, None, None


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_alarms_match_reference_cusum_with_and_without_slicing(
    frame, configure, hot_rows
):
    configure({HOT_GROUP_ROWS: hot_rows})
    rng = random.Random(8)
    series = [
        [rng.gauss(0, 1.6) for _ in range(rng.randrange(1, 90))] for _ in range(60)
    ]
    series += [
        [rng.choice([-9, -3, -1, 0, 0, 1, 1.5, 3, 9]) for _ in range(30)]
        for _ in range(60)
    ]
    series += [
        [rng.gauss(0, 0.5) for _ in range(3000)] + [9, 9, -9, 9, 9, 1.5, 1.1],
        [0, 500, 0],
        [3, 3, 1.5],
    ]
    shifts = detect_shifts(frame, series)
    assert values(shifts) == [
        (key, len(deviations), *walk(deviations))
        for key, deviations in enumerate(series)
    ]
    assert ("_slice" in get_physical_plan(shifts)) == (hot_rows == 50)


def test_locates_injected_mean_shift_with_low_false_alarm_rate(frame):
    rng = random.Random(9)
    shifted_series = [
        [rng.gauss(2.5 * (n >= 30), 1) for n in range(50)] for _ in range(300)
    ]
    results = values(
        detect_shifts(
            frame,
            shifted_series
            + [[rng.gauss(0, 1) for _ in range(100)] for _ in range(2000)],
        )
    )
    onset_errors = Counter(
        abs(onset - 30)
        for _, _, direction, onset, *_ in results[:300]
        if direction == 1
    )
    assert (
        onset_errors[0] > 0.65 * 300
        and onset_errors[0] + onset_errors[1] + onset_errors[2] > 0.95 * 300
    )
    assert (
        sum(direction is not None for _, _, direction, *_ in results[300:])
        < 0.01 * 2000
    )


def test_drift_onset_reports_first_slow_lot_and_skips_zero_variance_stages(
    spark, inputs
):
    hours_by_day = {
        "02-01": 7,
        "02-05": 8,
        "02-09": 9,
        "03-01": 20,
        "03-05": 5,
        "03-09": 10,
        "03-13": 12,
        "03-17": 14,
    }
    events = [
        row
        for day, hours in hours_by_day.items()
        for row in make_lot_events(f"LOT_{day}", f"2026-{day}", (5, 1, hours, 1, 6))
    ]
    assert values(process_drift_onset(spark, inputs({EVENT_LOG: events}))) == [
        (
            "L1",
            "STAGE_B",
            5,
            "slower",
            "LOT_03-09",
            at("2026-03-09 06:00"),
            "LOT_03-17",
            4.0,
        )
    ]
