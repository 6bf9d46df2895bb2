import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise
from statistics import fmean, median, median_low

import pytest
from pyspark.sql.functions import col

from plantlake.config import BROADCAST_BYTES, HOT_GROUP_ROWS
from plantlake.operators.levels import SegmentationConfig, detect_levels
from tests.support import values


def levels_of(frame, series):
    rows = [
        (key, n, value)
        for key, samples in series.items()
        for n, value in enumerate(samples)
    ]
    levels_df = detect_levels(
        frame("key int, n int, x bigint", rows), ["key"], ["n"], col("x")
    )
    return values(levels_df, "key", "onset.n", "row_count", "mean", "shift", "is_last")


def make_noisy_series(rng, *segments):
    """Generate Gaussian samples with a standard deviation of 100 for each (level, length) segment."""
    return [
        round(rng.gauss(level, 100))
        for level, length in segments
        for _ in range(length)
    ]


def sum_squared_errors(samples):
    return sum(x**2 for x in samples) - Fraction(sum(samples) ** 2, len(samples))


def brute_force_segmentation(samples, penalty):
    splits = [
        (sum_squared_errors(samples[:i]) + sum_squared_errors(samples[i:]), i)
        for i in range(5, len(samples) - 4)
    ]
    error, best_split = min(splits, default=(math.inf, 0))
    if sum_squared_errors(samples) - error <= penalty:
        return [samples]
    return brute_force_segmentation(
        samples[:best_split], penalty
    ) + brute_force_segmentation(samples[best_split:], penalty)


def brute_force_refine_boundaries(segments):
    samples, boundaries = sum(segments, []), [0]
    for boundary, (left, right) in zip(
        accumulate(map(len, segments)), pairwise(segments)
    ):
        lookback, lookahead = (
            min((len(segment) - 5) // 2, 5) for segment in (left, right)
        )
        squared_errors = [
            [(x - mean) ** 2 for x in samples] for mean in (fmean(left), fmean(right))
        ]
        costs = [
            (sum(squared_errors[0][:i] + squared_errors[1][i:]), i)
            for i in range(boundary - lookback, boundary + lookahead + 1)
        ]
        boundaries.append(min(costs)[1])
    return [samples[start:end] for start, end in pairwise([*boundaries, len(samples)])]


def reference_levels(key, samples):
    sd = max(median([abs(a - b) for a, b in pairwise(samples)] or [0]) / 0.954, 1)
    rolling_medians = [
        median_low(samples[max(n - 2, 0) : n + 3]) for n in range(len(samples))
    ]
    max_deviation = math.ceil(2 * sd)
    clipped = [
        max(center - max_deviation, min(center + max_deviation, x))
        for x, center in zip(samples, rolling_medians)
    ]
    onset, previous = 0, None
    for segment in brute_force_refine_boundaries(
        brute_force_segmentation(clipped, 4 * sd**2 * math.log(len(samples)))
    ):
        shift = previous and pytest.approx(fmean(segment) - fmean(previous))
        yield key, onset, len(segment), pytest.approx(
            fmean(segment)
        ), shift, onset + len(segment) == len(samples)
        onset, previous = onset + len(segment), segment


@pytest.mark.parametrize(
    "settings",
    [{}, {HOT_GROUP_ROWS: 200, BROADCAST_BYTES: -1}],
    ids=["plain", "sliced"],
)
def test_levels_match_brute_force_segmentation(frame, configure, settings):
    configure(settings)
    rng = random.Random(3)
    series = [
        make_noisy_series(
            rng, *((rng.randrange(900), rng.randint(1, 25)) for _ in range(3))
        )
        for _ in range(60)
    ]
    series += [
        make_noisy_series(rng, (0, 400), (80, 300), (-50, 400)),
        [7],
        [3] * 20,
        [0] * 6 + [90] * 6 + [0] * 6,
    ]
    expected = [
        level
        for key, samples in enumerate(series)
        for level in reference_levels(key, samples)
    ]
    assert levels_of(frame, dict(enumerate(series))) == expected and len(expected) > 100


def test_detects_drift_and_recovery_onsets_with_few_false_positives(frame):
    rng, onsets = random.Random(4), defaultdict(list)
    drifting = [make_noisy_series(rng, (0, 35), (300, 30), (0, 35)) for _ in range(300)]
    stable = [
        make_noisy_series(rng, (0, 40), (rng.choice([0, 9000]), 1), (0, 59))
        for _ in range(1000)
    ]
    for key, onset, *_ in levels_of(frame, dict(enumerate(drifting + stable))):
        onsets[key].append(onset)
    assert (
        sum(onsets[key] == pytest.approx([0, 35, 65], abs=2) for key in range(300))
        > 0.9 * 300
    )
    assert sum(onsets[key] != [0] for key in range(300, 1300)) < 0.015 * 1000


def test_keeps_null_keys_drops_null_values_and_rejects_zero_min_rows(frame):
    assert levels_of(frame, {None: [None, 4, None, 5], 1: [None]}) == [
        (None, 1, 2, 4.5, None, True)
    ]
    with pytest.raises(ValueError, match="at least one row"):
        SegmentationConfig(fewest_rows=0)
