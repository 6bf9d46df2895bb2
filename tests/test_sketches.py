"""Validate the approximate jobs against exact results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from plantlake.plans.badges import approx_distinct_people
from plantlake.plans.badges.dwell import dwell_distribution
from plantlake.plans.batches.audit import find_frequent_descriptions
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse
from tests.support import at


def test_approx_distinct_people_is_within_five_percent_with_bounded_sketch_size(
    spark, inputs, output_dir
):
    rng = random.Random(1)
    doors = ["BIG-A", "big-B", "BIG-C"] * 30 + ["SMALL", None]
    rows = [
        (
            at("2026-01-28") + timedelta(days=rng.randrange(8)),
            "C",
            rng.choice(doors),
            f"P{rng.randrange(30_000)}",
        )
        for _ in range(80_000)
    ]
    people_by_key = defaultdict(list)
    for time, _, door, person in filter(lambda row: row[2], rows):
        day = time.date()
        for period, start in {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }.items():
            people_by_key[door.split("-")[0].upper(), period, start].append(person)

    invalid_rows = [(None, "C", "BIG-A", "P1"), (at("2026-01-28"), "C", "NOBODY", " ")]
    estimates = approx_distinct_people(
        spark, inputs({SWIPES: rows + invalid_rows}), output_dir
    ).collect()
    assert {tuple(row[:3]): row.swipe_count for row in estimates} == {
        key: len(people) for key, people in people_by_key.items()
    }
    for row in estimates:
        exact_count = len(set(people_by_key[tuple(row[:3])]))
        assert abs(row.approx_people - exact_count) <= max(2, 0.05 * exact_count)
    sketches = Warehouse(spark, output_dir).read("site_day_people_sketch").collect()
    assert (
        len(sketches) == 16 and max(len(row.people_sketch) for row in sketches) < 17_000
    )


def test_dwell_percentile_rank_error_is_within_one_percent(frame):
    rng = random.Random(2)
    hours_by_door = {"tied": [1.0] * 70 + [2.0] * 30, "once": [0.5], None: [9.0]}
    hours_by_door["busy"] = [rng.expovariate(1) for _ in range(60_000)]
    rows = [(door, dwell) for door in hours_by_door for dwell in hours_by_door[door]]
    segments_df = frame("origin_door_name string, duration_hours double", rows)
    actual = dwell_distribution(segments_df.repartition(6)).collect()
    assert {row.origin_door_name for row in actual} == {"busy", "tied", "once"}
    for door, count, min_hours, *estimates, max_hours in actual:
        durations = np.array(hours_by_door[door])
        assert (count, min_hours, max_hours) == (
            len(durations),
            durations.min(),
            durations.max(),
        )
        for quantile, estimate in zip((0.2, 0.5, 0.8), estimates):
            assert (durations < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (durations <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_finds_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(frame):
    counts = Counter(
        {"flood": 40_000, "": 3000, "just frequent": 1000, "just too rare": 799}
    )
    counts.update(f"comment {i}" for i in range(200_000 - counts.total()))
    descriptions = [*counts.elements(), *[None] * 5000]
    random.Random(3).shuffle(descriptions)
    actual = find_frequent_descriptions(
        frame("event_description string", zip(descriptions)).repartition(3)
    ).collect()
    assert {row.event_description for row in actual} == {"flood", "", "just frequent"}
    for description, estimate, total in actual:
        assert total == 200_000 and abs(estimate - counts[description]) <= 200
