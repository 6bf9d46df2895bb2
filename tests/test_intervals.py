import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from plantlake.operators import intervals
from plantlake.operators.intervals import match_by_overlap, join_overlapping_spans, span
from plantlake.plans.delays import delay_cross_source_match
from plantlake.sources.tables import DELAY_FEED
from tests.log_rows import make_erp_message, make_floor_message
from tests.support import at, get_physical_plan, values


@pytest.fixture
def spans(frame):
    """Return a factory that builds a DataFrame from (key, start, end) tuples, using the row index as the id."""
    schema = "id int, key string, start bigint, end bigint"
    span_col = span(*map(col, ("key", "start", "end")))
    return lambda rows: frame(schema, [(n, *row) for n, row in enumerate(rows)]).select(
        "id", span_col
    )


@pytest.fixture
def pair_counts(monkeypatch):
    """Record the number of remaining candidate pairs at the start of each matching pass."""
    original_safe_matches = intervals._safe_matches
    counts = []

    def spy_safe_matches(pairs, waiting):
        counts.append(pairs.count())
        return original_safe_matches(pairs, waiting)

    monkeypatch.setattr(intervals, "_safe_matches", spy_safe_matches)
    return counts


def random_intervals(seed, count, start_limit):
    rng = random.Random(seed)
    starts = [rng.randrange(start_limit) for _ in range(count)]
    return [
        (rng.choice("aaab"), start, start + rng.choice([0, 1, 2, 4, 4, 8, 9, 70]))
        for start in starts
    ]


def brute_force_overlaps(left, right):
    pairs = product(enumerate(left), enumerate(right))
    overlaps = [
        (min(a[2], b[2]) - max(a[1], b[1]), left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if a[0] == b[0]
    ]
    return [pair for pair in overlaps if pair[0] > 0]


def greedy_matches(left, right):
    matches = {}
    for _, left_id, right_id in sorted(
        brute_force_overlaps(left, right), key=lambda pair: (-pair[0], *pair[1:])
    ):
        if left_id not in matches and right_id not in matches.values():
            matches[left_id] = right_id
    return sorted(matches.items())


def test_overlap_join_matches_brute_force_and_uses_equi_join_on_cells(spans):
    left = random_intervals(1, 200, 300)
    right = random_intervals(2, 200, 300)
    result_df = join_overlapping_spans(spans(left), spans(right))
    assert values(result_df) == sorted(
        (left[left_id], right[right_id], overlap)
        for overlap, left_id, right_id in brute_force_overlaps(left, right)
    )
    assert any(
        "Join [" in line and "cell#" in line.partition("]")[0]
        for line in get_physical_plan(result_df).splitlines()
    )


def test_overlap_join_balances_partitions_for_skewed_cell_without_aqe(
    spans, as_if_huge, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    left = [("a", 0, 5000)]
    right = [("a", start, start + 1) for start in range(4000)]
    partition_ids = (
        join_overlapping_spans(spans(left), spans(right))
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 4000 and max(Counter(partition_ids).values()) < 1000


@pytest.mark.parametrize("room", [3, 300], ids=["ties and copies", "scattered"])
def test_match_by_overlap_equals_greedy_matching(spans, room):
    left = random_intervals(3, 40, room)
    right = random_intervals(4, 45, room)
    assert values(match_by_overlap(spans(left), spans(right))) == greedy_matches(
        left, right
    )


@pytest.mark.parametrize("pairs_per_pass", [4, 1000])
def test_match_by_overlap_equals_greedy_matching_for_small_groups_with_duplicates(
    spans, monkeypatch, pairs_per_pass
):
    monkeypatch.setattr(intervals, "_PAIRS_PER_PASS", pairs_per_pass)
    rng = random.Random(5)
    starts = [
        [(str(rng.randrange(250)), rng.randrange(4)) for _ in range(1500)]
        for _ in range(2)
    ]
    left, right = (
        [(key, start, start + rng.randint(1, 3)) for key, start in side]
        for side in starts
    )
    assert values(match_by_overlap(spans(left), spans(right))) == greedy_matches(
        left, right
    )


def test_chain_of_increasing_overlaps_takes_one_pass_per_thousand_pairs(
    spans, pair_counts
):
    boundaries = list(accumulate(range(1503)))
    chain = [("a", start, end) for start, end in zip(boundaries, boundaries[2:])]
    left, right = chain[::2], chain[1::2]
    assert values(match_by_overlap(spans(left), spans(right))) == greedy_matches(
        left, right
    )
    assert pair_counts == [1500, 500]


def test_duplicate_spans_are_matched_in_one_pass_without_join_explosion(
    spans, as_if_huge, pair_counts
):
    matches_df = match_by_overlap(
        spans([("a", 0, 10)] * 900), spans([("a", 5, 30)] * 700)
    )
    assert values(matches_df) == [(n, n) for n in range(700)] and pair_counts == [1]


def test_cross_source_match_merges_overlapping_but_not_adjacent_delays(spark, inputs):
    def make_work_order(message_id, end_time, hours):
        return make_erp_message(
            message_id,
            f"WO{message_id}| batch_s_1 |Stage A|2026-02-02 {end_time}|{hours}|",
        )

    messages = [
        make_floor_message(1, delay_minutes=60),
        make_floor_message(1, delay_minutes=60),
        make_floor_message(2, delay_minutes=20),
    ]
    messages += [
        make_floor_message(3, delay_start="2026-02-02 09:30:00", delay_minutes=0),
        make_work_order(4, "09:10:30", 1),
    ]
    messages += [
        make_work_order(5, "10:00:00", 1),
        make_floor_message(6, step="STAGE_B", delay_minutes=2**63 - 1),
    ]
    result_df = delay_cross_source_match(spark, inputs({DELAY_FEED: messages}))
    assert values(
        result_df,
        "floor_delay_id",
        "erp_delay_id",
        "delay_end",
        "reported_minutes",
        "net_minutes",
    ) == [
        (None, "WO5", at("2026-02-02 10:00"), 60, 60),
        ("FD1", "WO4", at("2026-02-02 09:10:30"), 120, 70.5),
        ("FD2", None, at("2026-02-02 08:20"), 20, 20),
        ("FD3", None, at("2026-02-02 09:30"), 0, 0),
        ("FD6", None, None, 2**63 - 1, 2**50),
    ]
