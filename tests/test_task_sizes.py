"""Verify that task sizes stay bounded and intermediate results stay small as the input grows."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantlake import config, streaming
from plantlake.plans import badges
from plantlake.plans.badges.sessions import build_session_spans
from plantlake.plans.workforce import compliance, records
from plantlake.plans.workforce.status import OVERDUE, STATUS
from plantlake.sources import tables
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    at,
    get_physical_plan,
    values,
)

TASK_ROWS = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(config, "_MOST_TASK_ROWS", TASK_ROWS)


@pytest.fixture
def busy_days(inputs):
    """Generate two days of synthetic swipes with ties, duplicates, null doors and a hot key in a third of the rows."""
    rng = random.Random(5)
    timestamps = [
        at("2026-03-07") + timedelta(microseconds=rng.randrange(48 * 3600 * 10**6))
        for _ in range(300)
    ]
    people = [f"P{i}" for i in range(200)] + ["SHARED"] * 100
    doors = ["A-1", "a-1", "É-2", "", None]
    rows = [
        (
            rng.choice(timestamps),
            "C",
            rng.choice(doors),
            rng.choice(people),
            at("2026-03-10"),
        )
        for _ in range(2000)
    ]
    return inputs({tables.SWIPES: rows})


def test_session_spans_avoid_sort_aggregate_on_large_input(spark, busy_days, configure):
    swipes_df = tables.SWIPES.read(spark, busy_days)
    expected = build_session_spans(swipes_df).toArrow()
    configure({config.HOT_GROUP_ROWS: 4})
    spans_df = build_session_spans(swipes_df)
    assert "SortAggregate(key=[_period" not in get_physical_plan(spans_df)
    assert_same_table(spans_df.toArrow(), expected)


def test_hierarchy_rollup_preaggregates_leaf_workers_by_team(frame, monkeypatch):
    managers = {"top": None, "left": "top", "right": "top", "alone": None}
    managers |= {f"worker {i}": ("left", "right")[i % 2] for i in range(100)}
    schema = "employee_id string, work_email string, manager_email string"
    directory_df = frame(
        schema, [(worker, worker, manager) for worker, manager in managers.items()]
    )
    overdue_df = frame(
        f"employee_id string, {STATUS} string",
        [(worker, OVERDUE) for worker in managers] * 2,
    )
    node_counts = []
    original_subtree_totals = compliance.subtree_totals

    def spy_subtree_totals(nodes_df, measures):
        node_counts.append(nodes_df.count())
        return original_subtree_totals(nodes_df, measures)

    monkeypatch.setattr(compliance, "subtree_totals", spy_subtree_totals)
    assert values(compliance.compute_organization_totals(overdue_df, directory_df)) == [
        ("left", 50, 50, 1, 100, 100, 50),
        ("right", 50, 50, 1, 100, 100, 50),
        ("top", 102, 2, 2, 204, 204, 102),
    ]
    assert node_counts == [5]


def test_checkpointed_assignments_reuse_employee_shuffle_to_compute_dates(
    spark, tiny_dir
):
    expected_df = records.read_dated_assignments(spark, tiny_dir)
    with records.checkpoint_dated_assignments(spark, tiny_dir) as assignments_df:
        assert "ExistingRDD" not in get_physical_plan(assignments_df)
        assert_same_table(
            assignments_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
        )


def max_rows_per_file(output_dir, table):
    return max(
        pq.read_metadata(file).num_rows
        for file in Path(output_dir, table).rglob("*.parquet")
    )


def test_path_segments_are_sorted_and_written_in_bounded_partitions(
    spark, busy_days, output_dir, small_tasks
):
    assert_matches_sql(
        streaming.stream_path_segments(spark, busy_days, output_dir),
        "stream_path_segments",
        busy_days,
    )
    assert max_rows_per_file(output_dir, "live_card_swipe") < 1.5 * TASK_ROWS
    assert max_rows_per_file(output_dir, "live_path_segment") < 1.5 * TASK_ROWS


def test_swipe_history_is_sorted_and_written_in_bounded_partitions(
    spark, busy_days, output_dir, small_tasks
):
    anonymized_df = badges.badge_swipes_anonymized(spark, busy_days, output_dir)
    assert_matches_sql(anonymized_df, "badge_swipes_anonymized", busy_days)
    assert max_rows_per_file(output_dir, "badge_swipe_anonymized") < 1.5 * TASK_ROWS


def test_gap_sensitivity_reuses_bounded_sessionization_partitions(
    spark, busy_days, small_tasks
):
    sensitivity_df = badges.session_gap_sensitivity(spark, busy_days)
    plan = get_physical_plan(sensitivity_df)
    (exchange,) = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning(anon_employee_key" in line
    ]
    assert (
        f", {2000 // TASK_ROWS + 1}), REPARTITION_BY_NUM" in exchange
        and "ExistingRDD" not in plan
    )
    assert_matches_sql(sensitivity_df, "session_gap_sensitivity", busy_days)


def test_door_traffic_is_deduplicated_in_bounded_partitions(
    spark, busy_days, output_dir, small_tasks
):
    assert_matches_sql(
        streaming.stream_door_traffic(spark, busy_days, output_dir),
        "stream_door_traffic",
        busy_days,
    )
    assert max_rows_per_file(output_dir, "live_counted_swipe") < 1.5 * TASK_ROWS
