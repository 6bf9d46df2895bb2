"""Test the models on synthetic data with a known signal, and check their holdout quality on the sample tables."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from plantlake import models
from plantlake.models.late_completion import (
    MAX_ITERATIONS,
    LateCompletionModel,
    build_assignment_features,
)
from plantlake.models.registry import load_pipeline
from plantlake.models.remaining_time import RemainingTimeModel
from plantlake.models.work_patterns import cluster_profiles
from plantlake.operators.checks import DataQualityError
from plantlake.plans.workforce.records import read_dated_records
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import (
    COMPLIANCE_EVENTS,
    DELAY_FEED,
    EMPLOYEES,
    EVENT_LOG,
    SWIPES,
    TRAINING_ASSIGNMENTS,
    TRAINING_ITEMS,
)
from plantlake.sources.warehouse import Warehouse
from tests.log_rows import make_entry_message, make_floor_message, make_lot_events
from tests.support import at, key_of, values


def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, sample_dir
):
    clustered_df = models.work_pattern_clusters(spark, sample_dir)
    rows = clustered_df.collect()
    profiles = np.array([row.profile for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    distances = (
        (
            profiles[:, None]
            - [profiles[labels == label].mean(axis=0) for label in range(5)]
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        distances[range(len(rows)), labels].sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )
    assert values(
        cluster_profiles(clustered_df.drop("cluster_id").repartition(7))
    ) == values(clustered_df)


def test_clustering_recovers_synthetic_work_patterns(spark, inputs):
    rng = random.Random(6)
    typical_times = [
        "2026-02-02 07:00",
        "2026-02-02 15:00",
        "2026-02-02 23:00",
        "2026-02-07 11:00",
        "2026-02-08 03:00",
    ]
    invalid_swipes = {
        "NO_TIME": None,
        "TOO_EARLY": at("2026-01-14"),
        " ": at("2026-02-02"),
    }
    rows = [(time, None, None, person) for person, time in invalid_swipes.items()]
    for person in range(100):
        times = [typical_times[person % 5]] * rng.randrange(15, 30) + rng.choices(
            typical_times, k=2
        )
        rows += [(at(time), None, None, f"P{person}") for time in times]
    clusters = dict(
        values(
            models.work_pattern_clusters(spark, inputs({SWIPES: rows})).drop("profile")
        )
    )
    labels = [clusters.pop(key_of(f"P{person}")) for person in range(100)]
    assert (
        sorted(labels[:5]) == list(range(5))
        and labels == labels[:5] * 20
        and not clusters
    )


def test_clustering_raises_when_not_converged(frame):
    rng = random.Random(0)
    profiles_df = frame(
        "profile array<double>", [([rng.random(), rng.random()],) for _ in range(300)]
    )
    with pytest.raises(DataQualityError, match="converged"):
        cluster_profiles(profiles_df, max_iterations=2)


def test_few_distinct_profiles_each_form_a_cluster(spark, inputs):
    times = {
        "A": ["2026-02-02 01:59", "2026-02-07 02:00"],
        "B": ["2026-02-02 06:00"],
        "C": ["2026-02-03 09:59"] * 2,
    }
    rows = [
        (at(time), None, None, person) for person in times for time in times[person]
    ]
    assert values(
        models.work_pattern_clusters(spark, inputs({SWIPES: rows})),
        "cluster_id",
        "profile",
    ) == [
        (0, [0, 1, 0, 0, 0, 0, 0]),
        (0, [0, 1, 0, 0, 0, 0, 0]),
        (1, [0.5, 0, 0, 0, 0, 0.5, 0.5]),
    ]


def test_remaining_time_learns_volume_and_line_effects_and_can_be_reloaded(
    spark, inputs, frame, output_dir
):
    rng, rows = random.Random(4), []
    for i in range(200):
        volume = rng.randrange(2000, 4000)
        line = rng.choice(["FAST", "SLOW"])
        hours = (
            5,
            1,
            volume / 200 * (1.3 if line == "SLOW" else 1) + rng.random(),
            1,
            6,
        )
        rows += make_lot_events(
            f"B{i}",
            at("2026-01-02") + timedelta(hours=12 * i),
            hours,
            line,
            volume=volume,
        )
    rows += [
        *make_lot_events("UNFINISHED", "2026-04-01", [5], "NEW"),
        *make_lot_events("EMPTY", "2026-04-01", [0], "FAST", volume=0),
    ]

    scored = models.remaining_cycle_time_model(
        spark, inputs({EVENT_LOG: rows}), output_dir
    ).collect()
    predicted = {row.batch_id: row.predicted_hours for row in scored}
    assert "B0" not in predicted and all(
        15 < predicted[batch] < 35 for batch in ("UNFINISHED", "EMPTY")
    )
    warehouse = Warehouse(spark, output_dir)
    metrics = warehouse.read("remaining_cycle_time_model_quality").first()
    errors = [
        abs(row.actual_hours - row.predicted_hours)
        for row in scored
        if row.actual_hours
    ]
    assert metrics.model_mae_hours == pytest.approx(np.mean(errors))
    assert metrics.model_mae_hours < metrics.baseline_mae_hours / 4
    unfinished_df = frame(
        "line string, stage_a_hours double, volume double", [("NEW", 5.0)]
    )
    rescored_df = RemainingTimeModel.load(warehouse).predict(unfinished_df)
    assert rescored_df.first().predicted_hours == pytest.approx(predicted["UNFINISHED"])


def test_remaining_time_beats_median_baseline_on_largest_sample(
    spark, sample_dir, output_dir
):
    scored_df = models.remaining_cycle_time_model(
        spark, str(Path(sample_dir).with_name("sf0.1")), output_dir
    )
    errors = [
        abs(actual - predicted)
        for actual, predicted in values(
            scored_df.dropna(), "actual_hours", "predicted_hours"
        )
    ]
    baseline_mae = (
        Warehouse(spark, output_dir)
        .read("remaining_cycle_time_model_quality")
        .first()
        .baseline_mae_hours
    )
    assert len(errors) >= 200 and np.mean(errors) <= 0.95 * baseline_mae


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], None), (make_lot_events("OLD", "2026-02-01"), pytest.approx(16.0))],
)
def test_remaining_time_handles_empty_or_single_lot_history(
    spark, inputs, history, expected
):
    scored_df = models.remaining_cycle_time_model(
        spark, inputs({EVENT_LOG: history + make_lot_events("NEW", "2026-04-01", [7])})
    )
    assert values(scored_df, "predicted_hours") == [(expected,)]


def test_special_cause_flags_multivariate_outlier_and_is_null_for_singular_baseline(
    spark, inputs
):
    def compute_flags(baseline):
        rows = [
            *make_lot_events("ALL_LONG", "2026-03-01", (7, 1, 7, 1, 7)),
            *make_lot_events("MIXED", "2026-03-01", (7, 1, 5, 1, 7)),
        ]
        for i, (a, b, c) in enumerate(baseline):
            rows += make_lot_events(f"B{i}", "2026-02-01", (a, 1, b, 1, c))
        scored_df = models.lot_special_cause_scores(spark, inputs({EVENT_LOG: rows}))
        return values(scored_df, "batch_id", "special_cause_flag")

    rng = random.Random(5)
    durations = [rng.uniform(4, 8) for _ in range(40)]
    assert compute_flags(
        [[hours * rng.gauss(1, 0.02) for _ in range(3)] for hours in durations]
    ) == [("ALL_LONG", 0), ("MIXED", 1)]
    assert compute_flags([(hours, hours, 12 - hours) for hours in (4, 5, 6, 7, 8)]) == [
        ("ALL_LONG", None),
        ("MIXED", None),
    ]


def test_late_completion_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, frame, output_dir
):
    scored = models.late_completion_model(spark, sample_dir, output_dir).collect()
    assert all(
        0 < row.late_probability < 1 and row.training_due_at >= date(2026, 1, 1)
        for row in scored
    )
    assert all(
        (row.was_late is None) == (row.training_due_at >= date(2026, 4, 15))
        for row in scored
    )
    late_scores = np.array(
        [row.late_probability for row in scored if row.was_late == 1]
    )
    on_time_scores = np.array(
        [row.late_probability for row in scored if row.was_late == 0]
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    warehouse = Warehouse(spark, output_dir)
    assert auc >= 0.65 and warehouse.read(
        "late_completion_model_quality"
    ).first().auc == pytest.approx(auc, abs=1e-3)

    schema = """training_due_at date, completed_at date, assigned_at date, employee_id string,
        certification_id string, training_item_id string, site_code string, job_title string,
        training_item_type string, assigned_by_type string, assignment_type string"""
    unseen_df = frame(
        schema,
        [
            (date(2026, 2, 1), completed, None, "UNSEEN")
            for completed in (date(2026, 1, 1), None)
        ],
    )
    predictions_df = LateCompletionModel.load(warehouse).predict(
        build_assignment_features(unseen_df)
    )
    (on_time_label, on_time_score), (late_label, late_score) = values(
        predictions_df, "was_late", "late_probability"
    )
    assert (on_time_label, late_label) == (0, 1) and 0 < on_time_score == late_score < 1


def test_late_completion_fit_converges_or_raises(spark, sample_dir):
    train_df = materialize(
        build_assignment_features(read_dated_records(spark, sample_dir)).dropna(
            subset="was_late"
        )
    )
    summary = LateCompletionModel.fit(train_df).pipeline.stages[-1].summary
    assert 3 < summary.totalIterations < MAX_ITERATIONS
    assert summary.objectiveHistory[-1] == pytest.approx(
        summary.objectiveHistory[-2], rel=1e-6
    )
    with pytest.raises(DataQualityError, match="converged"):
        LateCompletionModel.fit(train_df, max_iterations=3)


@pytest.mark.parametrize("history", ["mixed", "never late", "none"])
def test_late_completion_learns_employee_effects_and_handles_single_class_or_empty_history(
    spark, inputs, history
):
    def make_assignment(person, item, due_date, is_late):
        completed_at = None if is_late else due_date
        return (
            person,
            "SOP",
            item,
            date(2020, 1, 1),
            "ADMIN",
            None,
            date(2025, 1, 1),
            due_date,
            "S",
            completed_at,
            None,
            "REQUIRED",
        )

    people = ["PUNCTUAL", "NEWCOMER", "TARDY"]
    items = [f"I{i}" for i in range(30)]
    rows = [
        make_assignment(person, items[0], date(2026, 6, 1), True) for person in people
    ]
    for item in items[1:] if history != "none" else []:
        rows.append(make_assignment("PUNCTUAL", item, date(2025, 6, 1), False))
        rows.append(
            make_assignment("TARDY", item, date(2025, 6, 1), history == "mixed")
        )
    input_dir = inputs(
        {
            TRAINING_ASSIGNMENTS: rows,
            COMPLIANCE_EVENTS: [
                (*row[:4], "REQUIRED", row[6], row[9], "S", row[7]) for row in rows
            ],
            EMPLOYEES: [(person, "SITE") for person in people],
            TRAINING_ITEMS: [("SOP", item, date(2020, 1, 1)) for item in items],
        }
    )
    probabilities = dict(
        values(
            models.late_completion_model(spark, input_dir),
            "employee_id",
            "late_probability",
        )
    )
    assert all(0 <= probabilities[person] <= 1 for person in people)
    assert (
        probabilities["PUNCTUAL"] < probabilities["NEWCOMER"] < probabilities["TARDY"]
    ) == (history == "mixed")


def test_reason_classifier_is_accurate_on_holdout_delays(spark, sample_dir, output_dir):
    scored = (
        models.delay_reason_classifier(spark, sample_dir, output_dir)
        .dropna(subset="actual_reason")
        .collect()
    )
    accuracy = np.mean([row.actual_reason == row.predicted_reason for row in scored])
    assert accuracy >= 0.7
    metrics_df = Warehouse(spark, output_dir).read("delay_reason_classifier_quality")
    assert values(metrics_df) == [(len(scored), pytest.approx(accuracy))]


def test_reason_classifier_is_case_insensitive_and_does_not_truncate_notes(
    spark, inputs, frame, output_dir
):
    # These notes are synthetic test data.
    notes = [
        "pump leak",
        "crew absent",
        "Pump seal",
        "PUMP!",
        "x " * 5000 + "Absent crew",
        "never seen",
        "123",
        None,
    ]
    codes = [
        make_entry_message(20, "FD0", "EQUIPMENT"),
        make_entry_message(21, "FD1", "STAFFING"),
        make_entry_message(22, "FD2", "EQUIPMENT"),
    ]
    input_dir = inputs(
        {
            DELAY_FEED: [
                make_floor_message(i, note=note) for i, note in enumerate(notes)
            ]
            + codes
        }
    )
    predicted = dict(
        values(
            models.delay_reason_classifier(spark, input_dir, output_dir),
            "delay_id",
            "predicted_reason",
        )
    )
    assert predicted == {
        "FD3": "EQUIPMENT",
        "FD4": "STAFFING",
        "FD5": "EQUIPMENT",
        "FD6": "EQUIPMENT",
    }
    saved_pipeline = load_pipeline(
        Warehouse(spark, output_dir), "delay_reason_classifier"
    )
    assert (
        saved_pipeline.transform(frame("note string", [("CREW",)]))
        .first()
        .predicted_reason
        == "STAFFING"
    )


def test_reason_classifier_trained_on_one_note_without_tokens_predicts_its_label(
    spark, inputs
):
    feed = [
        make_floor_message(1, note="123"),
        make_floor_message(2, note="pump"),
        make_entry_message(3, "FD1", "QUALITY"),
    ]
    assert values(
        models.delay_reason_classifier(spark, inputs({DELAY_FEED: feed})),
        "predicted_reason",
    ) == [("QUALITY",)]
