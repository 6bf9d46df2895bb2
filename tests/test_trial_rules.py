import os
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from plantlake.plans.batches import milestone_rule_discovery, trial_rules
from plantlake.plans.batches.trial_rules import TRAINING_END
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import EVENT_LOG, TRIAL_LOG
from plantlake.sql_forms import build_sql_query
from tests.log_rows import make_lot_events
from tests.support import expected_rows, run_sql


def test_proposed_rules_match_replayed_hit_counts_and_generalize_to_holdout(spark):
    input_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    proposals = {
        row.milestone: row
        for row in milestone_rule_discovery(spark, input_dir).collect()
    }
    events_by_batch = defaultdict(lambda: defaultdict(list))
    for row in run_sql(
        input_dir,
        build_sql_query("batch_events_normalized").replace(
            EVENT_LOG.name, TRIAL_LOG.name
        ),
    ).to_pylist():
        event_key = (row["event_description"] or "").split(" ")[0], row[
            "action_path"
        ].split("\\")[-2].split(":")[0]
        events_by_batch[row["batch_id"]][event_key].append(row["event_time"])

    counts = Counter()
    for case in expected_rows(input_dir, "milestone_event_trace"):
        if events := events_by_batch.get(case["batch_id"]):
            proposal, is_holdout = (
                proposals[case["milestone"]],
                min(map(min, events.values())) >= TRAINING_END,
            )
            times = [
                time
                for event_key in zip(proposal.event_codes, proposal.phases)
                for time in events.get(event_key, [])
            ]
            predicted_time = (max if proposal.pick == "last" else min)(
                times, default=None
            )
            is_hit = predicted_time is not None and abs(
                predicted_time - case["milestone_time"]
            ) <= timedelta(minutes=1)
            counts.update(
                {
                    (proposal.milestone, is_holdout, "cases"): 1,
                    (proposal.milestone, is_holdout, "hits"): is_hit,
                }
            )
    for milestone, row in proposals.items():
        assert list(row[4:]) == [
            counts[milestone, is_holdout, metric]
            for is_holdout in (False, True)
            for metric in ("cases", "hits")
        ]
    assert sum(row.test_cases for row in proposals.values()) >= 2000
    assert sum(
        row.test_hits >= 0.75 * row.test_cases for row in proposals.values()
    ) >= 0.85 * len(proposals)


def test_renamed_paths_are_proposed_together_without_holdout_leakage(spark, inputs):
    outlet_by_day = {
        "01-10": "OUT_1",
        "01-20": "OUT_1",
        "02-01": "OUT_2",
        "03-20": "OUT_1",
        "03-25": "OUT_3",
    }
    live_events, trial_events = [], []
    for day, outlet in outlet_by_day.items():
        for batch, time, description, path, *rest in make_lot_events(
            f"LOT_{day}", f"2026-{day}"
        ):
            live_events.append((batch, time, description, path, *rest))
            renamed_path = path.replace("STAGE_B_SEND_PRIMARY", outlet)
            clock_skew = timedelta(
                seconds=61 if "HARVEST" in path and day != "01-10" else 60
            )
            trial_events += [
                (batch, time + clock_skew, description, renamed_path, *rest)
            ] * 2
    proposals_df = milestone_rule_discovery(
        spark, inputs({EVENT_LOG: live_events, TRIAL_LOG: trial_events})
    )
    actual = {row.milestone: row[1:] for row in proposals_df.collect()}
    assert actual["stage_b_send_end"] == (
        "first",
        ["STATE_COMPLETE"] * 2,
        ["OUT_1", "OUT_2"],
        3,
        3,
        2,
        1,
    )
    assert actual["stage_c_weighing_end"] == (None, [], [], 3, 0, 2, 0)


def test_case_candidate_pairs_are_never_materialized(spark, inputs, monkeypatch):
    live_events = []
    trial_events = []
    materialized_counts = []
    for lot_index in range(20):
        events = make_lot_events(f"LOT_{lot_index}", f"2026-02-{lot_index + 1:02d}")
        live_events += events
        trial_events += events
        # Add synthetic noise events that coincide with a different milestone in each of five groups of lots.
        for event_index, (batch, time, _, _, *rest) in enumerate(events):
            trial_events.append(
                (
                    batch,
                    time,
                    f"CHATTER_{(event_index + lot_index % 5) % len(events)}",
                    "R\\U\\SIDE:1-1\\",
                    *rest,
                )
            )

    def spy_materialize(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(trial_rules, "materialize", spy_materialize)
    proposals = milestone_rule_discovery(
        spark, inputs({EVENT_LOG: live_events, TRIAL_LOG: trial_events})
    ).collect()
    assert proposals and all(
        row.train_hits == row.train_cases == 20 for row in proposals
    )
    assert max(materialized_counts) <= len(trial_events)
