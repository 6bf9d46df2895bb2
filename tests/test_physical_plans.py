"""Check physical plan properties that don't affect results but matter for performance at scale."""

import re

import pytest

from plantlake.plans import badges, batches, cycle_time, workforce

# The JVM interprets longer methods instead of JIT-compiling them, which is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def explained(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def test_sessions_without_doors_push_down_time_filter_and_shuffle_twice(
    spark, tiny_dir, capsys
):
    plan = explained(badges.session_shift_classification(spark, tiny_dir), capsys)
    assert "GreaterThanOrEqual(swipe_timestamp,2026-01-15T00:00)" in plan
    assert (
        "ReadSchema: struct<swipe_timestamp:timestamp_ntz,employee_id:string>" in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 2 and "SortAggregate" not in plan


def test_milestones_use_single_scan_and_hash_aggregate(spark, tiny_dir, capsys):
    plan = explained(batches.stage_b_milestones(spark, tiny_dir), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == 1
    assert set(operators[: operators.index("Exchange")]) == {
        "Scan",
        "Filter",
        "Project",
        "HashAggregate",
    }


def test_versions_are_partially_deduplicated_before_shuffle_and_unused_tables_are_not_scanned(
    spark, tiny_dir, capsys
):
    plan = explained(workforce.compliance_rollup(spark, tiny_dir), capsys)
    assert "row_number(), 1, Partial" in plan
    assert (
        "learning_compliance_events" not in plan and "hris_worker_profile" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        badges.badge_sessions_documented_rules,
        batches.later_stage_milestones,
        batches.phase_run_intervals,
        cycle_time.milestone_completeness,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, tiny_dir, configure, capsys, job
):
    configure({"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(job(spark, tiny_dir), capsys, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
