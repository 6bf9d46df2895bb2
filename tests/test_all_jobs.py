"""Compare each job with its reference SQL query, and run jobs that have none on empty tables."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from plantlake.jobs import JOBS
from plantlake.sql_forms import has_sql_form, build_sql_query
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

JOBS_WITH_SQL_FORM = [name for name in JOBS if has_sql_form(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="class")
def runs(request, spark, sample_dir):
    """Run the selected jobs concurrently. Yield futures of each job's result and the plans it returns or stores."""
    thread_state = threading.local()
    stream_plans = []
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget
    original_checkpoint = dataframe_class.checkpoint

    def record_plan(df):
        # Streaming queries write from their own threads, so their plans are checked with every job that finishes later.
        getattr(thread_state, "plans", stream_plans).append(get_physical_plan(df))
        return df

    def run_job(name):
        thread_state.plans = []
        result = JOBS[name](spark, sample_dir)
        return result.toArrow(), "".join(
            [get_physical_plan(result), *thread_state.plans, *stream_plans]
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_class,
            "write",
            property(lambda df: original_write(record_plan(df))),
        )
        patch.setattr(
            dataframe_class,
            "checkpoint",
            lambda df: original_checkpoint(record_plan(df)),
        )
        yield {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


class TestOnTheSampleTables:
    """Grouped in a class so that the concurrent runs finish before another test modifies the Spark session."""

    @pytest.mark.parametrize("name", JOBS_WITH_SQL_FORM)
    def test_job_matches_reference_sql(self, runs, sample_dir, name):
        actual, plan = runs[name].result()
        assert_same_table(actual, run_sql(sample_dir, build_sql_query(name)))
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "badge_path_segments",
        "frequent_door_routes",
        "phase_run_intervals",
        "process_drift_flags",
        "process_drift_onset",
        "batch_vs_history",
        "workforce_qualification_gold",
        "stream_worker_history",
    ],
)
def test_job_matches_reference_sql_when_large_groups_are_split(
    spark, sample_dir, as_if_huge, name
):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SQL_FORM]
)
def test_empty_inputs_return_no_rows_except_one_per_published_table(
    spark, inputs, name
):
    published_table_counts = {
        "workforce_reporting_release": 12,
        "gold_sql_publish": 8,
        "analytics_catalog_publish": 42,
    }
    assert len(JOBS[name](spark, inputs({})).collect()) == published_table_counts.get(
        name, 0
    )
