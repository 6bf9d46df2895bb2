"""Check that a small incremental load neither reads nor rewrites historical data from earlier loads."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from plantlake.jobs import JOBS
from plantlake.sources import tables
from plantlake.sources.loads import build_load_windows
from plantlake.sources.warehouse import Warehouse
from plantlake.sql_forms import build_sql_query
from tests.support import add_input_file, assert_same_table, at, run_sql

ASSIGNMENT_TABLES = [tables.TRAINING_ASSIGNMENTS, tables.CERTIFICATION_ASSIGNMENTS]
# Job name -> (source feeds, hours in the last load). Low-volume feeds need more than an hour to yield any rows.
INCREMENTAL_LOADS = {
    "badge_sessions_incremental": ([tables.SWIPES], 1),
    "batch_medallion_refresh": ([tables.EVENT_LOG], 24),
    "delay_reason_upsert": ([tables.DELAY_FEED], 240),
    "qualification_incremental_merge": (ASSIGNMENT_TABLES, 240),
    "stream_badge_sessions": ([tables.SWIPES], 1),
    "stream_path_segments": ([tables.SWIPES], 1),
    "stream_door_traffic": ([tables.SWIPES], 1),
    "stream_batch_progress": ([tables.EVENT_LOG], 24),
    "stream_delay_hold_match": ([tables.EVENT_LOG, tables.DELAY_FEED], 120),
    "stream_worker_history": ([tables.HR_RECORDS], 2400),
}
ARRIVAL_COLUMNS = ("loaded_at", "received_at", "updated_at")
END = at("2026-04-08 15:00")
SETTLED_BEFORE = "2026-03-20"


@pytest.mark.parametrize("name", INCREMENTAL_LOADS)
def test_incremental_load_succeeds_when_historical_files_are_unreadable(
    spark, tiny_dir, inputs, output_dir, monkeypatch, name
):
    feeds, hours = INCREMENTAL_LOADS[name]
    cutoffs = END - timedelta(hours=hours), END
    rows = {table: pq.read_table(table.path(tiny_dir)) for table in tables.ALL_TABLES}
    arrival_times = {
        feed: pc.field(
            next(column for column in ARRIVAL_COLUMNS if column in feed.schema)
        )
        for feed in feeds
    }
    input_dir = inputs(
        rows
        | {
            feed: rows[feed].filter((time < cutoffs[0]) | time.is_null())
            for feed, time in arrival_times.items()
        }
    )

    def run_job(*window_ends):
        job_kwargs = (
            {}
            if name.startswith("stream")
            else {"loads": build_load_windows(*window_ends, with_rest=False)}
        )
        return JOBS[name](spark, input_dir, output_dir, **job_kwargs)

    run_job(cutoffs[0])
    increments = {
        feed: rows[feed].filter((time >= cutoffs[0]) & (time < END))
        for feed, time in arrival_times.items()
    }
    assert all(map(len, increments.values()))
    for feed, new_rows in increments.items():
        add_input_file(Path(input_dir), feed, new_rows)

    # Per-person session counts are active state, not history: session numbering resumes from them.
    files = [
        file
        for file in Path(output_dir).rglob("*.parquet")
        if "badge_span_count" not in str(file)
    ]
    historical_files = {
        file: file.read_bytes()
        for file in files
        if file.parent.name.partition("part=")[2] < SETTLED_BEFORE
    }
    original_change = Warehouse.change

    def change_with_corrupted_history(warehouse):
        for file in historical_files:
            file.write_bytes(b"unreadable")
        with original_change(warehouse) as transaction:
            yield transaction
        for file, content in historical_files.items():
            file.write_bytes(content)

    monkeypatch.setattr(
        Warehouse, "change", contextmanager(change_with_corrupted_history)
    )
    result = run_job(*cutoffs)
    retired_dirs = set(map(Path, Warehouse(spark, output_dir).retired_folders()))
    assert historical_files and not any(
        retired_dirs & set(file.parents) for file in historical_files
    )
    compared_columns = [
        column for column in result.columns if not column.endswith("_load")
    ]
    assert_same_table(
        result.select(*compared_columns).toArrow(),
        run_sql(input_dir, build_sql_query(name)).select(compared_columns),
    )
