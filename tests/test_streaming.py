import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plantlake import streaming
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.tables import (
    DELAY_FEED,
    DOOR_LOCATIONS,
    EVENT_LOG,
    HR_RECORDS,
    SWIPES,
)
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming.runner import TriggerConfig
from tests.log_rows import make_event, make_floor_message
from tests.support import (
    Stopped,
    add_input_file,
    assert_matches_sql,
    assert_text_not_stored,
    at,
    values,
)

SOURCE_TABLES_BY_STREAM = {
    "stream_badge_sessions": [SWIPES],
    "stream_path_segments": [SWIPES],
    "stream_door_traffic": [SWIPES],
    "stream_batch_progress": [EVENT_LOG],
    "stream_delay_hold_match": [EVENT_LOG, DELAY_FEED],
    "stream_worker_history": [HR_RECORDS],
}


def make_swipes(*timestamps):
    return [(at(ts), None, "S-GATE", "PERSON-1", at("2026-04-15")) for ts in timestamps]


@pytest.mark.parametrize("name", SOURCE_TABLES_BY_STREAM)
def test_stream_handles_out_of_order_data_and_restart(
    spark, tiny_dir, tmp_path, output_dir, stop_before_publishing, name
):
    input_dir = add_input_file(
        tmp_path / "input", DOOR_LOCATIONS, pq.read_table(DOOR_LOCATIONS.path(tiny_dir))
    )
    for table in SOURCE_TABLES_BY_STREAM[name]:
        rows = pq.read_table(table.path(tiny_dir))
        for indices in np.array_split(
            np.random.default_rng(7).permutation(rows.num_rows), 3
        ):
            add_input_file(tmp_path / "input", table, rows.take(indices))

    job = getattr(streaming, name)
    stop_before_publishing(2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, input_dir, output_dir, TriggerConfig(max_files=1))
    assert_matches_sql(
        job(spark, input_dir, output_dir, TriggerConfig(max_files=1)), name, input_dir
    )
    if SWIPES in SOURCE_TABLES_BY_STREAM[name]:
        assert_text_not_stored(output_dir, "W0000")


def test_micro_batch_replay_after_commit_is_idempotent(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = add_input_file(
        tmp_path / "input", SWIPES, make_swipes("2026-02-02 08:00")
    )
    original_create_text = HadoopFileSystem.create_text

    def commit_then_fail(fs, path, content):
        original_create_text(fs, path, content)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystem, "create_text", commit_then_fail)
        streaming.stream_badge_sessions(spark, input_dir, output_dir)
    assert values(
        streaming.stream_badge_sessions(spark, input_dir, output_dir), "swipe_count"
    ) == [(1,)]


def test_late_swipe_splits_segment_started_on_previous_day(spark, tmp_path, output_dir):
    add_input_file(tmp_path / "input", DOOR_LOCATIONS, [])
    for timestamps in (
        ["2026-02-02 23:00", "2026-02-03 11:00"],
        ["2026-02-03 01:00", "2026-02-03 11:00"],
    ):
        input_dir = add_input_file(tmp_path / "input", SWIPES, make_swipes(*timestamps))
        segments_df = streaming.stream_path_segments(spark, input_dir, output_dir)
    assert values(segments_df, "origin_badge_time", "duration_hours") == [
        (at("2026-02-02 23:00"), 2.0),
        (at("2026-02-03 01:00"), 10.0),
    ]


def test_late_hold_replaces_unmatched_row(spark, tmp_path, output_dir):
    add_input_file(tmp_path / "input", EVENT_LOG, [])
    input_dir = add_input_file(
        tmp_path / "input",
        DELAY_FEED,
        [
            make_floor_message(1),
            make_floor_message(1),
            make_floor_message(2, step="STAGE_B"),
        ],
    )
    matches_df = streaming.stream_delay_hold_match(spark, input_dir, output_dir)
    assert values(matches_df, "message_id", "offset_seconds") == [(1, None), (2, None)]

    hold_times = ["07:29:59.9", "07:30", "07:30", "08:30", "08:30:00.1"]
    holds = [
        make_event(f"2026-02-02 {hold_time}", "STATE_HELD", "STAGE_A_FILL")
        for hold_time in hold_times
    ]
    add_input_file(tmp_path / "input", EVENT_LOG, holds)
    matches_df = streaming.stream_delay_hold_match(spark, input_dir, output_dir)
    assert values(matches_df, "message_id", "offset_seconds") == [
        (1, -1800),
        (1, 1800),
        (2, None),
    ]


def test_empty_source_yields_empty_table_and_processing_time_trigger_keeps_running(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "input"
    (input_dir / f"{SWIPES.name}.parquet").mkdir(parents=True)
    assert streaming.stream_badge_sessions(spark, str(input_dir), output_dir).isEmpty()

    add_input_file(
        input_dir, SWIPES, make_swipes("2026-02-02 08:00", "2026-02-02 09:00")
    )
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            streaming.stream_badge_sessions,
            spark,
            str(input_dir),
            output_dir,
            TriggerConfig("1 second"),
        )
        deadline = time.monotonic() + 120
        while (
            Warehouse(spark, output_dir).read("live_badge_session").isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        still_running = not future.done()
        for query in spark.streams.active:
            query.stop()
        assert still_running and values(future.result(), "duration_seconds") == [
            (3600,)
        ]
