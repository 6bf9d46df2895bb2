import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse
from plantlake.streaming import stream_closed_sessions
from plantlake.streaming.closed_sessions import (
    CLOSED_SESSION_SCHEMA,
    CLOSED_SESSION_TABLE,
    QUARANTINE_TABLE,
)
from plantlake.streaming.runner import TriggerConfig
from tests.support import (
    Stopped,
    add_input_file,
    assert_matches_sql,
    assert_text_not_stored,
    at,
    key_of,
    values,
)


def make_swipe(person, swiped_at, loaded_at=None):
    return (
        at(f"2026-03-{swiped_at}"),
        None,
        "S-GATE",
        person,
        at(f"2026-03-{loaded_at or swiped_at}"),
    )


def test_output_is_append_only_and_unaffected_by_batch_boundaries_or_restarts(
    spark, tiny_dir, tmp_path, output_dir, stop_before_publishing, monkeypatch
):
    rows = pq.read_table(SWIPES.path(tiny_dir)).sort_by("loaded_at")
    original_move = HadoopFileSystem.move
    chunk_size = rows.num_rows // 3
    input_dir = add_input_file(tmp_path / "input", SWIPES, rows[:chunk_size])
    stop_before_publishing(1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream_closed_sessions(spark, input_dir, output_dir)
    emitted_sessions = values(
        stream_closed_sessions(spark, input_dir, output_dir).filter(
            "record_type = 'session'"
        )
    )

    def move_or_fail(fs, source, target):
        if "/next/" in source:
            raise Stopped
        original_move(fs, source, target)

    add_input_file(Path(input_dir), SWIPES, rows[chunk_size : 2 * chunk_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(HadoopFileSystem, "move", move_or_fail)
        stream_closed_sessions(spark, input_dir, output_dir)
    add_input_file(Path(input_dir), SWIPES, rows[2 * chunk_size :])
    result = stream_closed_sessions(spark, input_dir, output_dir)
    assert_matches_sql(result, "stream_closed_sessions", input_dir)
    assert emitted_sessions and set(emitted_sessions) < set(values(result))
    assert_text_not_stored(output_dir, "W0000")


def test_thresholds_are_inclusive_and_out_of_order_swipes_are_quarantined(
    spark, tmp_path, output_dir
):
    first_batch = [
        make_swipe("A", "07 12:00:59"),
        make_swipe("A", "07 21:59:59", "08 21:59:59"),
        make_swipe("A", "08 07:59:30"),
    ]
    first_batch += [
        make_swipe("B", "08 08:00"),
        make_swipe("C", "09 17:59"),
        make_swipe("D", "20 00:00", "09 18:00"),
    ]
    first_batch += [make_swipe("D", "07 01:00", "08 01:00:00.000001")] * 2
    for batch in (
        first_batch,
        [make_swipe("A", "08 08:30"), make_swipe("B", "08 17:59", "09 17:59")],
    ):
        result = stream_closed_sessions(
            spark, add_input_file(tmp_path / "input", SWIPES, batch), output_dir
        )
        assert values(result.filter("record_type = 'session'").drop("record_type")) == [
            (key_of("A"), at("2026-03-07 12:00:59"), at("2026-03-07 21:59:59"), 2),
            (key_of("A"), at("2026-03-08 07:59:30"), at("2026-03-08 07:59:30"), 1),
        ]
    reason_counts = (
        Warehouse(spark, output_dir).read(QUARANTINE_TABLE).groupBy("reason").count()
    )
    assert values(reason_counts) == [
        ("clock_ahead", 1),
        ("loaded_late", 2),
        ("out_of_order", 1),
    ]


def test_processing_time_trigger_emits_sessions_while_query_is_running(
    spark, tmp_path, output_dir
):
    input_dir = add_input_file(
        tmp_path / "input",
        SWIPES,
        [make_swipe("A", "02 08:00"), make_swipe("B", "05 08:00")],
    )
    sink_path = Path(output_dir, CLOSED_SESSION_TABLE)

    def count_closed_sessions():
        first_batch_committed = (sink_path / "_spark_metadata" / "0").exists()
        return (
            first_batch_committed
            and spark.read.schema(CLOSED_SESSION_SCHEMA).parquet(str(sink_path)).count()
        )

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            stream_closed_sessions,
            spark,
            input_dir,
            output_dir,
            TriggerConfig("1 second"),
        )
        deadline = time.monotonic() + 120
        while (
            not (count_closed_sessions() or future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        still_running = not future.done()
        for query in spark.streams.active:
            query.stop()
        assert (
            values(future.result(), "anon_employee_key") == [(key_of("A"),)]
            and still_running
        )
