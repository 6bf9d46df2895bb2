"""Test the archive partitioned by event date and partition pruning in its readers."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantlake.plans import badges, batches
from plantlake.plans.refresh import dated_history_archive, history
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.tables import DOOR_LOCATIONS, EVENT_LOG, SWIPES
from plantlake.sources.warehouse import Warehouse
from plantlake.sql_forms import build_sql_query
from tests.log_rows import make_lot_events
from tests.support import (
    Stopped,
    add_input_file,
    make_arrow_table,
    assert_matches_sql,
    assert_same_table,
    assert_text_not_stored,
    run_sql,
    values,
)


def corrupt_other_date_partitions(table_path, start_date, end_date):
    """Corrupt all partitions outside the inclusive date range, so a reader that does not prune them fails."""
    partition_dirs = [
        partition
        for partition in Path(table_path).glob("event_date=*")
        if not start_date <= partition.name.partition("=")[2] <= end_date
    ]
    assert partition_dirs
    for file in (
        file for partition in partition_dirs for file in partition.rglob("*.parquet")
    ):
        file.write_bytes(b"unreadable")


def write_date_partitions(base_dir, table, arrow_table, timestamp_col):
    with_event_date = arrow_table.append_column(
        "event_date", arrow_table[timestamp_col].cast(pa.date32())
    )
    pq.write_to_dataset(
        with_event_date, table.path(str(base_dir)), partition_cols=["event_date"]
    )
    return str(base_dir)


def test_archive_recovers_from_interruptions_and_readers_prune_partitions(
    spark, tiny_dir, output_dir, stop_before_publishing, monkeypatch
):
    def snapshot_archive_files():
        files = (
            file
            for table in (SWIPES, EVENT_LOG)
            for file in Path(output_dir, table.name).rglob("*.parquet")
        )
        return {(file, file.stat().st_mtime_ns) for file in files}

    stop_before_publishing(2)
    with pytest.raises(Stopped):
        dated_history_archive(spark, tiny_dir, output_dir)
    first_load_files = snapshot_archive_files()
    original_move = HadoopFileSystem.move

    def failing_move(fs, source, target):
        if target.endswith(f"{EVENT_LOG.name}/event_date=2026-03-10/load_number=2"):
            raise Stopped
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        dated_history_archive(spark, tiny_dir, output_dir)
    assert_matches_sql(
        dated_history_archive(spark, tiny_dir, output_dir),
        "dated_history_archive",
        tiny_dir,
    )

    all_files = snapshot_archive_files()
    warehouse = Warehouse(spark, output_dir)
    raw_dfs = SWIPES.read(spark, tiny_dir), EVENT_LOG.read(spark, tiny_dir)
    history.archive_loads(warehouse, *raw_dfs, history.HISTORY_LOADS[1:])
    assert first_load_files and first_load_files < all_files == snapshot_archive_files()
    assert_text_not_stored(output_dir, "W0000")

    corrupt_other_date_partitions(
        Path(output_dir, SWIPES.name), "2026-04-05", "2026-04-15"
    )
    corrupt_other_date_partitions(
        Path(output_dir, EVENT_LOG.name), "2026-02-01", "2026-02-28"
    )
    points_df = history.read_archived_map_points(
        warehouse, DOOR_LOCATIONS.read(spark, tiny_dir)
    )
    assert_matches_sql(points_df, "badge_pathing_points", tiny_dir)
    expected_events = run_sql(
        tiny_dir,
        f"{build_sql_query('batch_events_normalized')} WHERE strftime(event_time, '%Y%m') = '202602'",
    )
    assert_same_table(
        history.read_archived_events(warehouse, date(2026, 2, 14)).toArrow(),
        expected_events,
    )
    assert history.read_archived_events(warehouse, date(1999, 1, 1)).isEmpty()


def test_badge_pathing_points_prunes_date_partitioned_input(spark, tiny_dir, tmp_path):
    add_input_file(
        tmp_path, DOOR_LOCATIONS, pq.read_table(DOOR_LOCATIONS.path(tiny_dir))
    )
    input_dir = write_date_partitions(
        tmp_path, SWIPES, pq.read_table(SWIPES.path(tiny_dir)), "swipe_timestamp"
    )
    SWIPES.require_declared_schema(spark, input_dir)
    assert SWIPES.read(spark, input_dir).dtypes == SWIPES.read(spark, tiny_dir).dtypes
    corrupt_other_date_partitions(SWIPES.path(input_dir), "2026-04-05", "2026-04-15")
    assert_matches_sql(
        badges.badge_pathing_points(spark, input_dir), "badge_pathing_points", tiny_dir
    )


def test_month_rewrite_reads_only_partitions_its_batches_can_span(
    spark, tmp_path, output_dir
):
    events = [
        row
        for month in (1, 2, 4)
        for row in make_lot_events(f"BATCH_S_{month}", f"2026-0{month}-10")
    ]
    input_dir = write_date_partitions(
        tmp_path, EVENT_LOG, make_arrow_table(EVENT_LOG.schema, events), "event_time"
    )
    full_backfill_rows = values(
        batches.batch_history_backfill(spark, input_dir, output_dir)
    )
    corrupt_other_date_partitions(EVENT_LOG.path(input_dir), "2026-02-01", "2026-03-31")
    rewritten_df = batches.batch_history_backfill(
        spark, input_dir, output_dir, rewrite_months=[date(2026, 2, 1)]
    )
    assert values(rewritten_df) == full_backfill_rows and len(full_backfill_rows) == 3
