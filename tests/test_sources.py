from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantlake.cli import main
from plantlake.config import BROADCAST_BYTES
from plantlake.operators.checks import DataQualityError
from plantlake.plans.badges.incremental import SPAN_COUNTS
from plantlake.sources.checkpoints import materialize, get_checkpoint_dir
from plantlake.sources.incremental import DailyTable
from plantlake.sources.loads import LoadWindow, apply_loads, build_load_windows
from plantlake.sources.tables import LABELS, RawTable, SchemaMismatch
from plantlake.sources.warehouse import Warehouse
from tests.support import Stopped, add_input_file, at, get_physical_plan, values

KEY_VALUE_SCHEMA = "key string, n bigint"


def test_publish_replaces_table_and_retains_files_for_existing_readers(
    spark, frame, output_dir
):
    previous_df = Warehouse(spark, output_dir).publish(
        "t", frame(KEY_VALUE_SCHEMA, [("a", 1)])
    )
    Warehouse(spark, output_dir).publish("t", frame(KEY_VALUE_SCHEMA, [("b", 2)]))
    reopened = Warehouse(spark, output_dir)
    assert values(reopened.read("t")) == [("b", 2)]
    assert values(previous_df) == [("a", 1)]
    assert [Path(directory).name for directory in reopened.retired_folders()] == [
        Path(previous_df.inputFiles()[0]).parent.name
    ]


def test_failed_transaction_commits_nothing(spark, frame, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish("t", frame(KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(
        DataQualityError, match="repeated keys"
    ), warehouse.change() as txn:
        txn.append("t", frame(KEY_VALUE_SCHEMA, [("b", 2)]))
        txn.record("step", 1)
        txn.replace("u", frame(KEY_VALUE_SCHEMA, [(None, 1), (None, 2)]), key=["key"])
    for reader in (warehouse, Warehouse(spark, output_dir)):
        assert (values(reader.read("t")), reader.has("u"), reader.progress("step")) == (
            [("a", 1)],
            False,
            None,
        )


def test_rejects_concurrent_writer(spark, frame, output_dir):
    first_writer = Warehouse(spark, output_dir)
    second_writer = Warehouse(spark, output_dir)
    first_writer.publish("t", frame(KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.publish("t", frame(KEY_VALUE_SCHEMA, [("b", 2)]))


def summed(rows):
    return rows.groupBy(*rows.drop("n").columns).agg(F.sum("n").alias("n"))


def test_daily_table_rewrites_only_affected_partitions(spark, frame, output_dir):
    warehouse = Warehouse(spark, output_dir)
    table = DailyTable("t", "time")
    schema = "time timestamp_ntz, n bigint"
    old_ts = at("2026-03-07 23:59")
    midnight_ts = at("2026-03-08")
    new_ts = at("2026-03-09")
    with warehouse.change() as txn:
        table.merge(txn, frame(schema, [(old_ts, 1), (midnight_ts, 1)]))
    unaffected_files = warehouse.read("t", ["2026-03-07"]).inputFiles()
    with warehouse.change() as txn:
        merged_df = table.merge(
            txn, frame(schema, [(midnight_ts, 5), (new_ts, 2)]), summed
        )
    assert values(merged_df) == [(midnight_ts, 6), (new_ts, 2)]
    assert values(warehouse.read("t")) == [(old_ts, 1), (midnight_ts, 6), (new_ts, 2)]
    assert unaffected_files and set(unaffected_files) < set(
        warehouse.read("t").inputFiles()
    )
    assert [Path(directory).name for directory in warehouse.retired_folders()] == [
        "part=2026-03-08"
    ]
    with pytest.raises(ValueError, match="displace"), warehouse.change() as txn:
        table.revise(txn, ["2026-03-09"], frame(schema, [(old_ts, 9)]))


def test_replace_keys_can_delete_all_rows(spark, frame, output_dir):
    warehouse = Warehouse(spark, output_dir)
    table = DailyTable("t", "time")
    schema = "key string, time timestamp_ntz"
    with warehouse.change() as txn:
        table.merge(
            txn, frame(schema, [("a", at("2026-02-02")), (None, at("2026-02-02"))])
        )
        table.replace_keys(
            txn,
            ["2026-02-02"],
            frame("key string", [("a",), (None,)]),
            frame(schema, []),
        )
    assert (
        warehouse.read("t").columns == ["key", "time"] and warehouse.read("t").isEmpty()
    )


def test_write_volume_is_constant_per_load_and_compaction_runs_separately(
    spark, frame, output_dir, capsys
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("*.parquet")
        )

    def apply_load(txn, load):
        before = count_stored_rows()
        SPAN_COUNTS.upsert(txn, txn.append("log", df, load.part))
        rows_written.append(count_stored_rows() - before)

    df = frame(
        "anon_employee_key string, spans bigint", [(None, 1), ("a", 2)]
    ).coalesce(1)
    rows_written = []
    cutoffs = [at("2026-01-01") + timedelta(hours=hour) for hour in range(39)]
    apply_loads(
        Warehouse(spark, output_dir), "job", build_load_windows(*cutoffs), apply_load
    )
    assert rows_written == [4] * 40

    before = Warehouse(spark, output_dir)
    main(["compact", "--output", output_dir])
    after = Warehouse(spark, output_dir)
    assert (
        capsys.readouterr().out.split() == [SPAN_COUNTS.name]
        and after.read(SPAN_COUNTS.stored_name).count() == 2
    )
    assert (
        values(SPAN_COUNTS.read(before))
        == values(SPAN_COUNTS.read(after))
        == [(None, 40), ("a", 80)]
    )
    assert (
        after.folders("log") == before.folders("log") and len(after.parts("log")) == 3
    )


def test_load_progress_size_and_manifests_per_directory_are_bounded(spark, output_dir):
    applied = []
    loads = build_load_windows(
        *(at("2026-01-01") + timedelta(hours=hour) for hour in range(1002))
    )
    for _ in range(2):
        apply_loads(
            Warehouse(spark, output_dir),
            "job",
            loads,
            lambda _, load: applied.append(load.number),
        )
    assert (
        applied == list(range(1, 1004))
        and len(str(Warehouse(spark, output_dir).progress("job loads"))) < 100
    )
    assert (
        max(Counter(file.parent for file in Path(output_dir).rglob("*.json")).values())
        < 1000
    )


@pytest.mark.parametrize("finished", [2, 150])
def test_applies_new_load_given_only_last_and_new_cutoffs(spark, output_dir, finished):
    applied = []
    cutoffs = [at("2026-01-01") + timedelta(hours=hour) for hour in range(finished + 1)]
    for run_cutoffs in (cutoffs[:-1], cutoffs[-2:]):
        loads = build_load_windows(*run_cutoffs, with_rest=False)
        apply_loads(
            Warehouse(spark, output_dir),
            "job",
            loads,
            lambda _, load: applied.append(load),
        )
    assert applied == list(build_load_windows(*cutoffs, with_rest=False))
    with pytest.raises(ValueError, match="doesn't continue"):
        apply_loads(
            Warehouse(spark, output_dir),
            "job",
            [LoadWindow(1, at("2027-01-01"), None)],
            print,
        )


def test_every_row_belongs_to_exactly_one_load(frame):
    cutoffs = at("2026-03-01"), at("2026-04-01")
    df = frame(
        "n int, arrived timestamp_ntz",
        enumerate([None, at("2026-02-28 23:59:59.9"), *cutoffs]),
    )
    rows_per_load = [
        values(df.filter(load.contains("arrived")), "n")
        for load in build_load_windows(*cutoffs)
    ]
    assert rows_per_load == [[(0,), (1,)], [(2,)], [(3,)]]


def test_loads_are_committed_once_and_must_be_contiguous(
    spark, output_dir, stop_before_publishing
):
    applied = []

    def run_loads(*cutoffs, settings="a"):
        loads = build_load_windows(*map(at, cutoffs), with_rest=False)
        apply_loads(
            Warehouse(spark, output_dir),
            "job",
            loads,
            lambda _, load: applied.append(load.number),
            settings,
        )

    stop_before_publishing(2)
    with pytest.raises(Stopped):
        run_loads("2026-01-01", "2026-02-01")
    run_loads("2026-01-01", "2026-02-01")
    run_loads("2026-01-01", "2026-02-01", "2026-03-01")
    assert applied == [1, 2, 2, 3]
    with pytest.raises(ValueError, match="doesn't continue"):
        run_loads("2026-01-01", "2026-02-15", "2026-03-15")
    with pytest.raises(ValueError, match="was built with"):
        run_loads("2026-01-01", settings="b")


@pytest.mark.parametrize(
    "schema",
    [
        "label_id string, locale string",
        f"{LABELS.schema}, extra int",
        LABELS.schema.replace("id string", "id int"),
    ],
)
def test_rejects_schema_mismatch(spark, tmp_path, schema):
    with pytest.raises(SchemaMismatch):
        LABELS.require_declared_schema(
            spark, add_input_file(tmp_path, RawTable(LABELS.name, schema), [])
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, frame, configure, tmp_path, limit, join
):
    configure({BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1})
    labels_df = LABELS.read(
        spark, add_input_file(tmp_path, LABELS, [("a", "English", "A")])
    )
    assert join in get_physical_plan(
        frame("label_id string", [("a",)]).join(labels_df, "label_id")
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(Warehouse(spark).root).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(1000)
    for _ in range(4):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
        and df.count() == 1000
    )
