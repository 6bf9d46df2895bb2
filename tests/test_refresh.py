from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from plantlake.cli import main
from plantlake.jobs import JOBS
from plantlake.plans.refresh import gold_refresh_run, gold_sql_publish
from plantlake.plans.refresh.products import PRODUCTS
from plantlake.plans.refresh.sql_publish import count_changes
from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.tables import ALL_TABLES, SWIPES, RawTable, SchemaMismatch
from plantlake.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    add_input_file,
    assert_matches_sql,
    at,
    expected_rows,
    values,
)


def read_with_plain_sql(spark, output_dir, product):
    return spark.newSession().sql(
        f"SELECT * FROM parquet.`{output_dir}/current/{product.name}`"
    )


def test_resumed_refresh_builds_only_unfinished_products(
    spark, tiny_dir, inputs, output_dir, stop_before_publishing
):
    stop_before_publishing(3)
    with pytest.raises(Stopped):
        gold_refresh_run(spark, tiny_dir, output_dir)
    interrupted_warehouse = Warehouse(spark, output_dir)
    tables = [product.table for product in PRODUCTS]
    published_files = {
        table: interrupted_warehouse.read(table).inputFiles()
        for table in tables
        if interrupted_warehouse.has(table)
    }
    assert len(published_files) == 2

    assert_matches_sql(
        gold_refresh_run(spark, tiny_dir, output_dir), "gold_refresh_run", tiny_dir
    )
    resumed_warehouse = Warehouse(spark, output_dir)
    assert {
        table: resumed_warehouse.read(table).inputFiles() for table in published_files
    } == published_files
    for product in PRODUCTS:
        assert_matches_sql(
            resumed_warehouse.read(product.table), product.name, tiny_dir
        )
        assert_matches_sql(
            read_with_plain_sql(spark, output_dir, product), product.name, tiny_dir
        )

    next_day_df = gold_refresh_run(
        spark, inputs({}), output_dir, at("2026-04-16 12:00")
    )
    assert (
        values(next_day_df.drop("product")) == [(at("2026-04-16 12:00"), 0, 0, 0)] * 4
    )


def test_completed_refresh_reruns_when_excluded_sites_change(
    spark, tiny_dir, output_dir
):
    def refresh_and_get_sites(*cli_args):
        main(
            [
                "run",
                "gold_refresh_run",
                "--input",
                tiny_dir,
                "--output",
                output_dir,
                *cli_args,
            ]
        )
        stored_df = Warehouse(spark, output_dir).read("workforce_qualification_gold")
        published_dfs = (
            stored_df,
            spark.table("workforce_qualification_gold"),
            read_with_plain_sql(spark, output_dir, PRODUCTS[-1]),
        )
        return {site for df in published_dfs for (site,) in values(df, "site_code")}

    sites = refresh_and_get_sites()
    assert refresh_and_get_sites(
        "--excluded-sites", "REGION_EXCLUDED_", min(sites)
    ) == sites - {min(sites)}


def test_sql_publish_recovers_from_interruption_with_current_rows_and_correct_change_counts(
    spark, tiny_dir, inputs, output_dir, monkeypatch
):
    def move_and_fail_between_renames(
        fs, source, target, original_move=HadoopFileSystem.move
    ):
        original_move(fs, source, target)
        if f"/previous/{PRODUCTS[1].name}/" in target:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFileSystem, "move", move_and_fail_between_renames)
        gold_sql_publish(spark, tiny_dir, output_dir)
    assert not Path(output_dir, "current", PRODUCTS[1].name).exists()

    tables = {table: pq.read_table(table.path(tiny_dir)) for table in ALL_TABLES}
    loaded_before_cutoff = pc.field("loaded_at") < at("2026-04-12")
    first_load_dir = inputs(
        {
            table: (
                rows.filter(loaded_before_cutoff)
                if "loaded_at" in table.schema
                else rows
            )
            for table, rows in tables.items()
        }
    )
    report = values(gold_sql_publish(spark, tiny_dir, output_dir))
    expected = []
    for product in PRODUCTS:
        assert_matches_sql(
            read_with_plain_sql(spark, output_dir, product), product.name, tiny_dir
        )
        old = {}
        for refresh_number, input_dir in enumerate((first_load_dir, tiny_dir), start=1):
            new = {
                tuple(map(row.get, product.key)): row
                for row in expected_rows(input_dir, product.name)
            }
            changed_count = sum(new[key] != old[key] for key in new.keys() & old)
            expected.append(
                (
                    refresh_number,
                    product.name,
                    len(new),
                    len(new.keys() - old),
                    len(old.keys() - new),
                    changed_count,
                )
            )
            old = new
    assert report == sorted(expected) and any(row[-1] for row in report)


def test_count_changes_is_null_safe_for_keys_and_values(frame):
    old_df = frame(
        "a string, b int, n int",
        [(None, 1, None), ("x", None, 1), ("y", 1, None), ("gone", 1, 1)],
    )
    new_df = frame(
        "a string, b int, n int",
        [(None, 1, None), ("x", None, None), ("y", 1, 2), (None, None, None), ("z",)],
    )
    assert values(count_changes(new_df, old_df, ["a", "b"])) == [(5, 2, 1, 2)]


def test_refresh_rejects_schema_drift_before_writing(spark, inputs, output_dir):
    input_dir = add_input_file(
        Path(inputs({})),
        RawTable(SWIPES.name, f"{SWIPES.schema}, reader_firmware string"),
        [],
    )
    with pytest.raises(SchemaMismatch, match="reader_firmware"):
        gold_refresh_run(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()


def test_cli_and_docs_list_every_job(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    assert set(JOBS) <= set(
        (Path(__file__).parent.parent / "docs" / "jobs.md").read_text().split("`")
    )


def test_cli_writes_report_to_table_named_after_job(
    spark, tiny_dir, output_dir, capsys
):
    main(
        [
            "run",
            "reader_silence_gaps",
            "--input",
            tiny_dir,
            "--output",
            output_dir,
            "--as-of",
            "2026-04-15T12:00",
        ]
    )
    assert "silent_from" in capsys.readouterr().out
    assert_matches_sql(
        Warehouse(spark, output_dir).read("reader_silence_gaps"),
        "reader_silence_gaps",
        tiny_dir,
    )


def test_cli_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "worker_directory", "--input", "anywhere", "--as-of", "2026-04-15"]
        )
    assert "takes no --as-of" in capsys.readouterr().err
