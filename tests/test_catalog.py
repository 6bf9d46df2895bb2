"""Tests for catalog registration of persistent views and the bucketed qualification star schema."""

import os
import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import plantlake
from plantlake.cli import main
from plantlake.operators.checks import DataQualityError
from plantlake.plans.refresh import analytics_catalog_publish, gold_refresh_run
from plantlake.plans.refresh.catalog import PUBLISHED_TABLES
from plantlake.plans.refresh.products import PRODUCTS
from plantlake.plans.workforce import (
    qualification_star_schema_publish,
    star_schema,
    workforce_qualification_gold,
)
from plantlake.plans.workforce.release import CONTROL_COLUMNS, GOVERNED_SITES
from plantlake.sources.sql_names import BucketSpec, Database, sync_catalog
from plantlake.sources.tables import ALL_TABLES, EMPLOYEES, HR_RECORDS
from plantlake.sources.warehouse import Warehouse
from plantlake.sql_forms import build_sql_query
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_table,
    at,
    get_physical_plan,
    run_sql,
    values,
)
from tests.workforce_rows import make_assignment, make_hr_record

KEY_VALUE_SCHEMA = "key string, n bigint"


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


def count_rows_and_nulls(table):
    return table.num_rows, sum(column.null_count for column in table.columns)


def get_release_sql(name):
    """Return the reference SQL for a published table. A release also filters excluded employees out of two reports."""
    if name == "micro_step_lookup":
        return f"SELECT DISTINCT step, micro_step, step_type FROM ({build_sql_query('batch_step_fact')})"
    excluded_ids_sql = "SELECT employee_id FROM employee_profile WHERE site_code IS NULL OR site_code LIKE 'REGION_EXCLUDED_%'"
    needs_employee_filter = name in ("org_compliance_rollup", "access_scope_row_counts")
    return (
        f"{build_sql_query(name)} WHERE employee_id NOT IN ({excluded_ids_sql})"
        if needs_employee_filter
        else build_sql_query(name)
    )


def test_repointed_view_is_visible_to_another_session(spark, frame, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path / "it's odd"))
    reader_session = spark.newSession()
    for rows in ([("a", 1)], [], [("b", None)]):
        warehouse.publish("t", frame(KEY_VALUE_SCHEMA, rows))
        Database(spark, database, warehouse.root).point_views(warehouse, ["t"])
        assert values(reader_session.sql(f"SELECT key, n FROM {database}.t")) == rows
    assert not reader_session.catalog.getTable(f"{database}.t").isTemporary


def test_resumed_catalog_refresh_matches_uninterrupted_tables_and_counts(
    spark, tiny_dir, inputs, output_dir, database, monkeypatch
):
    def read_first_load(table):
        rows = pq.read_table(table.path(tiny_dir))
        arrival_columns = {"loaded_at", "received_at"} & set(rows.column_names)
        return (
            rows.filter(pc.field(*arrival_columns) < at("2026-04-12"))
            if arrival_columns
            else rows
        )

    original_point_views = Database.point_views
    calls = []
    reader_session = spark.newSession()

    def fail_during_second_refresh(db, warehouse, table_names):
        calls.append(table_names)
        original_point_views(
            db, warehouse, table_names[:15] if len(calls) == 2 else table_names
        )
        if len(calls) == 2:
            raise Stopped

    monkeypatch.setattr(Database, "point_views", fail_during_second_refresh)
    first_load_dir = inputs({table: read_first_load(table) for table in ALL_TABLES})
    with pytest.raises(Stopped):
        analytics_catalog_publish(spark, tiny_dir, output_dir, database=database)
    assert_matches_sql(
        reader_session.table(f"{database}.stream_batch_progress"),
        "stream_batch_progress",
        first_load_dir,
    )

    report = analytics_catalog_publish(spark, tiny_dir, output_dir, database=database)
    reported_counts = {
        (refresh_number, name): tuple(counts)
        for refresh_number, name, *counts in report.collect()
    }
    assert len(reported_counts) == 42
    for name in PUBLISHED_TABLES:
        published = reader_session.table(f"{database}.{name}")
        assert reported_counts[1, name] == count_rows_and_nulls(
            run_sql(first_load_dir, get_release_sql(name))
        ), name
        assert reported_counts[2, name] == count_rows_and_nulls(
            published.toArrow()
        ), name
        if name not in CONTROL_COLUMNS:
            assert_same_table(
                published.toArrow(), run_sql(tiny_dir, get_release_sql(name))
            )
    sites = run_sql(tiny_dir, build_sql_query("workforce_qualification_gold"))[
        "site_code"
    ].to_pylist()
    expected_sites = [
        (site,) for site in sorted(sites) if not site.startswith(GOVERNED_SITES)
    ]
    assert (
        values(
            reader_session.table(f"{database}.workforce_qualification_gold"),
            "site_code",
        )
        == expected_sites
    )
    assert 0 < len(expected_sites) < len(sites)


def test_tables_are_replaced_only_on_success_and_can_change_bucket_count(
    spark, frame, output_dir, database
):
    db = Database(spark, database, output_dir)

    def publish(rows, num_buckets, error=None):
        with db.replacing_tables() as staging:
            staging.write(
                "t", frame(KEY_VALUE_SCHEMA, rows), BucketSpec("key", num_buckets)
            )
            if error:
                raise error

    for rows, num_buckets in (
        ([("a", 1)], 2),
        ([("b", 2)], 2),
        ([("c", 3), ("d", 4)], 5),
    ):
        publish(rows, num_buckets)
        with pytest.raises(Stopped):
            publish([("unchecked", 0)], 2, Stopped)
        assert (
            values(
                spark.newSession()
                .table(f"{database}.t")
                .filter(f"key >= '{rows[0][0]}'")
            )
            == rows
        )
        assert (
            values(spark.table(f"{database}.t").filter(f"key = '{rows[0][0]}'"))
            == rows[:1]
        )
    assert [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ] == ["t"]


def test_managed_table_is_never_replaced(spark, frame, output_dir, database):
    db = Database(spark, database, output_dir)
    frame(KEY_VALUE_SCHEMA, [("theirs", 1)]).write.saveAsTable(f"{database}.t")
    with pytest.raises(ValueError, match="managed"), db.replacing_tables() as staging:
        staging.write("t", frame(KEY_VALUE_SCHEMA, []))
    assert values(spark.table(f"{database}.t")) == [("theirs", 1)]


def publish_two_tables(db, df):
    with db.replacing_tables() as staging:
        for name in ("a", "b"):
            staging.write(name, df, BucketSpec("key", 3))


def test_gold_views_reflect_later_refreshes_of_same_output_dir(
    spark, company, output_dir, database
):
    employees = {EMPLOYEES: [("E1", "NORTH", "Operator"), ("E2", "SOUTH", "Operator")]}
    input_dir = company(
        [make_assignment("ITEM", "E1"), make_assignment("ITEM", "E2")], more=employees
    )
    reader_session = spark.newSession()
    query = f"SELECT site_code FROM {database}.workforce_qualification_gold"

    gold_refresh_run(spark, input_dir, output_dir, database=database)
    assert {table.name for table in reader_session.catalog.listTables(database)} == {
        product.name for product in PRODUCTS
    }
    assert values(reader_session.sql(query)) == [("NORTH",), ("SOUTH",)]
    assert reader_session.table(f"{database}.badge_activity_sessions").isEmpty()

    workforce_qualification_gold(
        spark,
        input_dir,
        output_dir,
        excluded_sites=["NORTH"],
        database=f"{database}_too",
    )
    assert (
        values(reader_session.sql(query))
        == values(reader_session.sql(query.replace(database, f"{database}_too")))
        == [("SOUTH",)]
    )


def test_new_application_without_metastore_resolves_views_and_bucketed_tables(
    spark, frame, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path / "views"))
    bucketed_dir = str(tmp_path / "tables")
    warehouse.publish("v", frame(KEY_VALUE_SCHEMA, [("x", 1)]))
    Database(spark, database, warehouse.root).point_views(warehouse, ["v"])
    warehouse.publish("v", frame(KEY_VALUE_SCHEMA, [("x", 700)]))
    for n in (1, 21):
        publish_two_tables(
            Database(spark, database, bucketed_dir),
            frame(KEY_VALUE_SCHEMA, [("x", n), ("y", 0), ("z", 0)]),
        )

    from_clause = (
        f"{database}.a JOIN {database}.b USING (key) JOIN {database}.v USING (key)"
    )
    query = f"SELECT a.n + b.n + v.n FROM {from_clause} WHERE key = 'x'"
    env = os.environ | {"PYTHONPATH": str(Path(plantlake.__file__).parents[1])}
    command = [
        sys.executable,
        "-m",
        "plantlake",
        "sql",
        "--output",
        warehouse.root,
        "--output",
        bucketed_dir,
        query,
    ]
    assert "|742 " in subprocess.check_output(
        command, cwd=tmp_path, env=env, text=True, timeout=300
    )


def test_partial_catalog_update_is_recovered_from_stored_metadata(
    spark, frame, output_dir, database, configure, capsys
):
    class FailingDatabase(Database):
        def point(self, warehouse, name):
            super().point(warehouse, name)
            raise Stopped

    publish_two_tables(
        Database(spark, database, output_dir), frame(KEY_VALUE_SCHEMA, [("x", 1)])
    )
    stale_paths = {
        str(Path(output_dir, name, os.listdir(Path(output_dir, name))[0]))
        for name in "ab"
    }
    with pytest.raises(Stopped):
        publish_two_tables(
            FailingDatabase(spark, database, output_dir),
            frame(KEY_VALUE_SCHEMA, [("x", 2)]),
        )
    query = f"SELECT a.n, b.n FROM {database}.a JOIN {database}.b USING (key)"
    assert values(spark.sql(query)) == [(2, 1)]

    main(["retired", "--output", output_dir])
    assert set(capsys.readouterr().out.split()) == stale_paths
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert values(spark.sql(query)) == [(2, 2)] and "Exchange" not in get_physical_plan(
        spark.sql(query)
    )


def test_sync_catalog_never_replaces_managed_table(spark, frame, output_dir, database):
    publish_two_tables(
        Database(spark, database, output_dir), frame(KEY_VALUE_SCHEMA, [("ours", 1)])
    )
    spark.sql(f"DROP TABLE {database}.a")
    frame(KEY_VALUE_SCHEMA, [("theirs", 1)]).write.saveAsTable(f"{database}.a")
    with pytest.raises(ValueError, match="managed"):
        sync_catalog(Warehouse(spark, output_dir))
    assert values(spark.table(f"{database}.a")) == [("theirs", 1)]


def test_star_schema_builds_due_calendar_without_shuffling_by_employee(
    spark, company, output_dir, database, configure
):
    due_dates = {"LATE": date(2026, 3, 30), "SOON": date(2026, 5, 2), "NONE": None}
    assignments = [
        make_assignment(item, employee, due_at=day)
        for item, day in due_dates.items()
        for employee in ("E1", "E2", "E3")
    ]
    employee_tables = {
        EMPLOYEES: [(employee, "SITE", "Operator") for employee in ("E1", "E2", "E3")],
        HR_RECORDS: [
            make_hr_record("E1", email="ada@x.test", boss="bo@x.test"),
            make_hr_record("E2", email="bo@x.test", boss="BO@x.test "),
        ],
    }
    calendar = qualification_star_schema_publish(
        spark, company(assignments, more=employee_tables), output_dir, database=database
    )
    assert values(calendar.drop("site_code")) == [
        (principal, month, team_size, team_size, team_size * is_overdue)
        for principal, team_size in (("ada@x.test", 1), ("bo@x.test", 2))
        for month, is_overdue in (
            (None, 0),
            (date(2026, 3, 1), 1),
            (date(2026, 5, 1), 0),
        )
    ]

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    tables = {name: spark.table(f"{database}.{name}") for name in star_schema.GRAINS}
    assert [table.count() for table in tables.values()] == [9, 3, 34, 3]
    join_plan = get_physical_plan(
        tables["qualification_fact"].join(tables["employee_dim"], "employee_id")
    )
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(star_schema.build_team_due_calendar(tables)),
    )
    assert shuffle_keys == ["principal"]
    with pytest.raises(DataQualityError, match="missing from date_dim"):
        star_schema.check_star_schema(
            tables
            | {"date_dim": tables["date_dim"].filter("month_start > '2026-03-01'")}
        )

    assert qualification_star_schema_publish(
        spark, company(), output_dir, database=database
    ).isEmpty()
    assert all(
        spark.newSession().table(f"{database}.{name}").isEmpty() for name in tables
    )
